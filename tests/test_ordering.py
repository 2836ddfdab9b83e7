from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key, make_df, collect_rows
from wardlight.operators import ordering
from wardlight.operators.joins import join_lookup, salted_join
from wardlight.operators.ordering import number_rows, running_totals
from wardlight.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("largest_group", [None, 1000])
def test_running_totals_accumulate_across_partitions(
    spark, like_a_cluster, largest_group
):
    groups = ["hot"] * 500 + [None] * 200 + [f"small{n % 40}" for n in range(100)]
    rows = [(n, group, n % 7) for n, group in enumerate(groups)]
    df = make_df(spark, rows, "id int, client string, amount int")
    actual = collect_by_key(
        running_totals(
            df, ["client"], [F.desc("id")], {"sum": F.col("amount")}, largest_group
        ),
        "id",
    )

    expected_sums = defaultdict(int)
    for n, group, amount in reversed(rows):
        expected_sums[group] += amount
        assert actual[n]["sum"] == expected_sums[group]
    assert all(
        row["sum_total"] == expected_sums[row["client"]] for row in actual.values()
    )
    assert list(actual[0]) == ["id", "client", "amount", "sum", "sum_total"]


def test_number_rows_distributes_single_group_across_partitions(spark, like_a_cluster):
    numbered_df = number_rows(spark.range(4000), [], [F.desc("id")]).withColumn(
        "task", F.spark_partition_id()
    )
    rows = collect_rows(numbered_df)
    assert all(
        row["place"] == 4000 - row["id"] and row["place_total"] == 4000 for row in rows
    )
    assert len({row["task"] for row in rows}) > 2


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), [], ["id"]).count() == 0


@pytest.mark.parametrize("small_group_rows", [0, ordering.SMALL_GROUP_ROWS])
def test_quantiles_are_exact_when_input_exceeds_sketch_size(
    spark, like_a_cluster, monkeypatch, small_group_rows
):
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", small_group_rows)
    monkeypatch.setattr(
        "wardlight.operators.quantiles._TASKS_PER_MERGER", small_group_rows or 2
    )
    df = spark.range(0, 150_000, numPartitions=11).selectExpr(
        "double(id) AS ascending",
        "exp(pmod(xxhash64(id), 100000) / 3000) AS long_tail",
        "if(id % 3 = 0, 5D, pmod(xxhash64(id, 1), 1000) / 100) AS one_hot_value",
        "int(id % 2) AS flag",
        "if(id % 50 = 0, -sqrt(id), NULL) AS sparse",
        "if(id = 9, 2.5D, NULL) AS single",
        "double(NULL) AS empty",
    )
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    actual = exact_quantiles(df, df.columns, probabilities)
    assert actual.pop("empty") == [None] * 5
    table = df.toArrow()
    for column, quantiles in actual.items():
        assert quantiles == pytest.approx(
            np.quantile(table[column].drop_null().to_numpy(), probabilities), rel=1e-12
        )


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 999, 1000, 1001, 4001])
def test_median_is_exact_for_small_inputs(spark, n):
    df = spark.range(n).selectExpr("id * id AS x")
    assert exact_quantiles(df, ["x"], [0.5]) == {
        "x": [np.median(np.arange(n) ** 2) if n else None]
    }


def make_skewed_events(spark):
    return spark.range(9000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 > 1 THEN id % 500 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    events_df = make_skewed_events(spark)
    lookup_df = spark.range(600).selectExpr("id % 400 AS key", "id AS detail")
    salted_df = join_lookup(events_df, lookup_df, ["key"], how, broadcast_rows=10)
    assert sorted(map(repr, salted_df.collect())) == sorted(
        map(repr, events_df.join(lookup_df, "key", how).collect())
    )


@pytest.mark.parametrize("measured_share", [1.0, 0.05])
def test_salted_join_distributes_duplicate_hot_key_rows_across_partitions(
    spark, like_a_cluster, measured_share
):
    events_df = make_skewed_events(spark).repartition(16)
    lookup_df = spark.range(500).toDF("key")
    joined_df = salted_join(
        events_df, lookup_df, ["key"], measured_share=measured_share
    )
    assert joined_df.count() == events_df.dropna().count()
    partition_ids = [
        row["task"]
        for row in collect_rows(joined_df.withColumn("task", F.spark_partition_id()))
        if row["key"] == 7
    ]
    assert len(partition_ids) >= 3000
    assert max(np.bincount(partition_ids)) < len(partition_ids) / 2


def test_salted_join_supports_map_columns_and_join_hint(spark, capsys):
    events_df = make_skewed_events(spark).withColumn(
        "tags", F.create_map(F.lit("unit"), F.lit("bpm"))
    )
    joined_df = salted_join(
        events_df, spark.range(500).toDF("key"), ["key"], lookup_hint="shuffle_hash"
    )
    assert [row["tags"] for row in joined_df.collect()] == [
        {"unit": "bpm"}
    ] * events_df.dropna().count()
    joined_df.explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out

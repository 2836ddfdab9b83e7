from collections import Counter
from itertools import pairwise
from statistics import mean, median_low

import pytest
from pyspark.sql import functions as F

from tests.support import (
    timestamp_at,
    collect_by_key,
    make_df,
    collect_rows,
    read_table_rows,
)
from wardlight.clinical import FEATURES
from wardlight.operators import splits
from wardlight.plans.exploration import sample_stays
from wardlight.plans.preparation import stratified_folds, stratified_split
from wardlight.sources.tables import read_table


@pytest.mark.parametrize(
    ("n", "sizes"), [(0, (0, 0, 0)), (1, (0, 0, 1)), (3, (2, 0, 1)), (90, (62, 14, 14))]
)
def test_split_by_time_has_exact_sizes_with_tied_timestamps(spark, n, sizes):
    rows = [(2**62 - k, timestamp_at(microseconds=k // 40)) for k in range(n)]
    assignments = collect_by_key(
        splits.split_by_time(
            make_df(spark, rows, "stay_id bigint, intime timestamp_ntz")
        ),
        "stay_id",
    )
    ordered_splits = [
        assignments[stay_id]["split"]
        for stay_id, _ in sorted(rows, key=lambda row: row[::-1])
    ]
    assert ordered_splits == [
        split for split, size in zip(splits.SPLITS, sizes) for _ in range(size)
    ]


def test_split_by_time_breaks_ties_by_stay_id_with_skewed_timestamps(
    spark, like_a_cluster
):
    stays_df = spark.range(30_000).selectExpr(
        "id AS stay_id",
        "TIMESTAMP_NTZ '2024-03-10 02:30:00' - make_dt_interval(0, if(id < 9000, id + 1, 0)) AS intime",
    )
    id_ranges = (
        splits.split_by_time(stays_df)
        .groupBy("split")
        .agg(F.min("stay_id"), F.max("stay_id"))
        .collect()
    )
    assert sorted(map(tuple, id_ranges)) == [
        ("test", 25500, 29999),
        ("train", 0, 20999),
        ("validation", 21000, 25499),
    ]


def test_stratified_split_has_exact_proportions_and_is_independent_of_partitioning(
    spark, data_dir
):
    assignments = collect_by_key(stratified_split(spark, data_dir), "stay_id")
    for label in (0, 1):
        sizes = Counter(
            row["split"] for row in assignments.values() if row["label"] == label
        )
        assert sizes["test"] == round(0.2 * sizes.total())
        assert sizes["validation"] == round(0.2 * (sizes.total() - sizes["test"]))
    median_id = median_low(assignments)
    assert (
        0.4
        < mean(
            stay_id < median_id
            for stay_id, row in assignments.items()
            if row["split"] == "test"
        )
        < 0.6
    )

    repartitioned_df = (
        read_table(spark, data_dir, "stay_features")
        .select("stay_id", "label")
        .repartition(7)
    )
    assert (
        collect_by_key(splits.split_stratified(repartitioned_df), "stay_id")
        == assignments
    )
    assert (
        collect_by_key(splits.split_stratified(repartitioned_df, seed=1), "stay_id")
        != assignments
    )


def test_stratified_split_handles_single_label(spark):
    stays_df = spark.range(13).selectExpr("id AS stay_id", "0 AS label")
    sizes = Counter(row.split for row in splits.split_stratified(stays_df).collect())
    assert sizes == {"test": 3, "validation": 2, "train": 8}


def test_folds_are_balanced_per_label_and_overall(spark, data_dir, like_a_cluster):
    assignments = collect_by_key(stratified_folds(spark, data_dir), "stay_id")
    for labels in ({0}, {1}, {0, 1}):
        sizes = Counter(
            row["fold"] for row in assignments.values() if row["label"] in labels
        )
        assert sorted(sizes) == [0, 1, 2, 3, 4]
        assert max(sizes.values()) - min(sizes.values()) <= 1
    assert (
        0.15
        < mean(
            assignments[stay_id]["fold"] == assignments[next_id]["fold"]
            for stay_id, next_id in pairwise(sorted(assignments))
        )
        < 0.25
    )
    assert (
        collect_by_key(
            splits.assign_stratified_folds(
                read_table(spark, data_dir, "stay_features").repartition(5)
            ),
            "stay_id",
        )
        == assignments
    )


def test_sample_has_exact_size_and_is_representative(spark, data_dir, tiny_dir):
    stays = {row["stay_id"]: row for row in read_table_rows(data_dir, "stay_features")}
    sample = collect_by_key(sample_stays(spark, data_dir), "stay_id")
    assert len(sample) == 2000
    for stay_id, row in sample.items():
        assert row["missing_features"] == [
            name for name in FEATURES if stays[stay_id][name] is None
        ]
    for column in ("stay_id", "intime"):
        median = median_low(row[column] for row in stays.values())
        assert mean(row[column] < median for row in sample.values()) == pytest.approx(
            0.5, abs=0.05
        )
    assert sample_stays(spark, tiny_dir).count() == len(
        read_table_rows(tiny_dir, "stay_features")
    )


def test_bootstrap_samples_with_replacement_from_all_stays(spark):
    stays_df = spark.range(100, 150).toDF("stay_id")
    draw_counts = Counter(
        (row.replicate, row.stay_id)
        for row in splits.bootstrap(stays_df, 20, 200).collect()
    )
    assert draw_counts.total() == 20 * 50
    assert max(draw_counts.values()) > 1
    assert {stay_id for _, stay_id in draw_counts} == set(range(100, 150))
    assert splits.bootstrap(stays_df.limit(0), 3, 200).count() == 0


def test_class_balance_includes_empty_splits_and_avoids_division_by_zero(spark):
    stays_df = make_df(
        spark,
        [("train", 1), ("train", 0), ("train", 0), ("test", 0)],
        "split string, label int",
    )
    balance = {
        row.pop("split"): list(row.values())
        for row in collect_rows(splits.class_balance(stays_df))
    }
    assert balance["train"] == [3, 1, 2, 1 / 3, 1.5, 0.75, 2.0]
    assert balance["validation"] == [0, 0, 0, None, None, None, None]
    assert balance["test"] == [1, 0, 1, 0.0, None, 0.5, None]

import math
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    add_rows,
    collect_by_key,
    make_df,
    read_json,
    collect_rows,
    make_stay_row,
)
from wardlight.clinical import FEATURES
from wardlight.operators import correlation, leakage, profiling
from wardlight.plans import exploration


def test_correlations_are_accurate_on_edge_case_columns(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=900)
    rare_mask = rng.random(900) < 0.1
    columns = {
        "plain": base,
        "far_from_zero": 1e9 + base + rng.normal(size=900),
        "rare": np.where(rare_mask, base + rng.normal(size=900), np.nan),
        "constant_where_rare": np.where(rare_mask, 0.1, rng.normal(size=900)),
        "tight_where_rare": np.where(
            rare_mask, 1e4 + 1e-3 * base, rng.normal(size=900)
        ),
        "never_with_rare": np.where(rare_mask, np.nan, -base),
        "constant": np.full(900, 0.3),
        "empty": np.full(900, np.nan),
    }
    rows = [
        [None if np.isnan(value) else value for value in row]
        for row in zip(*columns.values())
    ]
    df = make_df(
        spark, rows, ", ".join(f"{name} double" for name in columns), partitions=7
    )
    actual = collect_by_key(
        correlation.pairwise_correlations(df, list(columns)), "a", "b"
    )

    assert len(actual) == 28
    for (a, x), (b, y) in combinations(enumerate(columns.values()), 2):
        valid_mask = ~np.isnan(x + y)
        is_defined = len(set(x[valid_mask])) > 1 and len(set(y[valid_mask])) > 1
        assert actual[a, b]["n"] == valid_mask.sum()
        assert actual[a, b]["r"] == (
            pytest.approx(np.corrcoef(x[valid_mask], y[valid_mask])[0, 1], abs=1e-7)
            if is_defined
            else None
        )


def test_histogram_bins_include_left_edge(spark):
    edges = [0.1 + i * ((0.7 - 0.1) / 40) for i in range(40)] + [0.7]
    df = make_df(
        spark,
        [(edge, 3.0, None) for edge in edges],
        "x double, constant double, empty double",
    )
    bins = collect_by_key(profiling.histograms(df, df.columns), "feature", "bin")
    assert len(bins) == 80
    assert [bins["x", bin_index]["n"] for bin_index in range(40)] == [1] * 39 + [2]
    assert [bins["x", bin_index]["bin_start"] for bin_index in range(40)] == edges[:-1]
    assert (bins["constant", 0]["bin_start"], bins["constant", 20]["n"]) == (2.5, 41)


def test_leakage_audit_flags_columns_by_name_and_value(spark):
    rows = [(1, 1.0, 1, 5.0, 2.0), (0, 0.0, None, 5.0, 3.0)]
    df = make_df(
        spark,
        rows,
        "label int, copy double, Next_Shift int, hr_max double, los_days double",
    )
    audit = collect_rows(leakage.audit_leakage(df, df.columns[1:]))
    assert {
        row["feature"]: {name for name in leakage.WARNING_COLUMNS if row[name]}
        for row in audit
    } == {
        "copy": {"equals_label"},
        "Next_Shift": {"future_name", "is_constant"},
        "hr_max": {"aggregate_name", "is_constant"},
        "los_days": {"stay_length_name"},
    }


def test_label_candidates_have_at_most_five_distinct_values(spark):
    df = spark.range(60).selectExpr(
        "nullif(id % 6, 5) AS Outcome",
        "id % 6 AS six",
        "id AS many",
        "double(NULL) AS no",
    )
    rows = collect_rows(profiling.low_cardinality_counts(df, df.columns))
    assert {
        (row["column_name"], row["n"], row["n_distinct"], row["named_like_label"])
        for row in rows
    } == {("Outcome", 10, 5, True)}
    assert {row["value"] for row in rows} == {0, 1, 2, 3, 4, None}
    assert profiling.low_cardinality_counts(df, ["many"]).count() == 0


def assert_profile_close(profile, values):
    values, n = np.sort(values), len(values)
    n_distinct = len(np.unique(values))
    assert profile["n"] == n
    assert abs(profile["n_distinct"] - n_distinct) <= max(2, 0.05 * n_distinct)
    if not n:
        assert (profile["n_distinct"], profile["median"], profile["min_value"]) == (
            0,
            None,
            None,
        )
        return
    assert (profile["min_value"], profile["max_value"]) == (values[0], values[-1])
    for name, probability in {
        "q25": 0.25,
        "median": 0.5,
        "q75": 0.75,
        "q99": 0.99,
    }.items():
        min_rank, max_rank = np.clip(
            [
                math.floor((probability - 0.002) * n),
                math.ceil((probability + 0.002) * n) + 1,
            ],
            1,
            n,
        )
        assert values[min_rank - 1] <= profile[name] <= values[max_rank - 1]


def test_approx_profile_is_accurate_on_extract(spark, data_dir):
    table = pq.read_table(f"{data_dir}/stay_features.parquet")
    profiles = collect_by_key(
        exploration.profile_features_approx(spark, data_dir), "feature"
    )
    for feature in FEATURES:
        assert_profile_close(profiles[feature], table[feature].drop_null().to_numpy())


def test_approx_profile_is_accurate_when_input_exceeds_sketch_size(spark):
    df = spark.range(0, 400_000, numPartitions=9).selectExpr(
        "exp(pmod(xxhash64(id), 300000) / 30000) AS x"
    )
    assert_profile_close(
        collect_rows(profiling.describe_approx(df, ["x"]))[0],
        df.toArrow()["x"].to_numpy(),
    )


def test_explore_features_writes_all_reports(spark, tmp_path):
    stays = [make_stay_row(n, n % 2, age=50.0 + n, los_days=2.0) for n in range(5)]
    add_rows(tmp_path / "in" / "extract", "stay_features", stays)
    (tmp_path / "in" / "my_feature_list.csv").write_text(
        "feature\n" + "\n".join([*FEATURES[1:], "shoe_size"])
    )
    output_dir = tmp_path / "out"
    summary = collect_by_key(
        exploration.explore_features(
            spark, str(tmp_path / "in"), output_dir=str(output_dir)
        ),
        "column_name",
    )

    assert [summary["age"][name] for name in ("n", "q25", "median", "max_value")] == [
        5,
        51,
        52,
        54,
    ]
    assert (
        summary["los_days"]["std"],
        summary["hr_max"]["n_missing"],
        summary["hr_max"]["mean"],
    ) == (0, 5, None)
    overview = read_json(output_dir / "overview.json")
    assert (overview["listed_but_absent"], overview["present_but_unlisted"]) == (
        ["shoe_size"],
        ["age"],
    )
    for report in ("missingness", "histograms", "correlations", "label_counts"):
        assert pq.read_table(output_dir / f"{report}.parquet").num_rows
    assert (
        "los_days"
        in pq.read_table(output_dir / "leakage_warnings.parquet")["feature"].to_pylist()
    )


def test_drops_columns_with_at_least_ninety_percent_nulls(spark, tmp_path):
    stays = [
        make_stay_row(n, age=1.0 if n < 1 else None, hr_max=1.0 if n < 2 else None)
        for n in range(10)
    ]
    add_rows(tmp_path, "stay_features", stays)
    exploration.missingness_report(
        spark, str(tmp_path), output_dir=str(tmp_path / "out")
    )
    retained_columns = pq.read_table(
        tmp_path / "out" / "dense_extract.parquet"
    ).column_names
    assert "hr_max" in retained_columns and "age" not in retained_columns


def test_exploration_jobs_handle_empty_extract(spark, tmp_path):
    add_rows(tmp_path, "stay_features", [])
    input_dir = str(tmp_path)
    assert {
        (row.n, row.mean)
        for row in exploration.explore_features(spark, input_dir).collect()
    } == {(0, None)}
    assert {
        row[2:5:2] for row in exploration.missingness_report(spark, input_dir).collect()
    } == {(None, False)}
    assert {
        row[4:] for row in exploration.leakage_audit(spark, input_dir).collect()
    } == {(0, False, 0, False)}
    pairs = exploration.feature_correlations(spark, input_dir).collect()
    assert len(pairs) == math.comb(len(FEATURES) + 1, 2)
    assert {(row.n, row.r) for row in pairs} == {(0, None)}
    for job in (
        exploration.missingness_correlation,
        exploration.label_candidates,
        exploration.sample_stays,
    ):
        assert job(spark, input_dir).count() == 0

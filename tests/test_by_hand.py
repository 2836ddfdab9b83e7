"""Check jobs against hand-computed results on very small tables."""

import math
from datetime import datetime

import pytest

from tests.support import (
    add_rows,
    timestamp_at,
    collect_by_key,
    make_stay_row,
    make_version_row,
)
from wardlight.operators.bundles import Bundle
from wardlight.plans import evaluation, exploration, monitoring, registry, scoring
from wardlight.streaming import service

STANDARDISER = {
    "features": ["age", "hr_max"],
    "mean": [60.0, 100.0],
    "scale": [10.0, 0.0],
}
AGE_STUMP = {
    "feature": [0, -1, -1],
    "threshold": [1.5, 0.0, 0.0],
    "left": [1, -1, -1],
    "right": [2, -1, -1],
    "value": [0.0, -9.0, 9.0],
    "cover": [4, 3, 1],
}


def assert_rows_by_key(df, key_cols, expected):
    """Assert that `df` matches `expected`, a mapping from each key to its non-key values in column order."""
    rows_by_key = collect_by_key(df, *key_cols.split())
    assert set(rows_by_key) == set(expected)
    for key, row in rows_by_key.items():
        values = [
            value for column, value in row.items() if column not in key_cols.split()
        ]
        assert values == pytest.approx(expected[key], abs=1e-6), key


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write input tables with four stays (standardised ages -1, 0, 1 and 2) and a few model scores and service calls."""
    input_dir = tmp_path_factory.mktemp("by_hand")
    saturday_night = {
        "intime": datetime(2024, 3, 2, 23),
        "pre_icu_hours": -1.0,
        "vaso_max_rate": -3.0,
    }
    gcs_features = {
        "gcs_eye_first": 4.0,
        "gcs_motor_first": 5.0,
        "gcs_eye_mean": 2.0,
        "gcs_verb_mean": 5.0,
    }
    stays = [
        make_stay_row(1, 0, age=50.0, hr_max=100.0, lab_lactate=1.0),
        make_stay_row(2, 1, age=60.0, hr_max=104.0, lab_lactate=4.0),
        make_stay_row(3, 0, age=70.0, hr_max=100.0),
        make_stay_row(4, 1, age=80.0, **saturday_night, **gcs_features),
    ]
    add_rows(input_dir, "stay_features", stays)
    versions = [
        make_version_row(
            "risk_linear",
            "1",
            Bundle(**STANDARDISER, bias=0.0, weights=[1.0, -0.8]),
            alias="champion",
        ),
        make_version_row(
            "risk_linear",
            "2",
            Bundle(["hr_max"], [100.0], [1.0], bias=-20.0, weights=[10.0]),
        ),
        make_version_row(
            "risk_linear", "3", Bundle(**STANDARDISER, bias=0.0, trees=[AGE_STUMP])
        ),
    ]
    add_rows(input_dir, "model_versions", versions)

    scores = [
        ("test", 1, 0.9),
        ("test", 0, 0.2),
        ("test", 1, 0.2),
        ("test", 0, 0.1),
        ("test", None, 0.5),
    ]
    scores += [("validation", 1, 0.5), ("validation", 1, None)]
    columns = ("model", "split", "label", "risk_score")
    add_rows(
        input_dir,
        "model_scores",
        (dict(zip(columns, ("m", *score))) for score in scores),
    )

    calls = [
        (2, timestamp_at(), "a", 0.1),
        (1, timestamp_at(), "a", 0.2),
        (3, timestamp_at(seconds=59), None, 0.3),
        (4, timestamp_at(minutes=1), "a", 0.06),
    ]
    calls += [(5, timestamp_at(), "a", None)]
    log_lines = [
        '{"risk_level": "LOW", "feature_vector": [0, 0]}',
        '{"risk_level": "LOW", "feature_vector": [1, 5]}',
    ]
    log_lines += ['{"feature_vector": [1]}', '{"cut', None]
    columns = ("call_id", "ts", "client", "served_score", "log_line")
    rows = [dict(zip(columns, (*call, line))) for call, line in zip(calls, log_lines)]
    rows += [
        {
            "call_id": call_id,
            "ts": timestamp_at(48),
            "log_line": '{"feature_vector": [2, 0]}',
        }
        for call_id in range(10, 60)
    ]
    add_rows(input_dir, "service_calls", rows)

    add_rows(
        input_dir,
        "patients",
        ({"gender": gender} for gender in ("m", "M", "", None, None, "M", "m", None)),
    )
    add_rows(input_dir, "admissions", [])
    add_rows(input_dir, "icustays", [{}])
    return str(input_dir)


def test_missingness_correlation(spark, tables):
    pairs = collect_by_key(
        exploration.missingness_correlation(spark, tables), "feature_a", "feature_b"
    )
    assert list(pairs["hr_max", "lab_lactate"].values())[2:] == [
        1,
        round(1 / math.sqrt(3), 6),
    ]
    assert list(pairs["gcs_eye_mean", "hr_max"].values())[2:] == [0, -1]
    assert len(pairs) == 8 * 7 / 2


def test_category_counts(spark, tables):
    expected = {
        ("gender", "M"): [2, 0.25, 3, True],
        ("gender", "m"): [2, 0.25, 3, False],
        ("gender", ""): [1, 0.125, 3, False],
        ("gender", None): [3, 0.375, 3, False],
        ("first_careunit", None): [1, 1, 0, False],
    }
    assert_rows_by_key(
        exploration.category_counts(spark, tables), "column_name value", expected
    )


def test_exploratory_features(spark, tables):
    expected = {
        4: [2.5, None, None, True, True, True, None, 0, math.log(4), True, True, 9, 3.5]
    }
    assert_rows_by_key(
        exploration.exploratory_features(spark, tables).filter("stay_id = 4"),
        "stay_id",
        expected,
    )


def test_backtest_model_versions(spark, tables):
    squared_error_sum = sum(
        (1 / (1 + math.exp(-margin)) - label) ** 2
        for margin, label in ((-1, 0), (-3.2, 1), (1, 0), (2, 1))
    )
    expected = {
        "1": [4, 2, 0.5, 0.75, squared_error_sum / 4, 3, True, False],
        "2": [4, 2, 0.75, 0.75, 0.25, 1, False, False],
        "3": [4, 2, 0.75, 0.75, 1 / (1 + math.exp(-9)) ** 2 / 4, 1, False, False],
    }
    assert_rows_by_key(
        registry.backtest_model_versions(spark, tables), "version", expected
    )


def test_linear_contributions_and_global_importance(spark, tables):
    expected = {
        1: [2, "hr_max", -2.4, "↓ risk", 100],
        2: [2, "age", -0.5, "↓ risk", 21],
    }
    assert_rows_by_key(
        scoring.linear_contributions(spark, tables).filter("stay_id = 2"),
        "place",
        expected,
    )
    expected = {"age": [1, 1, 2, 1, 2], "hr_max": [-0.8, 1.2, 2, 2, 1]}
    assert_rows_by_key(scoring.global_importance(spark, tables), "feature", expected)


def test_score_prepared_vectors(spark, tables):
    expected = {
        1: [False, 0.0474, "LOW", False, "LOW", False],
        2: [False, 0.5, "HIGH", True, "LOW", True],
        3: [True, None, None, None, None, None],
    }
    assert_rows_by_key(
        scoring.score_prepared_vectors(spark, tables).filter("call_id < 10"),
        "call_id",
        expected,
    )


def test_daily_feature_drift(spark, tables):
    # Standardised age is -1 and 2 for the two training stays, and 2 for every call on the third day.
    empty_bin_psi = (0.5 - 1e-8) * math.log(0.5 / 1e-8)
    doubled_bin_psi = 0.5 * math.log(2)
    first_day = timestamp_at().date()
    third_day = timestamp_at(48).date()
    expected = {
        (first_day, "age"): [2, None, "insufficient_data", None],
        (first_day, "hr_max"): [2, None, "insufficient_data", None],
        (third_day, "age"): [50, round(empty_bin_psi + doubled_bin_psi, 5), "drift", 1],
        (third_day, "hr_max"): [50, 0, "stable", 2],
    }
    assert_rows_by_key(
        monitoring.daily_feature_drift(spark, tables), "day feature", expected
    )


def test_running_kpis(spark, tables):
    expected = {
        1: ["a", "HIGH", 1, 1, 0, 0, 0.2],
        2: ["a", "MEDIUM", 2, 1, 1, 0, 0.15],
        3: [None, "HIGH", 1, 1, 0, 0, 0.3],
        4: ["a", "LOW", 3, 1, 1, 1, 0.12],
    }
    assert_rows_by_key(
        monitoring.running_kpis(spark, tables).drop("ts"), "call_id", expected
    )


def test_evaluation_curves(spark, tables):
    def get_test_results(job):
        return job(spark, tables).filter("split = 'test'").drop("model", "split")

    expected = {0.9: [1, 0, 0.5, 0], 0.2: [2, 1, 1, 0.5], 0.1: [2, 2, 1, 1]}
    assert_rows_by_key(get_test_results(evaluation.roc_points), "threshold", expected)
    expected = {0.9: [1, 1, 0.5, 2 / 3, 0.5, False], 0.2: [3, 2 / 3, 1, 0.8, 0.5, True]}
    assert_rows_by_key(
        get_test_results(evaluation.threshold_sweep),
        "threshold",
        expected | {0.1: [4, 0.5, 1, 2 / 3, 0.5, False]},
    )
    assert_rows_by_key(
        get_test_results(evaluation.calibration_bins),
        "bin",
        {0: [1, 0.1, 0], 1: [2, 0.2, 0.5], 8: [1, 0.9, 1]},
    )
    expected = {
        0: ["m", 0.01, 2, 2, 0.5 - 0.5 / 99, 0.5 - 0.5 / 99, 0],
        199: ["m", 0.5, 1, 0, 0.25, 0, 0],
    }
    assert_rows_by_key(
        evaluation.decision_curve(spark, tables).filter("step IN (0, 199)"),
        "step",
        expected,
    )


def test_validation_threshold_metrics(spark, tables):
    expected = {"m": [0.5, False, 1, 0, 2, 1, 0.5, 1, 2 / 3, 1, 0.75, False]}
    assert_rows_by_key(
        evaluation.validation_threshold_metrics(spark, tables), "model", expected
    )


def test_stream_alert_confusion(spark, tables):
    expected = {
        "test": ["m", 2, 1, 1, 0, 2 / 3, 1, 0.8, 0.75],
        "validation": ["m", 1, 0, 0, 0, 1, 1, 1, 1],
    }
    assert_rows_by_key(service.stream_alert_confusion(spark, tables), "split", expected)


def test_stream_prediction_rate(spark, tables):
    expected = {
        (timestamp_at(), "HIGH"): ["None", 2],
        (timestamp_at(), "MEDIUM"): ["None", 1],
        (timestamp_at(minutes=1), "LOW"): ["None", 1],
    }
    assert_rows_by_key(
        service.stream_prediction_rate(spark, tables),
        "window_start risk_level",
        expected,
    )


def test_stream_window_quantiles(spark, tables):
    expected = {
        timestamp_at(minutes=start): ["score", 4, 0.1, 0.28] for start in range(-3, 1)
    }
    expected |= {
        timestamp_at(minutes=-4): ["score", 3, 0.175, 0.285],
        timestamp_at(minutes=1): ["score", 1, 0.075, 0.0975],
    }
    assert_rows_by_key(
        service.stream_window_quantiles(spark, tables), "window_start", expected
    )

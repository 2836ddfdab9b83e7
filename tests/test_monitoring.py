import json

import numpy as np
import pytest

from tests.support import (
    add_rows,
    timestamp_at,
    collect_by_key,
    read_json,
    make_stay_row,
    read_table_rows,
    make_version_row,
)
from wardlight.operators.bundles import Bundle
from wardlight.plans import monitoring

VALID_LINE = '{"ts": 1.5, "risk_level": "LOW", "risk_score": 0.05, "feature_vector": [1, -2.5e-1]}'

# Synthetic log lines covering malformed JSON and type mismatches.
MALFORMED_LINES = [
    None,
    "",
    "  ",
    VALID_LINE[:-1],
    VALID_LINE + VALID_LINE,
    f"{VALID_LINE},{VALID_LINE}",
    VALID_LINE + " x",
    VALID_LINE + "]}",
    "null",
    "7",
]
MALFORMED_LINES += [
    f"[{VALID_LINE}]",
    VALID_LINE[:9] + VALID_LINE,
    "{'ts': 1}",
    '{"ts": "1"}',
    '{"ts": ""}',
    '{"ts": NaN}',
]
MALFORMED_LINES += [
    '{"risk_score": "NaN"}',
    '{"risk_score": true}',
    '{"risk_level": 3}',
    '{"risk_level": ["LOW"]}',
]
MALFORMED_LINES += [
    '{"feature_vector": 1}',
    '{"feature_vector": [1, "2"]}',
    '{"feature_vector": [[1]]}',
    '"text"',
]
MALFORMED_LINES += [
    '{"feature_vector": {}}',
    '{"feature_vector": ""}',
    '{"ts": 1,}',
    VALID_LINE + ',{"_seal": 1}]}',
    '""',
]


def test_parses_valid_log_lines_and_drops_malformed_lines(spark, tmp_path):
    expected_by_line = {
        VALID_LINE: [1.5, "LOW", 0.05, [1, -0.25]],
        f" \t{VALID_LINE}\r\n": [1.5, "LOW", 0.05, [1, -0.25]],
        "{}": [None] * 4,
        '{"TS": "x", "extra": {"a": [1]}, "risk_level": null, "feature_vector": [null]}': [
            None,
            None,
            None,
            [None],
        ],
        '{"ts": 17, "risk_level": "", "feature_vector": []}': [17, "", None, []],
    }
    lines = enumerate([*expected_by_line, *MALFORMED_LINES])
    add_rows(
        tmp_path,
        "service_calls",
        ({"call_id": n, "ts": timestamp_at(), "log_line": line} for n, line in lines),
    )
    entries = collect_by_key(
        monitoring.read_prediction_log(spark, str(tmp_path)), "call_id"
    )
    assert {
        call_id: list(entry.values())[2:] for call_id, entry in entries.items()
    } == dict(enumerate(expected_by_line.values()))


def write_drift_inputs(folder, n_stays, vectors):
    """Write a model with identity scaling, stays with ages cycling 0-9 and constant pH, and a prediction log."""
    bundle = Bundle(["age", "lab_ph"], [0.0, 0.0], [1.0, 1.0], 0.0, [1.0, 1.0])
    add_rows(folder, "model_versions", [make_version_row("risk_linear", "1", bundle)])
    add_rows(
        folder,
        "stay_features",
        [make_stay_row(n, age=n % 10, lab_ph=7.4) for n in range(n_stays)],
    )
    lines = enumerate(json.dumps({"feature_vector": vector}) for vector in vectors)
    add_rows(
        folder,
        "service_calls",
        ({"call_id": n, "ts": timestamp_at(), "log_line": line} for n, line in lines),
    )
    return str(folder)


NO_DRIFT_VECTORS = [[n % 10, 7.4] for n in range(50)]
INVALID_VECTORS = [[1], [1, None], [1, 2, 3], None]


@pytest.mark.parametrize(
    ("stays", "vectors", "expected"),
    [
        (100, NO_DRIFT_VECTORS + INVALID_VECTORS, ("ok", 50, 70, 0.0, [], [])),
        (
            100,
            NO_DRIFT_VECTORS[:49] + INVALID_VECTORS,
            ("insufficient_data", 0, 70, 0.0, [], []),
        ),
        (1, NO_DRIFT_VECTORS, ("error", 0, 0, 0.0, [], [])),
        (
            100,
            NO_DRIFT_VECTORS + [[99, 7.4]] * 25,
            ("warning", 75, 70, round(np.log(1.5) / 3, 5), [], ["age"]),
        ),
        (
            100,
            NO_DRIFT_VECTORS + [[-1, 7.4]] * 50,
            ("drift", 100, 70, round(np.log(2) / 2, 5), ["age"], []),
        ),
    ],
    ids=lambda value: value[0] if isinstance(value, tuple) else "",
)
def test_drift_report(spark, tmp_path, stays, vectors, expected):
    folder = write_drift_inputs(tmp_path, stays, vectors)
    (report,) = monitoring.drift_report(spark, folder, output_dir=folder).collect()
    assert tuple(report) == expected
    reported_features = read_json(tmp_path / "drift_report.json")["features"]
    assert [entry["feature"] for entry in reported_features] == (
        ["age", "lab_ph"] if report.live_rows else []
    )


@pytest.mark.parametrize(("older", "unusable"), [(30, 1), (200, 1), (200, 40)])
def test_feature_drift_uses_only_latest_valid_vectors(spark, tmp_path, older, unusable):
    folder = write_drift_inputs(
        tmp_path, 100, [[99, 0]] * older + NO_DRIFT_VECTORS + INVALID_VECTORS * unusable
    )
    assert {
        row.psi
        for row in monitoring.feature_drift(spark, folder, live_rows=50).collect()
    } == {0}


def reference_risk_level(score):
    return "HIGH" if score >= 0.2 else "MEDIUM" if score >= 0.1 else "LOW"


@pytest.mark.parametrize(
    ("text", "level"), [("sim", "HIGH"), ("SIM", "LOW"), ("", "ALL"), ("%", "ALL")]
)
def test_search_lists_all_matches_newest_first(
    spark, data_dir, like_a_cluster, text, level
):
    expected_calls = [
        call
        for call in read_table_rows(data_dir, "service_calls")
        if call["served_score"] is not None
        and level in ("ALL", reference_risk_level(call["served_score"]))
        if text.lower() in (call["stay_ref"] or "").lower()
    ]
    expected_calls.sort(key=lambda call: (call["ts"], call["call_id"]), reverse=True)
    actual = collect_by_key(
        monitoring.search_predictions(spark, data_dir, text=text, level=level), "place"
    )
    assert {rank: row["call_id"] for rank, row in actual.items()} == {
        rank: call["call_id"] for rank, call in enumerate(expected_calls, 1)
    }
    for row in actual.values():
        assert row["score_text"] in {
            f"{100 * row['served_score'] + epsilon:.1f}%" for epsilon in (0, 1e-9)
        }


def test_search_rejects_unknown_risk_level(spark, data_dir):
    with pytest.raises(ValueError, match="URGENT"):
        monitoring.search_predictions(spark, data_dir, level="URGENT")


def test_output_includes_zero_count_risk_levels_and_buckets(spark, tmp_path):
    add_rows(
        tmp_path,
        "service_calls",
        [{"call_id": 1, "ts": timestamp_at(), "latency_s": 9.0}],
    )
    assert [
        row[3:] for row in monitoring.bucket_histograms(spark, str(tmp_path)).collect()
    ] == [(0, 0)] * 20

    add_rows(
        tmp_path,
        "service_calls",
        [{"call_id": 2, "ts": timestamp_at(), "served_score": 0.2}],
    )
    buckets = collect_by_key(
        monitoring.bucket_histograms(spark, str(tmp_path)), "measure", "upper_bound"
    )
    assert [buckets["score", bound]["n"] for bound in (0.15, 0.2, None)] == [0, 1, 1]
    assert sorted(
        map(tuple, monitoring.risk_distribution(spark, str(tmp_path)).collect())
    ) == [
        ("None", "HIGH", 1, 1, 0.2, 1),
        ("None", "LOW", 0, 0, None, 0),
        ("None", "MEDIUM", 0, 0, None, 0),
    ]

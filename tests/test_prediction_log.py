"""End-to-end tests from scoring through the prediction log to the drift report."""

import json

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    read_json,
    collect_rows,
    read_table_rows,
    read_text_lines,
)
from wardlight.plans.inputs import champion
from wardlight.plans.monitoring import score_and_report_drift
from wardlight.streaming.service import stream_score_requests


@pytest.fixture(scope="module")
def reported(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("logged")
    return (
        collect_rows(
            score_and_report_drift(
                spark, data_dir, output_dir=str(output_dir), live_rows=300
            )
        ),
        output_dir,
    )


def reference_psi(reference, live):
    edges = np.linspace(min(reference) - 1e-8, max(reference) + 1e-8, 11)
    reference_dist, live_dist = (
        np.maximum(np.histogram(values, edges)[0] / len(values), 1e-8)
        for values in (reference, live)
    )
    return np.sum((live_dist - reference_dist) * np.log(live_dist / reference_dist))


def test_drift_uses_latest_log_entries(spark, data_dir, reported):
    rows, output_dir = reported
    entries = sorted(
        map(json.loads, read_text_lines(output_dir / "prediction_log")),
        key=lambda e: (e["ts"], e["call_id"]),
    )
    stays = sorted(
        read_table_rows(data_dir, "stay_features"),
        key=lambda stay: (stay["intime"], stay["stay_id"]),
    )
    train = stays[: int(0.7 * len(stays))]
    bundle = champion(spark, data_dir, "risk_linear")
    expected_counts = [
        len(entries),
        sum(entry["risk_level"] == "HIGH" for entry in entries),
        300,
        len(train),
    ]
    for row in rows:
        feature_index = bundle.features.index(row["feature"])
        raw = np.array([stay[row["feature"]] for stay in train], float)
        reference = np.nan_to_num(
            (raw - bundle.mean[feature_index]) / (bundle.scale[feature_index] or 1)
        )
        live = [entry["feature_vector"][feature_index] for entry in entries[-300:]]
        assert row["psi"] == pytest.approx(reference_psi(reference, live), abs=1e-5)
        assert list(row.values())[4:8] == expected_counts
    ranked_rows = sorted(
        rows, key=lambda row: (-row["psi"], bundle.features.index(row["feature"]))
    )
    assert [row["place"] for row in ranked_rows] == list(
        range(1, len(bundle.features) + 1)
    )
    report_features = read_json(output_dir / "drift_report.json")["features"]
    assert [entry["feature"] for entry in report_features] == [
        row["feature"] for row in ranked_rows
    ]


def test_rerun_is_idempotent_and_skips_malformed_log_lines(spark, data_dir, reported):
    rows, output_dir = reported
    lines = read_text_lines(output_dir / "prediction_log")
    # Deliberately corrupted for the test.
    malformed_lines = [
        "",
        "  ",
        "{}",
        "[1]",
        lines[0][:-9],
        lines[0] + lines[1],
        lines[0].replace('"ts":', '"ts":1e99,"x":'),
    ]
    malformed_lines.append(
        json.dumps({**json.loads(lines[0]), "feature_vector": [1.0]})
    )
    with next((output_dir / "prediction_log").glob("part-*")).open("a") as part_file:
        part_file.write("\n".join(malformed_lines))
    assert_same_rows(
        collect_rows(
            score_and_report_drift(
                spark, data_dir, output_dir=str(output_dir), live_rows=300
            )
        ),
        rows,
    )
    assert len(read_text_lines(output_dir / "prediction_log")) == len(lines) + len(
        malformed_lines
    )


def test_report_from_streaming_log_matches_batch_report(
    spark, data_dir, reported, tmp_path
):
    stream_score_requests(spark, data_dir, output_dir=str(tmp_path), batches=1)
    report_df = score_and_report_drift(
        spark, data_dir, log_dir=str(tmp_path / "prediction_log"), live_rows=300
    )
    assert_same_rows(collect_rows(report_df), reported[0])


def test_missing_log_reports_insufficient_data(spark, tiny_dir, tmp_path):
    settings = {"output_dir": str(tmp_path), "log_dir": str(tmp_path / "nothing")}
    assert score_and_report_drift(spark, tiny_dir, **settings).count() == 0
    assert read_json(tmp_path / "drift_report.json")["status"] == "insufficient_data"

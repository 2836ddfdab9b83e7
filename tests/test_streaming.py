"""Tests that streaming results match batch SQL over all rows after restarts and late-arriving data."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests.support import (
    add_rows,
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_rows,
    run_sql,
    read_table_rows,
)
from wardlight.plans import cohort_sql, evaluation_sql
from wardlight.sources.prediction_log import ENTRY_SCHEMA, RollingLog
from wardlight.sources.storage import Location
from wardlight.streaming import drift, results_sql, service, vitals
from wardlight.streaming.tables import AppendOnlyTable, UpsertTable


def split_into_shuffled_batches(data_dir, table):
    rows = read_table_rows(data_dir, table)
    random.Random(4).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def copy_tables(source_dir, target_dir, *tables):
    for table in tables:
        shutil.copyfile(
            Path(source_dir) / f"{table}.parquet", target_dir / f"{table}.parquet"
        )


def fail_after_next_publish(monkeypatch, dir_name):
    """Inject a failure after the next write to a directory, so the batch is stored but not committed to the checkpoint."""
    original_publish = Location.publish

    def publish_then_fail(self, write):
        original_publish(self, write)
        if self.parent.name == dir_name:
            raise OSError("stopped for the test")

    monkeypatch.setattr(Location, "publish", publish_then_fail)


@pytest.mark.parametrize(
    ("job", "table", "stored_in", "sql"),
    [
        (
            service.stream_prediction_rate,
            "service_calls",
            "prediction_rate",
            results_sql.PREDICTION_RATE,
        ),
        (
            service.stream_window_quantiles,
            "service_calls",
            "window_quantiles",
            results_sql.WINDOW_QUANTILES,
        ),
        (
            service.stream_session_kpis,
            "service_calls",
            "session_pieces",
            results_sql.SESSION_KPIS,
        ),
        (
            service.stream_alert_confusion,
            "model_scores",
            "alert_confusion",
            evaluation_sql.ALERT_CONFUSION,
        ),
        (drift.retain_prediction_log, "service_calls", "log", results_sql.RETAINED_LOG),
        (
            drift.stream_drift_monitor,
            "service_calls",
            "reports",
            results_sql.LAST_DRIFT_REPORT,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_batch_replay_is_idempotent(
    spark, tiny_dir, tmp_path, monkeypatch, job, table, stored_in, sql
):
    copy_tables(tiny_dir, tmp_path, "stay_features", "model_versions")
    first_batch, *remaining_batches = split_into_shuffled_batches(tiny_dir, table)
    add_rows(tmp_path, table, first_batch)
    job(spark, str(tmp_path), output_dir=str(tmp_path / "out"))

    for rows in remaining_batches:
        add_rows(tmp_path, table, rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        fail_after_next_publish(patch, stored_in)
        job(spark, str(tmp_path), output_dir=str(tmp_path / "out"))

    assert_same_rows(
        collect_rows(job(spark, str(tmp_path), output_dir=str(tmp_path / "out"))),
        run_sql(sql, tiny_dir),
    )


def test_requests_are_scored_and_logged_exactly_once_across_restarts(
    spark, tiny_dir, tmp_path
):
    copy_tables(tiny_dir, tmp_path, "model_versions")
    for rows in split_into_shuffled_batches(tiny_dir, "service_calls"):
        add_rows(tmp_path, "service_calls", rows)
        responses_df = service.stream_score_requests(
            spark, str(tmp_path), output_dir=str(tmp_path / "out")
        )
    assert_same_rows(
        collect_rows(responses_df), run_sql(results_sql.STREAMED_ANSWERS, tiny_dir)
    )
    assert (
        spark.read.json(str(tmp_path / "out" / "prediction_log")).count()
        == responses_df.filter("NOT failed").count()
    )


def test_readings_join_to_stays_regardless_of_arrival_order(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def run():
        return vitals.stream_vital_summary(
            spark, str(tmp_path), output_dir=str(tmp_path / "out"), most_parts=2
        )

    reading_batches = split_into_shuffled_batches(tiny_dir, "chartevents")
    stay_batches = split_into_shuffled_batches(tiny_dir, "icustays")
    add_rows(tmp_path, "chartevents", reading_batches[0])
    add_rows(tmp_path, "icustays", [])
    assert run().count() == 0

    for rows in reading_batches[1:]:
        add_rows(tmp_path, "chartevents", rows)
    for rows in stay_batches:
        add_rows(tmp_path, "icustays", rows[1:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        fail_after_next_publish(patch, "moments")
        run()
    assert_same_rows(
        collect_rows(run()), run_sql(cohort_sql.VITAL_SUMMARY_ALL_STAYS, tmp_path)
    )


def test_batch_prunes_buckets_by_stay_id(spark, tmp_path, monkeypatch):
    def add_readings_and_run(stay_ids, **settings):
        reading = {"itemid": 220045, "charttime": timestamp_at(1), "valuenum": 80.0}
        add_rows(
            tmp_path,
            "chartevents",
            ({"stay_id": stay_id, **reading} for stay_id in stay_ids),
        )
        return vitals.stream_vital_summary(
            spark, str(tmp_path), output_dir=str(tmp_path / "out"), **settings
        )

    add_rows(
        tmp_path,
        "icustays",
        ({"stay_id": stay_id, "intime": timestamp_at()} for stay_id in range(50)),
    )
    add_readings_and_run(range(100))
    scanned_buckets = set()
    original_scan = AppendOnlyTable._scan

    def spy_scan(table, before, buckets):
        df = original_scan(table, before, buckets)
        scanned_buckets.update(
            Path(file).parent.name for file in df.inputFiles() if before is not None
        )
        return df

    monkeypatch.setattr(AppendOnlyTable, "_scan", spy_scan)
    counts = {row.stay_id: row.n_obs for row in add_readings_and_run([7]).collect()}
    assert counts == dict.fromkeys(range(50), 1) | {7: 2} and len(scanned_buckets) == 1
    with pytest.raises(StreamingQueryException, match="has 8 buckets, not 9"):
        add_readings_and_run([7], buckets=9)


def test_replaced_input_file_raises_error(spark, data_dir, tiny_dir, tmp_path):
    def run():
        return collect_rows(
            service.stream_alert_confusion(
                spark, str(tmp_path), output_dir=str(tmp_path / "out")
            )
        )

    copy_tables(tiny_dir, tmp_path, "model_scores")
    assert_same_rows(run(), run())
    copy_tables(data_dir, tmp_path, "model_scores")
    with pytest.raises(RuntimeError, match="has changed since this stream began"):
        run()


def test_late_call_merges_two_sessions(spark, tmp_path):
    def add_calls_and_run(*timestamps):
        add_rows(
            tmp_path,
            "service_calls",
            ({"call_id": 1, "ts": ts, "served_score": 0.2} for ts in timestamps),
        )
        sessions = collect_rows(
            service.stream_session_kpis(
                spark, str(tmp_path), output_dir=str(tmp_path / "out")
            )
        )
        return sorted((row["first_ts"], row["n_high"]) for row in sessions)

    after_gap_ts = timestamp_at(minutes=90, microseconds=1)
    assert add_calls_and_run(
        timestamp_at(), timestamp_at(minutes=60), after_gap_ts
    ) == [(timestamp_at(), 1), (timestamp_at(minutes=60), 1), (after_gap_ts, 1)]
    assert add_calls_and_run(timestamp_at(minutes=30)) == [
        (timestamp_at(), 3),
        (after_gap_ts, 1),
    ]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (service.stream_window_quantiles, results_sql.WINDOW_QUANTILES),
        (service.stream_session_kpis, results_sql.SESSION_KPIS),
    ],
    ids=["quantiles", "sessions"],
)
def test_drops_only_calls_older_than_watermark(spark, tmp_path, job, sql):
    def add_calls_and_run(*timestamps):
        add_rows(
            tmp_path,
            "service_calls",
            ({"call_id": 1, "ts": ts, "served_score": 0.2} for ts in timestamps),
        )
        config = service.CallStreamConfig(watermark="2 hours")
        return collect_rows(
            job(spark, str(tmp_path), output_dir=str(tmp_path / "out"), feed=config)
        )

    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 1)
    add_calls_and_run(timestamp_at(), dst_gap_ts)
    on_time_result = add_calls_and_run(dst_gap_ts - timedelta(hours=1))
    assert_same_rows(on_time_result, run_sql(sql, tmp_path))
    assert_same_rows(add_calls_and_run(timestamp_at(), timestamp_at(5)), on_time_result)


def test_upsert_table_keeps_latest_row_per_key_after_compaction(spark, tmp_path):
    schema = "key string, n int"
    table = UpsertTable(
        Location(spark, str(tmp_path)),
        StructType.fromDDL(schema),
        ["key"],
        most_parts=2,
    )
    assert table.read().count() == 0
    for batch_id, rows in enumerate(
        [[("a", 1), (None, 1)], [("b", 2)], [("a", 3)], [(None, 4)]]
    ):
        table.upsert(make_df(spark, rows, schema), batch_id)
    assert dict(table.read().collect()) == {"a": 3, "b": 2, None: 4}
    assert dict(table.read(before=2).collect()) == {"a": 1, "b": 2, None: 1}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2

    reopened_table = UpsertTable(
        table.folder, StructType.fromDDL(schema), ["key"], most_parts=2
    )
    for batch_id in range(4, 11):
        reopened_table.upsert(make_df(spark, [("b", batch_id)], schema), batch_id)
    assert dict(reopened_table.read().collect()) == {"a": 3, "b": 10, None: 4}
    assert [int(part.name) for part in table.folder.children()] == [
        0,
        1,
        2,
        3,
        8,
        9,
        10,
    ]


def test_rolling_log_retains_latest_entries_despite_replays_and_late_data(
    spark, tmp_path
):
    log = RollingLog(Location(spark, str(tmp_path)), rows=3)

    def append(*entries):
        batch_df = make_df(
            spark,
            [
                (call_id, timestamp_at(hour), None, None, None, None)
                for call_id, hour in entries
            ],
            ENTRY_SCHEMA,
        )
        return sorted(row.call_id for row in log.append(batch_df).collect())

    assert append((1, 5), (2, 5)) == [1, 2]
    assert append((3, 5), (4, 9)) == append((3, 5), (4, 9)) == [2, 3, 4]
    assert append((9, 1)) == [2, 3, 4]
    assert [int(version.name) for version in log.table.folder.children()] == [3, 4]

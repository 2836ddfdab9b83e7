"""Streaming jobs for prediction log retention and drift monitoring."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.drift import LIVE_ROWS, needs_retraining, usable_entries
from wardlight.plans.inputs import LINEAR_MODEL, champion
from wardlight.plans.monitoring import training_baseline
from wardlight.sources.prediction_log import (
    LOG_LINE_COLUMNS,
    MAX_LOG_ROWS,
    RollingLog,
    parse_latest_entries,
)
from wardlight.sources.storage import resolve_job_folder
from wardlight.sources.tables import create_df_from_records
from wardlight.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    process_available,
    stream_table,
)

_DRIFT_METRICS_SCHEMA = "feature string, psi double, status string, live_rows bigint, latest_ts string, retrain boolean"


def retain_prediction_log(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    rows: int = MAX_LOG_ROWS,
) -> DataFrame:
    """Maintain a rolling prediction log, trimming it to the latest entries after each micro-batch."""
    folder = resolve_job_folder(spark, "retain_prediction_log", output_dir)
    rolling_log = RollingLog(folder / "log", rows)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        rolling_log.append(parse_latest_entries(batch_df, rows))

    lines_df = stream_table(
        folder, data_dir, "service_calls", LOG_LINE_COLUMNS, batches
    )
    process_available(
        lines_df.writeStream.foreachBatch(append_batch), folder / "checkpoint"
    )
    return rolling_log.read()


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    model_name: str = LINEAR_MODEL,
    registry_dir: str | None = None,
    live_rows: int = LIVE_ROWS,
) -> DataFrame:
    """Write a drift report on the latest logged feature vectors after each micro-batch and return the last report."""
    folder = resolve_job_folder(spark, "stream_drift_monitor", output_dir)
    baseline = training_baseline(
        spark, data_dir, champion(spark, data_dir, model_name, registry_dir)
    )
    live_window = RollingLog(folder / "live_window", live_rows)

    def write_drift_report(batch_df: DataFrame, batch_id: int) -> None:
        live_df = live_window.append(
            parse_latest_entries(
                batch_df,
                live_rows,
                partial(usable_entries, width=len(baseline.features)),
            )
        )
        report = baseline.report(live_df)
        report["latest_ts"] = live_df.agg(F.max("ts").cast("string")).first()[0]
        report["retrain"] = needs_retraining(report["status"])
        (folder / "reports" / f"{batch_id:010d}.json").write_json(report)

    lines_df = stream_table(
        folder, data_dir, "service_calls", LOG_LINE_COLUMNS, batches
    )
    process_available(
        lines_df.writeStream.foreachBatch(write_drift_report), folder / "checkpoint"
    )
    report_files = (folder / "reports").children()
    last_report = report_files[-1].read_json() if report_files else {"features": []}
    metrics_df = create_df_from_records(
        spark,
        ({**last_report, **feature} for feature in last_report["features"]),
        _DRIFT_METRICS_SCHEMA,
    )
    return metrics_df.withColumn("latest_ts", F.col("latest_ts").cast("timestamp_ntz"))

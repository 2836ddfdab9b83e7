"""Streaming jobs that score requests and update the scoring service's metrics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.risk import ALERT_THRESHOLD
from wardlight.functions.times import ntz_to_instant, instant_to_ntz
from wardlight.operators import monitoring
from wardlight.operators.monitoring import SESSION_GAP_MINUTES
from wardlight.operators.requests import REQUEST_KEYS, answer_requests
from wardlight.plans.inputs import LINEAR_MODEL, champion
from wardlight.sources.outputs import read_output
from wardlight.sources.prediction_log import PREDICTION_LOG, build_log_records
from wardlight.sources.storage import Location, resolve_job_folder
from wardlight.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    process_available,
    stream_table,
)
from wardlight.streaming.tables import upsert_streaming_aggregate


@dataclass(frozen=True)
class CallStreamConfig:
    """Micro-batch and watermark settings for event-time aggregations over service calls.

    By default late calls are always counted, so state is retained for every window. Setting a ``watermark`` such as
    "7 days" bounds the state: older windows are finalized, and late calls for those windows are dropped.
    """

    batches: int = DEFAULT_NUM_BATCHES
    watermark: str | None = None

    def aggregate(
        self,
        folder: Location,
        data_dir: str,
        columns: Sequence[str],
        agg_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``agg_fn`` to a stream of service calls with ``ts``, ``served_score`` and the given columns."""
        calls_df = stream_table(
            folder,
            data_dir,
            "service_calls",
            ["ts", "served_score", *columns],
            self.batches,
        )
        if not self.watermark:
            return agg_fn(calls_df)
        # Spark watermarks do not support TIMESTAMP_NTZ, so convert to TIMESTAMP for the aggregation and back after.
        agg_df = agg_fn(
            calls_df.withColumn("ts", ntz_to_instant(F.col("ts"))).withWatermark(
                "ts", self.watermark
            )
        )
        timestamp_columns = (
            name for name, dtype in agg_df.dtypes if dtype == "timestamp"
        )
        return agg_df.withColumns(
            {name: instant_to_ntz(F.col(name)) for name in timestamp_columns}
        )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    model_name: str = LINEAR_MODEL,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score incoming requests with the champion model loaded at startup, appending each response exactly once.

    The prediction log is derived from the stored responses, so no request is scored twice and both stay consistent.
    """
    folder = resolve_job_folder(spark, "stream_score_requests", output_dir)
    bundle = champion(spark, data_dir, model_name, registry_dir)
    calls_df = stream_table(
        folder, data_dir, "service_calls", [*REQUEST_KEYS, "features"], batches
    )
    responses_df = answer_requests(calls_df, bundle)
    responses_dir = folder / "answers"
    log_dir = folder / PREDICTION_LOG
    process_available(
        responses_df.writeStream.format("parquet").option("path", responses_dir.path),
        folder / "checkpoint",
    )
    log_df = build_log_records(
        spark.readStream.schema(responses_df.schema).parquet(responses_dir.path)
    )
    process_available(
        log_df.writeStream.format("json").option("path", log_dir.path),
        folder / "log_checkpoint",
    )
    stored_df = read_output(responses_dir, responses_df.schema).withColumn(
        "top_feature", F.get("top_features", 0)["feature"]
    )
    return stored_df.drop("error", "top_features", "score", "feature_vector")


def stream_prediction_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: CallStreamConfig = CallStreamConfig(),
) -> DataFrame:
    """Count predictions per minute, risk level and model version as calls arrive."""
    folder = resolve_job_folder(spark, "stream_prediction_rate", output_dir)
    counts_df = feed.aggregate(
        folder, data_dir, ["model_version"], monitoring.prediction_rate
    )
    return upsert_streaming_aggregate(
        counts_df,
        ["window_start", "risk_level", "model_version"],
        folder,
        "prediction_rate",
    )


def stream_window_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: CallStreamConfig = CallStreamConfig(),
) -> DataFrame:
    """Track the median and 95th percentile of latency and risk score over sliding five-minute windows."""
    folder = resolve_job_folder(spark, "stream_window_quantiles", output_dir)
    quantiles_df = feed.aggregate(
        folder, data_dir, ["latency_s"], monitoring.window_quantiles
    )
    return upsert_streaming_aggregate(
        quantiles_df, ["window_start", "measure"], folder, "window_quantiles"
    )


def stream_session_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: CallStreamConfig = CallStreamConfig(),
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Sessionize each client's incoming calls and compute alert counts and average risk per session.

    The stream maintains one small partial session per client and time slot, and these are merged into full sessions.
    A late call that bridges two sessions thus updates a single row, and a high-volume client's state is distributed
    across all tasks.
    """
    folder = resolve_job_folder(spark, "stream_session_kpis", output_dir)
    partial_sessions_df = feed.aggregate(
        folder,
        data_dir,
        ["client"],
        partial(monitoring.session_pieces, gap_minutes=gap_minutes),
    )
    stored_df = upsert_streaming_aggregate(
        partial_sessions_df, ["client", "slot"], folder, "session_pieces"
    )
    return monitoring.merge_partial_sessions(stored_df, gap_minutes)


def stream_alert_confusion(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Update the alert rule's confusion matrix, precision and recall as labelled scores arrive."""
    folder = resolve_job_folder(spark, "stream_alert_confusion", output_dir)
    scores_df = stream_table(
        folder,
        data_dir,
        "model_scores",
        ["model", "split", "label", "risk_score"],
        batches,
    )
    confusion_df = monitoring.alert_confusion(
        scores_df.withColumnRenamed("risk_score", "score"), threshold
    )
    return upsert_streaming_aggregate(
        confusion_df, ["model", "split"], folder, "alert_confusion"
    )

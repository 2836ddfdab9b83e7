"""Batch jobs that monitor the scoring service's calls and prediction log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators import monitoring
from wardlight.operators.bundles import Bundle
from wardlight.operators.drift import LIVE_ROWS, Baseline, usable_entries
from wardlight.operators.scoring import standardise
from wardlight.plans.inputs import LINEAR_MODEL, champion, stays_by_time
from wardlight.plans.scoring import score_and_log_requests
from wardlight.session import run_concurrently
from wardlight.sources.outputs import read_output
from wardlight.sources.prediction_log import (
    PREDICTION_LOG,
    get_latest_entries,
    parse_latest_entries,
    parse_log,
    read_log_files,
)
from wardlight.sources.storage import Location, materialize, resolve_job_folder
from wardlight.sources.tables import read_table, create_df_from_records

_REPORT_SCHEMA = (
    "status string, live_rows bigint, reference_rows bigint, max_psi double, drifted_features array<string>, "
    "warning_features array<string>"
)
_LOGGED_DRIFT_SCHEMA = (
    "feature string, psi double, status string, place int, logged_rows bigint, logged_alerts bigint, "
    "live_rows bigint, reference_rows bigint, report_status string"
)


def training_baseline(spark: SparkSession, data_dir: str, bundle: Bundle) -> Baseline:
    """Fit a drift baseline by binning the model's standardised training features for comparison with logged vectors.

    A trained champion references its own training set. For a champion stored inline in the registry, fall back to the
    chronological training split of the extract.
    """
    if bundle.training_stays:
        train_df = read_output(
            Location(spark, bundle.training_stays)
        ).withColumnRenamed("features", "standardised")
    else:
        train_df = standardise(stays_by_time(spark, data_dir).only("train"), bundle, [])
    return Baseline.fit(train_df, bundle.features)


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw prediction log into typed rows, skipping blank and malformed lines."""
    return parse_log(read_table(spark, data_dir, "service_calls"))


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = LINEAR_MODEL,
    registry_dir: str | None = None,
    live_rows: int = LIVE_ROWS,
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between training data and the latest logged traffic."""
    baseline, live_df = _load_baseline_and_live(
        spark, data_dir, champion(spark, data_dir, model_name, registry_dir), live_rows
    )
    return (
        baseline.stability(live_df)
        .filter(F.col("psi").isNotNull())
        .select("feature", "psi", "status")
    )


def daily_feature_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = LINEAR_MODEL,
    registry_dir: str | None = None,
) -> DataFrame:
    """Compute and rank feature PSI for each day of the full log, to show when each feature began to drift."""
    baseline = training_baseline(
        spark, data_dir, champion(spark, data_dir, model_name, registry_dir)
    )
    return baseline.daily_stability(read_prediction_log(spark, data_dir))


def drift_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_name: str = LINEAR_MODEL,
    registry_dir: str | None = None,
    live_rows: int = LIVE_ROWS,
) -> DataFrame:
    """Write a JSON drift report comparing recent traffic with the training data, and return its summary."""
    baseline, live_df = _load_baseline_and_live(
        spark, data_dir, champion(spark, data_dir, model_name, registry_dir), live_rows
    )
    report = baseline.report(live_df)
    (
        resolve_job_folder(spark, "drift_report", output_dir) / "drift_report.json"
    ).write_json(report)
    return create_df_from_records(spark, [report], _REPORT_SCHEMA)


def score_and_report_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    log_dir: str | None = None,
    model_name: str = LINEAR_MODEL,
    registry_dir: str | None = None,
    live_rows: int = LIVE_ROWS,
) -> DataFrame:
    """Score all requests, write a JSON Lines prediction log, and report per-feature drift from that log.

    If ``log_dir`` is set, skip scoring and report on the log in that folder. If the log is missing or has too few
    entries, the result is empty and the written report indicates insufficient data.
    """
    folder = resolve_job_folder(spark, "score_and_report_drift", output_dir)
    bundle = champion(spark, data_dir, model_name, registry_dir)

    def read_entries() -> DataFrame:
        if not log_dir:
            score_and_log_requests(data_dir, bundle, folder)
        log_folder = (
            Location(spark, str(log_dir)) if log_dir else folder / PREDICTION_LOG
        )
        return materialize(
            usable_entries(read_log_files(log_folder), len(bundle.features))
        )

    baseline, entries_df = run_concurrently(
        spark, [partial(training_baseline, spark, data_dir, bundle), read_entries]
    )
    log_counts = entries_df.selectExpr(
        "count(*) AS logged_rows", "count_if(risk_level = 'HIGH') AS logged_alerts"
    ).first()
    report = log_counts.asDict() | baseline.report(
        get_latest_entries(entries_df, live_rows)
    )
    (folder / "drift_report.json").write_json(report)
    report_fields = {**report, "report_status": report["status"]}
    rows = (
        {**report_fields, **feature, "place": rank}
        for rank, feature in enumerate(report["features"], 1)
    )
    return create_df_from_records(spark, rows, _LOGGED_DRIFT_SCHEMA)


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served predictions by model version and risk level, with proportions and mean scores."""
    return monitoring.risk_distribution(read_table(spark, data_dir, "service_calls"))


def bucket_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service's cumulative histograms of latency and risk score."""
    return monitoring.cumulative_histograms(
        read_table(spark, data_dir, "service_calls")
    )


def running_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's running prediction count, alert counts and mean risk score as of each call."""
    return monitoring.running_kpis(read_table(spark, data_dir, "service_calls"))


def search_predictions(
    spark: SparkSession, data_dir: str, *, text: str = "sim", level: str = "HIGH"
) -> DataFrame:
    """Filter served predictions by a substring of the caller's stay ID and by risk level.

    An empty ``text`` matches any stay ID, and ``level="ALL"`` matches any risk level.
    """
    return monitoring.search_predictions(
        read_table(spark, data_dir, "service_calls"), text, level
    )


def _load_baseline_and_live(
    spark: SparkSession, data_dir: str, bundle: Bundle, live_rows: int
) -> tuple[Baseline, DataFrame]:
    def read_live_entries() -> DataFrame:
        filter_usable = partial(usable_entries, width=len(bundle.features))
        return get_latest_entries(
            parse_latest_entries(
                read_table(spark, data_dir, "service_calls"), live_rows, filter_usable
            ),
            live_rows,
        )

    baseline, live_df = run_concurrently(
        spark, [partial(training_baseline, spark, data_dir, bundle), read_live_entries]
    )
    return baseline, live_df

"""Model registry jobs: backtesting versions, promoting champions and exporting dashboard artifacts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.risk import is_alert
from wardlight.operators import bundles, evaluation, registry, scoring
from wardlight.operators.evaluation import RECALL_TARGET
from wardlight.operators.reshape import with_canonical_name
from wardlight.operators.splits import filter_split
from wardlight.plans.inputs import (
    LINEAR_MODEL,
    read_registry,
    get_registry_table,
    stays_by_time,
)
from wardlight.sources.models import (
    MODEL_CARD_FILE,
    load_predictor,
    load_version,
    save_predictor,
)
from wardlight.sources.outputs import write_table
from wardlight.sources.storage import Location, resolve_job_folder
from wardlight.sources.tables import (
    read_table,
    create_df_from_records,
    get_table_location,
)

log = logging.getLogger(__name__)

ORIGIN_FILE = "origin.json"
PREDICTIONS_TABLE = "test_predictions.parquet"
# Score column names used by other tools, in order of preference.
SCORE_NAMES = ("test_risk_score", "score", "risk_score", "y_pred_proba")

_BACKTEST_SCHEMA = "version string, n bigint, positives bigint, auc_roc double, pr_auc double, brier double, n_alerts bigint"


def promote_champion(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    margin: float = 0.0,
) -> DataFrame:
    """Decide whether to promote each model's latest version to champion, and write the updated registry.

    All aliases are updated atomically, so an interrupted run never leaves a model with two champions or none.
    """
    versions = read_table(spark, data_dir, "model_versions")
    decisions = registry.promotion_decisions(versions, margin)
    output_table = get_registry_table(
        resolve_job_folder(spark, "promote_champion", output_dir)
    )
    output_table.write(registry.apply_decisions(versions, decisions))
    return decisions


def backtest_model_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = LINEAR_MODEL,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score all stays with every version of a model, and compare each version with the champion."""
    versions = read_registry(spark, data_dir, registry_dir).filter(
        F.col("model_name") == model_name
    )
    champion_version = registry.get_champion_entry(versions, model_name).version
    candidates = [
        load_version(spark, entry)
        for entry in bundles.unpack_artifacts(versions).collect()
    ]
    scores = scoring.score_with_bundles(
        read_table(spark, data_dir, "stay_features"), candidates, ["label"]
    )
    alert_count = F.sum(
        F.when(is_alert(F.col("threshold")), F.col("positives") + F.col("negatives"))
    ).alias("n_alerts")
    curve = evaluation.ranking_curve(scores, ["version"])
    metrics = evaluation.curve_metrics(curve, ["version"], RECALL_TARGET, alert_count)

    metrics_by_version = {
        bundle.version: {"version": bundle.version} for bundle in candidates
    }
    metrics_by_version.update((row.version, row.asDict()) for row in metrics.collect())
    champion_flags = {
        "is_champion": F.col("version") == champion_version,
        "beats_champion": (
            F.col("pr_auc") > metrics_by_version[champion_version].get("pr_auc")
        ).eqNullSafe(True),
    }
    backtest_df = create_df_from_records(
        spark, metrics_by_version.values(), _BACKTEST_SCHEMA
    )
    return backtest_df.fillna(0, ["n", "positives", "n_alerts"]).withColumns(
        champion_flags
    )


def export_champion_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_name: str = LINEAR_MODEL,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score the test stays with the champion, and write the predictions alongside the model."""
    entry = registry.get_champion_entry(
        read_registry(spark, data_dir, registry_dir), model_name
    )
    test_df = stays_by_time(spark, data_dir).only("test")
    return export_scores(
        entry, test_df, resolve_job_folder(spark, "export_champion_scores", output_dir)
    )


def export_scores(entry: Row, stays: DataFrame, folder: Location) -> DataFrame:
    """Export a registered model and its scores for raw stays, using the column names that dashboards expect."""
    bundle = load_version(folder.spark, entry)
    origin = {"model_name": entry.model_name, "version": entry.version}
    if entry.predictor:
        model_location = Location(folder.spark, entry.predictor)
        metrics = (model_location / MODEL_CARD_FILE).read_json().get("measures")
        save_predictor(
            load_predictor(model_location), folder / "model", measures=metrics
        )
    else:
        (folder / "model_bundle.json").write_json({**origin, **bundle.to_artifact()})
    (folder / ORIGIN_FILE).write_json(origin)
    prediction_cols = (
        F.lit(entry.version).alias("model_version"),
        F.col("score").alias("pred_proba"),
    )
    scored = scoring.score_stays(stays, bundle, ["stay_id", "label"])
    return write_table(
        scored.select("stay_id", "label", *prediction_cols), folder / PREDICTIONS_TABLE
    )


def build_dashboard_artifacts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    score_names: Sequence[str] = SCORE_NAMES,
) -> DataFrame:
    """Write test scores, a coefficient table for valid linear bundles and a list of skipped artifacts."""
    folder = resolve_job_folder(spark, "build_dashboard_artifacts", output_dir)
    # The score column name varies, so read this table with its stored schema instead of a fixed one.
    scores = spark.read.parquet(
        get_table_location(spark, data_dir, "model_scores").path
    )
    write_table(
        with_canonical_name(filter_split(scores, "test"), "pred_proba", score_names),
        folder / PREDICTIONS_TABLE,
    )

    artifacts = bundles.unpack_artifacts(read_table(spark, data_dir, "model_versions"))
    reason = (
        F.when(F.col("is_trees"), "tree model")
        .otherwise("no sound linear model")
        .alias("reason")
    )
    skipped = sorted(
        artifacts.filter(~F.col("is_linear"))
        .select("model_name", "version", reason)
        .collect()
    )
    log.info("Skipped %d artifacts that are no linear bundle", len(skipped))
    (folder / "skipped_artifacts.json").write_json([row.asDict() for row in skipped])
    return write_table(
        bundles.coefficient_table(artifacts), folder / "coefficients.parquet"
    )

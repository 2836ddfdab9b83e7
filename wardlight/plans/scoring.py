"""Jobs that score stays and requests with the registry's champion models and explain the predictions.

If ``registry_dir`` is set, the champion is loaded from the registry that a promotion job wrote to that directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.numbers import DEFAULT_SEED
from wardlight.functions.risk import DISPLAY_DECIMALS, level_and_alert
from wardlight.functions.sqltext import constant_element_at
from wardlight.operators import explanation, requests, scoring, shapley
from wardlight.operators.bundles import Bundle
from wardlight.operators.cohort import StudyDesign
from wardlight.operators.explanation import PERMUTATION_REPEATS
from wardlight.operators.reshape import null_count
from wardlight.operators.splits import bootstrap
from wardlight.plans.cohort import HospitalTables
from wardlight.plans.inputs import LINEAR_MODEL, TREE_MODEL, champion, stays_by_time
from wardlight.session import repartition_if_small
from wardlight.sources.outputs import write_csv_report, write_table
from wardlight.sources.prediction_log import PREDICTION_LOG, append_to_log, parse_log
from wardlight.sources.storage import Location, resolve_job_folder
from wardlight.sources.tables import read_table

log = logging.getLogger(__name__)


def score_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_name: str = LINEAR_MODEL,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score and explain a batch of raw requests. Invalid records produce error rows without failing the batch.

    The scored records are appended to the prediction log, and counted by risk level and model version.
    """
    bundle = champion(spark, data_dir, model_name, registry_dir)
    return score_and_log_requests(
        data_dir, bundle, resolve_job_folder(spark, "score_requests", output_dir)
    )


def score_and_log_requests(
    data_dir: str, bundle: Bundle, folder: Location
) -> DataFrame:
    """Score all service calls with one model, and write the responses, prediction log and counts to ``folder``."""
    calls = repartition_if_small(
        read_table(folder.spark, data_dir, "service_calls"), "call_id"
    )
    responses = write_table(
        requests.answer_requests(calls, bundle), folder / "answers.parquet"
    )
    append_to_log(responses, folder / PREDICTION_LOG)
    counts = (
        responses.filter(~F.col("failed"))
        .groupBy("risk_level", "model_version")
        .agg(F.count("*").alias("n"))
    )
    report = [row.asDict() for row in sorted(counts.collect())]
    log.info("Scored records: %s", report)
    (folder / "prediction_counts.json").write_json(report)
    return responses.drop("ts", "score", "feature_vector")


def score_prepared_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = LINEAR_MODEL,
    registry_dir: str | None = None,
) -> DataFrame:
    """Rescore the standardised vectors in the prediction log and flag changes in risk level."""
    bundle = champion(spark, data_dir, model_name, registry_dir)
    vector = F.col("feature_vector")
    entries = parse_log(read_table(spark, data_dir, "service_calls")).select(
        "call_id",
        F.col("risk_level").alias("logged_level"),
        F.when(scoring.is_valid_vector(vector, len(bundle.features)), vector).alias(
            "standardised"
        ),
    )
    failed = F.col("standardised").isNull()
    rounded_score = F.round("score", DISPLAY_DECIMALS).alias("risk_score")
    return (
        entries.withColumns(
            {"failed": failed, "score": bundle.probability(scoring.margin(bundle))}
        )
        .select(
            "call_id",
            "failed",
            rounded_score,
            *level_and_alert(F.col("score")),
            "logged_level",
        )
        .withColumn(
            "level_changed",
            F.when(
                ~F.col("failed"), ~F.col("risk_level").eqNullSafe(F.col("logged_level"))
            ),
        )
    )


def score_tree_ensemble(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = TREE_MODEL,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score every stay in ``stay_features`` with the stored boosted-tree champion."""
    bundle = champion(spark, data_dir, model_name, registry_dir)
    scored = scoring.score_stays(
        read_table(spark, data_dir, "stay_features"), bundle, ["stay_id"]
    )
    score = F.col("score")
    version = F.lit(bundle.version).alias("model_version")
    return scored.select(
        "stay_id", version, "margin", score.alias("risk_score"), *level_and_alert(score)
    )


def score_cohort_from_events(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = LINEAR_MODEL,
    registry_dir: str | None = None,
    design: StudyDesign = StudyDesign(),
) -> DataFrame:
    """Build features from raw hospital events, then score each cohort stay and count its missing features."""
    bundle = champion(spark, data_dir, model_name, registry_dir)
    matrix = HospitalTables(spark, data_dir, design).matrix()
    matrix = matrix.withColumn(
        "n_defaulted",
        null_count([name for name in bundle.inputs() if name in matrix.columns]),
    )
    score = F.col("score")
    return scoring.score_stays(
        matrix, bundle, ["stay_id", "label", "n_defaulted"]
    ).select(
        "stay_id",
        "label",
        F.lit(bundle.version).alias("model_version"),
        score.alias("risk_score"),
        *level_and_alert(score),
        "n_defaulted",
    )


def linear_contributions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = LINEAR_MODEL,
    registry_dir: str | None = None,
    count: int = 10,
) -> DataFrame:
    """Return each stay's top features by absolute contribution, using the average stay as the baseline."""
    bundle = champion(spark, data_dir, model_name, registry_dir)
    return explanation.top_contributions(
        _compute_contributions(spark, data_dir, bundle), bundle.features, count
    )


def tree_contributions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = TREE_MODEL,
    registry_dir: str | None = None,
) -> DataFrame:
    """Compute the tree champion's exact Shapley value for each stay and feature."""
    bundle = champion(spark, data_dir, model_name, registry_dir)
    entries = F.posexplode(F.arrays_zip("standardised", "contributions")).alias(
        "position", "entry"
    )
    return (
        _compute_contributions(spark, data_dir, bundle)
        .select("stay_id", entries)
        .select(
            "stay_id",
            constant_element_at(bundle.features).alias("feature"),
            "entry.standardised",
            F.col("entry.contributions").alias("contribution"),
            F.lit(shapley.base_value(bundle)).alias("base_value"),
        )
    )


def global_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = LINEAR_MODEL,
    registry_dir: str | None = None,
) -> DataFrame:
    """Rank the linear champion's features by coefficient magnitude and mean absolute contribution over all stays."""
    bundle = champion(spark, data_dir, model_name, registry_dir)
    return explanation.overall_importance(
        _compute_contributions(spark, data_dir, bundle), bundle
    )


def tree_global_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = TREE_MODEL,
    registry_dir: str | None = None,
) -> DataFrame:
    """Rank the tree champion's features by their mean absolute Shapley contribution over all stays."""
    return global_importance(
        spark, data_dir, model_name=model_name, registry_dir=registry_dir
    )


def contribution_stability(
    spark: SparkSession,
    data_dir: str,
    *,
    model_name: str = LINEAR_MODEL,
    registry_dir: str | None = None,
    replicates: int = 3,
    draws: int = 200,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure how much each feature's average contribution varies across bootstrap samples of the stays."""
    bundle = champion(spark, data_dir, model_name, registry_dir)
    stays = read_table(spark, data_dir, "stay_features")
    contributions = explanation.contributions_against_all(
        scoring.standardise(stays, bundle, []), bundle
    )
    samples = scoring.standardise(
        bootstrap(stays, replicates, draws, seed), bundle, ["replicate", "stay_id"]
    )
    return explanation.contribution_stability(
        samples.withColumn("contributions", contributions), bundle.features
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_name: str = TREE_MODEL,
    registry_dir: str | None = None,
    repeats: int = PERMUTATION_REPEATS,
    top: int = 20,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure the drop in the champion's average precision on the validation set when each feature is permuted.

    All features are returned, and the ``top`` highest-ranked are written to CSV.
    """
    bundle = champion(spark, data_dir, model_name, registry_dir)
    validation_df = stays_by_time(spark, data_dir).only("validation")
    stays = scoring.standardise(validation_df, bundle, ["stay_id", "label"])
    ranking = explanation.permutation_importance(stays, bundle, repeats, seed)
    report_path = (
        resolve_job_folder(spark, "permutation_importance", output_dir)
        / "permutation_importance.csv"
    )
    write_csv_report(
        ranking.filter(F.col("place") <= top).drop("drops"), report_path, "place"
    )
    return ranking


def validate_request_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every request value that is non-numeric or outside its allowed clinical range."""
    return requests.range_violations(read_table(spark, data_dir, "service_calls"))


def request_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's admission timestamp string and derive calendar features from it."""
    return requests.time_features(read_table(spark, data_dir, "service_calls"))


def _compute_contributions(
    spark: SparkSession, data_dir: str, bundle: Bundle
) -> DataFrame:
    stays = read_table(spark, data_dir, "stay_features")
    contributions = explanation.contributions_against_all(
        scoring.standardise(stays, bundle, []), bundle
    )
    return scoring.standardise(
        repartition_if_small(stays, "stay_id"), bundle, ["stay_id"]
    ).withColumn("contributions", contributions)

"""Jobs that evaluate and compare models using their risk scores for labelled stays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators import calibration, curves, evaluation
from wardlight.operators.evaluation import LEADERBOARD_METRICS, RECALL_TARGET
from wardlight.operators.splits import filter_split
from wardlight.sources.outputs import read_output, write_csv_report, write_table
from wardlight.sources.storage import Location, materialize, resolve_job_folder
from wardlight.sources.tables import read_table

_GROUP_KEYS = ("model", "split")
_MAPPINGS_TABLE = "calibration.parquet"
_DOCUMENT_FIELDS = (
    "threshold",
    "auroc",
    "auprc",
    "brier",
    "precision",
    "recall",
    "specificity",
    "accuracy",
    "f1",
    "calibration_curve",
)


def model_metrics(
    spark: SparkSession, data_dir: str, *, recall_target: float = RECALL_TARGET
) -> DataFrame:
    """Compute exact ROC AUC, average precision and Brier score, plus confusion counts at the target recall."""
    return evaluation.ranking_metrics(
        _read_labelled_scores(spark, data_dir), _GROUP_KEYS, recall_target
    )


def ranking_metrics_approx(
    spark: SparkSession, data_dir: str, *, recall_target: float = RECALL_TARGET
) -> DataFrame:
    """Estimate ROC AUC, average precision and the threshold for the target recall without sorting the scores."""
    curve = evaluation.approx_ranking_curve(
        _read_labelled_scores(spark, data_dir), _GROUP_KEYS
    )
    metrics = evaluation.curve_metrics(curve, _GROUP_KEYS, recall_target)
    return metrics.select(
        *_GROUP_KEYS, "n", "positives", "auc_roc", "pr_auc", "threshold"
    )


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ROC curve points for each model and split."""
    return curves.roc_curve(_read_labelled_scores(spark, data_dir), _GROUP_KEYS)


def threshold_sweep(
    spark: SparkSession, data_dir: str, *, recall_target: float = RECALL_TARGET
) -> DataFrame:
    """Compute precision, recall and F1 at every possible alert threshold."""
    return curves.precision_recall_curve(
        _read_labelled_scores(spark, data_dir), _GROUP_KEYS, recall_target
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted risk with the observed outcome rate in ten score bins."""
    return curves.calibration_bins(_read_labelled_scores(spark, data_dir), _GROUP_KEYS)


def decision_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test-set net benefit across risk thresholds, with treat-all and treat-none baselines."""
    return curves.decision_curve(
        filter_split(_read_labelled_scores(spark, data_dir), "test"), ["model"]
    )


def validation_threshold_metrics(
    spark: SparkSession, data_dir: str, *, recall_target: float = RECALL_TARGET
) -> DataFrame:
    """Select each model's alert threshold on the validation split and evaluate it on the test split."""
    scores = _read_labelled_scores(spark, data_dir)
    validation_metrics = evaluation.ranking_metrics(
        filter_split(scores, "validation"), ["model"], recall_target
    )
    return (
        evaluation.with_validation_threshold(
            filter_split(scores, "test"), validation_metrics
        )
        .groupBy("model", "threshold", "is_fallback")
        .agg(*evaluation.confusion_counts(F.col("threshold")))
        .withColumns(evaluation.confusion_ratios())
        .withColumn("meets_target", F.col("recall") >= recall_target)
    )


def metrics_document(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    recall_target: float = RECALL_TARGET
) -> DataFrame:
    """Write one nested JSON document per model, with metrics and a calibration curve per split, and read them back."""
    scores = _read_labelled_scores(spark, data_dir)
    metrics = materialize(
        evaluation.ranking_metrics(scores, _GROUP_KEYS, recall_target)
    )
    scores_with_threshold = evaluation.with_validation_threshold(
        scores, filter_split(metrics, "validation")
    )
    ranking_metrics = metrics.selectExpr(
        *_GROUP_KEYS, "auc_roc AS auroc", "pr_auc AS auprc", "brier"
    )
    metrics_by_split = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("split", F.struct(*_DOCUMENT_FIELDS))))
    )
    documents = (
        curves.threshold_report(scores_with_threshold, _GROUP_KEYS)
        .join(ranking_metrics, list(_GROUP_KEYS))
        .groupBy("model")
        .agg(metrics_by_split.alias("splits"))
    )
    saved = write_table(
        documents,
        resolve_job_folder(spark, "metrics_document", output_dir) / "metrics.json",
        "json",
    )
    return saved.select("model", F.explode("splits").alias("split", "measures")).select(
        *_GROUP_KEYS, "measures.*"
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    recall_target: float = RECALL_TARGET
) -> DataFrame:
    """Rank models on each test metric, flag the best, and write the comparison CSV and flattened metrics JSON."""
    job_dir = resolve_job_folder(spark, "model_leaderboard", output_dir)
    metrics = evaluation.ranking_metrics(
        filter_split(_read_labelled_scores(spark, data_dir), "test"),
        ["model"],
        recall_target,
    )
    comparison = materialize(metrics.select("model", *LEADERBOARD_METRICS))
    leaderboard = evaluation.leaderboard(comparison)
    write_csv_report(comparison, job_dir / "comparison.csv", "model")
    (job_dir / "metrics.json").write_json(evaluation.flatten_leaderboard(leaderboard))
    return leaderboard


def calibrate_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    calibration_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's test scores using isotonic and sigmoid mappings fitted on its validation scores.

    Fitted mappings are saved; pass a previous run's output directory as ``calibration_dir`` to reuse them. Models
    whose validation split does not contain both classes get no mapping and are listed in ``uncalibrated.csv``.
    """
    job_dir = resolve_job_folder(spark, "calibrate_model_scores", output_dir)
    scores = read_table(spark, data_dir, "model_scores").withColumnRenamed(
        "risk_score", "score"
    )
    if calibration_dir:
        mappings = read_output(Location(spark, str(calibration_dir)) / _MAPPINGS_TABLE)
    else:
        mappings = write_table(
            calibration.fit_calibration(filter_split(scores, "validation")),
            job_dir / _MAPPINGS_TABLE,
        )
    uncalibrated_models = (
        scores.select("model").distinct().join(mappings, "model", "left_anti")
    )
    write_csv_report(uncalibrated_models, job_dir / "uncalibrated.csv", "model")
    test_scores = filter_split(scores, "test").drop("split")
    return calibration.calibrate(test_scores, mappings).withColumnRenamed(
        "score", "risk_score"
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "model_scores").select(
        *_GROUP_KEYS, "label", F.col("risk_score").alias("score")
    )
    return evaluation.labelled(scores)

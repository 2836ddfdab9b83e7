"""Evaluation metrics for binary classifiers.

Inputs have ``label`` and ``score`` columns plus ``group_cols`` identifying the model, so one job can evaluate any
number of models. Rows with a null label or score are ignored, and tied scores share a single curve point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.numbers import safe_divide
from wardlight.functions.risk import DISPLAY_DECIMALS
from wardlight.operators.binning import with_edges_reached
from wardlight.operators.joins import join_lookup
from wardlight.operators.ordering import running_totals
from wardlight.operators.quantiles import quantile_probabilities
from wardlight.sources.storage import materialize

RECALL_TARGET = 0.80
FALLBACK_THRESHOLD = 0.5
CONFUSION_COUNTS = ("tp", "fp", "tn", "fn")
LEADERBOARD_METRICS = ("auc_roc", "pr_auc", "recall", "precision", "f1", "brier", "fp")
_LOWER_IS_BETTER = ("brier", "fp")

# At most 0.06 percent of the positives fall between adjacent bin edges of an approximate curve. That bounds the error
# of ROC AUC at 0.0003 and of average precision at about 0.005, regardless of the score distribution.
_APPROX_CURVE_STEPS = 2000
_APPROX_QUANTILE_ACCURACY = 20_000
# Each group's bin edges take 16 kB, so the broadcast row limit is lower than the default.
_MAX_BROADCAST_GROUPS = 2000


def labelled(scores: DataFrame) -> DataFrame:
    """Filter to rows with a non-null label and score."""
    return scores.filter("label IS NOT NULL AND score IS NOT NULL")


def ranking_curve(
    scores: DataFrame, group_cols: Sequence[str], largest_group: int | None = None
) -> DataFrame:
    """Build the exact ranking curve, with one row per group and distinct score (``threshold``).

    ``positives`` and ``negatives`` count rows at that score, ``tp`` and ``fp`` rows at or above it, and ``tp_total``
    and ``fp_total`` the whole group. ``largest_group``, if given, must be a guaranteed upper bound on rows per group.
    """
    counts = (
        labelled(scores)
        .groupBy(*group_cols, F.col("score").alias("threshold"))
        .agg(*_label_counts())
    )
    return _with_cumulative_counts(counts, group_cols, largest_group)


def approx_ranking_curve(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Build an approximate ``ranking_curve`` of bounded length in two scans that shuffle only sketches and counts.

    Bin edges are quantiles of the positive-class scores. Scores on an edge keep their own point, so ties stay exact;
    scores between two edges are treated as tied at their minimum.
    """
    scores = labelled(scores).select(*group_cols, "label", "score")
    quantiles = F.percentile_approx(
        "score", quantile_probabilities(_APPROX_CURVE_STEPS), _APPROX_QUANTILE_ACCURACY
    )
    edges = materialize(
        scores.filter(F.col("label") == 1)
        .groupBy(*group_cols)
        .agg(F.array_distinct(quantiles).alias("edges"))
    )
    binned = with_edges_reached(
        join_lookup(scores, edges, group_cols, "left", _MAX_BROADCAST_GROUPS),
        "score",
        _APPROX_CURVE_STEPS + 1,
    )
    on_edge = F.get("edges", F.col("reached") - 1).eqNullSafe(F.col("score"))
    counts = binned.groupBy(*group_cols, "reached", on_edge.alias("on_edge")).agg(
        F.min("score").alias("threshold"), *_label_counts()
    )
    return _with_cumulative_counts(
        counts.drop("reached", "on_edge"),
        group_cols,
        largest_group=2 * _APPROX_CURVE_STEPS + 3,
    )


def curve_metrics(
    curve: DataFrame,
    group_cols: Sequence[str],
    recall_target: float = RECALL_TARGET,
    *extra_aggregates: Column,
) -> DataFrame:
    """Compute ranking metrics, and the confusion counts at the highest threshold that meets the recall target."""
    threshold = F.col("threshold")
    positives = F.col("positives")
    negatives = F.col("negatives")
    tp, fp = F.col("tp"), F.col("fp")
    meets_target = meets_recall_target(recall_target)
    fallback_fp = F.sum(F.when(threshold >= FALLBACK_THRESHOLD, negatives).otherwise(0))
    squared_error = (
        positives * (1 - threshold) * (1 - threshold)
        + negatives * threshold * threshold
    )
    metrics = curve.groupBy(*group_cols).agg(
        F.sum(positives + negatives).alias("n"),
        F.sum(positives).alias("positives"),
        F.try_divide(
            F.sum(negatives * (tp - positives / 2)),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("auc_roc"),
        average_precision().alias("pr_auc"),
        (F.sum(squared_error) / F.sum(positives + negatives)).alias("brier"),
        F.coalesce(
            F.max(F.when(meets_target, threshold)), F.lit(FALLBACK_THRESHOLD)
        ).alias("threshold"),
        F.coalesce(F.min(F.when(meets_target, tp)), F.lit(0)).alias("tp"),
        F.coalesce(F.min(F.when(meets_target, fp)), fallback_fp).alias("fp"),
        *extra_aggregates,
    )
    metrics_with_counts = metrics.selectExpr(
        "*", "n - positives - fp AS tn", "positives - tp AS fn"
    )
    return metrics_with_counts.withColumns(confusion_ratios()).drop("accuracy")


def ranking_metrics(
    scores: DataFrame, group_cols: Sequence[str], recall_target: float = RECALL_TARGET
) -> DataFrame:
    """Compute the exact ``curve_metrics`` for each group."""
    return curve_metrics(ranking_curve(scores, group_cols), group_cols, recall_target)


def average_precision() -> Column:
    """Return an aggregate for a curve's non-interpolated average precision; null if there are no positives."""
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    return F.try_divide(F.sum(F.col("positives") * precision), F.sum("positives"))


def meets_recall_target(recall_target: float, tp: Column | None = None) -> Column:
    """Return whether a curve point meets the recall target; false if there are no positives."""
    if not 0 < recall_target <= 1:
        raise ValueError("The recall target must be above 0 and at most 1")
    return (
        safe_divide(F.col("tp") if tp is None else tp, F.col("tp_total"))
        >= recall_target
    )


def confusion_counts(threshold: Column | float) -> list[Column]:
    """Return aggregates for ``tp``, ``fp``, ``tn`` and ``fn``, predicting positive at or above the threshold."""
    predicted = F.col("score") >= threshold
    actual = F.col("label") == 1
    outcomes = (
        predicted & actual,
        predicted & ~actual,
        ~predicted & ~actual,
        ~predicted & actual,
    )
    return [
        F.count_if(outcome).alias(name)
        for name, outcome in zip(CONFUSION_COUNTS, outcomes)
    ]


def confusion_ratios() -> dict[str, Column]:
    """Return the standard confusion matrix metrics. Each is 0 when its denominator is 0."""
    tp, fp, tn, fn = map(F.col, CONFUSION_COUNTS)
    return {
        "recall": safe_divide(tp, tp + fn),
        "precision": safe_divide(tp, tp + fp),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        "specificity": safe_divide(tn, tn + fp),
        "accuracy": safe_divide(tp + tn, tp + fp + tn + fn),
    }


def with_validation_threshold(
    scores: DataFrame, validation_metrics: DataFrame
) -> DataFrame:
    """Add each ``model``'s validation ``threshold``. Models without one get the fallback, flagged ``is_fallback``."""
    thresholds = materialize(
        validation_metrics.filter(F.col("positives") > 0).select("model", "threshold")
    )
    return join_lookup(scores, thresholds, ["model"], "left").withColumns(
        {
            "is_fallback": F.col("threshold").isNull(),
            "threshold": F.coalesce("threshold", F.lit(FALLBACK_THRESHOLD)),
        }
    )


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank models on each metric and flag the best by ``pr_auc``. Expects one row of metrics per ``model``."""
    metric, value = F.col("measure"), F.col("value")
    rounded = F.round(value, DISPLAY_DECIMALS)
    sort_key = F.when(metric.isin(*_LOWER_IS_BETTER), -rounded).otherwise(rounded)
    rank_window = Window.partitionBy("measure").orderBy(sort_key.desc_nulls_last())
    is_first = (
        F.row_number().over(
            Window.partitionBy("measure").orderBy(sort_key.desc_nulls_last(), "model")
        )
        == 1
    )
    return (
        metrics.select(
            "model", *(F.col(name).cast("double") for name in LEADERBOARD_METRICS)
        )
        .unpivot("model", list(LEADERBOARD_METRICS), "measure", "value")
        .select(
            "model",
            "measure",
            F.concat_ws("_", F.translate(F.lower("model"), " ", "_"), "measure").alias(
                "flat_key"
            ),
            "value",
            F.when(value.isNotNull(), F.rank().over(rank_window)).alias("place"),
            (is_first & (metric == "pr_auc") & value.isNotNull()).alias("is_best"),
        )
        .withColumn("is_best", F.bool_or("is_best").over(Window.partitionBy("model")))
    )


def flatten_leaderboard(leaderboard_df: DataFrame) -> dict[str, float | None]:
    """Collect a leaderboard into a dict mapping ``<model>_<measure>`` to the rounded value."""
    rows = leaderboard_df.select(
        "flat_key", "model", F.round("value", DISPLAY_DECIMALS)
    ).collect()
    return {key: value for key, _, value in sorted(rows, key=lambda row: row[:2])}


def _label_counts() -> list[Column]:
    return [
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") != 1).alias("negatives"),
    ]


def _with_cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], largest_group: int | None
) -> DataFrame:
    sum_cols = {"tp": F.col("positives"), "fp": F.col("negatives")}
    return running_totals(
        counts, group_cols, [F.desc("threshold")], sum_cols, largest_group
    )

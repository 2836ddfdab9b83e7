"""Monitoring metrics computed from scoring service calls. The aggregations support both batch and streaming input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.functions.risk import (
    ALERT_THRESHOLD,
    RISK_LEVELS,
    format_percent,
    risk_level,
)
from wardlight.functions.sqltext import constant
from wardlight.operators.evaluation import CONFUSION_COUNTS, confusion_counts, labelled
from wardlight.operators.ordering import number_rows, running_totals

ANY_LEVEL = "ALL"
SESSION_GAP_MINUTES = 30

# Measure -> (source column, bucket upper bounds). An extra overflow bucket holds values above the last bound.
HISTOGRAMS = {
    "latency": ("latency_s", (0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5)),
    "score": ("served_score", (0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.6, 0.75, 1.0)),
}

_LEVEL_COUNTS = {f"n_{level.lower()}": level for level in RISK_LEVELS}
# Avoids division by zero in the running alert metrics, so they are defined from the first row.
_EPSILON = 1e-9


def get_served_calls(calls: DataFrame) -> DataFrame:
    """Filter to calls with a non-null score and add ``risk_level``."""
    score = F.col("served_score")
    return calls.filter(score.isNotNull()).withColumn("risk_level", risk_level(score))


def risk_distribution(calls: DataFrame) -> DataFrame:
    """Compute the count, share and mean score per model version and risk level, including levels with no calls."""
    level_stats = (
        F.struct(
            F.lit(level).alias("risk_level"),
            F.count_if(F.col("risk_level") == level).alias("n"),
            (F.count_if(F.col("risk_level") == level) / F.count("*")).alias("share"),
            F.avg(F.when(F.col("risk_level") == level, F.col("served_score"))).alias(
                "mean_score"
            ),
        )
        for level in RISK_LEVELS
    )
    return (
        get_served_calls(calls)
        .groupBy(_model_version())
        .agg(F.array(*level_stats).alias("levels"))
        .select("model_version", F.inline("levels"))
        .withColumn("level_total", F.sum("n").over(Window.partitionBy("risk_level")))
    )


def cumulative_histograms(calls: DataFrame) -> DataFrame:
    """Compute cumulative bucket counts (upper bound inclusive) and the sum of all values for latency and score."""
    return (
        get_served_calls(calls)
        .agg(_histograms())
        .select(F.inline("histograms"))
        .select("*", F.posexplode("counts").alias("bucket", "n"))
        .selectExpr(
            "measure", "bucket", "get(bounds, bucket) AS upper_bound", "n", "value_sum"
        )
    )


def window_quantiles(
    calls: DataFrame, length: str = "5 minutes", slide: str = "1 minute"
) -> DataFrame:
    """Estimate p50 and p95 of latency and score over sliding windows by interpolating within histogram buckets."""
    return (
        get_served_calls(calls)
        .groupBy(F.window("ts", length, slide))
        .agg(_histograms())
        .select(F.col("window.start").alias("window_start"), F.inline("histograms"))
        .withColumn("n", F.element_at("counts", -1))
        .filter(F.col("n") > 0)
        .select(
            "window_start",
            "measure",
            "n",
            _bucket_quantile(0.5).alias("p50"),
            _bucket_quantile(0.95).alias("p95"),
        )
    )


def prediction_rate(calls: DataFrame) -> DataFrame:
    """Count predictions per one-minute tumbling window, risk level and model version."""
    counts = (
        get_served_calls(calls)
        .groupBy(F.window("ts", "1 minute"), "risk_level", _model_version())
        .agg(F.count("*").alias("n"))
    )
    return counts.selectExpr(
        "window.start AS window_start", "risk_level", "model_version", "n"
    )


def running_kpis(calls: DataFrame) -> DataFrame:
    """Compute each client's running call count, risk level counts and mean score.

    High-volume clients are split across tasks.
    """
    sum_exprs = {
        "n_calls": F.lit(1),
        **{
            name: (F.col("risk_level") == level).cast("int")
            for name, level in _LEVEL_COUNTS.items()
        },
        "score_sum": F.col("served_score"),
    }
    output_cols = ("call_id", "client", "ts", "risk_level")
    totals = running_totals(
        get_served_calls(calls).select(*output_cols, "served_score"),
        ["client"],
        ["ts", "call_id"],
        sum_exprs,
    )
    return totals.selectExpr(
        *output_cols, "n_calls", *_LEVEL_COUNTS, "score_sum / n_calls AS mean_score"
    )


def session_pieces(
    calls: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate each client's calls into partial sessions using tumbling windows.

    The window length equals the session gap, so a window never contains two sessions.
    """
    return (
        get_served_calls(calls)
        .groupBy("client", F.window("ts", f"{gap_minutes} minutes"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("n_calls"),
            *(
                F.count_if(F.col("risk_level") == level).alias(name)
                for name, level in _LEVEL_COUNTS.items()
            ),
            F.sum("served_score").alias("score_sum"),
        )
        .withColumn("slot", F.col("window.start"))
        .drop("window")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge partial sessions, starting a new session after a gap longer than ``gap_minutes``.

    A client has at most one input row per time window, regardless of call volume.
    """
    client_window = Window.partitionBy("client").orderBy("slot")
    gap = F.col("first_ts") - F.lag("last_ts").over(client_window)
    return (
        partial_sessions.withColumn(
            "after_break", gap > F.expr(f"INTERVAL {gap_minutes} MINUTES")
        )
        .withColumn("session", F.count_if("after_break").over(client_window))
        .groupBy("client", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *(F.sum(name).alias(name) for name in ("n_calls", *_LEVEL_COUNTS)),
            (F.sum("score_sum") / F.sum("n_calls")).alias("mean_score"),
        )
        .drop("session")
    )


def alert_confusion(scores: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Compute the alert rule's confusion matrix and classification metrics per ``model`` and ``split``."""
    tp, fp, tn, fn = map(F.col, CONFUSION_COUNTS)
    precision = tp / (tp + fp + _EPSILON)
    recall = tp / (tp + fn + _EPSILON)
    metrics = {
        "precision": precision,
        "recall": recall,
        "f1": 2 * precision * recall / (precision + recall + _EPSILON),
        "accuracy": (tp + tn) / (tp + fp + tn + fn + _EPSILON),
    }
    return (
        labelled(scores)
        .groupBy("model", "split")
        .agg(*confusion_counts(threshold))
        .withColumns(metrics)
    )


def search_predictions(
    calls: DataFrame, text: str = "", level: str = ANY_LEVEL
) -> DataFrame:
    """Filter predictions by case-insensitive ``stay_ref`` substring and risk level, and number them newest first."""
    if level not in (*RISK_LEVELS, ANY_LEVEL):
        raise ValueError(
            f"Unknown risk level {level!r}; choose from {', '.join(RISK_LEVELS)} or {ANY_LEVEL}"
        )
    output_cols = ("ts", "stay_ref", "served_score", "risk_level")
    matches = get_served_calls(calls).select("call_id", *output_cols)
    if text:
        matches = matches.filter(F.lower("stay_ref").contains(F.lower(F.lit(text))))
    if level != ANY_LEVEL:
        matches = matches.filter(F.col("risk_level") == level)
    ranked_df = number_rows(matches, [], [F.desc("ts"), F.desc("call_id")])
    return ranked_df.select(
        "call_id",
        "place",
        *output_cols,
        format_percent(F.col("served_score")).alias("score_text"),
    )


def _model_version() -> Column:
    return F.coalesce("model_version", F.lit("None")).alias("model_version")


def _histograms() -> Column:
    """Build an aggregate expression with each measure's bucket bounds, cumulative counts and sum."""
    histograms = (
        F.struct(
            F.lit(measure).alias("measure"),
            constant(bounds).alias("bounds"),
            F.array(
                *(F.count_if(F.col(column) <= bound) for bound in bounds),
                F.count(column),
            ).alias("counts"),
            F.coalesce(F.sum(column), F.lit(0.0)).alias("value_sum"),
        )
        for measure, (column, bounds) in HISTOGRAMS.items()
    )
    return F.array(*histograms).alias("histograms")


def _bucket_quantile(probability: float) -> Column:
    target_rank = probability * F.col("n")
    bucket = F.size(F.filter("counts", lambda count: count < target_rank))
    lower = F.coalesce(F.get("bounds", bucket - 1), F.lit(0.0))
    upper = F.get("bounds", bucket)
    prev_count = F.coalesce(F.get("counts", bucket - 1), F.lit(0))
    # The overflow bucket has no upper bound, so a quantile in it is reported as the highest finite bound.
    return F.coalesce(
        lower
        + (upper - lower)
        * (target_rank - prev_count)
        / (F.get("counts", bucket) - prev_count),
        lower,
    )

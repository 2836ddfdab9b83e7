"""Heuristic checks for target leakage in features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.reshape import unpivot_columns, build_column_index

# Feature name substrings that suggest future data, an aggregate over an unknown window, or the outcome itself.
FUTURE_KEYWORDS = ("future", "after", "next", "post", "until")
AGGREGATE_KEYWORDS = ("_max", "max_", "_min", "min_", "_mean", "mean_")
OUTCOME_KEYWORDS = ("vaso", "intub", "dialysis", "death", "vent", "peep", "fio2")

WARNING_COLUMNS = (
    "stay_length_name",
    "future_name",
    "aggregate_name",
    "is_constant",
    "equals_label",
)


def find_outcome_related_features(features: Sequence[str]) -> list[str]:
    """Return the features whose names suggest a treatment or event that defines the outcome."""
    return [
        feature
        for feature in features
        if any(keyword in feature.lower() for keyword in OUTCOME_KEYWORDS)
    ]


def audit_leakage(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Report each feature's name-based leakage flags, whether it is constant, and how often it equals the label."""
    feature_stats = (
        unpivot_columns(df, features, ["label"])
        .groupBy("position", "value")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("value") == F.col("label")).alias("n_equal"),
        )
        .groupBy("position")
        .agg(
            F.sum("n").alias("n"),
            F.count("value").alias("n_distinct"),
            F.sum("n_equal").alias("n_equal_label"),
        )
    )
    name = F.lower("feature")
    return (
        build_column_index(df.sparkSession, features)
        .join(feature_stats, "position", "left")
        .fillna(0)
        .select(
            "feature",
            (name.contains("los") & name.contains("day")).alias("stay_length_name"),
            name.rlike("|".join(FUTURE_KEYWORDS)).alias("future_name"),
            name.rlike("|".join(AGGREGATE_KEYWORDS)).alias("aggregate_name"),
            "n_distinct",
            (F.col("n_distinct") == 1).alias("is_constant"),
            "n_equal_label",
            ((F.col("n") > 0) & (F.col("n_equal_label") == F.col("n"))).alias(
                "equals_label"
            ),
        )
    )

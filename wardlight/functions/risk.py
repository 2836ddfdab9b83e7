"""Alert thresholds, risk levels and score formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ALERT_THRESHOLD = 0.20
MEDIUM_THRESHOLD = 0.10
RISK_LEVELS = ("HIGH", "MEDIUM", "LOW")
DISPLAY_DECIMALS = 4


def is_alert(score: Column) -> Column:
    """Return whether an unrounded score meets the alert threshold."""
    return score >= ALERT_THRESHOLD


def risk_level(score: Column) -> Column:
    """Classify an unrounded score as HIGH, MEDIUM or LOW. A null score yields null."""
    return (
        F.when(is_alert(score), "HIGH")
        .when(score >= MEDIUM_THRESHOLD, "MEDIUM")
        .when(score.isNotNull(), "LOW")
    )


def level_and_alert(score: Column) -> list[Column]:
    """Return the ``risk_level`` and ``alert`` columns for a score."""
    return [risk_level(score).alias("risk_level"), is_alert(score).alias("alert")]


def contribution_direction(contribution: Column) -> Column:
    """Label a feature contribution as increasing or decreasing risk."""
    return F.when(contribution > 0, "↑ risk").otherwise("↓ risk")


def format_percent(score: Column) -> Column:
    """Format a score as a percentage with one decimal place, such as ``37.2%``."""
    return F.format_string("%.1f%%", score * 100)

"""DuckDB SQL fragments shared by the SQL equivalents of the jobs."""

from collections.abc import Sequence

from wardlight.clinical import FEATURES

FEATURE_LIST_AGG = (
    "list({'feature': feature, 'value': value} ORDER BY position) AS features"
)


def unpivot_sql(columns: Sequence[str]) -> str:
    """Build a select list that unpivots columns into rows of ``position``, ``feature`` and ``value``."""
    values = ", ".join(f"{column}::DOUBLE" for column in columns)
    return (
        f"unnest(range({len(columns)}))::INT AS position, unnest({list(columns)}) AS feature, "
        f"unnest([{values}]) AS value"
    )


def risk_level_sql(score: str) -> str:
    """Build a SQL expression that maps a score to its risk level."""
    return f"CASE WHEN {score} >= 0.2 THEN 'HIGH' WHEN {score} >= 0.1 THEN 'MEDIUM' WHEN {score} < 0.1 THEN 'LOW' END"


def parse_number_sql(text: str) -> str:
    """Build a SQL expression that parses a string as a finite decimal number, or returns null if it is invalid."""
    is_numeric = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Build a SQL division expression that returns 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


FEATURE_VALUES = f"SELECT stay_id, label, {unpivot_sql(FEATURES)} FROM stay_features"

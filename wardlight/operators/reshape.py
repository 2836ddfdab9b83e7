"""Reshape feature tables between wide and long format."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardlight.clinical import STAY_COLUMNS
from wardlight.functions.sqltext import constant, double_array_sql, quote_identifier
from wardlight.sources.tables import create_local_df

# Keeps each scan narrow enough for whole-stage codegen, and keeps its sketch aggregates under Spark's limit of
# 128 groups per task, beyond which they fall back to sort-based aggregation.
_COLUMNS_PER_SCAN = 40


def feature_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names of a wide table in schema order, excluding the id and the label."""
    numeric_columns = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_columns if name not in STAY_COLUMNS]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keep_columns``, the column's ``position`` and its ``value`` as a double.

    Columns are read in batches, with one scan per batch. On columnar files this reads each column only once, so pass
    a scan or a projection of one rather than the result of an expensive join.
    """
    keep_exprs = [quote_identifier(name) for name in keep_columns]

    def unpivot_batch(start: int) -> DataFrame:
        values_sql = double_array_sql(columns[start : start + _COLUMNS_PER_SCAN])
        return df.selectExpr(
            *keep_exprs,
            f"{start} AS _first",
            f"posexplode({values_sql}) AS (_offset, value)",
        )

    long_df = union_all(
        map(unpivot_batch, range(0, len(columns) or 1, _COLUMNS_PER_SCAN))
    )
    return long_df.selectExpr(
        *keep_exprs, "_first + _offset AS position", "double(value) AS value"
    )


def build_column_index(
    spark: SparkSession, columns: Sequence[str], name_column: str = "feature"
) -> DataFrame:
    """Build a lookup table that maps each column's ``position`` to its name."""
    return create_local_df(
        spark, enumerate(columns), f"position int, {name_column} string"
    )


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the given columns into one ``array<double>`` column."""
    return F.expr(f"CAST({double_array_sql(columns)} AS array<double>)")


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls per row across the given numeric columns."""
    return len(columns) - F.size(F.array_compact(to_double_array(columns)))


def with_canonical_name(df: DataFrame, name: str, aliases: Sequence[str]) -> DataFrame:
    """Ensure that column ``name`` exists, renaming the first matching alias if needed."""
    for candidate in (name, *aliases):
        if candidate in df.columns:
            return df.withColumnRenamed(candidate, name)
    raise ValueError(f"The table has none of the columns {', '.join((name, *aliases))}")


def with_feature_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Convert the ``features`` vector to an array of (feature, value) structs."""
    entries = F.arrays_zip(constant(list(names)), "features")
    return df.withColumn(
        "features", entries.cast("array<struct<feature: string, value: double>>")
    )


def pack_features(
    df: DataFrame, keep_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Select ``keep_columns`` and pack the feature columns into a ``features`` array of (feature, value) structs."""
    return with_feature_names(
        df.select(*keep_columns, to_double_array(features).alias("features")), features
    )

"""Data profiling for wide tables: summary statistics, missing values, value counts and histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.numbers import sample_std
from wardlight.functions.sqltext import (
    array_sql,
    constant_element_at,
    constant_sql,
    quote_identifier,
)
from wardlight.operators.binning import equal_width_edges, value_ranges, with_bin
from wardlight.operators.quantiles import exact_quantiles, sketch_columns
from wardlight.operators.reshape import unpivot_columns, build_column_index, union_all
from wardlight.sources.tables import create_local_df

# Common names for a label column.
LABEL_NAMES = ("target", "label", "outcome", "event", "deteriorated")

# Quantile rank error is at most 0.05 percent; distinct counts have a standard error under 1 percent.
_QUANTILE_ACCURACY = 2000
_DISTINCT_SKETCH_BITS = 14


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``position``, ``value`` and count ``n`` for each distinct value of the numeric columns, including null."""
    return (
        unpivot_columns(df, columns)
        .groupBy("position", "value")
        .agg(F.count("*").alias("n"))
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts, mean, standard deviation, min, max and quartiles for each column."""
    sketches = sketch_columns(
        df,
        columns,
        mean=F.avg("value"),
        std=sample_std("value"),
        low=F.min("value"),
        high=F.max("value"),
    )
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75], sketches)
    rows = []
    for position, column in enumerate(columns):
        aggregates = sketches[column].aggregates if column in sketches else {}
        mean, std, min_value, max_value = map(
            aggregates.get, ("mean", "std", "low", "high")
        )
        rows.append(
            (position, column, mean, std, min_value, *quartiles[column], max_value)
        )
    stat_cols = ("mean", "std", "min_value", "q25", "median", "q75", "max_value")
    statistics = create_local_df(
        df.sparkSession,
        rows,
        "position int, column_name string, "
        + ", ".join(f"{name} double" for name in stat_cols),
    )
    counts = (
        value_counts(df, columns)
        .groupBy("position")
        .agg(
            F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("n"),
            F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_missing"),
            F.count("value").alias("n_distinct"),
        )
    )
    count_cols = ["n", "n_missing", "n_distinct"]
    return (
        statistics.join(counts, "position", "left")
        .fillna(0, count_cols)
        .select("column_name", *count_cols, *stat_cols)
    )


def describe_approx(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, min, max, and approximate quantiles and distinct counts in one scan, shuffling only sketches."""
    probabilities = {"q25": 0.25, "median": 0.5, "q75": 0.75, "q99": 0.99}
    estimates = (
        unpivot_columns(df, columns)
        .filter(F.col("value").isNotNull())
        .groupBy("position")
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64("value"), _DISTINCT_SKETCH_BITS)
            ).alias("n_distinct"),
            F.min("value").alias("min_value"),
            F.percentile_approx(
                "value", list(probabilities.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max("value").alias("max_value"),
        )
    )
    quantiles = (
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(probabilities)
    )
    return (
        build_column_index(df.sparkSession, columns)
        .join(estimates, "position", "left")
        .fillna(0, ["n", "n_distinct"])
        .select("feature", "n", "n_distinct", "min_value", *quantiles, "max_value")
    )


def missingness(df: DataFrame, sparse_percent: float = 90.0) -> DataFrame:
    """Rank columns by descending null count, flagging those at least ``sparse_percent`` percent null as sparse."""
    non_null_counts_sql = array_sql(
        f"struct(count({quote_identifier(name)}) AS filled, {constant_sql(name)} AS name)"
        for name in df.columns
    )
    return (
        df.selectExpr(
            "count(*) AS total", f"sort_array({non_null_counts_sql}) AS columns"
        )
        .selectExpr("total", "posexplode(columns) AS (index, entry)")
        .selectExpr(
            "entry.name AS column_name",
            "total - entry.filled AS missing_count",
            "try_divide(100 * (total - entry.filled), total) AS missing_pct",
            "index + 1 AS place",
        )
        .withColumn(
            "is_sparse",
            F.coalesce(F.col("missing_pct") >= sparse_percent, F.lit(False)),
        )
    )


def with_missing_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``missing_features``, the names of the row's null features."""
    names_sql = array_sql(
        f"if({quote_identifier(name)} IS NULL, {constant_sql(name)}, NULL)"
        for name in features
    )
    return df.withColumn("missing_features", F.array_compact(F.expr(names_sql)))


def category_counts(df_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Count the values of each string column in its source DataFrame and flag the most frequent one."""
    counts = (
        union_all(
            df.select(F.lit(name).alias("column_name"), df[name].alias("value"))
            for name, df in df_by_column.items()
        )
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    value = F.col("value")
    column_stats = counts.groupBy("column_name").agg(
        F.sum("n").alias("total"),
        F.count(value).alias("n_distinct"),
        F.min(F.when(value.isNotNull(), F.struct(-F.col("n"), value)))["value"].alias(
            "top"
        ),
    )
    return counts.join(F.broadcast(column_stats), "column_name").selectExpr(
        "column_name",
        "value",
        "n",
        "n / total AS share",
        "n_distinct",
        "coalesce(value = top, false) AS is_top",
    )


def low_cardinality_counts(
    df: DataFrame, columns: Sequence[str], max_cardinality: int = 5
) -> DataFrame:
    """Return value counts for columns with 1 to ``max_cardinality`` distinct non-null values."""
    # Low-cardinality columns set only a few HLL registers, so their estimate cannot be twice the true count.
    # Pruning the other columns first avoids shuffling all their values.
    approx_distinct = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("value")))
    estimates = (
        unpivot_columns(df, columns).groupBy("position").agg(approx_distinct).collect()
    )
    candidates = [
        columns[position]
        for position, cardinality in sorted(estimates)
        if cardinality <= 2 * (max_cardinality + 1)
    ]
    column_name = constant_element_at(candidates).cast("string")
    return (
        value_counts(df, candidates)
        .groupBy("position")
        .agg(
            F.collect_list(F.struct("value", "n")).alias("counts"),
            F.count("value").alias("n_distinct"),
        )
        .filter(F.col("n_distinct").between(1, max_cardinality))
        .select(
            column_name.alias("column_name"),
            F.inline("counts"),
            "n_distinct",
            F.lower(column_name).isin(*LABEL_NAMES).alias("named_like_label"),
        )
    )


def histograms(df: DataFrame, columns: Sequence[str], bins: int = 40) -> DataFrame:
    """Compute equal-width histograms, including empty bins. All-null columns are skipped."""
    ranges = value_ranges(df, columns)
    rows = []
    for column, (min_value, max_value) in ranges.items():
        padding = 0.5 if min_value == max_value else 0.0
        rows.append(
            (
                columns.index(column),
                column,
                equal_width_edges(min_value - padding, max_value + padding, bins),
            )
        )
    edges = create_local_df(
        df.sparkSession, rows, "position int, feature string, edges array<double>"
    )
    values = (
        unpivot_columns(df, columns)
        .filter(F.col("value").isNotNull())
        .join(F.broadcast(edges), "position")
    )
    counts = (
        with_bin(values, bins).groupBy("position", "bin").agg(F.count("*").alias("n"))
    )
    return (
        edges.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(counts, ["position", "bin"], "left")
        .selectExpr(
            "feature",
            "bin",
            "edges[bin] AS bin_start",
            "edges[bin + 1] AS bin_end",
            "coalesce(n, 0) AS n",
        )
    )

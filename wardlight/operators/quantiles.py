"""Exact order statistics for many columns in two scans, without a global sort.

The first scan builds a quantile sketch per column, which brackets each target rank between two values that enclose
less than one percent of the rows. The second scan ranks the few rows inside the brackets and only counts the rest.
Spark's built-in exact ``percentile`` would instead collect all distinct values of a column in a single task.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardlight.functions.sqltext import constant_element_at
from wardlight.operators.ordering import running_totals
from wardlight.operators.reshape import unpivot_columns
from wardlight.session import get_shuffle_partitions

# The sketch reports quantiles in steps of 1/_QUANTILE_STEPS, with a random rank error well below one step. A margin
# of three steps is enough in practice; if it is exceeded, the second scan raises instead of returning a wrong result.
_QUANTILE_STEPS = 1000
_MARGIN_STEPS = 3
_SKETCH_SIZE = 4096
_TASKS_PER_MERGER = 256


@dataclass(frozen=True)
class Sketch:
    """A column's non-null count, approximate quantiles and any additional requested aggregates."""

    n: int
    grid: Sequence[float]
    aggregates: Mapping[str, object]

    def bracket(self, rank: int) -> tuple[float, float]:
        """Return lower and upper bounds for the value at a 1-based rank."""
        lower_index = (rank - 2) * _QUANTILE_STEPS // self.n - _MARGIN_STEPS
        upper_index = (rank + 1) * _QUANTILE_STEPS // self.n + 1 + _MARGIN_STEPS
        return self.grid[lower_index] if lower_index > 0 else -math.inf, (
            self.grid[upper_index] if upper_index < _QUANTILE_STEPS else math.inf
        )

    def most_rows_between(self, low: float, high: float) -> int:
        """Return an upper bound on the number of values in ``[low, high]``."""
        steps = (
            bisect_right(self.grid, high)
            - bisect_left(self.grid, low)
            + 1
            + 2 * _MARGIN_STEPS
        )
        return steps * (self.n // _QUANTILE_STEPS + 1)


def quantile_probabilities(steps: int) -> Column:
    """Return the constant array of probabilities 0, 1/steps, ..., 1."""
    probabilities = ",".join(repr(step / steps) for step in range(steps + 1))
    return F.split(F.lit(probabilities), ",").cast("array<double>")


def sketch_columns(
    df: DataFrame, columns: Sequence[str], **aggregates: Column
) -> dict[str, Sketch]:
    """Build a KLL sketch per column, skipping all-null columns.

    Additional ``aggregates`` over ``value`` are computed in the same scan.
    """
    grid = F.kll_sketch_get_quantile_double(
        "sketch", quantile_probabilities(_QUANTILE_STEPS)
    )
    agg_exprs = (
        F.count("value").alias("n"),
        F.kll_sketch_agg_double("value", _SKETCH_SIZE).alias("sketch"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    values = unpivot_columns(df, columns)
    num_merge_groups = get_shuffle_partitions(df.sparkSession) // _TASKS_PER_MERGER
    if num_merge_groups > 1 and not aggregates:
        # On a large cluster, merge the partial sketches in two stages so that no single task receives all of them.
        values = values.withColumn("merger", F.spark_partition_id() % num_merge_groups)
        values = values.groupBy("position", "merger").agg(*agg_exprs)
        agg_exprs = (
            F.sum("n").alias("n"),
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
    rows = (
        values.groupBy("position")
        .agg(*agg_exprs)
        .withColumn("grid", F.when(F.col("n") > 0, grid))
        .filter(F.col("n") > 0)
        .drop("sketch")
        .collect()
    )
    return {
        columns[row.position]: Sketch(
            row.n, row.grid, {name: row[name] for name in aggregates}
        )
        for row in rows
    }


def rows_at_ranks(
    df: DataFrame,
    sketches: Mapping[str, Sketch],
    ranks: Mapping[str, Sequence[int]],
    tiebreaker_cols: Sequence[str] = (),
) -> dict[tuple[str, int], Row]:
    """Return the ``value`` and tiebreaker columns at each requested 1-based rank, keyed by (column, rank)."""
    columns = [column for column in ranks if ranks[column]]
    if not columns:
        return {}
    target_ranks = [sorted(set(ranks[column])) for column in columns]
    brackets = [
        [sketches[column].bracket(rank) for rank in col_ranks]
        for column, col_ranks in zip(columns, target_ranks)
    ]
    max_candidates = max(
        sum(sketches[column].most_rows_between(*bracket) for bracket in col_brackets)
        for column, col_brackets in zip(columns, brackets)
    )

    sort_keys = ["value", *tiebreaker_cols]
    candidates = _collapse_outside_brackets(
        unpivot_columns(df, columns, tiebreaker_cols), brackets, sort_keys
    )
    ranked_df = running_totals(
        candidates,
        ["position"],
        ["zone", *sort_keys],
        {"last_rank": F.col("copies")},
        max_candidates,
    )
    matches = ranked_df.withColumn(
        "rank", F.explode(constant_element_at(target_ranks))
    ).filter("value IS NOT NULL AND rank > last_rank - copies AND rank <= last_rank")
    rows_by_rank = {
        (columns[row.position], row.rank): row
        for row in matches.select("position", "rank", *sort_keys).collect()
    }
    if len(rows_by_rank) != sum(map(len, target_ranks)):
        raise RuntimeError(
            "A rank lies outside its bracket; did the input change between the two scans?"
        )
    return rows_by_rank


def _collapse_outside_brackets(
    values: DataFrame,
    brackets: Sequence[Sequence[tuple[float, float]]],
    keys: Sequence[str],
) -> DataFrame:
    """Count rows by ``zone`` and sort key.

    Each ``zone`` is a bucket ending at a bracket's upper bound. Its rows below the bracket collapse to one null key.
    """
    num_buckets = max(map(len, brackets))
    lower_bounds = constant_element_at(
        [[low for low, _ in col_brackets] for col_brackets in brackets]
    )
    upper_bounds = constant_element_at(
        [[high for _, high in col_brackets] for col_brackets in brackets]
    )
    value = F.col("value")
    bucket = F.coalesce(
        *(
            F.when(value <= F.get(upper_bounds, index), index)
            for index in range(num_buckets)
        ),
        F.lit(num_buckets)
    )
    in_bracket = value >= F.get(lower_bounds, F.col("zone"))
    return (
        values.withColumn("zone", bucket)
        .groupBy(
            "position",
            "zone",
            *(F.when(in_bracket, F.col(key)).alias(key) for key in keys)
        )
        .agg(F.count("*").alias("copies"))
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    sketches: Mapping[str, Sketch] | None = None,
) -> dict[str, list[float | None]]:
    """Compute exact quantiles per column with linear interpolation. Quantiles of an all-null column are ``None``."""
    if sketches is None:
        sketches = sketch_columns(df, columns)
    indices = {
        c: [p * (sketches[c].n - 1) for p in probabilities]
        for c in columns
        if c in sketches
    }
    ranks = {
        c: [
            round_fn(index) + 1
            for index in col_indices
            for round_fn in (math.floor, math.ceil)
        ]
        for c, col_indices in indices.items()
    }
    rows_by_rank = rows_at_ranks(df, sketches, ranks)

    def interpolate(column: str, index: float) -> float:
        lower = rows_by_rank[column, math.floor(index) + 1].value
        upper = rows_by_rank[column, math.ceil(index) + 1].value
        weight = index - math.floor(index)
        return lower if lower == upper else lower * (1 - weight) + upper * weight

    return {
        c: (
            [interpolate(c, index) for index in indices[c]]
            if c in indices
            else [None] * len(probabilities)
        )
        for c in columns
    }


def exact_medians(
    df: DataFrame, columns: Sequence[str], sketches: Mapping[str, Sketch] | None = None
) -> dict[str, float | None]:
    """Compute each column's exact median, averaging the two middle values when the count is even."""
    return {
        column: median
        for column, (median,) in exact_quantiles(df, columns, [0.5], sketches).items()
    }

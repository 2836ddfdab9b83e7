"""Pairwise column correlations, computed in a single scan.

Each task uses matrix products to reduce its partition to a few matrices of pairwise statistics. Only these are
shuffled, so shuffle size depends on the number of tasks and columns, not on the row count.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.matrices import (
    columns_to_matrix,
    lists_to_matrix,
    matrix_to_lists,
)
from wardlight.functions.sqltext import constant_element_at, quote_identifier
from wardlight.sources.storage import materialize

# Per pair, over rows where both are non-null: count, both means, both sums of squared deviations, and the co-moment.
_NUM_MOMENTS = 6
# Below this ratio of squared deviations to the raw sum of squares, catastrophic cancellation loses too much precision.
_CANCELLATION_TOLERANCE = 1e-5


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``r`` for column positions ``a`` < ``b`` over the ``n`` rows where both are non-null.

    ``r`` is null if either column is constant on those rows.
    """
    # Seed with zero moments so that every pair gets an output row, even if the input is empty.
    zero_moments = df.sparkSession.range(0, len(columns), numPartitions=1).selectExpr(
        "int(id) AS a", f"array_repeat(0D, {_NUM_MOMENTS * len(columns)}) AS moments"
    )
    return (
        df.selectExpr(*(f"double({quote_identifier(column)})" for column in columns))
        .mapInArrow(_compute_partition_moments, "a int, moments array<double>")
        .unionByName(zero_moments)
        .repartition("a")
        .mapInArrow(_finalize_correlations, "a int, b int, n bigint, r double")
    )


def correlation_report(
    df: DataFrame, columns: Sequence[str], top: int = 25
) -> DataFrame:
    """Return correlations by column name, flagging pairs among the ``top`` columns ranked by sum of ``|r|``."""
    names = sorted(columns)
    pairs = materialize(
        pairwise_correlations(df, names).withColumn("r", F.round("r", 6))
    )
    top_rows = (
        pairs.select(F.explode(F.array("a", "b")).alias("position"), "r")
        .groupBy("position")
        .agg(F.round(F.sum(F.coalesce(F.abs("r"), F.lit(0.0))), 6).alias("strength"))
        .orderBy(F.desc("strength"), "position")
        .take(top)
    )
    top_positions = [row.position for row in top_rows]
    return pairs.select(
        constant_element_at(names, "a").alias("column_a"),
        constant_element_at(names, "b").alias("column_b"),
        "n",
        "r",
        (F.col("a").isin(top_positions) & F.col("b").isin(top_positions)).alias(
            f"in_top_{top}"
        ),
    )


def missingness_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the joint null count and the null-indicator correlation for each pair of partially null columns."""
    names = sorted(columns)
    count_cols = ("both_missing", "a_missing", "b_missing", "n")
    both, a, b, n = (F.col(name).cast("double") for name in count_cols)
    return (
        df.selectExpr(*(f"{quote_identifier(name)} IS NULL" for name in names))
        .mapInArrow(
            _compute_partition_null_counts,
            "a int, b int, " + ", ".join(f"{name} bigint" for name in count_cols),
        )
        .groupBy("a", "b")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter("a_missing NOT IN (0, n) AND b_missing NOT IN (0, n)")
        .select(
            constant_element_at(names, "a").alias("feature_a"),
            constant_element_at(names, "b").alias("feature_b"),
            "both_missing",
            F.round((n * both - a * b) / F.sqrt(a * (n - a) * b * (n - b)), 6).alias(
                "r"
            ),
        )
    )


def _compute_partition_null_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    joint_nulls, num_rows = 0, 0
    for null_mask in map(columns_to_matrix, batches):
        joint_nulls, num_rows = joint_nulls + (null_mask.T @ null_mask).astype(
            np.int64
        ), num_rows + len(null_mask)
    if num_rows:
        a, b = (
            index.astype(np.int32) for index in np.triu_indices_from(joint_nulls, 1)
        )
        counts = {
            "both_missing": joint_nulls[a, b],
            "a_missing": joint_nulls[a, a],
            "b_missing": joint_nulls[b, b],
        }
        yield pa.record_batch(
            {"a": a, "b": b, **counts, "n": np.full(len(a), num_rows)}
        )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = reduce(
        _merge_moments,
        (
            _compute_batch_moments(columns_to_matrix(batch))
            for batch in batches
            if batch.num_rows
        ),
        None,
    )
    if moments is not None:
        num_columns = moments.shape[1]
        by_column = moments.transpose(1, 0, 2).reshape(num_columns, -1)
        yield pa.record_batch(
            {
                "a": np.arange(num_columns, dtype=np.int32),
                "moments": matrix_to_lists(by_column),
            }
        )


def _compute_batch_moments(values: np.ndarray) -> np.ndarray:
    not_null = ~np.isnan(values)
    # Shift each column by its first non-null value to keep the sums small, and exactly 0 for a constant column.
    origin = np.nan_to_num(values[not_null.argmax(axis=0), np.arange(values.shape[1])])
    offsets = np.where(not_null, values - origin, 0.0)
    weights = not_null.astype(np.float64)
    n = weights.T @ weights
    sums = offsets.T @ weights
    sum_squares = (offsets * offsets).T @ weights
    mean_offset = sums / np.maximum(n, 1)
    mean = np.where(n > 0, origin[:, None] + mean_offset, 0.0)
    m2 = sum_squares - sums * mean_offset
    comoment = offsets.T @ offsets - sums * mean_offset.T

    for a, b in np.argwhere(m2 < _CANCELLATION_TOLERANCE * sum_squares):
        complete_rows = values[:, [a, b]][not_null[:, a] & not_null[:, b]]
        pair_means = complete_rows[0] + (complete_rows - complete_rows[0]).mean(axis=0)
        centred_a, centred_b = (complete_rows - pair_means).T
        mean[a, b], m2[a, b] = pair_means[0], centred_a @ centred_a
        comoment[a, b] = comoment[b, a] = centred_a @ centred_b
    return np.stack([n, mean, mean.T, m2, m2.T, comoment])


def _merge_moments(left: np.ndarray | None, right: np.ndarray) -> np.ndarray:
    """Combine the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    if left is None:
        return right
    n = left[0] + right[0]
    right_weight = right[0] / np.maximum(n, 1)
    delta_a, delta_b = right[1:3] - left[1:3]
    correction = (
        np.stack([delta_a * delta_a, delta_b * delta_b, delta_a * delta_b])
        * left[0]
        * right_weight
    )
    means = left[1] + delta_a * right_weight, left[2] + delta_b * right_weight
    return np.stack([n, *means, *(left[3:] + right[3:] + correction)])


def _finalize_correlations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    merged: dict[int, np.ndarray] = {}
    for batch in batches:
        for a, moments in zip(
            batch["a"].to_pylist(), lists_to_matrix(batch["moments"])
        ):
            merged[a] = _merge_moments(merged.get(a), moments.reshape(_NUM_MOMENTS, -1))
    for a, moments in merged.items():
        b = np.arange(a + 1, moments.shape[1], dtype=np.int32)
        n, _, _, m2_a, m2_b, comoment = moments[:, b]
        denominator = np.sqrt(m2_a) * np.sqrt(m2_b)
        r = pa.array(
            np.clip(comoment / np.where(denominator > 0, denominator, 1.0), -1.0, 1.0),
            mask=denominator == 0,
        )
        yield pa.record_batch(
            {"a": np.full_like(b, a), "b": b, "n": n.astype(np.int64), "r": r}
        )

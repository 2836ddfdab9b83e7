"""Running totals and row numbers that scale to large or skewed groups.

A standard window function processes each group in a single task. This module range-partitions the rows into roughly
equal partitions, sums each one independently, and adds the group's totals from preceding partitions as offsets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlight.session import get_shuffle_partitions
from wardlight.sources.storage import materialize

# Groups known to have at most this many rows are sorted in a single task.
SMALL_GROUP_ROWS = 500_000


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
    largest_group: int | None = None,
) -> DataFrame:
    """Add an inclusive running sum ``<name>`` and a group total ``<name>_total`` for each entry in ``sum_exprs``.

    ``order_by`` must be unique within a group, and the summed values must be non-null. Null group keys are supported.
    Pass ``largest_group`` only if it is a guaranteed upper bound on the number of rows per group.
    """
    if group_by and largest_group is not None and largest_group <= SMALL_GROUP_ROWS:
        return df.withColumns(_window_sums(group_by, order_by, sum_exprs))

    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.repartitionByRange(num_partitions, *group_by, *order_by)
    # Range boundaries are sampled, so materialize to ensure both passes see the same partitions.
    materialized_df = materialize(
        partitioned_df.withColumns(
            {"_slice": F.spark_partition_id(), "_whole": F.lit(True)}
        )
    )
    # A struct makes the join key null-safe, and "_whole" gives it a field when ``group_by`` is empty.
    group_key = F.struct("_whole", *group_by)
    offsets = _compute_partition_offsets(
        materialized_df.withColumn("_group", group_key), sum_exprs
    )
    sums = _window_sums(["_slice", *group_by], order_by, sum_exprs)
    for name in sum_exprs:
        sums[name] = sums[name] + F.coalesce(f"_before_{name}", F.lit(0))
        sums[f"{name}_total"] = F.coalesce(f"_total_{name}", sums[f"{name}_total"])
    repartitioned_df = materialized_df.repartitionById(num_partitions, "_slice")
    joined_df = repartitioned_df.withColumn("_group", group_key).join(
        F.broadcast(offsets), ["_group", "_slice"], "left"
    )
    return joined_df.withColumns(sums).drop("_whole", *offsets.columns)


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    name: str = "place",
) -> DataFrame:
    """Add the 1-based row number within each group as ``<name>`` and the group size as ``<name>_total``."""
    return running_totals(df, group_by, order_by, {name: F.lit(1)})


def _window_sums(
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_exprs: Mapping[str, Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        **{name: F.sum(expr).over(running_window) for name, expr in sum_exprs.items()},
        **{
            f"{name}_total": F.sum(expr).over(full_window)
            for name, expr in sum_exprs.items()
        },
    }


def _compute_partition_offsets(
    partitioned_df: DataFrame, sum_exprs: Mapping[str, Column]
) -> DataFrame:
    """Compute per-partition offsets and group totals for groups that span multiple partitions.

    Only a partition's first and last groups can cross its boundaries, so the result has at most two rows per partition.
    """
    subtotals = partitioned_df.groupBy("_group", "_slice").agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals.select(
        "_group",
        "_slice",
        F.count("*").over(full_window).alias("_slices"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in sum_exprs
        ),
        *(F.sum(name).over(full_window).alias(f"_total_{name}") for name in sum_exprs),
    ).filter(F.col("_slices") > 1)

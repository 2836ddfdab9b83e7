"""Splits, folds and samples with exact sizes.

A split is defined by its boundary rows. Once these few rows are found, each stay is assigned by comparing it with
literals, so the wide table is neither sorted nor shuffled. Random assignment orders the stays by a seeded hash of
their id, which makes the result independent of row order and file layout.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wardlight.functions.numbers import DEFAULT_SEED, seeded_hash, uniform
from wardlight.functions.sqltext import constant
from wardlight.functions.times import time_bucket
from wardlight.operators.ordering import number_rows
from wardlight.operators.quantiles import rows_at_ranks, sketch_columns
from wardlight.operators.reshape import null_count

SPLITS = ("train", "validation", "test")
LABELS = (0, 1)


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows of the given split."""
    return df.filter(F.col("split") == split)


@dataclass(frozen=True)
class TimeSplit:
    """Stays with a ``split`` column, and the inclusive admission time bounds of each split (``None`` if unbounded)."""

    rows: DataFrame
    periods: Mapping[str, tuple[datetime | None, datetime | None]]

    @classmethod
    def of(
        cls, df: DataFrame, train_end: float = 0.70, validation_end: float = 0.85
    ) -> "TimeSplit":
        """Split the stays chronologically into train, validation and test, ordered by ``intime`` and ``stay_id``."""
        if not 0 <= train_end <= validation_end <= 1:
            raise ValueError(
                "The train and validation splits must end in that order, at shares from 0 to 1"
            )
        intime_bucket = time_bucket(F.col("intime"), F.expr("INTERVAL 1 SECOND"))
        boundaries = _find_boundary_rows(
            df,
            {"second": intime_bucket},
            ["intime", "stay_id"],
            lambda n: [int(train_end * n), int(validation_end * n)],
        )
        sort_key = {"intime": F.col("intime"), "stay_id": F.col("stay_id")}
        end_rows = boundaries.get("second", [None, None])
        split = (
            F.when(_is_at_or_before(sort_key, end_rows[0]), "train")
            .when(_is_at_or_before(sort_key, end_rows[1]), "validation")
            .otherwise("test")
        )
        boundary_times = [None, *(row and row.intime for row in end_rows), None]
        return cls(
            df.withColumn("split", split), dict(zip(SPLITS, pairwise(boundary_times)))
        )

    def only(self, split: str) -> DataFrame:
        """Return the rows of the given split, adding redundant ``intime`` predicates to enable file skipping."""
        df, (start, end) = filter_split(self.rows, split), self.periods[split]
        df = df.filter(F.col("intime") >= constant(start)) if start else df
        return df.filter(F.col("intime") <= constant(end)) if end else df


def split_by_time(
    df: DataFrame, train_end: float = 0.70, validation_end: float = 0.85
) -> DataFrame:
    """Add a chronological ``split`` column. See ``TimeSplit``."""
    return TimeSplit.of(df, train_end, validation_end).rows


def split_stratified(
    df: DataFrame,
    test_fraction: float = 0.2,
    validation_fraction: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a random ``split`` column, stratified by label. ``validation_fraction`` applies to the non-test rows."""
    if not (0 <= test_fraction <= 1 and 0 <= validation_fraction <= 1):
        raise ValueError("The test and validation shares must lie from 0 to 1")

    def get_boundary_ranks(n: int) -> list[int]:
        n_test = _round_half_up(test_fraction * n)
        return [n_test, n_test + _round_half_up(validation_fraction * (n - n_test))]

    random_key = uniform(seed, "split", "stay_id")
    keys_by_label = {
        f"label_{label}": F.when(F.col("label") == label, random_key)
        for label in LABELS
    }
    split = F.lit("train")
    for name, (last_test, last_validation) in _find_boundary_rows(
        df, keys_by_label, ["stay_id"], get_boundary_ranks
    ).items():
        sort_key = {"value": keys_by_label[name], "stay_id": F.col("stay_id")}
        split = (
            F.when(_is_at_or_before(sort_key, last_test), "test")
            .when(_is_at_or_before(sort_key, last_validation), "validation")
            .otherwise(split)
        )
    return df.withColumn("split", split)


def assign_stratified_folds(
    df: DataFrame, n_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``stay_id``, ``label`` and ``fold``, assigning folds round-robin in random order within each label."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds")
    numbered_df = number_rows(
        df.select("stay_id", "label"),
        [],
        ["label", seeded_hash(seed, "fold", "stay_id"), "stay_id"],
    )
    return numbered_df.select(
        "stay_id", "label", ((F.col("place") - 1) % n_folds).cast("int").alias("fold")
    )


def sample_fixed_size(df: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``size`` stays uniformly without replacement, or return all stays if there are fewer."""
    random_key = uniform(seed, "sample", "stay_id")
    (boundary,) = _find_boundary_rows(
        df, {"draw": random_key}, ["stay_id"], lambda n: [min(size, n)]
    ).get("draw", [None])
    return df.filter(
        _is_at_or_before({"value": random_key, "stay_id": F.col("stay_id")}, boundary)
    )


def bootstrap(
    df: DataFrame, n_replicates: int, n_draws: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample stays with replacement, returning one row per draw with its ``replicate`` number.

    Each replicate has ``n_draws`` rows, capped at the row count of the input.
    """
    n_rows = df.count()
    sample_size = min(n_draws, n_rows)
    draws_df = df.sparkSession.range(
        0, n_replicates * sample_size, numPartitions=1
    ).select(
        (F.col("id") % n_replicates).cast("int").alias("replicate"),
        (F.floor(uniform(seed, "bootstrap", "id") * n_rows) + 1).alias("place"),
    )
    numbered_df = number_rows(df.select("stay_id"), [], ["stay_id"])
    # Both broadcast tables have at most n_replicates * n_draws rows, regardless of the input size.
    sampled_ids_df = numbered_df.join(F.broadcast(draws_df), "place").select(
        "replicate", "stay_id"
    )
    return df.join(F.broadcast(sampled_ids_df), "stay_id")


def class_balance(df: DataFrame) -> DataFrame:
    """Compute class counts, prevalence and balanced class weights for each split, even if empty, and ``all`` rows."""
    split_filters = {
        **{split: F.col("split") == split for split in SPLITS},
        "all": F.lit(True),
    }
    counts = (
        F.struct(
            F.lit(split).alias("split"),
            F.count_if(in_split).alias("n"),
            F.count_if(in_split & (F.col("label") == 1)).alias("positives"),
        )
        for split, in_split in split_filters.items()
    )
    return (
        df.agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .withColumn("negatives", F.col("n") - F.col("positives"))
        .selectExpr(
            "*",
            "try_divide(positives, n) AS prevalence",
            "try_divide(n, 2 * positives) AS weight_positive",
            "try_divide(n, 2 * negatives) AS weight_negative",
            "try_divide(negatives, positives) AS imbalance",
        )
    )


def split_report(df: DataFrame, features: Sequence[str]) -> dict[str, dict[str, int]]:
    """Count the rows, positive labels and null feature values in each split."""
    aggregates = (
        F.count("*"),
        F.count_if(F.col("label") == 1),
        F.sum(null_count(features)),
    )
    counts_by_split = {
        split: counts
        for split, *counts in df.groupBy("split").agg(*aggregates).collect()
    }
    return {
        split: dict(
            zip(("rows", "positives", "nulls"), counts_by_split.get(split, (0, 0, 0)))
        )
        for split in SPLITS
    }


def _find_boundary_rows(
    df: DataFrame,
    sort_exprs: Mapping[str, Column],
    tie_breakers: Sequence[str],
    get_ranks: Callable[[int], list[int]],
) -> dict[str, list[Row | None]]:
    """Return the rows at ``get_ranks(n)`` for each named numeric sort key with n rows. Rank 0 maps to ``None``."""
    keys_df = df.select(
        *tie_breakers, *(expr.alias(name) for name, expr in sort_exprs.items())
    )
    sketches = sketch_columns(keys_df, list(sort_exprs))
    target_ranks = {name: get_ranks(sketch.n) for name, sketch in sketches.items()}
    rows_by_rank = rows_at_ranks(
        keys_df,
        sketches,
        {name: [r for r in ranks if r > 0] for name, ranks in target_ranks.items()},
        tie_breakers,
    )
    return {
        name: [rows_by_rank.get((name, rank)) for rank in ranks]
        for name, ranks in target_ranks.items()
    }


def _is_at_or_before(sort_key: Mapping[str, Column], boundary: Row | None) -> Column:
    """Return whether a row sorts at or before ``boundary``, whose two sort fields ``sort_key`` maps to columns."""
    if boundary is None:
        return F.lit(False)
    (primary, primary_bound), (secondary, secondary_bound) = (
        (column, constant(boundary[field])) for field, column in sort_key.items()
    )
    return (primary < primary_bound) | (
        (primary == primary_bound) & (secondary <= secondary_bound)
    )


def _round_half_up(value: float) -> int:
    return math.floor(value + 0.5)

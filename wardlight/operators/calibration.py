"""Calibrate model scores with isotonic regression and Platt scaling (Platt, 1999).

All models are fitted in the same passes, over label counts aggregated by distinct score. A model's scores are never
shuffled to a single task. Only its isotonic pools are, and there are few of those because the labels are binary and
the pools' positive rates must strictly increase.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from wardlight.functions.numbers import sigmoid
from wardlight.operators.binning import with_edges_reached
from wardlight.operators.evaluation import labelled
from wardlight.operators.joins import join_lookup
from wardlight.session import get_shuffle_partitions
from wardlight.sources.storage import materialize
from wardlight.sources.tables import create_local_df

_MAX_BROADCAST_KNOTS = 2_000_000
_MAX_ITERATIONS = 100
# The solver has converged once a Newton step would change no margin by more than this.
_TOLERANCE = 1e-7
_POOL_SCHEMA = "model string, low double, high double, n bigint, positives bigint"


def fit_calibration(scores: DataFrame) -> DataFrame:
    """Fit isotonic and Platt calibrators for each ``model`` with both classes, ignoring null labels and scores.

    The isotonic calibrator interpolates between the knots in ``edges`` and ``risks``. The Platt sigmoid has slope ``a``
    and intercept ``b``, fitted to Laplace-smoothed targets; its slope is 0 if there is only one distinct score.
    """
    count_exprs = (
        F.count("*").alias("n"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )
    score_counts = materialize(
        labelled(scores).groupBy("model", "score").agg(*count_exprs)
    )
    totals = score_counts.groupBy("model").agg(
        F.min("score").alias("low"),
        F.max("score").alias("high"),
        F.sum("n").alias("n"),
        F.sum("positives").alias("positives"),
    )
    eligible_totals = totals.filter("positives > 0 AND positives < n").collect()
    return _fit_isotonic(score_counts).join(
        _fit_platt(score_counts, eligible_totals), "model"
    )


def calibrate(scores: DataFrame, calibrators: DataFrame) -> DataFrame:
    """Add ``isotonic`` and ``platt`` risks, keeping rows with a ``score`` and a stored calibrator for their ``model``."""
    max_knots = calibrators.agg(F.max(F.size("edges"))).first()[0] or 1
    scored_df = scores.filter(F.col("score").isNotNull())
    joined_df = join_lookup(
        scored_df,
        calibrators,
        ["model"],
        broadcast_rows=_MAX_BROADCAST_KNOTS // max_knots,
    )
    left = F.greatest(F.col("reached") - 1, F.lit(0))
    right = F.least(F.col("reached"), F.size("edges") - 1)
    score = F.col("score")
    left_edge = F.get("edges", left)
    fraction = F.coalesce(
        F.try_divide(score - left_edge, F.get("edges", right) - left_edge), F.lit(0.0)
    )
    return with_edges_reached(joined_df, "score", max_knots).select(
        *scores.columns,
        (
            F.get("risks", left)
            + fraction * (F.get("risks", right) - F.get("risks", left))
        ).alias("isotonic"),
        sigmoid(F.col("a") * score + F.col("b")).alias("platt"),
    )


def _fit_isotonic(score_counts: DataFrame) -> DataFrame:
    """Fit isotonic regression by pooling adjacent violators within each range partition, then again per model."""
    pools = score_counts.selectExpr(
        "model", "score AS low", "score AS high", "n", "positives"
    )
    partitioned_df = pools.repartitionByRange(
        get_shuffle_partitions(score_counts.sparkSession), "model", "low"
    )
    pools = partitioned_df.sortWithinPartitions("model", "low").mapInArrow(
        _pool_adjacent_violators, _POOL_SCHEMA
    )
    pools = (
        pools.repartition("model")
        .sortWithinPartitions("model", "low")
        .mapInArrow(_pool_adjacent_violators, _POOL_SCHEMA)
    )
    return (
        pools.selectExpr(
            "model",
            "explode(array_distinct(array(low, high))) AS edge",
            "positives / n AS risk",
        )
        .groupBy("model")
        .agg(F.sort_array(F.collect_list(F.struct("edge", "risk"))).alias("knots"))
        .selectExpr("model", "knots.edge AS edges", "knots.risk AS risks")
    )


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each model's adjacent pools until their positive rates strictly increase.

    A model can span batches, so the pools of the last model in each batch are carried over to the next.
    """
    carryover = []
    for batch in batches:
        pools = pa.concat_batches([*carryover, batch])
        models = pools["model"].dictionary_encode()
        model_ids = models.indices.to_numpy()
        low, high, n, positives = (
            pools[name].to_numpy() for name in ("low", "high", "n", "positives")
        )
        while not (
            is_pool_start := (np.diff(model_ids, prepend=-1) > 0)
            | (np.diff(positives / n, prepend=0) > 0)
        ).all():
            pool_starts = np.flatnonzero(is_pool_start)
            model_ids = model_ids[pool_starts]
            low = low[pool_starts]
            high = np.maximum.reduceat(high, pool_starts)
            n = np.add.reduceat(n, pool_starts)
            positives = np.add.reduceat(positives, pool_starts)
        pools = pa.record_batch(
            [models.dictionary.take(model_ids), low, high, n, positives], batch.schema
        )
        last_model_start = model_ids.searchsorted(model_ids[-1])
        yield pools[:last_model_start]
        carryover = [pools[last_model_start:]]
    yield from carryover


@dataclass
class _PlattSolver:
    """Newton's method with step halving for one model, on scores min-max scaled to [0, 1]."""

    totals: Row
    point: np.ndarray
    step: np.ndarray
    loss: float = math.inf

    @property
    def width(self) -> float:
        return self.totals.high - self.totals.low or 1.0

    def trial(self) -> tuple:
        positives = self.totals.positives
        negatives = self.totals.n - self.totals.positives
        targets = (positives + 1) / (positives + 2), 1 / (negatives + 2)
        return (
            self.totals.model,
            self.totals.low,
            self.width,
            *targets,
            *(self.point + self.step).tolist(),
        )

    def advance(self, stats: Row) -> bool:
        """Update the solver from the loss and its derivatives at the trial point. Return False once converged."""
        if stats.loss > self.loss * (1 + 1e-12):
            self.step = self.step / 2
        else:
            self.point, self.loss = self.point + self.step, stats.loss
            self.step = np.linalg.lstsq(
                [stats.curvature[:2], stats.curvature[1:]], np.negative(stats.gradient)
            )[0]
        return np.abs(self.step).sum() > _TOLERANCE

    def result(self) -> tuple[str, float, float]:
        slope, intercept = (self.point + self.step).tolist()
        return (
            self.totals.model,
            slope / self.width,
            intercept - slope * self.totals.low / self.width,
        )


def _fit_platt(score_counts: DataFrame, totals: list[Row]) -> DataFrame:
    spark = score_counts.sparkSession
    solvers = [
        _PlattSolver(
            row,
            np.array([0, math.log((row.positives + 1) / (row.n - row.positives + 1))]),
            np.zeros(2),
        )
        for row in totals
    ]
    n = F.col("n")
    positives = F.col("positives")
    x = (F.col("score") - F.col("low")) / F.col("width")
    margin = F.col("slope") * x + F.col("offset")
    target = positives * F.col("positive_target") + (n - positives) * F.col(
        "negative_target"
    )
    gradient = n * sigmoid(margin) - target
    hessian = n * sigmoid(margin) * sigmoid(-margin)
    agg_exprs = (
        F.sum(
            n * (F.greatest(margin, F.lit(0)) + F.log1p(F.exp(-F.abs(margin))))
            - target * margin
        ).alias("loss"),
        F.array(F.sum(gradient * x), F.sum(gradient)).alias("gradient"),
        F.array(F.sum(hessian * x * x), F.sum(hessian * x), F.sum(hessian)).alias(
            "curvature"
        ),
    )
    schema = (
        "model string, low double, width double, positive_target double, negative_target double, slope double, "
        "offset double"
    )
    unconverged = {solver.totals.model: solver for solver in solvers}
    for _ in range(_MAX_ITERATIONS):
        if not unconverged:
            return create_local_df(
                spark,
                [solver.result() for solver in solvers],
                "model string, a double, b double",
            )
        trials = create_local_df(
            spark, [solver.trial() for solver in unconverged.values()], schema
        )
        stats_rows = (
            score_counts.join(F.broadcast(trials), "model")
            .groupBy("model")
            .agg(*agg_exprs)
            .collect()
        )
        unconverged = {
            row.model: unconverged[row.model]
            for row in stats_rows
            if unconverged[row.model].advance(row)
        }
    raise RuntimeError(f"The sigmoid did not settle for {', '.join(unconverged)}")

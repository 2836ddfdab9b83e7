"""Tests for training models on shared binned rows. All stays are synthetic."""

from dataclasses import replace

from pyspark.sql import functions as F

from tests.test_binned_trees import (
    FEATURE_NAMES,
    force_distributed_training,
    make_synthetic_stays,
    scores,
)
from wardlight.operators import binned_boosting, binned_rows
from wardlight.operators.training import LearningSet


def test_deep_trees_share_aggregation_passes_for_levels_with_few_nodes(
    spark, monkeypatch
):
    force_distributed_training(monkeypatch)
    wide_df = make_synthetic_stays(spark).withColumn(
        "features", F.flatten(F.array_repeat("features", 48))
    )
    dataset = LearningSet.of(wide_df, FEATURE_NAMES * 48)
    passes = []
    original_total = binned_boosting._total
    monkeypatch.setattr(
        binned_boosting,
        "_total",
        lambda *args: passes.append(args) or original_total(*args),
    )
    with binned_rows.binned_rows(dataset.rows, dataset.n_train, 0) as rows:
        booster = binned_boosting.Booster(rows, 0.02, 8, 0.8, 0.5)
        trees, _, _ = booster.step(12, 20, 0)
        booster.close()
        assert len(trees) == 12 and len(passes) <= 8 + 1 and rows.blocks.is_cached

"""Tests for the number of passes over the data during forest training. All stays are synthetic."""

import numpy as np

from tests.test_binned_trees import (
    FEATURE_NAMES,
    force_distributed_training,
    make_synthetic_stays,
)
from wardlight.operators import binned_forest, binned_rows
from wardlight.operators.bundles import LEAF
from wardlight.operators.training import LearningSet
from wardlight.operators.tree_growth import Sapling


def test_forest_computes_node_covers_in_one_pass_per_level(spark, monkeypatch):
    force_distributed_training(monkeypatch)
    dataset = LearningSet.of(make_synthetic_stays(spark), FEATURE_NAMES)
    sc = spark.sparkContext
    with binned_rows.binned_rows(dataset.rows, dataset.n_train, 0) as binned_data:
        blocks = binned_data.blocks.collect()
        sc.setLocalProperty("spark.jobGroup.id", "grove")
        try:
            (tree,) = binned_forest.grow_grove(binned_data, [7], [0.61, 2.53], 3, 5, 1)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)

    expected_covers = np.zeros(len(tree["cover"]))
    for block in blocks:
        for row_index, sample_count in zip(
            *binned_forest._bootstrap(block, Sapling.of(7))
        ):
            node = 0
            while node != LEAF:
                expected_covers[node] += sample_count
                feature = tree["feature"][node]
                goes_right = (
                    binned_data.edges[feature, block.bins[feature, row_index]]
                    > tree["threshold"][node]
                )
                node = tree["right" if goes_right else "left"][node]
    assert (
        len(expected_covers) > 1 and expected_covers.tolist() == tree["cover"].tolist()
    )
    assert len(sc.statusTracker().getJobIdsForGroup("grove")) == 3

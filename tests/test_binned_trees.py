"""Tests for distributed tree training on multi-partition datasets. All stays are synthetic."""

import weakref

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.support import reference_roc_auc
from wardlight.functions.numbers import uniform
from wardlight.operators import binned_boosting, binned_forest, binned_rows, training
from wardlight.operators.training import Forest, LearningSet
from wardlight.operators.tree_growth import Sapling
from wardlight.operators.trees import Ensemble

FEATURE_NAMES = ["noise", "signal"]


def make_synthetic_stays(spark, seed=1):
    stays_df = spark.range(997).selectExpr("id AS stay_id", "int(id % 5 = 0) AS label")
    noise = uniform(seed, "noise", "stay_id")
    signal = F.col("label") + 2 * uniform(seed, "signal", "stay_id")
    return stays_df.withColumn("features", F.array(F.floor(20 * noise), signal))


def force_distributed_training(monkeypatch):
    """Lower ROWS_PER_TASK so small datasets span several tasks, and disable the Spark ML fit path."""
    monkeypatch.setattr(training, "ROWS_PER_TASK", 400)
    monkeypatch.delattr(training, "_fit")


def scores(model, stays_df):
    return [
        row.score
        for row in sorted(model.score(stays_df).select("stay_id", "score").collect())
    ]


def test_distributed_forest_generalises_and_is_invariant_to_partitioning_and_holdout(
    spark, monkeypatch
):
    force_distributed_training(monkeypatch)
    train_df = make_synthetic_stays(spark)
    holdout_df = make_synthetic_stays(spark, 2)
    datasets = LearningSet.of(train_df, FEATURE_NAMES), LearningSet.of(
        train_df.repartition(5), FEATURE_NAMES, holdout_df
    )
    model, repartitioned_model = (
        Forest(trees=10, max_depth=4, min_leaf_rows=5).fit(dataset)
        for dataset in datasets
    )
    holdout_scores = scores(model, holdout_df)
    ensemble = Ensemble.of(model.trees)
    assert (
        holdout_scores == scores(repartitioned_model, holdout_df)
        and 0 <= min(holdout_scores) < max(holdout_scores) <= 1
    )
    assert (
        reference_roc_auc(
            (np.arange(997) % 5 == 0).astype(int), np.array(holdout_scores)
        )
        > 0.8
    )
    assert (model.n_trees, ensemble.depth) == (10, 4) and ensemble.cover.min() >= 5
    assert ensemble.cover[ensemble.roots].mean() == pytest.approx(997, rel=0.05)


def test_forest_tree_matches_spark_ml_on_same_bootstrap_sample(spark, monkeypatch):
    force_distributed_training(monkeypatch)
    dataset = LearningSet.of(make_synthetic_stays(spark), FEATURE_NAMES)
    class_weights = [0.61, 2.53]
    with binned_rows.binned_rows(dataset.rows, dataset.n_train, 0) as binned:
        trees = binned_forest.grow_grove(binned, [7], class_weights, 4, 20, 1)
        blocks = binned.blocks.collect()
    bootstrap_rows = [
        (
            int(block.label[row_idx]),
            class_weights[block.label[row_idx]],
            block.bins[:, row_idx].astype(float).tolist(),
        )
        for block in blocks
        for row_idx in np.repeat(*binned_forest._bootstrap(block, Sapling.of(7)))
    ]
    sample_df = spark.createDataFrame(
        bootstrap_rows, "label int, weight double, bins array<double>"
    ).coalesce(1)
    sample_df = sample_df.withColumn(
        "features", training.array_to_vector("bins")
    ).checkpoint()
    reference_tree = DecisionTreeClassifier(
        weightCol="weight", maxDepth=4, minInstancesPerNode=20
    ).fit(sample_df)
    bins, expected = zip(
        *reference_tree.transform(sample_df)
        .select("bins", vector_to_array("probability")[1])
        .collect()
    )
    feature_values = np.take_along_axis(binned.edges, np.array(bins, int).T, axis=1)
    assert Ensemble.of(trees).sums(feature_values) == pytest.approx(expected)


def test_leaf_gradient_sums_match_per_tree_subsample(spark, monkeypatch):
    force_distributed_training(monkeypatch)
    dataset = LearningSet.of(
        make_synthetic_stays(spark).withColumn(
            "features", F.array_prepend("features", 1.0)
        ),
        ["a", *FEATURE_NAMES],
    )
    with binned_rows.binned_rows(dataset.rows, dataset.n_train, 0) as binned:
        trees = binned_boosting.Booster(binned, 0.1, 3, 0.8, 0.5)._grow([1, 2, 3], 5)
        blocks = binned.blocks.collect()
    for tree in trees:
        expected_sums = np.zeros(len(tree.left), complex)
        is_leaf = tree.feature < 0
        for block in blocks:
            sample_indices = np.flatnonzero(
                binned_boosting._subsample_mask(block, tree, 0.8)
            )
            np.add.at(
                expected_sums,
                tree.walk(block.bins, sample_indices),
                binned_boosting._compute_gradients(block)[sample_indices],
            )
        assert (
            tree.depth == 3
            and (tree.sums[is_leaf] == expected_sums[is_leaf]).all()
            and expected_sums[is_leaf].imag.min() >= 5
        )


@pytest.mark.parametrize(("width", "n_tried"), [(1, 1), (9, 3), (16, 4)])
def test_level_histograms_match_brute_force_without_retaining_blocks(width, n_tried):
    def make_synthetic_block(block_id):
        rng = np.random.default_rng(block_id)
        bins = rng.integers(32, size=(width, 1500), dtype=np.uint8)
        labels = rng.integers(2, size=1500, dtype=np.int8)
        return binned_rows.Block(block_id, 1400, bins, labels, np.ones(1500))

    def iter_blocks():
        block_refs = []
        for block in map(make_synthetic_block, range(3)):
            assert sum(ref() is not None for ref in block_refs) <= 1
            block_refs.append(weakref.ref(block))
            yield block

    tree = Sapling.of(3)
    while tree.n_open and tree.depth < 12:
        candidate_features = tree.tried(width, n_tried)
        expected = np.zeros((n_tried, tree.n_open, 2, 32))
        for block in iter_blocks():
            for row_idx, bootstrap_count in enumerate(
                binned_forest._POISSON_LOOKUP[block.draws(tree.seed)]
            ):
                node = 0
                while tree.left[node] != node:
                    node = tree.left[node] + (
                        block.bins[tree.feature[node], row_idx] > tree.cut[node]
                    )
                if (slot := node + tree.n_open - len(tree.left)) >= 0:
                    expected[
                        np.arange(n_tried),
                        slot,
                        block.label[row_idx],
                        block.bins[candidate_features[slot], row_idx],
                    ] += bootstrap_count
        ((_, counts),) = binned_forest._build_level_histograms(
            {0: tree}, width, n_tried, iter_blocks()
        )
        assert (counts == expected.reshape(n_tried, -1)).all()
        negatives, positives = expected.transpose(2, 1, 0, 3)
        tree = tree.split(
            candidate_features,
            1j * negatives + (1 + 1j) * positives,
            negatives + positives,
            1,
        )
    assert tree.depth > 5

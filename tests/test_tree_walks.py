"""Tests for tree traversal with one feature swapped. All trees and stays are synthetic."""

import tracemalloc

import numpy as np
import pytest

from wardlight.operators.bundles import LEAF
from wardlight.operators.trees import Ensemble


def make_random_tree(rng, width, splits, steps):
    n_nodes = 2 * splits + 1
    feature = np.full(n_nodes, LEAF)
    left = np.full(n_nodes, LEAF)
    leaves = [0]
    for left_child in range(1, n_nodes, 2):
        node = leaves.pop(rng.integers(len(leaves)))
        feature[node], left[node] = rng.integers(width), left_child
        leaves += [left_child, left_child + 1]
    structure = {
        "feature": feature,
        "left": left,
        "right": np.where(left == LEAF, LEAF, left + 1),
    }
    return {
        **structure,
        "threshold": rng.integers(steps, size=n_nodes) / 2,
        "value": rng.random(n_nodes),
        "cover": np.ones(n_nodes),
    }


def reference_tree_sum(trees, stay):
    total = 0.0
    for tree in trees:
        node = 0
        while tree["feature"][node] != LEAF:
            node = tree[
                (
                    "right"
                    if stay[tree["feature"][node]] > tree["threshold"][node]
                    else "left"
                )
            ][node]
        total += tree["value"][node]
    return total


@pytest.mark.parametrize(
    ("splits", "steps"), [(0, 5), (1, 5), (20, 5), (900, 256), (900, 2000)]
)
def test_swapped_feature_sums_match_reference_traversal(splits, steps):
    rng = np.random.default_rng(steps)
    trees = [
        make_random_tree(rng, 3, n_splits, steps) for n_splits in [0, *[splits] * 6]
    ]
    original, replacement = rng.choice(
        [*np.arange(-1, steps + 1) / 2, *[np.nan, np.inf, -np.inf] * (steps // 5)],
        (2, 3, 60),
    )
    variants = [
        np.where(np.arange(3)[:, None] == index, replacement, original)
        for index in (-1, 0, 2)
    ]
    expected = [
        [reference_tree_sum(trees, stay) for stay in variant.T] for variant in variants
    ]
    assert (
        Ensemble.of(trees).sums_with_one_swapped(original, replacement, [0, 2]).tolist()
        == expected
    )


def test_traversal_does_not_copy_full_feature_matrix():
    rng = np.random.default_rng(0)
    ensemble = Ensemble.of([make_random_tree(rng, 200, 7, 5) for _ in range(3)])
    values = rng.random((200, 2500))
    ensemble.sums(values[:, :1])
    tracemalloc.start()
    try:
        ensemble.sums(values)
        assert tracemalloc.get_traced_memory()[1] < values.nbytes / 2
    finally:
        tracemalloc.stop()

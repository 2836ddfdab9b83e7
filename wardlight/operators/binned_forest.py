"""Random forest training over binned rows. Each level's histograms are built per partition and reduced by tree."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardlight.operators.binned_rows import BINS, BinnedRows, Block
from wardlight.operators.tree_growth import Sapling

# Map a row's 16-bit random draw to its bootstrap sample count, which follows a Poisson(1) distribution.
_POISSON_CDF = np.cumsum([1 / math.factorial(count) / math.e for count in range(12)])
_POISSON_LOOKUP = _POISSON_CDF.searchsorted(
    (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_MIN_IN_BAG_DRAW = int(_POISSON_LOOKUP.searchsorted(1))
# Up to this many nodes, one update counts two features. Above it, their joint histogram no longer fits in CPU cache.
_MAX_PAIRED_NODES = 17


def grow_grove(
    rows: BinnedRows,
    seeds: Sequence[int],
    label_weights: Sequence[float],
    max_depth: int,
    min_leaf_rows: int,
    of: int,
) -> list[dict]:
    """Train one tree per seed, each on its own bootstrap sample of all rows.

    Leaf values are divided by ``of``, the total number of trees in the forest, so that predictions can be summed.
    """
    trees, n_features = dict(enumerate(map(Sapling.of, seeds))), len(rows.edges)
    n_candidates = math.ceil(math.sqrt(n_features))
    add_counts = partial(np.add, dtype=np.int64)

    def split_nodes(
        active_trees: dict[int, Sapling], index: int, counts: np.ndarray
    ) -> tuple[int, Sapling]:
        negatives, positives = (
            counts.astype(float)
            .reshape(n_candidates, -1, 2, BINS)
            .transpose(2, 1, 0, 3)
        )
        histogram = (
            1j * label_weights[0] * negatives + (1 + 1j) * label_weights[1] * positives
        )
        tree = active_trees[index]
        return index, tree.split(
            tree.tried(n_features, n_candidates),
            histogram,
            negatives + positives,
            min_leaf_rows,
        )

    def grow_level(active_trees: dict[int, Sapling]) -> dict[int, Sapling]:
        counts = rows.blocks.mapPartitions(
            partial(_build_level_histograms, active_trees, n_features, n_candidates)
        ).reduceByKey(add_counts)
        return counts.map(lambda pair: split_nodes(active_trees, *pair)).collectAsMap()

    for _ in range(max_depth):
        if active_trees := {
            index: tree for index, tree in trees.items() if tree.n_open
        }:
            trees |= grow_level(active_trees)
    covers = {
        index: _count_rows_by_node(tree, label_weights) for index, tree in trees.items()
    }
    return [
        tree.finished(rows.edges, covers[index], 1 / of, tree.means() > 0.5)
        for index, tree in trees.items()
    ]


def _bootstrap(block: Block, tree: Sapling) -> tuple[np.ndarray, np.ndarray]:
    draws = block.draws(tree.seed)
    rows = np.flatnonzero(draws >= _MIN_IN_BAG_DRAW)
    return rows, _POISSON_LOOKUP.take(
        draws.take(rows, mode="wrap"), mode="wrap"
    ).astype(np.int32)


def _build_level_histograms(
    trees: dict[int, Sapling], width: int, n_tried: int, blocks: Iterator[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's index and ``_LabelHistogram`` counts. All trees process a block while it is in CPU cache."""
    histograms = {
        index: _LabelHistogram(tree, width, n_tried) for index, tree in trees.items()
    }
    for block in blocks:
        row_major_bins = pa.array(block.bins.T.ravel())
        for histogram in histograms.values():
            histogram.add(block, row_major_bins)
    for index in trees:
        yield index, histograms.pop(index).counts()


class _LabelHistogram:
    """Row counts of a tree's bootstrap sample by candidate feature, open node, label and bin."""

    def __init__(self, tree: Sapling, width: int, n_tried: int):
        # Rows that end in an earlier leaf are counted in a dummy node at slot 0, which is cheaper than filtering them.
        self.tree = tree
        self.tried = np.pad(tree.tried(width, n_tried), ((1, 0), (0, 0)))
        self.pairs = n_tried // 2 if len(self.tried) <= _MAX_PAIRED_NODES else 0
        self.joint = np.zeros((self.pairs, 2 * len(self.tried), BINS, BINS), np.int32)
        self.single = np.zeros(
            (n_tried - 2 * self.pairs, 2 * len(self.tried), BINS), np.int32
        )

    def add(self, block: Block, row_major_bins: pa.Array) -> None:
        """Add a block to the histogram. ``row_major_bins`` holds the same block's bins, flattened row by row."""
        rows, sample_counts = _bootstrap(block, self.tree)
        node_slots = np.maximum(np.arange(-len(self.tree.left), 0) + len(self.tried), 0)
        slots = node_slots.take(self.tree.walk(block.bins, rows), mode="wrap")
        bins = self._tried_bins(block, row_major_bins, rows, slots)
        offsets = slots.astype(
            np.promote_types(np.uint16, np.min_scalar_type(2 * BINS * len(self.tried)))
        )
        offsets = (
            2 * offsets + block.label.view(np.uint8).take(rows, mode="wrap")
        ) * BINS
        for histogram, first_bins, second_bins in zip(
            self.joint, bins, bins[self.pairs :]
        ):
            np.add.at(
                histogram.ravel(),
                ((offsets + first_bins) * BINS + second_bins).astype(np.intp),
                sample_counts,
            )
        for histogram, feature_bins in zip(self.single, bins[2 * self.pairs :]):
            np.add.at(
                histogram.ravel(),
                (offsets + feature_bins).astype(np.intp),
                sample_counts,
            )

    def counts(self) -> np.ndarray:
        """Return one row of counts per candidate feature, using the smallest dtype that fits."""
        marginals = (self.joint.sum(axis, np.int32) for axis in (3, 2))
        counts = np.concatenate([*marginals, self.single])[:, 2:]
        return counts.astype(np.min_scalar_type(counts.max())).reshape(len(counts), -1)

    def _tried_bins(
        self,
        block: Block,
        row_major_bins: pa.Array,
        rows: np.ndarray,
        slots: np.ndarray,
    ) -> np.ndarray:
        """Gather each row's candidate feature bins in one pass. Arrow accepts small index dtypes that NumPy upcasts."""
        if not self.tree.depth:
            return np.array(
                [
                    block.bins[feature].take(rows, mode="wrap")
                    for feature in self.tried[1]
                ]
            )
        index_dtype = np.min_scalar_type(block.bins.size)
        flat_indices = (
            self.tried.astype(index_dtype).take(slots, axis=0, mode="wrap").ravel()
        )
        flat_indices += (rows.astype(index_dtype) * len(block.bins)).repeat(
            self.tried.shape[1]
        )
        candidate_bins = pc.take(
            row_major_bins, pa.array(flat_indices), boundscheck=False
        )
        return candidate_bins.to_numpy().reshape(-1, self.tried.shape[1]).T.copy()


def _count_rows_by_node(tree: Sapling, label_weights: Sequence[float]) -> np.ndarray:
    """Recover each node's row count from its weighted sums, which works because each label has a single weight."""
    return np.rint(
        (tree.sums.imag - tree.sums.real) / label_weights[0]
        + tree.sums.real / label_weights[1]
    )

"""Gradient boosting over binned rows. Rows stay in their cached partitions; tasks return only histograms."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel

from wardlight.operators.binned_rows import BINS, BinnedRows, Block
from wardlight.operators.bundles import LEAF
from wardlight.operators.tree_growth import Sapling

# Checkpoint the cached margins at this interval to truncate their lineage.
STEPS_PER_CHECKPOINT = 16
# Gradients and Hessians are quantised to multiples of this, so their sums and differences are exact in any order.
_QUANTISATION_STEP = 2.0**-24
# Size limit for the histograms combined in one merge. It determines how many trees are batched into a pass.
_MERGED_BYTES = 64 << 20
_TASKS_PER_MERGE = 16


class Booster:
    """Gradient boosting state: the binned rows and their current margins."""

    def __init__(
        self,
        rows: BinnedRows,
        learning_rate: float,
        max_depth: int,
        row_share: float,
        feature_share: float,
    ):
        if not (0 < row_share <= 1 and 0 < feature_share <= 1):
            raise ValueError(
                "The shares of rows and features must lie above 0 and be at most 1"
            )
        self.rows = rows
        self.blocks = rows.blocks
        self.steps = 0
        self.learning_rate = learning_rate
        self.max_depth = max_depth
        self.row_share = row_share
        self.width = len(rows.edges)
        self.n_tried = math.ceil(feature_share * len(rows.edges))
        self.node_bytes = np.dtype(complex).itemsize * BINS * self.width

    def step(
        self, count: int, min_child_weight: float, seed: int
    ) -> tuple[list[dict], float, float]:
        """Run one boosting round and return the new trees, the validation loss and the training Hessian sum."""
        seeds = np.random.default_rng(seed).integers(1 << 40, size=count).tolist()
        batch_size = max(
            1, _MERGED_BYTES // (self.node_bytes << max(0, self.max_depth - 2))
        )
        batches = (
            self._grow(seeds[i : i + batch_size], min_child_weight)
            for i in range(0, count, batch_size)
        )
        trees = [tree for batch in batches for tree in batch]
        previous_blocks = self.blocks

        self.blocks = previous_blocks.map(
            partial(_update_margins, trees, self.learning_rate)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        self.steps += 1
        if self.steps % STEPS_PER_CHECKPOINT == 0:
            self.blocks.checkpoint()
        loss, hessian_sum, *covers = _total(
            self.blocks, partial(_compute_boosting_stats, trees, self.row_share)
        )
        self._release(previous_blocks)
        edges, rate = self.rows.edges, self.learning_rate
        return (
            [
                tree.finished(edges, cover, rate, tree.means())
                for tree, cover in zip(trees, covers)
            ],
            loss,
            hessian_sum,
        )

    def close(self) -> None:
        """Unpersist the cached margins."""
        self._release(self.blocks)

    def _release(self, blocks: RDD) -> None:
        """Unpersist ``blocks`` unless it is the original binned RDD, which other fits may reuse."""
        if blocks is not self.rows.blocks:
            blocks.unpersist()

    def _grow(self, seeds: Sequence[int], min_child_weight: float) -> list[Sapling]:
        """Grow one tree per seed. Each larger child's histogram is its parent's minus its smaller sibling's."""
        trees = [Sapling.of(seed) for seed in seeds]
        parent_hists = {}
        for depth in range(self.max_depth):
            slots_by_tree = {
                index: self._smaller_siblings(tree)
                for index, tree in enumerate(trees)
                if tree.n_open
            }
            if not slots_by_tree:
                break
            requested_nodes = [
                (trees[index], slots) for index, slots in slots_by_tree.items()
            ]
            for (index, slots), histogram in zip(
                slots_by_tree.items(), self._histograms(requested_nodes)
            ):
                tree = trees[index]
                if depth:
                    smaller_hist = histogram
                    histogram = np.empty((tree.n_open, self.width, BINS), complex)
                    histogram[slots], histogram[slots ^ 1] = (
                        smaller_hist,
                        parent_hists[index] - smaller_hist,
                    )
                candidates = tree.tried(self.width, self.n_tried)
                candidate_hist = histogram[np.arange(tree.n_open)[:, None], candidates]
                trees[index], n_nodes = tree.split(
                    candidates, candidate_hist, candidate_hist.imag, min_child_weight
                ), len(tree.left)
                if depth + 1 < self.max_depth:
                    parent_hists[index] = histogram[
                        trees[index].feature[n_nodes - tree.n_open : n_nodes] != LEAF
                    ]
        return trees

    def _histograms(
        self, wanted: Sequence[tuple[Sapling, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """Yield each tree's histograms for the requested nodes, in as few passes as the merge size limit allows."""
        merge_bytes_per_node = self.node_bytes * min(
            self.blocks.getNumPartitions(), _TASKS_PER_MERGE
        )
        batch_size = max(
            1,
            _MERGED_BYTES
            // (merge_bytes_per_node * max(len(slots) for _, slots in wanted)),
        )
        for batch in batched(wanted, batch_size):
            yield from _total(
                self.blocks,
                partial(_build_gradient_histograms, batch, self.width, self.row_share),
            )

    def _smaller_siblings(self, tree: Sapling) -> np.ndarray:
        """Return the smaller slot of each sibling pair, estimated from the sample. The choice affects only speed."""
        if not tree.depth:
            return np.zeros(1, np.intp)
        slots = tree.slots(self.rows.sample, np.arange(self.rows.sample.shape[1]))
        sizes = np.bincount(slots[slots >= 0], minlength=tree.n_open).reshape(-1, 2)
        return np.arange(0, tree.n_open, 2) + sizes.argmin(axis=1)


def _total(blocks: RDD, measure: Callable[[Iterator[Block]], Iterator[list]]) -> list:
    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), _TASKS_PER_MERGE)))
    return blocks.mapPartitions(measure).treeReduce(
        lambda acc, x: list(map(np.add, acc, x)), depth
    )


def _compute_gradients(block: Block) -> np.ndarray:
    """Return each training row's weighted negative gradient (real part) and Hessian (imaginary part).

    The Hessian has a lower bound so that the absolute gradient-to-Hessian ratio is at most 4.
    """
    probability = (1 + np.tanh(block.margin / 2)) / 2
    residual = block.label - probability
    hessian = np.maximum(
        np.maximum(probability * (1 - probability), np.abs(residual) / 4), 1e-12
    )
    scale = block.weight / _QUANTISATION_STEP
    return (
        _QUANTISATION_STEP * np.rint(scale * residual)
        + 1j * _QUANTISATION_STEP * np.ceil(scale * hessian)
    )[: block.n_train]


def _subsample_mask(block: Block, tree: Sapling, fraction: float) -> np.ndarray:
    return block.draws(tree.seed) < math.ceil(fraction * (1 << 16))


def _pack_bin_pairs(bins: np.ndarray) -> np.ndarray:
    """Pack the bin indices of each feature pair into one integer, so one histogram update covers both features."""
    packed_bins = bins[::2] * np.uint16(BINS)
    packed_bins[: len(bins) // 2] += bins[1::2]
    return packed_bins


def _build_gradient_histograms(
    wanted: Sequence[tuple[Sapling, np.ndarray]],
    width: int,
    row_share: float,
    blocks: Iterator[Block],
) -> Iterator[list]:
    """For each tree, sum a partition's gradients and Hessians by requested open node, feature and bin."""
    blocks = list(blocks)
    gradients = [_compute_gradients(block) for block in blocks]
    packed_bins = [_pack_bin_pairs(block.bins) for block in blocks]

    def build_histogram(
        n_nodes: int, selections: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        selected_grads = [
            grads.take(rows) for grads, (rows, _) in zip(gradients, selections)
        ]
        feature_hists = []
        for pair_codes in zip(*packed_bins):
            joint_hist = np.zeros((n_nodes, BINS, BINS), complex)
            for codes, (rows, offsets), grads in zip(
                pair_codes, selections, selected_grads
            ):
                np.add.at(
                    joint_hist.ravel(), offsets + codes.take(rows, mode="wrap"), grads
                )
            feature_hists += [joint_hist.sum(axis=2), joint_hist.sum(axis=1)]
        return np.stack(feature_hists[:width], axis=1)

    def build_root_histogram(masks: Iterator[np.ndarray]) -> np.ndarray:
        return build_histogram(
            1, [(np.flatnonzero(mask), np.intp(0)) for mask in masks]
        )

    def select_rows(
        block: Block, tree: Sapling, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        node_offsets = np.full(len(tree.left), -1)
        rows = np.flatnonzero(_subsample_mask(block, tree, row_share))
        node_offsets[slots - tree.n_open] = BINS * BINS * np.arange(len(slots))
        offsets = node_offsets.take(tree.walk(block.bins, rows))
        selected = np.flatnonzero(offsets >= 0)
        return rows.take(selected), offsets.take(selected)

    if not wanted[0][0].depth and len(wanted) * (2 * row_share - 1) > 1:
        # The roots share most rows, so it is cheaper to aggregate all rows once and subtract each tree's unsampled ones.
        full_hist = build_root_histogram(
            np.ones(block.n_train, bool) for block in blocks
        )
        yield [
            full_hist
            - build_root_histogram(
                ~_subsample_mask(block, tree, row_share) for block in blocks
            )
            for tree, _ in wanted
        ]
    else:
        yield [
            build_histogram(
                len(slots), [select_rows(block, tree, slots) for block in blocks]
            )
            for tree, slots in wanted
        ]


def _update_margins(
    trees: Sequence[Sapling], learning_rate: float, block: Block
) -> Block:
    rows = np.arange(len(block.label))
    update = sum(tree.means().take(tree.walk(block.bins, rows)) for tree in trees)
    return replace(block, margin=block.margin + learning_rate * update)


def _compute_boosting_stats(
    trees: Sequence[Sapling], row_share: float, blocks: Iterator[Block]
) -> Iterator[list]:
    """Yield each block's weighted validation log loss, training Hessian sum and sampled row counts by tree and leaf."""
    for block in blocks:
        losses = block.weight * np.logaddexp(0, (1 - 2 * block.label) * block.margin)
        leaves = (
            tree.walk(
                block.bins, np.flatnonzero(_subsample_mask(block, tree, row_share))
            )
            for tree in trees
        )
        covers = (
            np.bincount(leaf_ids, minlength=len(tree.left))
            for tree, leaf_ids in zip(trees, leaves)
        )
        yield [
            losses[block.n_train :].sum(),
            _compute_gradients(block).imag.sum(),
            *covers,
        ]

"""Level-wise decision tree growth from histograms of the open nodes.

A histogram has one entry per node, candidate feature and bin. Each entry is a complex number, so a single addition
updates both sums: the weighted targets in the real part and the weights in the imaginary part. Splits reduce the
weighted variance of the targets, which for binary labels is half the Gini impurity.
"""

from dataclasses import dataclass

import numpy as np

from wardlight.operators.binned_rows import BINS
from wardlight.operators.bundles import LEAF

# Up to this depth it is cheaper to evaluate every split on all rows than to look up the split for each row.
_COLUMNWISE_LEVELS = 4


@dataclass(frozen=True)
class Sapling:
    """A partially grown tree. Rows with a bin up to a node's ``cut`` go to child ``left``, others to ``left + 1``.

    A leaf points to itself and uses the last bin as its cut. The last ``n_open`` nodes form the deepest level.
    """

    seed: int
    depth: int
    n_open: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    sums: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, seed: int) -> "Sapling":
        """Create a tree with only a root node."""
        return cls(seed, 0, 1, *_create_leaves(0, np.zeros(1, complex)))

    def walk(self, bins: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each given row reaches."""
        if not self.depth:
            return np.zeros(len(row_indices), np.intp)
        offsets = self.feature * bins.shape[1]
        nodes = self._reached(bins, 0, _COLUMNWISE_LEVELS).take(
            row_indices, mode="wrap"
        )
        nodes = nodes.astype(np.intp)
        for _ in range(_COLUMNWISE_LEVELS, self.depth):
            row_bins = bins.take(
                offsets.take(nodes, mode="clip") + row_indices, mode="clip"
            )
            nodes = self.left.take(nodes, mode="clip") + (
                row_bins > self.cut.take(nodes, mode="clip")
            )
        return nodes

    def _reached(self, bins: np.ndarray, node: int, levels: int) -> np.ndarray | int:
        """Return the node each row reaches ``levels`` below ``node``, as uint8. Differences may wrap around."""
        left = int(self.left[node])
        if not levels or left == node:
            return node
        left_nodes = self._reached(bins, left, levels - 1)
        right_nodes = self._reached(bins, left + 1, levels - 1)
        nodes = (bins[self.feature[node]] > self.cut[node]).view(np.uint8)
        if not (isinstance(left_nodes, int) and isinstance(right_nodes, int)):
            nodes *= right_nodes - left_nodes
        nodes += left_nodes
        return nodes

    def slots(self, bins: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
        """Return each row's index among the open nodes, or a negative value if it ends in an earlier leaf."""
        return self.walk(bins, row_indices) - (len(self.left) - self.n_open)

    def tried(self, width: int, n_candidates: int) -> np.ndarray:
        """Sample ``n_candidates`` of the ``width`` features as split candidates for each open node."""
        random_keys = np.random.default_rng([self.seed, 1, self.depth]).random(
            (self.n_open, width)
        )
        return np.sort(
            random_keys.argpartition(n_candidates - 1, axis=1)[:, :n_candidates], axis=1
        )

    def split(
        self,
        candidates: np.ndarray,
        histogram: np.ndarray,
        sizes: np.ndarray,
        min_size: float,
    ) -> "Sapling":
        """Apply each open node's highest-gain split whose ``sizes`` sum to at least ``min_size`` in both children."""
        left_sums = histogram.cumsum(axis=2)
        left_sizes = sizes.cumsum(axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        right_sizes = left_sizes[:, :, -1:] - left_sizes
        is_valid = (np.minimum(left_sizes, right_sizes) >= min_size) & (
            np.minimum(left_sums.imag, right_sums.imag) > 0
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = (
                left_sums.real / left_sums.imag - right_sums.real / right_sums.imag
            )
            gains = np.where(
                is_valid,
                mean_diff
                * mean_diff
                * left_sums.imag
                * right_sums.imag
                / (left_sums.imag + right_sums.imag),
                0.0,
            )
        slots = np.flatnonzero(gains.max(axis=(1, 2)) > 0)
        best_candidates, cuts = np.divmod(
            gains.reshape(self.n_open, -1).argmax(axis=1)[slots], BINS
        )
        best_splits = (slots, best_candidates, cuts)
        n_nodes = len(self.left)

        children = _create_leaves(
            n_nodes,
            np.column_stack([left_sums[best_splits], right_sums[best_splits]]).ravel(),
        )
        node_arrays = self.feature, self.cut, self.left, self.sums, self.gain
        feature, cut, left, sums, gain = map(np.append, node_arrays, children)
        nodes = n_nodes - self.n_open + slots
        feature[nodes], cut[nodes], gain[nodes] = (
            candidates[slots, best_candidates],
            cuts,
            gains[best_splits],
        )
        left[nodes], sums[n_nodes - self.n_open : n_nodes] = (
            n_nodes + 2 * np.arange(len(slots)),
            left_sums[:, 0, -1],
        )
        return Sapling(
            self.seed,
            self.depth + bool(len(slots)),
            2 * len(slots),
            feature,
            cut,
            left,
            sums,
            gain,
        )

    def means(self) -> np.ndarray:
        """Return the weighted mean target of each node."""
        return np.divide(
            self.sums.real,
            self.sums.imag,
            out=np.zeros(len(self.sums)),
            where=self.sums.imag > 0,
        )

    def finished(
        self,
        bin_edges: np.ndarray,
        leaf_counts: np.ndarray,
        scale: float,
        predictions: np.ndarray,
    ) -> dict:
        """Export in bundle format with per-split ``gain``. As in Spark ML, merge sibling leaves that predict alike."""
        feature, left, cover, predictions = (
            array.tolist()
            for array in (self.feature, self.left, leaf_counts, predictions)
        )
        keep_mask = np.ones(len(left), bool)
        for node in np.flatnonzero(self.feature != LEAF)[::-1].tolist():
            left_child = left[node]
            right_child = left[node] + 1
            cover[node] = cover[left_child] + cover[right_child]
            if (
                feature[left_child] == feature[right_child] == LEAF
                and predictions[left_child] == predictions[right_child]
            ):
                (
                    feature[node],
                    predictions[node],
                    keep_mask[left_child],
                    keep_mask[right_child],
                ) = (LEAF, predictions[left_child], False, False)
        is_split = np.array(feature) != LEAF
        left_child = (keep_mask.cumsum() - 1)[self.left]
        fields = {
            "feature": np.array(feature),
            "threshold": np.where(is_split, bin_edges[self.feature, self.cut], 0.0),
            "left": np.where(is_split, left_child, LEAF),
            "right": np.where(is_split, left_child + 1, LEAF),
            "value": scale * self.means(),
            "cover": np.array(cover, float),
            "gain": np.where(is_split, self.gain, 0.0),
        }
        return {name: values[keep_mask] for name, values in fields.items()}


def _create_leaves(start: int, sums: np.ndarray) -> tuple[np.ndarray, ...]:
    count = len(sums)
    return (
        np.full(count, LEAF),
        np.full(count, BINS - 1, np.uint8),
        start + np.arange(count),
        sums,
        np.zeros(count),
    )

"""A tree ensemble stored as flat arrays and traversed one tree at a time, vectorised over a batch of stays.

Value matrices have one row per feature and one column per stay. Leaf values are added in the same order for every
stay, so identical stays get exactly equal sums.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from wardlight.operators.bundles import LEAF

# Sized so that one tree and one batch of feature values fit in the CPU cache together.
_STAYS_PER_BATCH = 2500


@dataclass(frozen=True)
class Ensemble:
    """The nodes of all trees, globally indexed. ``children`` has left and right columns; a leaf points to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    depth: int

    @classmethod
    def of(cls, trees: Sequence[Mapping[str, Sequence]]) -> "Ensemble":
        """Concatenate the trees of a bundle into one ensemble."""
        feature, threshold, left, right, value, cover = (
            np.concatenate([tree[field] for tree in trees])
            for field in ("feature", "threshold", "left", "right", "value", "cover")
        )
        sizes = [len(tree["feature"]) for tree in trees]
        roots = np.cumsum(sizes) - sizes
        children = np.where(
            feature == LEAF,
            np.arange(len(feature)),
            np.repeat(roots, sizes) + [left, right],
        ).T.copy()
        depth, frontier = 0, roots
        while len(frontier := frontier[feature[frontier] != LEAF]):
            depth = depth + 1
            frontier = np.unique(children[frontier])
            if depth > max(sizes):
                raise ValueError(
                    "A tree of the model leads back to one of its own nodes"
                )
        return cls(roots, feature, threshold, children, value, cover, depth)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return each stay's sum of leaf values across all trees."""
        return self.sums_with_one_swapped(values, values, [])[0]

    def sums_with_one_swapped(
        self, values: np.ndarray, replacements: np.ndarray, positions: Sequence[int]
    ) -> np.ndarray:
        """Return a row of baseline ``sums``, then one row per position with that feature taken from ``replacements``.

        A tree is re-traversed only from the node where the swapped feature changes a stay's decision path.
        """
        results = np.empty((1 + len(positions), values.shape[1]))
        output_rows = [-1, *positions]
        for start in range(0, values.shape[1], _STAYS_PER_BATCH):
            batch = slice(start, start + _STAYS_PER_BATCH)
            ranks = self._ranks(values[:, batch])
            replacement_ranks = (
                self._ranks(replacements[:, batch]) if positions else None
            )
            offsets = self.feature * ranks.shape[1]
            sums = np.zeros((1 + len(ranks) if positions else 1, ranks.shape[1]))
            for root in self.roots:
                leaves, swap_indices, alt_leaves = self._walk(
                    root, offsets, ranks, replacement_ranks
                )
                alt_sums = sums.take(swap_indices, mode="clip") + self.value.take(
                    alt_leaves, mode="clip"
                )
                sums += self.value.take(leaves)
                # If a feature changes a stay's path at several nodes, only the first applies, so write in reverse.
                sums.put(swap_indices[::-1], alt_sums[::-1], mode="clip")
            results[:, batch] = sums[output_rows]
        return results

    @cached_property
    def _steps(self) -> tuple[dict[int, np.ndarray], np.ndarray]:
        """The sorted distinct thresholds of each feature, and the index of each node's threshold among them."""
        thresholds_by_feature = {}
        cuts = np.zeros(len(self.feature), int)
        for position in np.unique(self.feature[self.feature != LEAF]).tolist():
            node_mask = self.feature == position
            thresholds_by_feature[position], cuts[node_mask] = np.unique(
                self.threshold[node_mask], return_inverse=True
            )
        # Give leaves a cut that no rank can exceed.
        cuts[self.feature == LEAF] = cuts.max() + 1
        return thresholds_by_feature, cuts.astype(np.min_scalar_type(cuts.max()))

    def _ranks(self, values: np.ndarray) -> np.ndarray:
        """Count the feature's thresholds below each value. Traversal needs only this rank, which usually fits uint8."""
        thresholds_by_feature, cuts = self._steps
        ranks = np.zeros(values.shape, cuts.dtype)
        for position, thresholds in thresholds_by_feature.items():
            ranks[position] = thresholds.searchsorted(
                np.fmax(values[position], -np.inf)
            )
        return ranks

    def _walk(
        self,
        root: int,
        offsets: np.ndarray,
        ranks: np.ndarray,
        replacement_ranks: np.ndarray | None,
    ) -> tuple[np.ndarray, ...]:
        """Return each stay's leaf, the flat indices of replacements that change a path, and the leaves they reach."""
        cuts = self._steps[1]
        stays = np.arange(ranks.shape[1])
        nodes = np.full(ranks.shape[1], root)
        flat_indices, branches = np.empty((2, self.depth, len(stays)), np.intp)
        diverges = np.zeros(flat_indices.shape, bool)
        for level in range(self.depth):
            np.add(offsets.take(nodes, mode="clip"), stays, out=flat_indices[level])
            cut = cuts.take(nodes, mode="clip")
            goes_right = ranks.take(flat_indices[level], mode="clip") > cut
            if replacement_ranks is not None:
                np.not_equal(
                    goes_right,
                    replacement_ranks.take(flat_indices[level], mode="clip") > cut,
                    out=diverges[level],
                )
            nodes = self.children.take(
                np.add(nodes + nodes, goes_right, out=branches[level]), mode="clip"
            )

        divergences = np.flatnonzero(diverges)
        swap_indices = flat_indices.take(divergences, mode="clip")
        diverged_stays = divergences - divergences // len(stays) * len(stays)
        alt_nodes = self.children.take(
            branches.take(divergences, mode="clip") ^ 1, mode="clip"
        )
        # Alternative paths are ordered by the level where they diverge, so those still active form a prefix.
        for n_active in filter(
            None,
            divergences.searchsorted(
                len(stays) * np.arange(self.depth - 1, 0, -1)
            ).tolist(),
        ):
            alt_indices = (
                offsets.take(alt_nodes[:n_active], mode="clip")
                + diverged_stays[:n_active]
            )
            alt_ranks = ranks.take(alt_indices, mode="clip")
            to_replace = np.flatnonzero(alt_indices == swap_indices[:n_active])
            alt_ranks[to_replace] = replacement_ranks.take(
                swap_indices.take(to_replace)
            )
            goes_right = alt_ranks > cuts.take(alt_nodes[:n_active], mode="clip")
            self.children.take(
                alt_nodes[:n_active] + alt_nodes[:n_active] + goes_right,
                out=alt_nodes[:n_active],
                mode="clip",
            )
        return nodes, swap_indices, alt_nodes

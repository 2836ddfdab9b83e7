"""Run-length index (r-index) over one block of passages, built within a single task.

The Burrows-Wheeler transform (BWT) is run-length encoded, and the suffix array is sampled only at both ends of each run
(Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs bounded space", 2020).
Duplicate passages lengthen existing runs without adding new ones, so the cost is independent of the number of copies.
"""

from dataclasses import dataclass

import numpy as np

from wardlight.llm.batches import (
    Texts,
    lengths_to_offsets,
    run_start_mask,
    segment_indices,
)

# The sort key packs two ranks and a position into one 64-bit integer.
_POSITION_BITS = 21
MAX_BYTES = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class RunLengthIndex:
    """Run ``i`` covers rows ``run_bounds[i]`` to ``run_bounds[i + 1]`` of the suffix array over all copies.

    The LF mapping (one byte backwards) maps the whole run to the rows starting at ``targets[i]``. There, its first
    suffix shares a prefix of ``above[i]`` bytes with the previous row, and its last ``below[i]`` bytes with the next.
    """

    run_bounds: np.ndarray
    targets: np.ndarray
    above: np.ndarray
    below: np.ndarray
    passage_bounds: np.ndarray
    # Row of the empty suffix in the first copy of each passage.
    end_rows: np.ndarray

    @classmethod
    def build(cls, passages: Texts, copy_counts: np.ndarray) -> "RunLengthIndex":
        """Build an index over ``copy_counts[i]`` copies of each passage ``i``. Requires at least one passage."""
        if len(passages.data) + len(passages) > MAX_BYTES:
            raise ValueError(f"A block may hold at most {MAX_BYTES} bytes")
        # Symbol 1 terminates each passage, and 0 is the padding after the last one.
        symbols = np.insert(passages.data.astype(np.int16) + 2, passages.bounds[1:], 1)
        offsets = passages.bounds + np.arange(len(passages.bounds))
        passage_idx = segment_indices(offsets)
        suffixes, ranks = _sort_suffixes(symbols)
        rows = lengths_to_offsets(copy_counts[passage_idx[suffixes]])

        bwt = symbols[suffixes - 1]
        run_offsets = np.append(np.flatnonzero(run_start_mask(bwt)), len(suffixes))
        run_bounds = rows[run_offsets]
        first_samples = suffixes[run_offsets[:-1]] - 1
        last_samples = suffixes[run_offsets[1:] - 1] - 1

        target_order = bwt[run_offsets[:-1]].argsort(kind="stable")
        targets, lcp_above, lcp_below = np.zeros((3, len(target_order)), np.int64)
        targets[target_order] = lengths_to_offsets(np.diff(run_bounds)[target_order])[
            :-1
        ]
        prev_runs = target_order[:-1]
        next_runs = target_order[1:]
        suffix_lengths = offsets[passage_idx + 1] - 1 - np.arange(len(symbols))
        lcp_below[prev_runs] = lcp_above[next_runs] = _common_prefix_lengths(
            symbols, suffix_lengths, last_samples[prev_runs], first_samples[next_runs]
        )
        return cls(
            run_bounds,
            targets,
            lcp_above,
            lcp_below,
            passages.bounds,
            rows[ranks[offsets[1:] - 1]],
        )

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte position, the length of the longest substring starting there that also occurs elsewhere.

        All passages are scanned backwards in lockstep. A suffix's longest match is with an adjacent row. Within a run,
        that row is preceded by the same byte, so the match grows by one; at a run boundary the sampled LCP is used.
        """
        sizes = np.diff(self.passage_bounds)
        longest_first = np.argsort(-sizes)
        rows = self.end_rows[longest_first]
        ends = self.passage_bounds[1:][longest_first]
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        lengths = np.zeros(self.passage_bounds[-1], np.int64)
        for step, n_active in enumerate(
            np.searchsorted(-sizes[longest_first], -np.arange(sizes.max())), 1
        ):
            rows = rows[:n_active]
            run_idx = segment_indices(self.run_bounds, rows)
            offset_in_run = rows - self.run_bounds[run_idx]
            lcp_above = np.where(
                offset_in_run == 0, self.above[run_idx], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                rows + 1 == self.run_bounds[run_idx + 1],
                self.below[run_idx],
                lcp_below[:n_active] + 1,
            )
            rows = self.targets[run_idx] + offset_in_run
            lengths[ends[:n_active] - step] = np.maximum(lcp_above, lcp_below)
        return lengths


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only the suffixes that are still tied."""
    size, prefix_length = len(symbols), 4
    padded = np.append(symbols, np.zeros(prefix_length, np.int64))
    keys = sum(
        padded[offset : offset + size] << 9 * (prefix_length - 1 - offset)
        for offset in range(prefix_length)
    )
    suffixes = np.arange(size)
    ranks = np.full(size + 1, -1)
    rows = starts = np.arange(size)
    while len(rows):
        packed = np.sort(keys << _POSITION_BITS | starts)
        starts = packed & MAX_BYTES
        is_group_start = run_start_mask(packed >> _POSITION_BITS)
        group_ranks = np.maximum.accumulate(rows * is_group_start)
        suffixes[rows], ranks[starts] = starts, group_ranks
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        rows, starts = rows[tied], starts[tied]
        keys = (
            group_ranks[tied] << _POSITION_BITS
            | ranks[np.minimum(starts + prefix_length, size)] + 1
        )
        prefix_length *= 2
    return suffixes, ranks[:-1]


def _common_prefix_lengths(
    symbols: np.ndarray, suffix_lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length for each pair of suffix positions, up to the passage end, comparing eight bytes at a time."""
    data = np.append(symbols.astype(np.uint8), np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(symbols), "<u8", data, strides=(1,)).copy()
    limits = np.minimum(suffix_lengths[left], suffix_lengths[right])
    lengths = np.zeros(len(left), np.int64)
    active_pairs, offset = np.flatnonzero(limits), 0
    while len(active_pairs):
        diff_bits = (
            uint64_windows[left[active_pairs] + offset]
            ^ uint64_windows[right[active_pairs] + offset]
        )
        lengths[active_pairs] += np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
        offset += 8
        active_pairs = active_pairs[(diff_bits == 0) & (limits[active_pairs] > offset)]
    return np.minimum(lengths, limits)

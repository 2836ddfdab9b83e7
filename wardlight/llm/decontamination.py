"""Detect benchmark passages in training documents, and remove the passages or the documents.

The benchmark's normalised word n-grams are broadcast as a hash index. Each task slides a window over the words of its
documents, looks up every window by hash and verifies matches word by word. The corpus is never shuffled.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import (
    Texts,
    Words,
    run_start_mask,
    list_array,
    map_text_batches,
    segment_indices,
    concat_ranges,
    scramble,
    broadcast_with_code,
    window_hashes,
)
from wardlight.llm.columns import remove_byte_spans, merge_spans, unpack_row, pack_row
from wardlight.llm.tables import materialise
from wardlight.operators.ordering import running_totals

WINDOW_WORDS = 10
# Maximum benchmark text per broadcast, which may be exceeded by one item. The hash index is about six times as large.
BROADCAST_BYTES = 16 << 20

# Words consist of ASCII letters, ASCII digits and any non-ASCII bytes.
_WORD_BYTES = np.array(
    [
        byte > 127 or chr(byte) in string.ascii_letters + string.digits
        for byte in range(256)
    ]
)
_MATCH_SCHEMA = "n_words bigint, hits array<struct<first_word int, end_word int, start int, end int>>, item_ids array<string>"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_size: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words of each document that are covered by a matching benchmark window.

    ``benchmark_df`` has ``item_id`` and ``text``. A window is ``window_size`` consecutive words of an item, or the
    whole item if it is shorter; ASCII case, spacing and ASCII punctuation are ignored. A benchmark larger than
    ``broadcast_bytes`` is processed in blocks, with one pass over the corpus per block.

    Adds ``n_words``, ``n_hit``, ``hits`` (maximal runs of matched words, with word and byte bounds), ``item_ids`` (the
    distinct matched items, sorted as strings) and ``contaminated``. Rows are evaluated independently, including
    duplicates. A null or empty document or item has no words. An item with a null id can match but is not listed.
    """
    matches_df = docs_df.select(pack_row())
    for block_id, block in enumerate(
        _iter_benchmark_blocks(benchmark_df, broadcast_bytes)
    ):
        index_bc = broadcast_with_code(
            docs_df.sparkSession, _BenchmarkWindowIndex(block, window_size)
        )
        scan = map_text_batches(
            lambda texts, index_bc=index_bc: index_bc.value.scan(texts),
            _MATCH_SCHEMA,
            "row.text",
        )
        if block_id == 0:
            matches_df = matches_df.withColumn("found", scan)
        else:
            # Materialise the earlier passes so that only one hash index is in use at a time.
            matches_df = (
                materialise(matches_df)
                .withColumn("more", scan)
                .select("row", _merge_matches("found", "more").alias("found"))
            )
    hits = F.col("found.hits")
    n_hit = F.aggregate(
        hits,
        F.lit(0).cast("bigint"),
        lambda acc, hit: acc + hit["end_word"] - hit["first_word"],
    )
    return unpack_row(
        matches_df,
        F.col("found")
        .withField("n_hit", n_hit)
        .withField("contaminated", F.size(hits) > 0),
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents that contain no benchmark window, unchanged. Null and empty texts are kept."""
    return (
        _mark_contamination(docs_df, benchmark_df, window_size)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return all documents with every run of matched words removed from ``text``. A null text stays null."""
    clean_text = remove_byte_spans(F.col("text"), F.col("hits")).cast("string")
    return unpack_row(
        _mark_contamination(docs_df, benchmark_df, window_size),
        F.struct(F.when(F.col("text").isNotNull(), clean_text).alias("text")),
    )


def _mark_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window_size: int
) -> DataFrame:
    return find_contamination(
        docs_df.select(pack_row(), "text"), benchmark_df, window_size
    )


def _iter_benchmark_blocks(benchmark_df: DataFrame, limit: int) -> Iterator[pa.Table]:
    """Yield the benchmark in one or more blocks, each of at most ``limit`` bytes plus one item."""
    items_df = benchmark_df.select(F.col("item_id").cast("string"), "text").filter(
        F.col("text").isNotNull()
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= limit:
        yield items_df.toArrow()
        return
    cumulative_df = running_totals(
        items_df.distinct(), [], ["item_id", "text"], {"through": item_bytes}
    )
    blocks_df = materialise(
        cumulative_df.select(
            "item_id", "text", F.floor((F.col("through") - 1) / limit).alias("block")
        )
    )
    for block_id in range((total_bytes - 1) // limit + 1):
        yield blocks_df.filter(F.col("block") == block_id).toArrow()


def _merge_matches(current: str, other: str) -> Column:
    """Merge a document's match structs from two passes."""
    hits = merge_spans(
        F.concat(f"{current}.hits", f"{other}.hits"),
        ("first_word", "start"),
        ("end_word", "end"),
    )
    item_ids = F.sort_array(F.array_union(f"{current}.item_ids", f"{other}.item_ids"))
    return F.struct(
        f"{current}.n_words", hits.alias("hits"), item_ids.alias("item_ids")
    )


def _normalised_words(texts: Texts) -> Words:
    return texts.lower().words(_WORD_BYTES)


@dataclass(frozen=True)
class _Windows:
    """The distinct benchmark windows of one length, sorted by hash, with the items that contain each."""

    length: int
    hashes: np.ndarray
    starts: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    # Mask of non-empty hash buckets, used as a prefilter that rejects most lookups.
    occupied: np.ndarray
    shift: int

    @classmethod
    def build(
        cls, codes: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ) -> "_Windows":
        hashes = window_hashes(scramble(codes), length)[starts]
        order = np.lexsort(
            [*(codes[starts + offset] for offset in range(length)), hashes]
        )
        hashes, starts, items = hashes[order], starts[order], items[order]
        unique_idx = np.flatnonzero(
            np.any(
                [run_start_mask(codes[starts + offset]) for offset in range(length)],
                axis=0,
            )
        )
        bits = max(len(unique_idx).bit_length() + 2, 20)
        occupied = np.zeros(1 << bits, bool)
        occupied[hashes >> 64 - bits] = True
        return cls(
            length,
            hashes[unique_idx],
            starts[unique_idx],
            np.append(unique_idx, len(order)),
            items,
            occupied,
            64 - bits,
        )

    def occurrences(
        self, codes: np.ndarray, bounds: np.ndarray, benchmark_codes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start positions and window ids of the matches in ``codes`` that do not cross ``bounds``."""
        hashes = window_hashes(scramble(codes), self.length)
        positions = np.flatnonzero(self.occupied[hashes >> self.shift])
        positions = positions[
            positions + self.length <= bounds[segment_indices(bounds, positions) + 1]
        ]
        low = self.hashes.searchsorted(hashes[positions])
        high = self.hashes.searchsorted(hashes[positions], "right")
        positions = np.repeat(positions, high - low)
        window_ids = concat_ranges(low, high - low)
        for offset in range(self.length):
            is_match = (
                codes[positions + offset]
                == benchmark_codes[self.starts[window_ids] + offset]
            )
            positions = positions[is_match]
            window_ids = window_ids[is_match]
        return positions, window_ids


class _BenchmarkWindowIndex:
    """An index of the windows in a block of benchmark items. Words are dictionary-encoded per block."""

    def __init__(self, items: pa.Table, window_size: int) -> None:
        self.item_ids = items["item_id"].combine_chunks().unique().drop_null().sort()
        item_idx = (
            pc.index_in(items["item_id"], value_set=self.item_ids)
            .fill_null(-1)
            .to_numpy()
        )
        words = _normalised_words(Texts.of(items["text"].combine_chunks()))
        encoded = words.spellings.to_arrow().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

        word_counts = np.diff(words.bounds)
        window_lengths = np.minimum(word_counts, window_size)
        self.by_length = []
        for length in np.unique(window_lengths[window_lengths > 0]).tolist():
            row_idx = np.flatnonzero(window_lengths == length)
            window_counts = word_counts[row_idx] - length + 1
            starts = concat_ranges(words.bounds[row_idx], window_counts)
            self.by_length.append(
                _Windows.build(
                    self.codes,
                    starts,
                    np.repeat(item_idx[row_idx], window_counts),
                    length,
                )
            )

    def scan(self, texts: Texts) -> dict[str, object]:
        words = _normalised_words(texts)
        codes = (
            pc.index_in(words.spellings.to_arrow(), value_set=self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        hit_mask = np.zeros(len(codes), bool)
        text_item_pairs = [np.zeros(0, np.int64)]
        for windows in self.by_length:
            positions, window_ids = windows.occurrences(codes, words.bounds, self.codes)
            for offset in range(windows.length):
                hit_mask[positions + offset] = True
            text_idx, window_ids = np.divmod(
                np.unique(segment_indices(words.bounds, positions) << 32 | window_ids),
                1 << 32,
            )
            item_counts = (
                windows.item_bounds[window_ids + 1] - windows.item_bounds[window_ids]
            )
            item_idx = windows.items[
                concat_ranges(windows.item_bounds[window_ids], item_counts)
            ]
            text_item_pairs.append(
                (np.repeat(text_idx, item_counts) << 32 | item_idx)[item_idx >= 0]
            )
        text_idx, item_idx = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 1 << 32
        )
        return {
            "n_words": np.diff(words.bounds),
            "hits": _find_hit_spans(texts, words, np.flatnonzero(hit_mask)),
            "item_ids": list_array(
                text_idx.searchsorted(np.arange(len(texts) + 1)),
                self.item_ids.take(item_idx),
            ),
        }


def _find_hit_spans(texts: Texts, words: Words, hit_idx: np.ndarray) -> pa.Array:
    """Return, for each text, the maximal runs of consecutive word indices in ``hit_idx``."""
    text_idx = segment_indices(words.bounds, hit_idx)
    is_run_start = run_start_mask(text_idx) | run_start_mask(
        hit_idx - np.arange(len(hit_idx))
    )
    first_word = hit_idx[is_run_start]
    last_word = hit_idx[np.roll(is_run_start, -1)]
    text_idx = text_idx[is_run_start]
    word_base = words.bounds[text_idx]
    byte_base = texts.bounds[text_idx]
    fields = {
        "first_word": first_word - word_base,
        "end_word": last_word + 1 - word_base,
        "start": words.starts[first_word] - byte_base,
        "end": words.ends[last_word] - byte_base,
    }
    spans = pa.StructArray.from_arrays(
        [values.astype(np.int32) for values in fields.values()], list(fields)
    )
    return list_array(first_word.searchsorted(words.bounds), spans)

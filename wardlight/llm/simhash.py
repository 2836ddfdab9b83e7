"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If the 64 bits are split into ``d + 3`` blocks, fingerprints within Hamming distance ``d`` match on at least three
(Manku, Jain and Das Sarma, WWW 2007). Distinct fingerprints are bucketed on every combination of three blocks, and the
candidates are verified by Hamming distance. Oversized buckets are split the same way on their remaining bits, which
bounds the group size per task without losing any match. Buckets emit a spanning forest rather than all pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wardlight.llm.batches import (
    Texts,
    lengths_to_offsets,
    map_text_batches,
    segment_indices,
    concat_ranges,
)
from wardlight.llm.columns import DOC_KEY_COLUMNS, doc_key_columns, pack_row
from wardlight.llm.components import connected_components
from wardlight.llm.tables import skew_join, materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Maximum number of fingerprints in a bucket that is compared pairwise.
BUCKET_SIZE = 256

_HASH_SEED = 42
_ALL_BITS = (1 << 64) - 1


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id``, the lowest id in the connected component.

    Words are split on ASCII whitespace, with A to Z lowercased. A fingerprint bit is set if it is set in more than half
    of the XXH64 hashes of the text's shingles, duplicates included; a text shorter than a shingle counts as one.
    Fingerprints are connected if they differ in at most ``max_distance`` bits.

    Returns one row per input row, including duplicates, and ignores other columns. Null, empty and blank texts have
    fingerprint 0, which is matched like any other. ``component_id`` is null if no document in the group has an id.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members = _assign_components(fingerprints, max_distance)
    components = materialise(
        members.groupBy("root").agg(F.min("first")["doc_id"].alias("component_id"))
    )
    labels = materialise(
        members.join(components, "root").select("fingerprint", "component_id")
    )
    labelled_df = skew_join(
        fingerprints.select("doc_id", "fingerprint"), labels, "fingerprint"
    )
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each group from ``near_duplicate_groups``, keeping the row with the lowest id unchanged.

    Null ids sort last, and different texts with the same id are ordered by hash. Among rows with the same id and text,
    an arbitrary one is kept. All texts with no words belong to one group.
    """
    members = _assign_components(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    canonical_keys = (
        members.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    distinct_df = docs.select(pack_row(), *doc_key_columns()).dropDuplicates(
        DOC_KEY_COLUMNS
    )
    return distinct_df.join(
        canonical_keys.hint("shuffle_hash"), DOC_KEY_COLUMNS
    ).select("row.*")


def block_masks(fixed_mask: int, max_distance: int, agreeing: int) -> list[int]:
    """Build masks so that values equal on ``fixed_mask`` and within ``max_distance`` bits match on at least one.

    Each adds ``agreeing`` of the ``max_distance + agreeing`` blocks of free bits. Masks are signed 64-bit integers.
    """
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    num_blocks = max_distance + agreeing
    blocks = [sum(free_bits[i::num_blocks]) for i in range(num_blocks)]
    masks = {
        fixed_mask & _ALL_BITS | sum(selected)
        for selected in combinations(blocks, agreeing)
    }
    return sorted(mask - (mask >> 63 << 64) for mask in masks)


def find_near_duplicate_edges(
    df: DataFrame, max_distance: int = MAX_DISTANCE, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``node`` to ``other`` edges that give the same connected components as all near-duplicate pairs.

    ``df`` must be materialised and contain distinct fingerprints.
    """

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_spanning_forest(batch["members"], max_distance) for batch in batches)

    def refine_masks(masks: pa.Array) -> pa.Array:
        encoded = masks.dictionary_encode()
        refined = [
            block_masks(mask, max_distance, 1)
            for mask in encoded.dictionary.to_pylist()
        ]
        return pa.array(refined, pa.list_(pa.int64())).take(encoded.indices)

    # A bucket above this size has more than max_distance free bits, so splitting it always fixes another bit.
    bucket_size = max(bucket_size, 2**max_distance)
    bucket_cols, buckets = ["mask", "bits"], []
    masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in block_masks(0, max_distance, 3))
    )
    while not buckets or not df.isEmpty():
        keyed_df = df.select("fingerprint", F.explode(masks).alias("mask"))
        keyed_df = keyed_df.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_counts = materialise(
            keyed_df.groupBy(*bucket_cols).count().filter(F.col("count") > 1)
        )
        candidates = materialise(
            keyed_df.join(bucket_counts.hint("shuffle_hash"), bucket_cols)
        )
        small_buckets = candidates.filter(F.col("count") <= bucket_size).groupBy(
            *bucket_cols
        )
        buckets.append(
            small_buckets.agg(
                F.sort_array(F.collect_list("fingerprint")).alias("members")
            ).select("members")
        )
        df, masks = candidates.filter(F.col("count") > bucket_size), F.arrow_udf(
            refine_masks, "array<bigint>"
        )("mask")
    return (
        reduce(DataFrame.union, buckets)
        .distinct()
        .mapInArrow(verify_candidates, "node bigint, other bigint")
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    hashed = map_text_batches(
        lambda texts: {"fingerprint": _simhash(texts, shingle_words)},
        "fingerprint bigint",
    )
    return materialise(
        docs.select(
            "doc_id", *doc_key_columns(), hashed["fingerprint"].alias("fingerprint")
        )
    )


def _assign_components(df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and its component's ``root`` fingerprint."""
    distinct_df = materialise(
        df.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first")
        )
    )
    roots = connected_components(find_near_duplicate_edges(distinct_df, max_distance))
    joined_df = distinct_df.join(roots, F.col("fingerprint") == F.col("node"), "left")
    return materialise(
        joined_df.select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
    )


def _simhash(texts: Texts, shingle_words: int) -> np.ndarray:
    words = texts.lower().words()
    buffer = np.insert(
        words.spellings.data, words.spellings.bounds[1:], ord(" ")
    ).tobytes()
    word_starts = words.spellings.bounds + np.arange(len(words.spellings.bounds))

    word_counts = np.diff(words.bounds)
    widths = np.minimum(word_counts, shingle_words)
    num_shingles = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts, text_idx = concat_ranges(words.bounds[:-1], num_shingles), segment_indices(
        lengths_to_offsets(num_shingles)
    )
    spans = zip(
        memoryview(word_starts[starts]),
        memoryview(word_starts[starts + widths[text_idx]] - 1),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], _HASH_SEED) for start, end in spans),
        "<u8",
        len(starts),
    )

    # Building a histogram for each nibble is much cheaper than unpacking every bit.
    nibble_bits = np.arange(16)[:, None] >> np.arange(4) & 1
    hashes, text_idx = hashes.view(np.int64), text_idx << 4
    bit_counts = [
        np.bincount(text_idx | hashes >> shift & 15, minlength=16 * len(texts)).reshape(
            -1, 16
        )
        @ nibble_bits
        for shift in range(0, 64, 4)
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > num_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _spanning_forest(buckets: pa.Array, max_distance: int) -> pa.RecordBatch:
    """Compare fingerprints pairwise within each bucket, and link each to the minimum of its component in this batch."""
    fingerprints = buckets.flatten().to_numpy()
    bounds = lengths_to_offsets(buckets.value_lengths().to_numpy())
    bits = fingerprints.view(np.uint64)
    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    indices = np.arange(len(fingerprints))
    remaining_in_bucket = bounds[segment_indices(bounds) + 1] - indices - 1
    for offset in range(1, remaining_in_bucket.max(initial=0) + 1):
        indices = indices[remaining_in_bucket[indices] >= offset]
        matches = indices[
            np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
        ]
        roots = _union_components(roots, node_idx[matches], node_idx[matches + offset])
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components of each ``src`` and ``dst`` pair in a union-find forest with fully compressed paths."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src, dst = src[is_disjoint], dst[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots

"""Sequence packing: pack tokenised documents into fixed-length sequences, keeping similar documents adjacent.

Each document's bag of tokens is reduced to a few dimensions by a hash-based random projection. A Hilbert curve maps
the resulting point to a locality-preserving sort key. Documents are range-sorted by that key, concatenated, and split
at sequence boundaries, so only the last sequence needs padding. The sort shuffles only keys and lengths; the tokens
are computed once and shuffled once.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import (
    CHUNK_BYTES,
    Texts,
    lengths_to_offsets,
    map_text_batches,
    segment_indices,
    broadcast_factory,
    concat_ranges,
    scramble,
)
from wardlight.llm.columns import DOC_KEY_COLUMNS, doc_key_columns
from wardlight.llm.tables import materialise
from wardlight.llm.vocabularies import TextEncoder
from wardlight.operators.ordering import running_totals

SEQUENCE_LENGTH = 2048

_ID_TYPE = np.dtype("<u4")
_TOKENISED_SCHEMA = "ids binary, doc_tokens bigint, curve_key bigint"
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "curve_key bigint, ids binary"
)


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    dimensions: int = 4,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document piece. ``end_id`` is appended to each document.

    A piece covers ``length`` tokens from position ``start`` of document ``doc_id``, which has ``doc_tokens`` in total.
    It is located at ``offset`` in sequence ``sequence_id``, and ``ids`` holds its token ids as little-endian uint32.
    ``curve_key`` is the document's Hilbert index; ties are broken by id (nulls last), then by a hash of the text.

    A null or empty text yields only ``end_id``. Duplicate rows are packed separately, and other columns are ignored.
    """
    definition = Path(tokenizer_path).read_bytes()
    tokeniser = broadcast_factory(
        docs_df.sparkSession, _Tokeniser, definition, end_id, dimensions
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, ids in Texts.of(batch["ids"]).chunks(CHUNK_BYTES):
                yield _split_at_sequence_boundaries(
                    batch.slice(first_row, len(ids)), ids.data, sequence_length
                )

    tokens = map_text_batches(
        lambda texts: tokeniser.value.tokenise(texts), _TOKENISED_SCHEMA
    ).alias("tokens")
    tokenised_df = docs_df.select(
        F.col("doc_id").cast("bigint"), *doc_key_columns(), tokens
    )
    tokenised_df = materialise(
        tokenised_df.select(
            "doc_id",
            *DOC_KEY_COLUMNS,
            "tokens.*",
            F.monotonically_increasing_id().alias("row"),
        )
    )

    sort_keys = ["curve_key", *DOC_KEY_COLUMNS, "row"]
    totals_df = running_totals(
        tokenised_df.select(*sort_keys, "doc_tokens"),
        [],
        sort_keys,
        {"through": F.col("doc_tokens")},
    )
    offsets_df = totals_df.select(
        "row", (F.col("through") - F.col("doc_tokens")).alias("before")
    )
    return (
        tokenised_df.drop(*DOC_KEY_COLUMNS)
        .join(offsets_df.hint("shuffle_hash"), "row")
        .mapInArrow(split_documents, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``n_tokens`` before padding, and the start ``offsets`` of its pieces.

    A short sequence is padded with ``pad_id``, unless its length is a power of two.
    """
    grouped_df = pieces_df.groupBy("sequence_id").agg(
        F.sort_array(
            F.collect_list(F.struct("offset", F.col("ids").cast("string").alias("ids")))
        ).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(pad_id.to_bytes(_ID_TYPE.itemsize, "little").hex()),
            pad_length.cast("int"),
        )
    )
    ids = F.concat(F.array_join("pieces.ids", "").cast("binary"), padding)
    return grouped_df.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell. ``cells`` has one row per axis and ``bits`` bits per coordinate.

    Uses the algorithm from Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            reflect = axis >> level & 1 == 1
            swap_mask = np.where(reflect, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(reflect, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code. Decode it by XORing each bit with the previous output bit.
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


class _Tokeniser:
    """Computes each document's token ids (stored as uint16 if the vocabulary fits) and Hilbert index."""

    def __init__(self, definition: bytes, end_id: int, dimensions: int) -> None:
        self.encoder = TextEncoder(definition)
        self.end_id = end_id
        self.stored_type = (
            np.dtype("<u2")
            if max(self.encoder.size - 1, end_id) < 1 << 16
            else _ID_TYPE
        )
        # Hash-based projection matrix with one entry per axis and token, of mean 0 and variance 1.
        uniform = scramble(np.arange(dimensions * self.encoder.size)) / 2**64
        self.directions = np.sqrt(12) * (uniform - 0.5).reshape(dimensions, -1)

    def tokenise(self, texts: Texts) -> dict[str, object]:
        ids, offsets = self.encoder.encode(texts)
        terminated_ids = np.insert(
            ids.astype(self.stored_type), offsets[1:], self.end_id
        )
        sizes = np.diff(offsets) + 1
        keys = _curve_keys(ids, offsets, self.directions)
        return {
            "ids": _ids_to_binary(terminated_ids, sizes),
            "doc_tokens": sizes,
            "curve_key": keys,
        }


def _curve_keys(
    ids: np.ndarray, offsets: np.ndarray, directions: np.ndarray
) -> np.ndarray:
    sizes = np.diff(offsets)
    pairs, counts = np.unique(segment_indices(offsets) << 32 | ids, return_counts=True)
    text_idx = pairs >> 32
    token_ids = pairs & 0xFFFFFFFF
    # The square roots of the relative frequencies form a unit vector, so its projections are roughly standard normal.
    weights = np.sqrt(counts / sizes[text_idx])
    points = np.array(
        [
            np.bincount(text_idx, weights * direction.take(token_ids), len(sizes))
            for direction in directions
        ]
    )
    bits = min(63 // len(directions), 31)
    uniform_points = (1 + np.tanh(0.85 * points)) / 2
    return hilbert_keys(uniform_points * ((1 << bits) - 1), bits)


def _ids_to_binary(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return (
        Texts(ids.view(np.uint8), lengths_to_offsets(sizes) * ids.itemsize)
        .to_arrow()
        .cast(pa.binary())
    )


def _split_at_sequence_boundaries(
    docs: pa.RecordBatch, id_bytes: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    """Split documents at every multiple of ``sequence_length``. ``before`` is each document's global token offset."""
    doc_starts = docs["before"].to_numpy()
    sizes = docs["doc_tokens"].to_numpy()
    ids = id_bytes.view(f"<u{len(id_bytes) // sizes.sum()}")
    first_sequence_ids = doc_starts // sequence_length
    piece_counts = (doc_starts + sizes - 1) // sequence_length - first_sequence_ids + 1
    doc_idx = segment_indices(lengths_to_offsets(piece_counts))
    sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_length)
    lengths = (
        np.minimum((doc_starts + sizes)[doc_idx], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": lengths,
            "doc_tokens": sizes[doc_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "curve_key": docs["curve_key"].take(doc_idx),
            "ids": _ids_to_binary(ids.astype(_ID_TYPE), lengths),
        }
    )

"""Exact substring deduplication: remove every long repeated byte string, using run-length indexes.

The corpus is too large for one task to index, so it is partitioned without losing matches. Each window of the minimum
length has an anchor (a minimizer): the minimum hash of its shorter substrings. Equal windows have equal anchors, and
consecutive windows with the same anchor form a passage. Passages whose anchor occurs only once cannot match; the rest
are deduplicated with a copy count and partitioned by anchor. Each task builds run-length indexes of its passages,
streams their matching statistics and marks the long matches. The passages of a hot anchor span several indexes, so
they are split again, using longer anchors, to find matches across those indexes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import (
    Texts,
    lengths_to_offsets,
    run_start_mask,
    reduce_windows,
    list_array,
    segment_indices,
    concat_ranges,
    scramble,
    window_hashes,
)
from wardlight.llm.columns import (
    remove_byte_spans,
    digest,
    merge_spans,
    span,
    total_span_length,
    unpack_row,
    pack_row,
)
from wardlight.llm.run_length_index import RunLengthIndex
from wardlight.llm.tables import skew_join, materialise

MIN_BYTES = 200
# An anchor is hot if the total size of its distinct passages exceeds this threshold.
HOT_ANCHOR_BYTES = 1 << 15

# Target index size. An index may exceed it by the passages of one anchor.
_INDEX_BYTES = 1 << 18
_MAX_WINDOW_BYTES = 4096
_WINDOWS_PER_PASSAGE = 256
# Computing anchors takes eight bytes per byte of text, and is fastest when they fit in the CPU cache.
_SCAN_BYTES = 1 << 15
_PIECE_BYTES = 1 << 18
_SPANS_SCHEMA = "id struct<low bigint, high bigint>, start bigint, end bigint"
_PARTS_SCHEMA = (
    "anchor bigint, body binary, length int, copies bigint, recurs boolean, "
    "uses array<struct<parent struct<low bigint, high bigint>, offset int>>"
)


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, crowd_bytes: int = HOT_ANCHOR_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, within or across documents, overlapping or not. Matches are computed on the original
    input and never cross document boundaries. Adds ``n_bytes``, ``removed_spans`` (maximal byte ranges), ``n_removed``
    and ``kept_bytes``, which is binary because a span boundary can fall inside a multi-byte character.

    Null text is treated as empty. Ids are ignored, so duplicate rows count as copies of each other.
    """
    if not 1 <= min_bytes <= _MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must lie between 1 and {_MAX_WINDOW_BYTES}")
    body = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(
        digest(body).alias("id"),
        body.alias("body"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    anchor_bytes = max(1, min_bytes // 5)
    passages = materialise(_find_shared_anchor_passages(texts, min_bytes, anchor_bytes))
    passage_spans = _matches(passages, min_bytes, anchor_bytes, crowd_bytes)
    matches = _to_parent_spans(
        skew_join(passages.select("id", "parent", "offset"), passage_spans, "id")
    )
    spans = matches.groupBy("id").agg(
        merge_spans(F.collect_set(span(F.col("start"), F.col("end")))).alias("spans")
    )

    joined_df = skew_join(
        docs.select(pack_row(), digest(body).alias("id")),
        materialise(spans),
        "id",
        "left",
    )
    text = F.coalesce("row.text", F.lit(""))
    removed_spans = F.coalesce("spans", F.array())
    return unpack_row(
        joined_df,
        F.struct(
            F.octet_length(text).cast("bigint").alias("n_bytes"),
            removed_spans.alias("removed_spans"),
            total_span_length(removed_spans).alias("n_removed"),
            remove_byte_spans(text, removed_spans).alias("kept_bytes"),
        ),
    )


def _matches(
    passages: DataFrame, window: int, anchor_bytes: int, crowd_bytes: int
) -> DataFrame:
    """Return the ``start`` and ``end`` of repeated spans in materialised passages, keyed by passage digest (``id``)."""
    distinct_df = passages.groupBy("anchor", "id", "body").agg(
        F.sum("copies").alias("copies")
    )
    sizes = (
        passages.select("anchor", "id", "length")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum("length").alias("bytes"))
    )
    # Once the anchor covers the whole window, its passages differ only in length, so their number is bounded.
    hot_keys = materialise(
        sizes.filter(
            (F.col("bytes") > crowd_bytes) & F.lit(anchor_bytes < window)
        ).select("anchor")
    )

    spans = materialise(
        _find_long_matches(distinct_df.join(hot_keys, "anchor", "left_anti"), window)
    )
    if hot_keys.isEmpty():
        return spans

    next_anchor_bytes = window - (window - anchor_bytes) // 6
    block_spans, parts = _index_and_split(
        materialise(distinct_df.join(hot_keys, "anchor", "left_semi")),
        window,
        next_anchor_bytes,
    )
    parts = materialise(_filter_shared_anchor_parts(parts))
    # A duplicated part has already matched in full within its block. It is kept only so that other parts can match it.
    singletons = parts.filter("copies = 1").selectExpr(
        "id", "uses[0].parent AS parent", "uses[0].offset AS offset"
    )
    part_spans = singletons.join(
        _matches(parts, window, next_anchor_bytes, crowd_bytes).hint("shuffle_hash"),
        "id",
    )
    return spans.union(block_spans).union(materialise(_to_parent_spans(part_spans)))


def _to_parent_spans(spans: DataFrame) -> DataFrame:
    """Shift passage-relative spans by ``offset`` to make them relative to the ``parent``."""
    start, end = (F.col("offset") + F.col(col_name) for col_name in ("start", "end"))
    return spans.select(
        F.col("parent").alias("id"), start.alias("start"), end.alias("end")
    )


def _index_and_split(
    hot_passages: DataFrame, window: int, anchor_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the repeated spans within each block of materialised passages, and its parts under a longer anchor.

    Passages with the same anchor mostly differ only at their ends, so they are processed together: their shared
    content yields one span per passage, and duplicate parts are emitted as a single row.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, chunk in Texts.of(batch["body"]).chunks(_PIECE_BYTES):
                block = batch.slice(first_row, len(chunk))
                tables = pa.table(_find_repeated_spans(block, window)), pa.table(
                    _deduplicate_parts(block, window, anchor_bytes)
                )
                yield from pa.concat_tables(
                    tables, promote_options="default"
                ).to_batches()

    sorted_df = hot_passages.repartitionByRange("anchor", "id").sortWithinPartitions(
        "anchor"
    )
    df = materialise(
        sorted_df.mapInArrow(process_partition, f"{_SPANS_SCHEMA}, {_PARTS_SCHEMA}")
    )
    span_cols = ("id", "start", "end")
    return df.filter("anchor IS NULL").select(*span_cols), df.filter(
        "anchor IS NOT NULL"
    ).drop(*span_cols)


def _filter_shared_anchor_parts(parts: DataFrame) -> DataFrame:
    """Filter materialised parts to those whose anchor occurs more than once."""
    shared = (
        parts.groupBy("anchor")
        .agg(((F.sum("copies") > 1) | F.bool_or("recurs")).alias("shared"))
        .filter("shared")
    )
    # After deduplication the rows are distinct, so adaptive execution can detect a hot key from its size in bytes.
    candidates = parts.join(
        materialise(shared.select("anchor")).hint("shuffle_hash"), "anchor", "left_semi"
    )
    return candidates.withColumn("id", digest("body")).drop("recurs")


def _deduplicate_parts(
    passages: pa.RecordBatch, window: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Split passages into distinct parts, each with its corpus count (``copies``) and passage locations (``uses``)."""
    texts = Texts.of(passages["body"])
    text_idx, anchor, offset, length, recurs = map(
        np.concatenate, zip(*_iter_passages(texts, window, anchor_bytes))
    )
    data = texts.data.tobytes()
    starts = texts.bounds[text_idx] + offset
    bodies = pa.array(
        data[start:end]
        for start, end in zip(starts.tolist(), (starts + length).tolist())
    )
    codes = bodies.dictionary_encode().indices.to_numpy()
    order = codes.argsort(kind="stable")
    bounds = lengths_to_offsets(np.bincount(codes))
    first_idx = order[bounds[:-1]]
    parent_idx = text_idx[order]
    uses = pa.StructArray.from_arrays(
        [passages["id"].take(parent_idx), pa.array(offset[order])], ["parent", "offset"]
    )
    return pa.record_batch(
        {
            "anchor": anchor[first_idx],
            "body": bodies.take(first_idx),
            "length": length[first_idx],
            "copies": np.add.reduceat(
                passages["copies"].to_numpy()[parent_idx], bounds[:-1]
            ),
            "recurs": recurs[first_idx],
            "uses": list_array(bounds, uses),
        }
    )


def _find_shared_anchor_passages(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the passages whose anchor occurs more than once, each with its ``offset`` in the ``parent`` text."""

    def locate_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = _iter_passages(Texts.of(batch["body"]), window, anchor_bytes)
            rows, anchor, offset, length, recurs = map(np.concatenate, zip(*passages))
            recurs |= batch["copies"].to_numpy()[rows] > 1
            yield pa.record_batch(
                {
                    "id": batch["id"].take(rows),
                    "anchor": anchor,
                    "offset": offset,
                    "length": length,
                    "recurs": recurs,
                }
            )

    texts = texts.select("id", "body", "copies").filter(F.length("body") >= window)
    schema = "id struct<low bigint, high bigint>, anchor bigint, offset int, length int, recurs boolean"
    locations = materialise(texts.mapInArrow(locate_passages, schema))
    shared = (
        locations.groupBy("anchor")
        .agg(((F.count("*") > 1) | F.bool_or("recurs")).alias("shared"))
        .filter("shared")
    )
    candidates = skew_join(
        locations.drop("recurs"),
        materialise(shared.select("anchor")),
        "anchor",
        "left_semi",
    )
    candidates = materialise(
        candidates.groupBy("id").agg(
            F.collect_set(F.struct("offset", "length", "anchor")).alias("places")
        )
    )

    # When sorted by offset, overlapping passages compress to about the size of their source text.
    exploded_df = skew_join(texts, candidates, "id").select(
        "*", F.inline(F.sort_array("places"))
    )
    body = F.substring("body", F.col("offset") + 1, F.col("length"))
    return exploded_df.withColumns(
        {"parent": F.col("id"), "id": digest(body), "body": body}
    ).drop("places")


def _iter_passages(
    texts: Texts, window: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run ``_extract_passages`` in chunks to bound memory use. A chunk's last text is split further if it is long."""
    for first_row, chunk in texts.chunks(_SCAN_BYTES):
        last_start, end = chunk.bounds[-2:].tolist()
        for start, stop in pairwise(
            [0, *range(last_start + _PIECE_BYTES, end, _PIECE_BYTES), end]
        ):
            data = chunk.data[start : stop + window - 1]
            piece = Texts(data, np.clip(chunk.bounds - start, 0, len(data)))
            text_idx, anchor, offset, *rest = _extract_passages(
                piece, window, anchor_bytes
            )
            yield first_row + text_idx, anchor, offset + max(
                0, start - last_start
            ), *rest


def _extract_passages(
    texts: Texts, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each passage's text index, anchor, offset and length, and whether its anchor repeats within it."""
    hashes = window_hashes(scramble(np.arange(256)).take(texts.data), anchor_bytes)
    anchors = reduce_windows(hashes, window - anchor_bytes + 1, np.minimum)
    window_ends = np.maximum(texts.bounds[1:] - window + 1, texts.bounds[:-1])
    boundaries = np.union1d(
        np.flatnonzero(run_start_mask(anchors)), np.append(texts.bounds, window_ends)
    )
    in_bounds = (
        boundaries[:-1] < window_ends[segment_indices(texts.bounds, boundaries[:-1])]
    )
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]

    # Periodic text can keep the same anchor indefinitely, so split its passages to cap their length.
    num_splits = -((starts - ends) // _WINDOWS_PER_PASSAGE)
    starts = np.repeat(starts, num_splits) + _WINDOWS_PER_PASSAGE * concat_ranges(
        0 * num_splits, num_splits
    )
    ends = np.minimum(np.repeat(ends, num_splits), starts + _WINDOWS_PER_PASSAGE)
    # If the anchor is unchanged after the window slides past it, it must occur again.
    anchor_positions = np.flatnonzero(hashes[: len(anchors)] == anchors)
    recurs = anchor_positions.searchsorted(ends - 1) > anchor_positions.searchsorted(
        starts
    )

    text_idx = segment_indices(texts.bounds, starts)
    offsets = starts - texts.bounds[text_idx]
    lengths = ends - starts + window - 1
    return (
        text_idx,
        anchors[starts].view(np.int64),
        offsets.astype(np.int32),
        lengths.astype(np.int32),
        recurs,
    )


def _find_long_matches(passages: DataFrame, window: int) -> DataFrame:
    """Index distinct passages block by block, and return the spans covered by matches of at least ``window`` bytes."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_repeated_spans(block, window)
            for block in _iter_anchor_blocks(batches)
        )

    return (
        passages.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find_spans, _SPANS_SCHEMA)
    )


def _find_repeated_spans(block: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Index one block and return each passage's maximal runs of windows that also occur elsewhere in the index."""
    bodies = Texts.of(block["body"])
    index = RunLengthIndex.build(bodies, block["copies"].to_numpy())
    starts = np.flatnonzero(index.matching_statistics() >= window)
    passage_idx = segment_indices(bodies.bounds)[starts]
    is_run_start = run_start_mask(starts - np.arange(len(starts)) + passage_idx)
    first = starts[is_run_start]
    last = starts[np.roll(is_run_start, -1)]
    passage_idx = passage_idx[is_run_start]
    base = bodies.bounds[passage_idx]
    return pa.record_batch(
        {
            "id": block["id"].take(passage_idx),
            "start": first - base,
            "end": last + window - base,
        }
    )


def _iter_anchor_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by anchor into blocks of about ``_INDEX_BYTES``, splitting only between anchors."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchor_starts = np.flatnonzero(run_start_mask(rows["anchor"].to_numpy()))
        byte_offsets = lengths_to_offsets(
            pc.binary_length(rows["body"]).to_numpy() + 1
        )[anchor_starts]
        block_starts = anchor_starts[
            run_start_mask(byte_offsets // _INDEX_BYTES)
        ].tolist()
        yield from (rows[start:end] for start, end in pairwise(block_starts))
        pending = [rows[start:] for start in block_starts[-1:]]
    yield from pending

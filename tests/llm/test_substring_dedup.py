import hashlib
import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    max_partition_fraction,
    generate_text,
    count_by_columns,
)
from tests.support import collect_rows, read_table_rows
from wardlight.llm import jobs, substring_dedup
from wardlight.llm.batches import Texts
from wardlight.llm.run_length_index import RunLengthIndex
from wardlight.llm.substring_dedup import remove_repeated_substrings

DOC_BYTES_STRATEGY = st.lists(st.sampled_from(b"\x00a\xff"), max_size=30).map(bytes)


def reference_substring_dedup(docs, min_bytes):
    """Deduplicate by brute force, yielding (doc_id, byte length, removed byte count, removed span count, kept bytes)."""
    bodies = [(text or "").encode() for _, text in docs]
    substring_counts = Counter(
        body[start : start + min_bytes]
        for body in bodies
        for start in range(len(body) - min_bytes + 1)
    )
    for (doc_id, _), body in zip(docs, bodies):
        keep_mask = np.ones(len(body), bool)
        for start in range(len(body) - min_bytes + 1):
            if substring_counts[body[start : start + min_bytes]] > 1:
                keep_mask[start : start + min_bytes] = False
        n_removed_spans = sum(not is_kept for is_kept, _ in groupby(keep_mask.tolist()))
        yield doc_id, len(body), int((~keep_mask).sum()), n_removed_spans, bytes(
            compress(body, keep_mask)
        )


def summary(result_df):
    rows = collect_rows(result_df)
    return Counter(
        (
            r["doc_id"],
            r["n_bytes"],
            r["n_removed"],
            len(r["removed_spans"]),
            r["kept_bytes"],
        )
        for r in rows
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.tuples(DOC_BYTES_STRATEGY, st.integers(1, 2)), min_size=1))
def test_matching_statistics_equal_brute_force(passages):
    substring_counts = Counter()
    for body, copies in passages:
        substring_counts.update(
            [body[start:end] for end in range(len(body) + 1) for start in range(end)]
            * copies
        )
    expected = [
        sum(
            substring_counts[body[start:end]] > 1
            for end in range(start + 1, len(body) + 1)
        )
        for body, _ in passages
        for start in range(len(body))
    ]
    bodies, copies = zip(*passages)
    assert (
        RunLengthIndex.build(Texts.of(pa.array(bodies)), np.array(copies))
        .matching_statistics()
        .tolist()
        == expected
    )


def test_duplicates_do_not_add_index_runs():
    bodies = Texts.of(pa.array([generate_text(1, 50), generate_text(2, 50)]))
    unique_index, duplicated_index = (
        RunLengthIndex.build(bodies, np.array([copies, 1])) for copies in (1, 10**12)
    )
    assert len(unique_index.targets) == len(duplicated_index.targets) < len(bodies.data)


def test_substring_dedup_matches_brute_force(spark):
    passage = generate_text(0, 100)
    docs = [
        (1, f"<{passage[:200]}>"),
        (2, f"{generate_text(2, 100_000)}[{passage[:200]}]"),
        (11, generate_text(2, 100_000)[2**18 - 150 : 2**18 + 50]),
        (12, generate_text(2, 100_000)[2**19 - 300 : 2**19 + 300]),
        (3, f"({passage[300:499]})"),
        (4, f"é{passage[300:499]}"),
        (5, "x" * 201),
        (6, "y" * 200),
        (7, f"start {'ab ' * 3000}end"),
        (8, f"{generate_text(8, 50)} between {generate_text(8, 50)}"),
        (9, generate_text(9, 60, "east")),
        (9, generate_text(9, 60, "east")),
        (None, f"{generate_text(10, 60)}é"),
        (10, f"{generate_text(10, 60)}è"),
        *EDGE_CASE_DOCS,
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, docs, ["id", "spans", "body", "n_bytes"])
    )
    assert summary(result_df) == Counter(reference_substring_dedup(docs, 200))
    assert set(count_by_columns(result_df, "id", "spans", "body")) == {("mine",) * 3}


@pytest.mark.parametrize("size", [12, 200])
def test_splitting_skewed_anchors_preserves_matches(spark, monkeypatch, size):
    rng = random.Random(size)

    def make_random_text(length):
        return "".join(rng.choices("abc", k=length))

    long_repeat = make_random_text(2 * size)
    short_repeat = make_random_text(size - 4)
    docs = [
        (
            doc_id,
            make_random_text(size)
            + rng.choice([long_repeat, short_repeat])
            + make_random_text(size),
        )
        for doc_id in range(150)
    ]
    anchor_sizes = []
    original_matches = substring_dedup._matches
    monkeypatch.setattr(
        substring_dedup,
        "_matches",
        lambda *args: anchor_sizes.append(args[2]) or original_matches(*args),
    )
    result_df = remove_repeated_substrings(
        make_documents_df(spark, docs), min_bytes=size, crowd_bytes=2 * size
    )
    assert summary(result_df) == Counter(reference_substring_dedup(docs, size))
    assert len(anchor_sizes) > 2 and anchor_sizes[-1] == size


def test_identical_segments_of_skewed_passages_are_deduplicated(spark, monkeypatch):
    common_text = generate_text(0, 60)
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {common_text} {generate_text(-doc_id, 30)}",
        )
        for doc_id in range(1, 601)
    ]
    input_dfs = []
    original_matches = substring_dedup._matches
    monkeypatch.setattr(
        substring_dedup,
        "_matches",
        lambda *args: input_dfs.append(args[0]) or original_matches(*args),
    )
    assert summary(
        remove_repeated_substrings(make_documents_df(spark, docs))
    ) == Counter(reference_substring_dedup(docs, 200))
    common_segments = [
        segment
        for segment in input_dfs[1].collect()
        if bytes(segment.body) in common_text.encode()
    ]
    assert (
        0
        < 10 * len(common_segments)
        < sum(len(segment.uses) for segment in common_segments)
    )


def test_span_count_per_skewed_passage_is_bounded(spark, monkeypatch):
    common_text = generate_text(0, 60)
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {common_text} {generate_text(-doc_id, 30)}",
        )
        for doc_id in range(1, 601)
    ]
    match_dfs = []
    original_matches = substring_dedup._matches
    monkeypatch.setattr(
        substring_dedup,
        "_matches",
        lambda *args: match_dfs.append(original_matches(*args)) or match_dfs[-1],
    )
    assert summary(
        remove_repeated_substrings(make_documents_df(spark, docs))
    ) == Counter(reference_substring_dedup(docs, 200))
    assert (
        len(match_dfs) > 1
        and max(count_by_columns(match_dfs[-1], "id.low", "id.high").values()) <= 4
    )


def test_finds_matches_across_blocks_of_skewed_passages(spark, like_a_cluster):
    common_text = generate_text(0, 60)[:190]
    pair_texts = [common_text.join([f"{pair_id:02}" * 4] * 2) for pair_id in range(40)]
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id + 1, 30)}{pair_texts[doc_id // 2]}{generate_text(doc_id + 99, 30)}",
        )
        for doc_id in range(80)
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, docs), crowd_bytes=1000
    )
    assert summary(result_df) == Counter(reference_substring_dedup(docs, 200))


@pytest.mark.parametrize(
    "copied", [generate_text(0, 50), None], ids=["long text", "no text"]
)
def test_large_duplicate_group_does_not_skew_partitions(spark, like_a_cluster, copied):
    docs = [
        (doc_id, generate_text(doc_id, 50) if doc_id % 3 else copied)
        for doc_id in range(900)
    ]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, docs).withColumn(
            "tags", F.create_map(F.lit("a"), F.lit(1))
        )
    )
    assert summary(result_df) == Counter(reference_substring_dedup(docs, 200))
    assert max_partition_fraction(result_df) < 0.25


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, tiny_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    expected = Counter(
        (*stats, hashlib.sha256(kept_bytes).hexdigest())
        for *stats, kept_bytes in reference_substring_dedup(docs, 200)
    )
    assert (
        count_by_columns(jobs.repeated_substring_report(spark, tiny_dir), "*")
        == expected
    )

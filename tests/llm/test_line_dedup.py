import os
import random
from collections import Counter

from tests.llm.support import EDGE_CASE_DOCS, make_documents_df, count_by_columns
from tests.support import collect_by_key, make_df, read_table_rows
from wardlight.llm import jobs
from wardlight.llm.line_dedup import remove_repeated_lines
from wardlight.llm.suffix_array import suffix_array
from wardlight.llm.tables import materialise


def reference_line_dedup(docs, min_lines=2, long_line_chars=50):
    """Return the non-blank lines left in each document after deduplication."""
    seen_runs, lines_by_doc = set(), {}
    for doc_id, text in sorted(docs):
        lines, duplicate_indices = get_non_blank_lines(text), set()
        for start, line in enumerate(lines):
            for size in {min_lines, 1 if len(line) >= long_line_chars else min_lines}:
                if len(run := tuple(lines[start : start + size])) == size:
                    duplicate_indices |= (
                        set(range(start, start + size)) if run in seen_runs else set()
                    )
                    seen_runs.add(run)
        lines_by_doc[doc_id] = [
            line for index, line in enumerate(lines) if index not in duplicate_indices
        ]
    return lines_by_doc


def get_non_blank_lines(text):
    return [line for line in (text or "").split("\n") if line.encode().strip()]


def test_suffix_and_lcp_arrays_match_naive_sort(spark, like_a_cluster):
    rng = random.Random(1)
    shared = rng.choices("ab", k=11)
    sequences = [
        list("a" * 14),
        shared + ["a"],
        ["c", *shared, "b"],
        shared,
        shared,
        ["c"],
    ]
    sequences += [rng.choices("abc", k=rng.randint(1, 9)) for _ in range(30)]
    rows = [
        (100 * n + i, 100 * n + len(seq), seq[i])
        for n, seq in enumerate(sequences)
        for i in range(len(seq))
    ]
    symbols_df = materialise(
        make_df(spark, rows, "position bigint, end bigint, symbol string")
    )
    rows_by_rank = collect_by_key(suffix_array(symbols_df, largest_window=10), "rank")

    positions = [rows_by_rank[rank]["position"] for rank in range(len(rows))]
    suffixes = [
        "".join(sequences[position // 100][position % 100 :]) for position in positions
    ]
    assert sorted(positions) == [row[0] for row in rows] and suffixes == sorted(
        suffixes
    )
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip(["", *suffixes], suffixes)
    ]
    assert [rows_by_rank[rank]["lcp"] for rank in range(len(rows))] == expected


def test_line_dedup_matches_reference(spark):
    rng = random.Random(2)
    lines = [*"abcde", "a long line", "another long line", "", " "]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 14))))
        for doc_id in range(60)
    ]
    result = collect_by_key(
        remove_repeated_lines(
            make_documents_df(spark, docs), min_lines=3, long_line=10
        ),
        "doc_id",
    )
    assert {
        doc_id: get_non_blank_lines(row["text"]) for doc_id, row in result.items()
    } == reference_line_dedup(docs, 3, 10)


def test_edge_case_rows_and_blank_lines(spark):
    long_text = "\n".join(map(str, range(100_000)))
    cases = [
        (1, "a\nb\nc", "a\nb\nc", 0),
        (2, "x\n\na\n\nb\nc\n\ny\na", "x\n\n\ny\na", 4),
        (3, "z\nz\nz\nz", "z", 3),
        (4, "a\nb", "", 2),
        (4, "a\nb", "", 2),
        (5, "p\nq", "p\nq", 0),
        (5, "p\nq", "p\nq", 0),
        (None, "p\nq\nr", "r", 2),
        (6, f"{long_text}\nb\nc", long_text, 2),
        *((doc_id, text, text, 0) for doc_id, text in EDGE_CASE_DOCS),
    ]
    result_df = remove_repeated_lines(
        make_documents_df(
            spark, [row[:2] for row in cases], ["runs", "place", "n_removed_lines"]
        )
    )
    expected = Counter(
        (doc_id, text, n_removed, "mine", "mine")
        for doc_id, _, text, n_removed in cases
    )
    assert (
        count_by_columns(
            result_df, "doc_id", "text", "n_removed_lines", "runs", "place"
        )
        == expected
    )
    assert [
        tuple(run) for run in result_df.filter("doc_id = 2").first()["removed_runs"]
    ] == [(2, 6)]


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).count() == 0


def test_job_matches_reference(spark, tiny_dir):
    expected = reference_line_dedup(
        [(row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")]
    )
    result = collect_by_key(jobs.line_deduplicated(spark, tiny_dir), "doc_id")
    assert {
        doc_id: get_non_blank_lines(row["text"]) for doc_id, row in result.items()
    } == expected

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    run_sql,
    count_by_columns,
)
from tests.support import assert_same_rows, make_df, collect_rows
from wardlight.llm import decontamination, jobs, jobs_sql
from wardlight.llm.batches import Texts
from wardlight.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)

QUESTION = "Which of the twelve months of the year has the fewest days in it?"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, "which of the twelve months of the year has the most"),
    (2, QUESTION),
    (3, "Été, sent"),
    (4, "sent twice"),
    (None, "without an ID"),
    (5, None),
    (6, "?!"),
]
DOCS = [
    (1, f"Intro. {QUESTION.upper().replace(' ', ' -- ')} Outro"),
    (2, "which of the twelve months of the year has"),
    (3, "the fewest days in it, and nothing else of that question"),
    (4, f"{generate_text(1, 400_000)} {QUESTION}"),
    (5, "sent twice sent twice, Été sent twice; été sent"),
    *EDGE_CASE_DOCS,
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, items, "item_id bigint, text string")


def reference_contamination(text, items):
    def split_words(value):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").encode().lower()
        )

    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item)) for item_id, item in items if split_words(item)
    ):
        size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in ngrams
        ):
            hit_positions |= set(range(start, start + size))
            matched_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids)),
        bool(hit_positions),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 70])
def test_hits_match_reference_with_single_or_multiple_broadcast_blocks(
    spark, broadcast_bytes
):
    docs_df = make_documents_df(spark, DOCS, ["row", "found", "N_Words", "a.b"])
    rows = collect_rows(
        find_contamination(
            docs_df, make_benchmark_df(spark), broadcast_bytes=broadcast_bytes
        )
    )
    actual = [
        (r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"]), r["contaminated"])
        for r in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, *reference_contamination(text, BENCHMARK_ITEMS))
        for doc_id, text in DOCS
    )
    assert {(row["row"], row["found"], row["a.b"]) for row in rows} == {("mine",) * 3}


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination, "scramble", lambda codes: np.zeros(len(codes), np.uint64)
    )
    index = decontamination._BenchmarkWindowIndex(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 10
    )
    assert index.scan(Texts.of(pa.array(["a d", "b c d a"])))[
        "item_ids"
    ].to_pylist() == [[], ["2"]]


def test_removes_contaminated_spans_or_documents(spark):
    docs_df = make_documents_df(
        spark,
        [(1, f"Déjà vu: {QUESTION} Sent twice. End"), (2, "clean"), (3, None)],
        ["hits"],
    )
    cleaned_df = remove_contaminated_spans(docs_df, make_benchmark_df(spark))
    assert count_by_columns(cleaned_df, "*") == Counter(
        [(1, "Déjà vu: . End", "mine"), (2, "clean", "mine"), (3, None, "mine")]
    )
    assert count_by_columns(
        drop_contaminated(docs_df, make_benchmark_df(spark)), "*"
    ) == Counter([(2, "clean", "mine"), (3, None, "mine")])


def test_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).count()
        == 0
    )
    assert drop_contaminated(
        make_documents_df(spark, EDGE_CASE_DOCS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_DOCS)


def test_report_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        collect_rows(jobs.contamination_report(spark, data_dir)),
        run_sql(jobs_sql.CONTAMINATION, data_dir),
    )

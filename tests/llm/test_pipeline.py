from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    generate_text,
    count_by_columns,
    with_conflicting_columns,
    write_documents,
    write_table,
)
from wardlight.llm.tables import read_corpus, materialise

LEAKED_BENCHMARK_TEXT = generate_text(999, 11)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_docs = [
        (doc_id, generate_text(doc_id, 100, ("north", "south")[doc_id % 2]))
        for doc_id in range(40)
    ]
    long_line = generate_text(50, 100_000, words_per_line=100_000)
    docs = [
        *clean_docs,
        (100, None),
        (101, "123 456"),
        (102, clean_docs[0][1]),
        (104, f"{generate_text(104, 24)}\n{clean_docs[2][1]}"),
        (106, long_line),
        (108, f"{long_line} vik"),
        (110, f"{generate_text(110, 30)} {LEAKED_BENCHMARK_TEXT}"),
        clean_docs[4],
        (None, generate_text(112, 100)),
    ]
    languages = [
        None if doc_id is None else ("north", "south")[doc_id % 2] for doc_id, _ in docs
    ]
    input_dir = write_documents(tmp_path, docs, languages)
    write_table(tmp_path, "benchmark", item_id=[1], text=[LEAKED_BENCHMARK_TEXT])
    conflicting_columns = [
        "row",
        "score",
        "rejected",
        "n_removed_lines",
        "fingerprint",
        "contaminated",
        "ids",
    ]

    docs_df, dropped_ids = (
        with_conflicting_columns(
            read_corpus(spark, input_dir, "documents"), conflicting_columns
        ),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialise(stage(spark, docs_df, input_dir))
        if name != "packing":
            assert result_df.dtypes == docs_df.dtypes and set(
                count_by_columns(result_df, *conflicting_columns)
            ) == {("mine",) * len(conflicting_columns)}
            dropped_ids[name] = sorted(
                doc_id
                for (doc_id,) in count_by_columns(docs_df, "doc_id")
                - count_by_columns(result_df, "doc_id")
            )
            docs_df = result_df
    assert dropped_ids == {
        "language_id": [100, 101],
        "line_dedup": [102],
        "simhash_near_dedup": [4, 108],
        "decontamination": [110],
    }
    assert count_by_columns(docs_df.filter("doc_id = 104"), "text", "n_chars") == {
        (generate_text(104, 24), len(generate_text(104, 24))): 1
    }
    assert count_by_columns(
        docs_df.filter("doc_id < 100"), "doc_id", "text"
    ) == Counter(clean_docs)
    assert count_by_columns(
        result_df.filter("start = 0"), "doc_id"
    ) == count_by_columns(docs_df, "doc_id")


def test_empty_corpus_writes_output_for_every_stage(spark, tmp_path):
    write_table(tmp_path, "benchmark", item_id=[1], text=[LEAKED_BENCHMARK_TEXT])
    pieces_df = corpus_pipeline.run(
        spark, write_documents(tmp_path, []), output_dir=str(tmp_path / "out")
    )
    assert pieces_df.collect() == [] and "sequence_id" in pieces_df.columns
    assert {path.stem for path in (tmp_path / "out").glob("*.parquet")} == {
        name for name, _ in corpus_pipeline.STAGES
    }

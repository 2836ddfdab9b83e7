import math
import random
import re
from collections import Counter

import pytest
import sentencepiece

from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_text,
    count_by_columns,
    write_documents,
)
from tests.support import collect_by_key, collect_rows, read_table_rows
from wardlight.llm import jobs
from wardlight.llm.quality import fit_bands, evaluate_quality, compute_text_metrics
from wardlight.llm.vocabularies import resolve_tokenizer_path

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def pieces():
    return resolve_tokenizer_path("piece_bpe_32k.model")


def reference_counts(text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_reference(spark, pieces):
    rows = [
        (1, "a a a a a a"),
        (2, "a a a a a"),
        (3, "x\n \nx\n \nx \n#<|"),
        (4, generate_text(1, 350_000) * 2),
        *EDGE_CASE_DOCS,
    ]
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=pieces)
    metrics = collect_rows(
        compute_text_metrics(
            make_documents_df(spark, rows, ["script", "row"]), [pieces]
        )
    )
    assert len(metrics) == len(rows)
    for row in metrics:
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            row["text"]
        )
        tokens = [
            token
            for word in tokenizer.encode(WORD_PATTERN.findall(row["text"] or ""))
            for token in word
        ]
        token_probs = [count / len(tokens) for count in Counter(tokens).values()]
        assert row["chars_per_token"] == pytest.approx(
            row["word_chars"] / max(len(tokens), 1)
        )
        assert row["fallback_share"] == pytest.approx(
            sum(map(tokenizer.is_byte, tokens)) / max(len(tokens), 1)
        )
        assert row["token_entropy"] == pytest.approx(
            -sum(prob * math.log2(prob) for prob in token_probs)
        )
        assert (row["script"], row["row"]) == ("Latin" if tokens else None, "mine")


def test_bands_are_fitted_per_language_and_script(spark, tmp_path):
    clean_docs = [
        (doc_id, generate_text(doc_id, 200, "north" if doc_id < 40 else "east"))
        for doc_id in range(80)
    ]
    duplicate_docs = [(doc_id, generate_text(0, 200)) for doc_id in range(100, 200)]
    rng = random.Random(0)
    # Deliberately corrupted texts: symbol runs, private-use characters, and random words from a 12-word vocabulary.
    corrupted_texts = {
        "chars_per_token": " ".join(
            f"{word}#$%" for word in generate_text(1, 200).upper().split()
        ),
        "fallback_share": generate_text(2, 200).replace("a", "a\ue123"),
        "token_entropy": " ".join(
            rng.choices("en to on in an at is as it or be he".split(), k=200)
        ),
    }
    rows = [*clean_docs, *duplicate_docs, *enumerate(corrupted_texts.values(), 1000)]
    languages = [None if 40 <= doc_id < 80 else "north" for doc_id, _ in rows]
    report = collect_by_key(
        jobs.quality_report(spark, write_documents(tmp_path, rows, languages)), "doc_id"
    )
    assert all(report[doc_id]["kept"] for doc_id, _ in clean_docs + duplicate_docs)
    assert report[40]["script"] == "Cyrillic"
    for doc_id, metric in enumerate(corrupted_texts, 1000):
        assert (
            metric in report[doc_id]["outside"]
            and not report[doc_id]["kept"]
            and not report[doc_id]["base_failed"]
        )


def test_only_base_rules_apply_without_bands(spark, pieces):
    empty_df = compute_text_metrics(make_documents_df(spark, []), [pieces])
    bands = fit_bands(empty_df, language=None)
    assert evaluate_quality(empty_df, bands, language=None).count() == 0
    metrics_df = compute_text_metrics(
        make_documents_df(
            spark,
            [(1, generate_text(1, 10)), (2, generate_text(1, 9)), (3, None)],
            ["kept"],
        ),
        [pieces],
    )
    result_df = evaluate_quality(metrics_df, bands, language=None)
    assert set(count_by_columns(result_df, "doc_id", "base_failed", "kept")) == {
        (1, False, True),
        (2, True, False),
        (3, True, False),
    }


def test_report_keeps_high_quality_and_rejects_low_quality_documents(spark, data_dir):
    report = collect_by_key(jobs.quality_report(spark, data_dir), "doc_id")
    for doc in read_table_rows(data_dir, "documents"):
        row = report[doc["doc_id"]]
        assert tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(
            doc["text"]
        )
        assert row["base_failed"] == (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
    labelled_rows = [
        (label["quality"], report[label["doc_id"]])
        for label in read_table_rows(data_dir, "labels")
    ]
    high_quality_kept = [
        row["kept"]
        for quality, row in labelled_rows
        if quality == 1 and not row["base_failed"]
    ]
    low_quality_kept = [
        row["kept"]
        for quality, row in labelled_rows
        if quality == 0 and not row["base_failed"]
    ]
    assert sum(high_quality_kept) > 0.97 * len(high_quality_kept) and sum(
        low_quality_kept
    ) < 0.5 * len(low_quality_kept)

import zlib

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    count_by_columns,
    write_documents,
)
from tests.support import collect_by_key, make_df, collect_rows, read_table_rows
from wardlight.llm import jobs, language_id
from wardlight.llm.language_id import Training, identify_language, train_language_model
from wardlight.sources.storage import Location

LABELLED_DOCS = [
    (language, generate_text(seed, 60, language))
    for language in SYLLABLES
    for seed in range(80)
]


def labelled(spark, rows, partitions=3):
    return make_df(spark, rows, "lang string, text string", partitions)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        labelled(
            spark, [*LABELLED_DOCS, (None, "no label"), ("west", None), ("west", "123")]
        )
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    rows = [
        (doc_id, generate_text(1000, 30, language).upper())
        for doc_id, language in enumerate(SYLLABLES)
    ]
    rows.append(
        (3, f"{generate_text(1, 20_000, 'north')} {generate_text(1, 400_000, 'south')}")
    )
    predictions = collect_by_key(
        identify_language(make_documents_df(spark, rows), model), "doc_id"
    )
    assert [predictions[doc_id]["lang_pred"] for doc_id in range(4)] == [
        *SYLLABLES,
        "south",
    ]
    assert all(
        row["score"] > 0.9 and not row["rejected"] for row in predictions.values()
    )


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    rows = [
        (1, "Ψυχή και σώμα είναι ένα πράγμα"),
        (2, "12 + 3 = 15 \u0301"),
        *EDGE_CASE_DOCS,
    ]
    predictions = collect_rows(
        identify_language(make_documents_df(spark, rows, ["score", "fields"]), model)
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 1 / 3 - 1e-6 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
    assert next(row["rejected"] for row in predictions if row["doc_id"] == 1)


def test_scores_are_calibrated_with_noisy_labels(spark):
    rows = [
        (wrong_label if seed % 4 == 0 else language, generate_text(seed, 60, language))
        for language, wrong_label in (("north", "south"), ("south", "north"))
        for seed in range(600)
    ]
    predictions = train_language_model(labelled(spark, rows)).predict(
        [generate_text(seed, 60) for seed in range(1000, 1100)]
    )
    assert predictions["score"].mean() == pytest.approx(0.75, abs=0.08)


def test_training_is_independent_of_partitioning_and_duplicates(spark, model):
    retrained = train_language_model(
        labelled(spark, LABELLED_DOCS[::-1] + LABELLED_DOCS[:1] * 200, partitions=7)
    )
    assert (
        np.array_equal(retrained.embeddings, model.embeddings)
        and retrained.temperature == model.temperature
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    model_dir = Location(spark, str(tmp_path / "model"))
    docs_df = make_documents_df(spark, EDGE_CASE_DOCS)
    language_id.save_language_model(model, model_dir)
    loaded = language_id.load_language_model(model_dir)
    assert count_by_columns(
        identify_language(docs_df, loaded), "*"
    ) == count_by_columns(identify_language(docs_df, model), "*")


def test_sample_is_capped_and_stratified_by_language(spark):
    sample_df = language_id._sample_by_language(
        labelled(spark, [*LABELLED_DOCS, ("rare", "only one")]),
        Training(max_documents=80),
    )
    assert count_by_columns(sample_df, "lang") == {
        ("north",): 20,
        ("south",): 20,
        ("east",): 20,
        ("rare",): 1,
    }


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(labelled(spark, []))
    predictions_df = identify_language(
        make_documents_df(spark, [(1, "words"), (2, None)]), empty_model
    )
    assert set(
        count_by_columns(predictions_df, "doc_id", "lang_pred", "score", "rejected")
    ) == {(1, "und", 0, False), (2, "und", 0, True)}
    assert identify_language(make_documents_df(spark, []), empty_model).count() == 0


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(-20, 20)
    } | {None: False}
    languages = [
        "south" if is_held_out else "north" for is_held_out in held_out.values()
    ]
    rows = [
        (doc_id, generate_text(doc_id, 40, language))
        for doc_id, language in zip(held_out, languages)
    ]
    predictions_df = jobs.language_predictions(
        spark, write_documents(tmp_path, rows, languages)
    )
    assert set(count_by_columns(predictions_df, "doc_id", "held_out", "lang_pred")) == {
        (*pair, "north") for pair in held_out.items()
    }


def test_held_out_accuracy(spark, data_dir):
    predictions = collect_by_key(jobs.language_predictions(spark, data_dir), "doc_id")
    pairs = [
        (doc["lang"], predictions[doc["doc_id"]])
        for doc in read_table_rows(data_dir, "documents")
    ]
    is_correct = [
        language == row["lang_pred"] and not row["rejected"]
        for language, row in pairs
        if row["held_out"]
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97

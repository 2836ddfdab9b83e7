import random
import zlib
from collections import Counter
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    count_by_columns,
)
from tests.support import collect_rows, read_table_rows
from wardlight.llm import jobs
from wardlight.llm.batches import Texts
from wardlight.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from wardlight.llm.vocabularies import (
    TOKEN_LISTS,
    TextEncoder,
    WordTokenCache,
    resolve_tokenizer_path,
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizers(request):
    path = resolve_tokenizer_path(request.param)
    return path, Tokenizer.from_file(path), TextEncoder(Path(path).read_bytes())


def encode_without_special_tokens(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def collect_sorted_pieces(pieces_df):
    return sorted(
        collect_rows(pieces_df),
        key=lambda piece: (piece["sequence_id"], piece["offset"]),
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(" \n\t\x0b\x1c\x85\u00a0\u0301'sΣİeJ1.,")
            | st.characters(codec="utf-8")
        )
    )
)
def test_cached_word_encoding_matches_full_text_encoding(tokenizers, texts):
    _, tokenizer, encoder = tokenizers
    ids, offsets = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encode_without_special_tokens(tokenizer, t) for t in texts
    ]


def test_word_cache_resets_when_full():
    encode_calls = []

    def encode(words):
        encode_calls.append(words)
        return pa.array([[len(word)] for word in words], TOKEN_LISTS)

    cache = WordTokenCache(encode, limit=40)
    for words in ([b"a", b"bb"], [b"ccc", b"a"], [b"a"]):
        assert cache.tokens(pa.array(words, pa.large_binary())).to_pylist() == [
            [len(word)] for word in words
        ]
    assert encode_calls == [["a", "bb"], ["ccc"], ["a"]]


def test_packing_round_trips_every_document(spark, like_a_cluster, tokenizers):
    path, tokenizer, _ = tokenizers
    docs = [
        *((doc_id, generate_text(doc_id, 7 * doc_id)) for doc_id in range(30)),
        (30, generate_text(30, 120_000)),
        *EDGE_CASE_DOCS,
    ]
    end_id = 70_000 if "byte" in path else 1
    packed_df = pack_documents(
        make_documents_df(spark, docs, ["ids", "row", "start"]),
        path,
        end_id,
        sequence_length=100,
    )

    stream, unpacked = [], []
    for piece in collect_sorted_pieces(packed_df):
        assert (
            100 * piece["sequence_id"] + piece["offset"] == len(stream)
            and piece["offset"] + piece["length"] <= 100
        )
        if piece["start"] == 0:
            unpacked.append([piece["doc_id"], piece["doc_tokens"]])
        assert (
            unpacked[-1][0] == piece["doc_id"]
            and len(unpacked[-1]) - 2 == piece["start"]
        )
        ids = np.frombuffer(piece["ids"], "<u4", piece["length"]).tolist()
        stream += ids
        unpacked[-1] += ids
    expected = [
        (doc_id, [*encode_without_special_tokens(tokenizer, text), end_id])
        for doc_id, text in docs
    ]
    assert Counter(map(tuple, unpacked)) == Counter(
        (doc_id, len(ids), *ids) for doc_id, ids in expected
    )

    sequences = (
        assemble_sequences(packed_df, pad_id=300, sequence_length=100)
        .orderBy("sequence_id")
        .collect()
    )
    padding = (
        [] if (len(stream) % 100).bit_count() == 1 else [300] * (-len(stream) % 100)
    )
    assert (
        np.frombuffer(b"".join(row["ids"] for row in sequences), "<u4").tolist()
        == stream + padding
    )


def test_similar_documents_are_packed_together_regardless_of_partitioning(spark):
    languages = random.Random(4).choices(list(SYLLABLES), k=150)
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 400, language))
            for doc_id, language in enumerate(languages)
        ],
    )
    path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    packed_df = pack_documents(docs_df, path, end_id=1)
    packed_languages = [
        languages[piece["doc_id"]]
        for piece in collect_sorted_pieces(packed_df)
        if piece["start"] == 0
    ]
    assert (
        sum(previous != current for previous, current in pairwise(packed_languages))
        < 25
    )
    assert count_by_columns(
        pack_documents(docs_df.repartition(7), path, end_id=1), "*"
    ) == count_by_columns(packed_df, "*")


def test_empty_input(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []),
            resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
            end_id=1,
        ).collect()
        == []
    )


def test_job_packs_every_token_exactly_once(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    tokens_by_doc = {
        doc["doc_id"]: [*encode_without_special_tokens(tokenizer, doc["text"]), 1]
        for doc in read_table_rows(tiny_dir, "documents")
    }
    packed_counts = Counter()
    for piece in collect_sorted_pieces(jobs.packed_pieces(spark, tiny_dir)):
        token_ids = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(token_ids),
        )
        assert (piece["sequence_id"], piece["offset"]) == divmod(
            packed_counts.total(), 2048
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(token_ids[piece["start"] :][: piece["length"]], "<u4")
        )
        packed_counts[piece["doc_id"]] += piece["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }

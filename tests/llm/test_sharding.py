import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    count_by_columns,
    write_documents,
)
from tests.support import collect_rows
from wardlight.llm import jobs
from wardlight.llm.sharding import FeistelPermutation, assign_shards, write_shards

DOCS = [
    *((doc_id, f"text {doc_id}") for doc_id in range(90)),
    (90, "long " * 1_000_000),
    *EDGE_CASE_DOCS,
]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=-5)
    indices = np.arange(size)
    positions = permutation.apply(indices)
    assert np.array_equal(np.sort(positions), indices) and np.array_equal(
        permutation.invert(positions), indices
    )


def test_permutation_is_uncorrelated_and_rejects_out_of_range_input():
    indices = np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(10**13, seed).apply(indices) for seed in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([indices, positions_a, np.roll(positions_a, 1), positions_b])
            - np.eye(4)
        ).max()
        < 0.03
    )
    with pytest.raises(ValueError, match="from 0 to 4"):
        FeistelPermutation(5).apply(np.array([5]))


def test_slots_derive_from_row_numbers_regardless_of_partitioning(
    spark, like_a_cluster
):
    docs_df = make_documents_df(spark, DOCS, ["slot", "place", "_slice", "key"])
    assigned_df = assign_shards(docs_df, shards=7, seed=3)
    rows = sorted(collect_rows(assigned_df), key=lambda row: row["row_number"])
    assert [row["doc_id"] for row in rows] == [
        None,
        None,
        *sorted(row[0] for row in DOCS if row[0] is not None),
    ]
    positions = FeistelPermutation(len(DOCS), seed=3).apply(np.arange(len(DOCS)))
    assert [7 * row["slot"] + row["shard"] for row in rows] == positions.tolist()
    assert {(row["place"], row["_slice"], row["key"]) for row in rows} == {
        ("mine",) * 3
    }
    assert count_by_columns(
        assign_shards(docs_df.repartition(5), shards=7, seed=3), "*"
    ) == count_by_columns(assigned_df, "*")


def test_shard_files_are_sorted_by_slot(spark, like_a_cluster, tmp_path):
    write_shards(
        assign_shards(make_documents_df(spark, DOCS[:90]), shards=2),
        str(tmp_path / "shards"),
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        assert len(files) > 1
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(45))


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), shards=3).collect() == []


def test_job_balances_rows_and_reports_text_size_and_checksum(spark, tmp_path):
    assigned_df = jobs.shard_assignments(spark, write_documents(tmp_path, DOCS))
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in DOCS]
    expected = Counter(
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded
    )
    assert (
        count_by_columns(
            assigned_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert count_by_columns(assigned_df, "slot", "shard") == Counter(
        divmod(position, 8) for position in range(len(DOCS))
    )

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_DOCS,
    make_documents_df,
    max_partition_fraction,
    generate_text,
    count_by_columns,
    write_documents,
)
from tests.support import make_df, read_table_rows
from wardlight.llm import jobs
from wardlight.llm.components import connected_components
from wardlight.llm.simhash import (
    block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from wardlight.llm.tables import materialise


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def find_near_duplicate_pairs(fingerprints):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= 3
    ]


def reference_near_duplicate_groups(docs):
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    roots = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints))
    )
    min_id_by_root = {}
    for doc_id, fp in sorted(
        (doc[0], fp) for doc, fp in zip(docs, fingerprints) if doc[0] is not None
    ):
        min_id_by_root.setdefault(roots[fp], doc_id)
    return Counter(
        (doc[0], f"{fp:016x}", min_id_by_root.get(roots[fp]))
        for doc, fp in zip(docs, fingerprints)
    )


def test_some_block_mask_matches_for_any_three_bit_difference():
    coarse_masks = block_masks(0, 3, agreeing=3)
    fine_masks = block_masks(coarse_masks[0], 3, agreeing=1)
    for diff_bits in map(sum, combinations([1 << bit for bit in range(64)], 3)):
        assert any(mask & diff_bits == 0 for mask in coarse_masks)
        assert coarse_masks[0] & diff_bits or any(
            mask & diff_bits == 0 for mask in fine_masks
        )


@pytest.mark.parametrize("bucket_size", [1000, 40])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, bucket_size):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(20)]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(0, 4)))
        for centre in centres * 10
    }
    fingerprints |= {centres[0] ^ rng.getrandbits(19) for _ in range(700)}
    fingerprints_df = materialise(
        make_df(spark, [(fp,) for fp in fingerprints], "fingerprint bigint")
    )
    edges = list(
        count_by_columns(
            find_near_duplicate_edges(fingerprints_df, bucket_size=bucket_size), "*"
        )
    )
    expected = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert (
        reference_connected_components(fingerprints, edges) == expected
        and 50 < len(set(expected.values())) < 700
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(-200, -100), rng.randrange(-200, -100)) for _ in range(70)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        make_df(spark, edges * 2, "node bigint, other bigint")
    )
    assert count_by_columns(components_df, "node", "root") == Counter(
        (node, root) for node, root in expected.items() if node != root
    )


def test_edge_case_rows_match_reference(spark, tmp_path):
    text = generate_text(1, 400_000)
    docs = [
        (3, text),
        (2, f"{text.upper()} and more"),
        (4, "one"),
        (5, "ONE\n"),
        (6, "one two"),
        (None, "one"),
    ]
    docs += EDGE_CASE_DOCS
    assert count_by_columns(
        jobs.near_duplicate_report(spark, write_documents(tmp_path, docs)), "*"
    ) == reference_near_duplicate_groups(docs)


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(1, 3000)
    docs = [
        (3, text),
        (2, f"{text} end"),
        (None, text),
        (4, generate_text(4, 3000)),
        *EDGE_CASE_DOCS,
    ]
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, docs, ["fingerprint", "place", "row"])
    )
    assert deduped_df.columns == ["doc_id", "text", "fingerprint", "place", "row"]
    assert count_by_columns(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (2, 4, 9001, None, 9004, 9005, 9005, -9006)
    )


def test_large_duplicate_group_does_not_skew_partitions(spark, like_a_cluster):
    docs = [
        (doc_id, generate_text(doc_id if doc_id % 3 else 0, 20))
        for doc_id in range(900)
    ]
    groups_df = near_duplicate_groups(make_documents_df(spark, docs))
    assert count_by_columns(groups_df, "doc_id", "component_id") == Counter(
        (n, n if n % 3 else 0) for n, _ in docs
    )
    assert max_partition_fraction(groups_df) < 0.25


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_report_matches_reference(spark, data_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert count_by_columns(
        jobs.near_duplicate_report(spark, data_dir), "*"
    ) == reference_near_duplicate_groups(docs)

import random

import numpy as np
import pytest
import xxhash

from parcelmood.llm import queries
from parcelmood.llm.components import connected_components
from parcelmood.llm.hamming_join import find_hamming_edges
from parcelmood.llm.hamming_trie import budget_depths, find_spanning_edges
from parcelmood.llm.simhash import drop_near_duplicates, find_near_duplicates
from parcelmood.operators.frames import create_local_frame
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    collect_without_conflicting_columns,
    generate_text,
)


def compute_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_component_roots(edges):
    """Map each non-root node to its root, the smallest node in its connected component."""
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        if smaller != larger:
            parent[larger] = smaller
    return {node: find_root(node) for node in parent}


def find_close_pairs(hashes, max_distance):
    unsigned_hashes = np.array([value % 2**64 for value in hashes], np.uint64)
    within_distance = (
        np.bitwise_count(unsigned_hashes[:, None] ^ unsigned_hashes) <= max_distance
    )
    return [(hashes[i], hashes[j]) for i, j in np.argwhere(np.triu(within_distance, 1))]


def expected_groups(rows):
    fingerprints = [compute_simhash(text) for _, text in rows]
    roots = find_component_roots(find_close_pairs(fingerprints, 4))
    groups = [roots.get(fingerprint, fingerprint) for fingerprint in fingerprints]
    for (doc_id, _), fingerprint, group in zip(rows, fingerprints, groups):
        ids = [
            other_id
            for (other_id, _), other_group in zip(rows, groups)
            if other_group == group and other_id is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


def generate_near_duplicate_hashes(max_distance, num_pairs):
    """Generate hash pairs at and just beyond the maximum Hamming distance, plus a dense cluster around one hash."""
    rng = random.Random(max_distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    base_hashes = [rng.getrandbits(64) for _ in range(num_pairs)]
    perturbed_hashes = [
        flip_random_bits(value, max_distance + i % 2)
        for i, value in enumerate(base_hashes)
    ]
    dense_cluster = [
        flip_random_bits(2**63, rng.randint(1, max_distance + 2))
        for _ in range(num_pairs // 2)
    ]
    return np.unique(
        np.array(
            [0, 2**64 - 1, *base_hashes, *perturbed_hashes, *dense_cluster], np.uint64
        )
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 6, 9])
def test_rotated_trie_components_match_brute_force(max_distance):
    hashes = generate_near_duplicate_hashes(max_distance, 800)
    edges = []
    for rotation in [0, *budget_depths(max_distance)[:-1]]:
        rotated_edges = np.stack(
            find_spanning_edges(
                np.sort(hashes << rotation | hashes >> (-rotation % 64)),
                max_distance,
                False,
            )
        )
        assert rotated_edges.shape[1] < len(hashes)
        edges += (
            rotated_edges >> rotation | rotated_edges << (-rotation % 64)
        ).T.tolist()
    assert find_component_roots(edges) == find_component_roots(
        find_close_pairs(hashes.tolist(), max_distance)
    )


def test_splitting_oversized_trie_nodes_preserves_connectivity(spark):
    hashes = generate_near_duplicate_hashes(4, 400).view(np.int64).tolist()
    edges_df = find_hamming_edges(
        create_local_frame(spark, zip([*hashes, *hashes, None]), "fingerprint long"),
        4,
        max_node_keys=60,
    )
    assert find_component_roots(edges_df.collect()) == find_component_roots(
        find_close_pairs(hashes, 4)
    )


def test_connected_components_handles_long_chains_and_hubs(spark, either_plan):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((900, spoke) for spoke in range(100, 400)),
        (7, 7),
        (50, 50),
        (900, 100),
    ]
    assert dict(
        connected_components(
            create_local_frame(spark, edges, "a long, b long")
        ).collect()
    ) == find_component_roots(edges)


def test_near_duplicate_groups_match_brute_force(spark, tiny_tables, given_documents):
    expected = expected_groups(
        [(row["doc_id"], row["text"]) for row in given_documents]
    )
    actual = queries.near_duplicate_groups(spark, tiny_tables).collect()
    assert_same_rows(
        actual,
        [
            (doc_id, f"{fingerprint:016x}", group)
            for doc_id, fingerprint, group in expected
        ],
    )


def test_edge_case_document_groups_match_brute_force(odd_documents, many_tasks):
    actual = [
        (doc_id, fingerprint % 2**64, group)
        for doc_id, fingerprint, group in find_near_duplicates(odd_documents).collect()
    ]
    assert_same_rows(actual, expected_groups([row[:2] for row in EDGE_CASE_DOCUMENTS]))


def test_keeps_one_document_per_group(odd_documents):
    deduplicated = collect_without_conflicting_columns(
        drop_near_duplicates(odd_documents)
    )
    assert_same_rows(
        [row[:1] for row in deduplicated],
        zip([None, -(2**63), 1, 4, 5, 6, 7, 11, 11, 2**63 - 1]),
    )


def test_null_or_duplicate_ids_do_not_merge_groups(spark):
    expected = [
        (doc_id, generate_text(seed, 40), "de", None)
        for seed, doc_id in enumerate([None, None, None, 1, 2, 2])
    ]
    duplicates = [
        (None, expected[0][1], "en"),
        (2, expected[3][1]),
        (None, expected[4][1].upper()),
    ]
    assert_same_rows(
        collect_without_conflicting_columns(
            drop_near_duplicates(create_documents_df(spark, duplicates + expected))
        ),
        expected,
    )


def test_empty_input_returns_no_rows(no_documents):
    assert collect_without_conflicting_columns(drop_near_duplicates(no_documents)) == []

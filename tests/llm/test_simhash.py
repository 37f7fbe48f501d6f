"""Test SimHash connected components against a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_document_rows,
    split_words,
)
from tests.support import make_df, collect_tuples
from tocsin.llm import queries, simhash
from tocsin.llm.components import connected_components
from tocsin.llm.gray_index import GrayIndex


def fingerprint(text):
    words = split_words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_pairs(fingerprints, max_distance):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    within_distance = np.bitwise_count(values[:, None] ^ values) <= max_distance
    return [(fingerprints[a], fingerprints[b]) for a, b in np.argwhere(within_distance)]


def expected_components(rows):
    fingerprints = [fingerprint(text) for _, text, _ in rows]
    roots = find_component_roots(fingerprints, find_near_pairs(fingerprints, 3))
    min_doc_ids = {}
    for (doc_id, _, _), value in zip(rows, fingerprints):
        if doc_id is not None:
            min_doc_ids[roots[value]] = min(
                doc_id, min_doc_ids.get(roots[value], doc_id)
            )
    return Counter(
        (row[0], f"{value:016x}", min_doc_ids.get(roots[value]))
        for row, value in zip(rows, fingerprints)
    )


def test_all_documents_match_brute_force(spark, data_dir):
    components_df = queries.near_duplicate_components(spark, data_dir)
    assert Counter(collect_tuples(components_df)) == expected_components(
        read_document_rows(data_dir)
    )


def test_edge_case_rows_match_brute_force(spark, huge_data):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "Two Words", "a"),
        (21, "two\nwords", "a"),
        (22, "ONE", "a"),
    ]
    components_df = simhash.near_duplicates(documents(spark, rows))
    assert Counter(collect_tuples(components_df)) == expected_components(rows)


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    long_text = random_text(30, 20_000)
    near_duplicates = [
        (31, f"{long_text} x", "a"),
        (30, long_text, "b"),
        (32, long_text.replace("a", "A"), "a"),
    ]
    rows = EDGE_CASE_ROWS + near_duplicates
    deduplicated = collect_tuples(simhash.drop_near_duplicates(documents(spark, rows)))
    assert [row[0] for row in deduplicated] == [None, -9, 1, 4, 5, 6, 6, 30, 2**63 - 1]
    assert set(deduplicated) <= set(rows)


@pytest.mark.parametrize(
    "index",
    [GrayIndex(3, page_size=16, fanout=4), GrayIndex(6, page_size=100), GrayIndex(3)],
)
def test_index_preserves_connectivity_in_dense_and_sparse_clusters(spark, index):
    rng, values = random.Random(1), {0, 1, 2**63, 2**64 - 1}
    for size in [500, *[6] * 80]:
        centre = rng.getrandbits(64)
        bit_flips = (rng.sample(range(64), rng.randint(0, 5)) for _ in range(size))
        values |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    fingerprints = [value - 2**64 * (value >> 63) for value in values]
    edges = collect_tuples(
        index.links(
            make_df(spark, "fingerprint LONG", [(value,) for value in fingerprints])
        )
    )
    assert find_component_roots(fingerprints, edges) == find_component_roots(
        fingerprints, find_near_pairs(fingerprints, index.max_distance)
    )


def test_dense_cluster_yields_sparse_edges_instead_of_all_pairs(spark):
    edges_df = GrayIndex().links(spark.range(1024).toDF("fingerprint"))
    assert edges_df.count() < 4 * 1024


def test_connected_components_of_chains_stars_and_self_loops(spark):
    chain_nodes = random.Random(2).sample(range(-20, 20), 40)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((99, leaf) for leaf in range(50, 90)),
        (200, 200),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(make_df(spark, "a LONG, b LONG", edges))
    assert collect_tuples(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )

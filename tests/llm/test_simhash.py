"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    read_texts,
    make_dirty_documents,
)
from tests.support import assert_rows_equal
from txrisk.llm import pigeonhole, queries, simhash
from txrisk.llm.components import connected_components, contract_to_stars
from txrisk.llm.frames import save
from txrisk.runtime import create_metadata_df


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(texts, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    roots = reference_components(texts, edges)
    return [(doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id]) for doc_id in texts]


def test_query_matches_brute_force(spark, small_dir):
    assert_rows_equal(
        queries.simhash_groups(spark, small_dir), brute_force(read_texts(small_dir))
    )


def test_handles_edge_cases_and_large_near_duplicate_group(spark):
    texts = EDGE_CASE_TEXTS | {
        100 + n: replace_random_words(generate_text(5, 250), n, 1 + n % 3)
        for n in range(150)
    }
    assert_rows_equal(
        simhash.find_near_duplicate_groups(make_dirty_documents(spark, texts)),
        brute_force(texts),
    )


@pytest.mark.parametrize("partitions, distance", [(2, 3), (3, 4), (6, 4)])
def test_hamming_edges_preserve_components_with_skew_and_small_tiles(
    spark, partitions, distance
):
    rng = np.random.default_rng(partitions)
    bit_probabilities = rng.permutation([0.5] * 14 + [0.06] * 25 + [0.94] * 25)
    bits = rng.random((500, 64)) < bit_probabilities
    fingerprints = np.unique(np.packbits(bits, axis=1).view(np.int64)).tolist()
    rows = [{"fingerprint": fingerprint} for fingerprint in fingerprints]
    df = create_metadata_df(spark, rows, {"fingerprint": "bigint"})
    edges = pigeonhole.find_hamming_edges(
        save(df), distance, partitions, tile_rows=3
    ).collect()
    pairs = combinations(fingerprints, 2)
    expected_edges = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert expected_edges and all(node > root for node, root in edges)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected_edges
    )


def test_threshold_allocation_has_minimum_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(50, 3, 6)).cumsum(axis=2)
    feasible = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for row, thresholds in zip(costs, pigeonhole.allocate_thresholds(costs).tolist()):
        total_costs = [
            row[range(3), np.add(allocation, 1)].sum() for allocation in feasible
        ]
        assert tuple(thresholds) == feasible[np.argmin(total_costs)]


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(2000, 64))
    bits[:, [30, 60]] = bits[:, [1]]
    bits[:, 45] = 1 - bits[:, 1]
    groups = pigeonhole.group_bits(bits.T @ bits, len(bits), 3)
    assert sorted(bit for group in groups for bit in group) == list(range(64))
    assert any({1, 30, 45, 60} <= set(group) for group in groups)


def test_finds_connected_components_of_shuffled_chain_and_star(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 140))]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    expected = [(node, root) for node, root in sorted(roots.items()) if node != root]
    assert list(zip(*contract_to_stars(*np.array(edges).T))) == expected
    rows = [{"node": max(edge), "root": min(edge)} for edge in edges]
    edges_df = create_metadata_df(spark, rows, {"node": "bigint", "root": "bigint"})
    assert_rows_equal(connected_components(edges_df), expected)

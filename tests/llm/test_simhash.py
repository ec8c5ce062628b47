import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    load_document_rows,
    collect_sorted_tuples,
)
from tierline.llm.components import connected_components
from tierline.llm.queries import near_copy_components
from tierline.llm.simhash import (
    SimHashSettings,
    compare_tiles,
    drop_near_duplicates,
    find_near_duplicates,
    cluster_fingerprints,
    pair_tiles,
)
from tierline.sources.tables import from_records


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1 if words else 0))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def find_components_brute_force(fingerprints):
    """Map each ID to the smallest ID in its connected component by comparing all fingerprint pairs."""
    components = {node: {node} for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= 4 and right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def test_query_matches_brute_force(spark, tiny_dir):
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in load_document_rows(tiny_dir)
    }
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in find_components_brute_force(fingerprints).items()
    ]
    assert collect_sorted_tuples(
        near_copy_components(spark, tiny_dir).drop("group_size")
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "simhash",
    [SimHashSettings(tile_size=16), SimHashSettings(tile_size=2, bucket_size=100)],
)
def test_tiled_clustering_finds_all_transitive_matches(spark, simhash):
    rng = random.Random(4)
    values = {0, 15, 31 << 20, 2**64 - 1, 2**60 - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(40):
            value ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 4, 5]))
            )
            values.add(value)
    df = from_records(
        spark,
        ({"fingerprint": to_signed_int64(value)} for value in values),
        "fingerprint bigint",
    )
    expected = find_components_brute_force(
        {to_signed_int64(value): value for value in values}
    )
    edges = [(node, root) for node, root in expected.items() if node != root]
    assert collect_sorted_tuples(cluster_fingerprints(df, simhash)) == sort_rows(edges)


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**6, 1), (10**9, 5), (10**11, 15), (10**14, 35)]
)
def test_fingerprints_at_hamming_distance_four_share_a_bucket(n_fingerprints, n_masks):
    masks = SimHashSettings().bucket_masks(n_fingerprints)
    rng = random.Random(2)
    differences = [
        sum(1 << bit for bit in rng.sample(range(64), 4)) for _ in range(3000)
    ]
    assert len(masks) == n_masks and all(
        any(not bits & mask for mask in masks) for bits in differences
    )


def test_prunes_tile_pairs_when_popcount_difference_exceeds_radius(spark):
    weights = spark.sql("SELECT explode(array(10, 14, 15, 20)) AS weight")
    tiles_df = weights.selectExpr(
        "struct(0 AS bucket, weight, 0 AS part) AS tile", "2 AS n"
    )
    pairs = collect_sorted_tuples(pair_tiles(tiles_df, radius=4).select("pair.weight"))
    assert sorted(weights for (weights,) in pairs) == [
        [10],
        [10, 14],
        [14],
        [14, 15],
        [15],
        [20],
    ]


def test_dense_cluster_yields_one_edge_per_non_root_fingerprint():
    fingerprints = np.array(
        [1 << low | 1 << high for low, high in combinations(range(60), 2)]
    )
    nodes, roots = compare_tiles(fingerprints, fingerprints, radius=4)
    assert len(nodes) == len(fingerprints) - 1 and set(roots) == {3}


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(200), 200)
    edges = ({"node": max(pair), "root": min(pair)} for pair in zip(nodes, nodes[1:]))
    roots_df = connected_components(
        from_records(spark, edges, "node bigint, root bigint")
    )
    assert collect_sorted_tuples(roots_df) == sort_rows(
        (node, 0) for node in range(1, 200)
    )


def test_deduplication_handles_edge_case_documents(odd_docs, no_docs):
    group_sizes = {1: 3, 2: 3, 3: 3, 4: 2}
    expected = [
        (
            doc_id,
            to_signed_int64(reference_simhash(text)),
            1 if doc_id in (2, 3) else doc_id,
            group_sizes.get(doc_id, 1),
        )
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert collect_sorted_tuples(find_near_duplicates(odd_docs)) == sort_rows(expected)
    deduped_df = drop_near_duplicates(odd_docs)
    dropped = Counter(collect_sorted_tuples(odd_docs)) - Counter(
        collect_sorted_tuples(deduped_df)
    )
    assert deduped_df.dtypes == odd_docs.dtypes and sorted(
        row[0] for row in dropped.elements()
    ) == [2, 3, 4]
    assert find_near_duplicates(no_docs).isEmpty()

import random

import numpy as np
import pytest
import xxhash

from tallyward.llm import plans, simhash
from tallyward.llm.components import find_component_roots
from tallyward.llm.gray_index import GrayIndex, gray_rank
from tallyward.llm.simhash import (
    block_masks,
    drop_near_duplicates,
    find_near_duplicates,
    find_spanning_edges,
)
from tallyward.sources.tables import create_small_df
from tests.support import sort_rows, read_input_rows, collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_components(nodes, edges) -> dict:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node |= dict.fromkeys(
                merged := component_by_node[src] | component_by_node[dst], merged
            )
    return {node: min(component) for node, component in component_by_node.items()}


def reference_components(fingerprints: list[int], max_distance: int) -> dict:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return label_components(fingerprints, edges)


def generate_clustered_fingerprints(count: int, seed: int) -> list[int]:
    """Generate fingerprints by flipping a few bits of earlier ones, producing chains, dense clusters and near misses."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 6]))
        )
        fingerprints.append(
            rng.choice([fingerprints[2], rng.choice(fingerprints), fingerprints[-1]])
            ^ flip_mask
        )
    return fingerprints


def test_components_match_brute_force_and_dedup_keeps_one_document_each(
    documents, rows
):
    fingerprints = [reference_fingerprint(row.text) for row in rows]
    roots = reference_components(fingerprints, 4)
    component_ids = {
        root: min(
            {row.doc_id for row, fp in zip(rows, fingerprints) if roots[fp] == root}
            - {None},
            default=None,
        )
        for root in roots.values()
    }
    components_df = find_near_duplicates(documents, shingle_words=4, max_distance=4)
    unsigned_rows = [
        (doc_id, fp % 2**64, component_id)
        for doc_id, fp, component_id in collect_sorted_rows(
            components_df, *components_df.columns[:3]
        )
    ]
    assert sort_rows(unsigned_rows) == sort_rows(
        (row.doc_id, fp, component_ids[roots[fp]])
        for row, fp in zip(rows, fingerprints)
    )
    assert len(component_ids) < len(set(fingerprints))

    deduplicated_table = drop_near_duplicates(documents, components_df).toArrow()
    assert collect_sorted_rows(deduplicated_table, "doc_id") == sort_rows(
        (component_id,) for component_id in component_ids.values()
    )
    assert set(collect_sorted_rows(deduplicated_table)) <= set(
        collect_sorted_rows(documents)
    )


def test_splitting_large_groups_preserves_connectivity(spark, as_if_large):
    fingerprints = sorted(
        {fp - 2**64 * (fp >> 63) for fp in generate_clustered_fingerprints(400, seed=1)}
    )
    edges = collect_sorted_rows(
        find_spanning_edges(
            create_small_df(spark, list(zip(fingerprints)), "fingerprint bigint"),
            4,
            group_size=8,
        )
    )
    assert label_components(fingerprints, edges) == reference_components(
        fingerprints, 4
    )


def test_large_cluster_search_processes_few_rows_per_fingerprint(spark, monkeypatch):
    row_counts = []
    original_search = simhash._search_tiles
    monkeypatch.setattr(
        simhash,
        "_search_tiles",
        lambda df, distance: row_counts.append(df.count())
        or original_search(df, distance),
    )
    rng = random.Random(6)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 6)))
        for _ in range(30_000)
    }
    edges_df = find_spanning_edges(
        create_small_df(spark, list(zip(fingerprints)), "fingerprint bigint"),
        4,
        group_size=200,
    )
    full_index = GrayIndex(
        np.zeros(len(fingerprints)), np.array(list(fingerprints), np.uint64)
    )
    assert len(fingerprints) - find_component_roots(edges_df).count() == len(
        set(full_index.connect(4))
    )
    assert sum(row_counts) < 10 * len(fingerprints)


def test_simhash_plan_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_input_rows(data_dir, "documents")
    }
    component_ids = label_components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        ),
    )
    actual = collect_sorted_rows(plans.simhash_near_dedup(spark, str(data_dir)))
    assert actual == sorted(
        (doc_id, f"{fp:016x}", component_ids[doc_id])
        for doc_id, fp in fingerprints.items()
    )


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_gray_index_components_match_brute_force(distance):
    fingerprints = generate_clustered_fingerprints(900, seed=distance)
    index = GrayIndex(
        np.zeros(len(fingerprints) + 50),
        np.array(fingerprints + fingerprints[:50], np.uint64),
    )
    edges = zip(
        index.fingerprints.tolist(),
        index.fingerprints[index.connect(distance)].tolist(),
    )
    assert label_components(fingerprints, edges) == reference_components(
        fingerprints, distance
    )


def test_gray_index_does_not_connect_across_groups():
    assert GrayIndex(np.array([1, 1, 2]), np.array([0, 1, 1], np.uint64)).connect(
        4
    ).tolist() == [0, 0, 2]


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(300), 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ (ranks >> 1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("groups", [1, 1e6, 1e8, 1e12])
def test_near_duplicate_fingerprints_match_under_at_least_one_mask(groups):
    rng = random.Random(3)
    masks = block_masks(4, groups)
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not flip_mask & mask for mask in masks)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    path = random.Random(5).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (-1, -2),
        (-2, -3),
        (-3, -1),
        (7, 7),
    ]
    expected = label_components({node for edge in edges for node in edge}, edges)
    roots_df = find_component_roots(create_small_df(spark, edges * 2, "a int, b int"))
    assert collect_sorted_rows(roots_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_near_dedup_handles_empty_input(no_documents):
    assert drop_near_duplicates(
        no_documents, find_near_duplicates(no_documents, 4, 4)
    ).isEmpty()

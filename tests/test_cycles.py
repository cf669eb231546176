import random
from functools import cache
from itertools import pairwise

from tallyward.catalog.dependencies import find_cycles_and_layers
from tallyward.operators import cycles
from tallyward.sources.tables import create_small_df
from tests.support import physical_plan, collect_sorted_rows


def reference_condensation(edges: list[tuple]) -> list[tuple]:
    reachable = {node: {node} for edge in edges for node in edge}
    while any(not reachable[target] <= reachable[source] for source, target in edges):
        for source, target in edges:
            reachable[source] |= reachable[target]
    scc_by_node = {
        node: frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }

    @cache
    def compute_layer(scc: frozenset) -> int:
        return max(
            (
                compute_layer(scc_by_node[a]) + 1
                for a, b in edges
                if b in scc and a not in scc
            ),
            default=0,
        )

    return [
        (n, min(scc), len(scc), len(scc) > 1 or (n, n) in edges, compute_layer(scc))
        for n, scc in sorted(scc_by_node.items())
    ]


def test_condensation_matches_brute_force_on_random_graphs_with_hub(spark):
    rng = random.Random(1)
    edges = [
        (100 * graph + rng.randrange(25), 100 * graph + rng.randrange(25))
        for graph in range(8)
        for _ in range(15 + 5 * graph)
    ]
    edges += [(-1, node) for node in range(0, 800, 5)]
    actual_df = cycles.condense_graph(
        create_small_df(
            spark, [*edges, (None, 3), (9999, None)], "source int, target int"
        )
    )
    assert collect_sorted_rows(actual_df) == reference_condensation(edges)


def test_long_cycle_and_chain_require_few_materializations(spark, monkeypatch):
    materialized_dfs = []
    materialize = cycles.materialize
    monkeypatch.setattr(
        cycles, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    cycle_df = create_small_df(
        spark, [*pairwise(range(300)), (299, 0)], "source int, target int"
    )
    assert collect_sorted_rows(cycles.condense_graph(cycle_df)) == [
        (n, 0, 300, True, 0) for n in range(300)
    ]
    assert collect_sorted_rows(
        cycles._longest_path_lengths(cycle_df.where("target > 0"))
    ) == [(n, n) for n in range(300)]
    assert len(materialized_dfs) < 60


def test_condensation_never_broadcasts_nodes_or_edges(spark, monkeypatch):
    materialize = cycles.materialize

    def assert_no_broadcast(df):
        # AQE can switch to a broadcast join at runtime, so execute the query before inspecting its plan.
        df.collect()
        assert "BroadcastExchange" not in physical_plan(df)
        return df

    monkeypatch.setattr(
        cycles, "materialize", lambda df: materialize(assert_no_broadcast(df))
    )
    edges = [*pairwise(range(10)), (4, 3), (7, 6), (9, 9)]
    actual_df = cycles.condense_graph(
        create_small_df(spark, edges, "source int, target int")
    )
    assert collect_sorted_rows(
        assert_no_broadcast(actual_df)
    ) == reference_condensation(edges)


def test_named_graphs_are_independent_and_may_be_empty(spark):
    forward_df, reverse_df, empty_df = (
        create_small_df(spark, rows, "source string, target string")
        for rows in (["ab"], ["ba"], [])
    )
    assert collect_sorted_rows(
        find_cycles_and_layers({"X": forward_df, "Y": reverse_df})
    ) == [
        ("X", "a", "a", 1, False, 0),
        ("X", "b", "b", 1, False, 1),
        ("Y", "a", "a", 1, False, 1),
        ("Y", "b", "b", 1, False, 0),
    ]
    assert find_cycles_and_layers({"X": empty_df}).isEmpty()

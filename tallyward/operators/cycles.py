"""Strongly connected components of a directed graph, and the topological layers of its condensation.

No transitive closure is built: each step holds one row per node or edge. Labels propagate along both edges
and known paths (pointer jumping), so a long chain or cycle takes far fewer iterations than it has nodes.

Broadcast joins are avoided. Spark evaluates each table's size in isolation, so it would otherwise collect
one row per node on the driver in each of the many iterations.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.joins import lookup
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize

_ENDS = ("source", "target")
# Prune again only if less than this fraction of the edges remains: a chain loses just two edges per pass.
_TRIM_AGAIN_BELOW = 0.9


def condense_graph(edges: DataFrame) -> DataFrame:
    """Return `(node, group, group_size, in_cycle, layer)` for each node in the `(source, target)` edges.

    A group is a strongly connected component, labeled by its minimum node. Its layer is the length of the
    longest path to it in the condensed graph. Duplicate edges and edges with a null endpoint are ignored.
    """
    edges = materialize(edges.select(*_ENDS).dropna().distinct())
    endpoints = edges.select(
        F.explode(F.array(*_ENDS)).alias("node"),
        F.expr("source = target").alias("has_loop"),
    )
    nodes = endpoints.groupBy("node").agg(F.bool_or("has_loop").alias("has_loop"))
    # Assign ids in hash order, independent of topology, so each pass splits the remaining graph roughly evenly.
    hash_ordered = nodes.sortWithinPartitions(F.xxhash64("node"))
    nodes = materialize(
        hash_ordered.withColumn("id", 2 * F.monotonically_increasing_id())
    )
    indexed_edges = materialize(_relabel_edges(edges, nodes.select("node", "id")))

    labeled_nodes = nodes.join(
        _strongly_connected_components(indexed_edges).hint("merge"), "id", "left"
    )
    members = materialize(
        labeled_nodes.withColumn("component", F.coalesce("component", "id"))
    )
    layers = _longest_path_lengths(
        materialize(
            _relabel_edges(indexed_edges, members.select("id", "component")).distinct()
        )
    )
    components = members.groupBy("component").agg(
        F.min("node").alias("group"),
        F.count("*").alias("group_size"),
        ((F.count("*") > 1) | F.bool_or("has_loop")).alias("in_cycle"),
    )
    components = components.join(
        layers.toDF("component", "layer").hint("merge"), "component", "left"
    ).fillna(0, "layer")
    return _shuffle_join(
        members.select("node", "component"), components, "component", "left"
    ).drop("component")


def _strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return `(id, component)` for every node on a cycle, and possibly others. Node ids must be even.

    Nodes in a component share the same minimum ancestor and minimum descendant, so an edge whose endpoints
    differ in either cannot be on a cycle. When both are the same node, that node identifies the component.
    """
    components = create_small_df(links.sparkSession, [], "id bigint, component bigint")
    while not (links := _prune_dead_ends(links)).isEmpty():
        # Odd ids form a reversed copy of the graph, so labels propagate in both directions in the same iterations.
        combined_edges = links.union(
            links.select(F.col("target") + 1, F.col("source") + 1)
        )
        parity = F.col("id") % 2
        labels = (
            _min_ancestors(combined_edges)
            .groupBy((F.col("id") - parity).alias("id"))
            .agg(
                F.max(F.when(parity == 0, F.col("origin"))).alias("above"),
                F.max(F.when(parity == 1, F.col("origin") - 1)).alias("below"),
            )
        )
        components = components.union(
            labels.where("above = below").select("id", "above")
        )
        unassigned = labels.where("above <> below").select(
            "id", F.struct("above", "below")
        )
        links = materialize(
            _join_node_values(links, unassigned)
            .where("of_source = of_target")
            .select(*_ENDS)
        )
    return components


def _prune_dead_ends(links: DataFrame) -> DataFrame:
    """Drop edges lacking a predecessor or successor, which cannot be on a cycle. Each pass may expose more."""
    edge_count = links.count()
    while True:
        nodes_with_incoming, nodes_with_outgoing = (
            links.select(F.col(endpoint).alias(opposite)).distinct()
            for endpoint, opposite in (_ENDS[::-1], _ENDS)
        )
        edges_with_predecessor = _shuffle_join(
            links, nodes_with_incoming, "source", "left_semi"
        )
        links = materialize(
            _shuffle_join(
                edges_with_predecessor, nodes_with_outgoing, "target", "left_semi"
            )
        )
        previous_count = edge_count
        edge_count = links.count()
        if not 0 < edge_count < _TRIM_AGAIN_BELOW * previous_count:
            return links


def _min_ancestors(links: DataFrame) -> DataFrame:
    """Return each node's minimum ancestor, which may be the node itself, as `origin`."""

    def select_min_origin(candidates: DataFrame) -> DataFrame:
        min_origin = F.min("origin")
        return candidates.groupBy("id").agg(
            min_origin,
            F.lit(0),
            min_origin < F.min(F.when(F.col("is_held"), F.col("origin"))),
        )

    return _extend_paths(links, select_min_origin)


def _longest_path_lengths(links: DataFrame) -> DataFrame:
    """Return `(id, length)` for the longest path to each node of a DAG."""

    def select_longest_path(candidates: DataFrame) -> DataFrame:
        max_length = F.max("length")
        is_longer = max_length > F.max(F.when(F.col("is_held"), F.col("length")))
        return candidates.groupBy("id").agg(
            F.max_by("origin", "length"), max_length, is_longer
        )

    return _extend_paths(links, select_longest_path).select("id", "length")


def _extend_paths(
    links: DataFrame, select_best: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Update the best `(id, origin, length)` path to each node until `select_best` finds no more improvements.

    A node's candidates are its predecessors' paths extended by one edge, and its origin's path concatenated with
    its current path. A candidate is re-evaluated only when one of its segments has improved.
    """
    node_ids = links.select(F.explode(F.array(*_ENDS)).alias("id")).distinct()
    paths = node_ids.select(
        "id",
        F.col("id").alias("origin"),
        F.lit(0).alias("length"),
        F.lit(True).alias("is_better"),
    )
    while True:
        shortcuts = paths.where("origin <> id").select(
            "origin", "id", "length", "is_better"
        )
        weighted_edges = links.withColumns(
            {"step": F.lit(1), "is_new": F.lit(False)}
        ).union(shortcuts)
        extended_paths = _shuffle_join(
            weighted_edges, paths.withColumnRenamed("id", "source"), "source", "inner"
        )
        updated_paths = extended_paths.where("is_new OR is_better")
        candidates = updated_paths.select(
            "target", "origin", F.col("length") + F.col("step"), F.lit(False)
        )
        best_paths = select_best(
            paths.drop("is_better").withColumn("is_held", F.lit(True)).union(candidates)
        )
        paths = materialize(best_paths.toDF("id", "origin", "length", "is_better"))
        if not paths.agg(F.bool_or("is_better")).first()[0]:
            return paths.drop("is_better")


def _join_node_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Inner join the `(node, value)` rows of `values` to both endpoints, adding `of_source` and `of_target`."""
    for endpoint in _ENDS:
        edges = _shuffle_join(
            edges, values.toDF(endpoint, f"of_{endpoint}"), endpoint, "inner"
        )
    return edges


def _relabel_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Relabel both endpoints using the `names` mapping and drop self-loops."""
    return (
        _join_node_values(edges, names)
        .where("of_source <> of_target")
        .select("of_source", "of_target")
        .toDF(*_ENDS)
    )


def _shuffle_join(rows: DataFrame, values: DataFrame, key: str, how: str) -> DataFrame:
    """Run `lookup` without broadcasting. Adaptive query execution can still split skewed partitions."""
    return lookup(rows, values.hint("merge"), [key], how)

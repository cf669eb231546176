"""Cycle detection and topological ordering for dependency graphs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.cycles import condense_graph


def build_role_edges(grants: DataFrame) -> DataFrame:
    """Build a `(source, target)` edge from each role to each role granted to it."""
    role_grants = grants.where(F.col("granted_to") == "ROLE")
    return role_grants.select(
        F.col("grantee_name").alias("source"), F.col("granted_role").alias("target")
    ).dropna()


def find_cycles_and_layers(graphs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each graph's nodes with their strongly connected component and its topological layer.

    Nodes are namespaced by graph, so all graphs run in the same Spark jobs without name collisions.
    """

    def namespace_edges(graph_name: str, edges: DataFrame) -> DataFrame:
        endpoints = {
            endpoint: F.struct(
                F.lit(graph_name).alias("graph"), F.col(endpoint).alias("name")
            )
            for endpoint in ("source", "target")
        }
        return edges.select(*endpoints).dropna().withColumns(endpoints)

    return condense_graph(
        reduce(DataFrame.union, (namespace_edges(*graph) for graph in graphs.items()))
    ).select(
        F.col("node.graph").alias("graph_name"),
        F.col("node.name").alias("node_name"),
        F.col("group.name").alias("group_name"),
        "group_size",
        "in_cycle",
        "layer",
    )

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and each step roughly halves path lengths. A node's minimum neighbour is
computed by an aggregation and joined back, so the edges of a high-degree node stay spread over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.joins import lookup
from tallyward.sources.workspace import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node in the two-column `edges`. A root is its component's minimum."""
    src_col, dst_col = edges.columns
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialize(edges.where("high > low").distinct())
    while True:
        endpoints = edges.select(
            F.stack(F.lit(2), "high", "low", "low", "low").alias("node", "least")
        )
        num_smaller = F.count_if(F.col("least") < F.col("node")).alias("downward")
        node_stats = endpoints.groupBy("node").agg(
            F.min("least").alias("least"), num_smaller, F.count("*").alias("all")
        )
        node_stats = materialize(node_stats)
        # Converged when every component is a star: a node with a smaller neighbour has no other edge.
        if not node_stats.where((F.col("downward") > 0) & (F.col("all") > 1)).count():
            return edges.toDF("node", "root")
        edges = materialize(_small_star(_large_star(edges, node_stats)))


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = node_stats.select(F.col("node").alias("low"), "least")
    return lookup(edges, min_neighbours, ["low"]).select(
        "high", F.col("least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        lookup(edges, min_neighbours, ["high"])
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )

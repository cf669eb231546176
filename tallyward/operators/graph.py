"""Reachability in directed graphs given as `(source, target)` edges. Cycles and duplicate edges are supported."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.operators.joins import lookup, salted_join
from tallyward.sources.workspace import materialize, new_temp_path

# Salt each node's edges into slices of about this size to limit join fan-out. A high-degree node can then be
# spread over one task per slice, and any remaining skew is visible in the shuffle size.
_EDGES_PER_SLICE = 64


def find_reachable_nodes(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return `(origin, node, depth)` for every node reachable from a `node` in `origins`, including itself.

    Only edges reachable from the origins are traversed.
    """
    return _breadth_first_search(edges, origins, ["origin", "node"], DataFrame.distinct)


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return `(node, depth, origin)` for every non-origin node reachable from a `node` in `origins`.

    Each node keeps only its nearest origin, with ties broken by the minimum origin. The cost therefore
    scales with the number of edges, not with origins times nodes.
    """

    def select_min_origin(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy("node", "slices").agg(F.min("origin").alias("origin"))

    return (
        _breadth_first_search(edges, origins, ["node"], select_min_origin)
        .where("depth > 0")
        .select("node", "depth", "origin")
    )


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return `(source, target, depth)` for the shortest path between each connected pair of distinct nodes.

    Once all paths of up to `n` edges are known, any longer shortest path of up to `2n` is a path of exactly
    `n` followed by a known path. Each join therefore doubles the known depth, only the longest paths are
    extended ("smart" transitive closure; Ioannidis, 1986), and only new pairs are written.
    """
    endpoints_differ = F.col("source") != F.col("target")
    pair_key = ["source", "target"]
    paths = new_paths = materialize(
        edges.where(endpoints_differ)
        .select(*pair_key, F.lit(1).alias("depth"))
        .distinct()
    )
    known_depth = 1
    while not (
        longest_paths := new_paths.where(F.col("depth") == known_depth)
    ).isEmpty():
        path_prefixes = longest_paths.select("source", F.col("target").alias("via"))
        extended_paths = salted_join(
            path_prefixes, paths.withColumnRenamed("source", "via"), ["via"]
        ).where(endpoints_differ)
        shortest_paths = extended_paths.groupBy(*pair_key).agg(
            (F.min("depth") + known_depth).alias("depth")
        )
        new_paths = materialize(
            shortest_paths.join(paths.hint("merge"), pair_key, "left_anti")
        )
        paths = paths.unionByName(new_paths)
        known_depth = known_depth * 2
    return paths


def _breadth_first_search(
    edges: DataFrame, origins: DataFrame, key: list[str], deduplicate: Callable
) -> DataFrame:
    """Search breadth-first until no new nodes are found. Each depth is written once, as a partition of one table."""
    spark = edges.sparkSession
    edges = edges.select(F.col("source").alias("node"), "target").dropna().distinct()
    slice_counts = materialize(
        edges.groupBy("node").agg(
            F.ceil(F.count("*") / _EDGES_PER_SLICE).alias("slices")
        )
    )
    salt = F.pmod(F.xxhash64("target"), "slices").alias("slice")
    salted_edges = lookup(edges, slice_counts, ["node"]).select("node", "target", salt)
    adjacency = materialize(
        lookup(salted_edges, slice_counts.toDF("target", "target_slices"), ["target"])
    )

    frontier = lookup(
        origins.select(F.col("node").alias("origin"), "node").dropna().distinct(),
        slice_counts,
        ["node"],
    )
    path = new_temp_path(spark, "reached")
    schema = frontier.withColumn("depth", F.lit(0)).schema
    for depth in count():
        frontier.write.parquet(f"{path}/depth={depth}")
        visited = spark.read.schema(schema).parquet(path)
        nodes_to_expand = visited.where(
            (F.col("depth") == depth) & F.isnotnull("slices")
        )
        if nodes_to_expand.isEmpty():
            return visited.drop("slices")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
        salted_frontier = nodes_to_expand.select("origin", "node", all_salts)
        # Avoid a broadcast join, which would process all slices of a high-degree node in a single task.
        neighbors = salted_frontier.join(
            adjacency.hint("merge"), ["node", "slice"]
        ).select("origin", "target", "target_slices")
        frontier = deduplicate(neighbors.toDF("origin", "node", "slices")).join(
            visited, key, "left_anti"
        )

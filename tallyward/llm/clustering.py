"""K-means clustering of quantised vectors, using scalar lookup tables to compute distances.

Vectors are quantised to integers and materialized once, in dictionary-encoded blocks. Each block stores the
distinct values per dimension and encodes each component as an index into them. Each iteration precomputes the
squared difference for every dimension, distinct value and centroid, so a distance is a sum of table lookups.
Tasks emit only per-cluster partial sums, and all arithmetic is exact, so results are independent of partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.numbers import finite_or_null
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import materialize

# Bounds the size of a task's lookup tables for any input, and lets dictionary indices fit in two bytes.
_BLOCK_VECTORS = 4096
_CENTROIDS_PER_TABLE = 32
_MAX_COMPONENT = 2**32

_BLOCK_SCHEMA = """
    vec_ids array<bigint>, lowest array<double>, highest array<double>, lengths binary, values binary, codes binary"""


@dataclass(frozen=True)
class ClusteringResult:
    """`assignments` has `(vec_id, cluster, distance)`, and `clusters` has `(cluster, centroid, size, inertia)`.

    Centroids are in quantised units and distances in squared quantised units. Inertia sums a cluster's distances.
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int,
    scale: int = 1024,
    seed: int = 0,
) -> ClusteringResult:
    """Run k-means on `(vec_id, embedding)` rows, quantising each component `x` to `floor(scale * x)`.

    The initial centroids are the vectors with the lowest SHA-256 of `<seed>:<vec_id>`. Each iteration assigns
    vectors to their nearest centroid, breaking ties by lowest index, and updates each centroid to the floored
    mean of its vectors. Empty clusters keep their centroid. A final assignment follows the last iteration.

    Vectors that are null, have the wrong length, or contain a null or non-finite component are dropped. Duplicates
    and rows with a null id are kept, but null ids rank last as initial centroids. The cluster count is capped at
    the number of valid vectors, so empty input produces no clusters. Other columns are ignored.
    Raises ValueError if the scaled vectors are so large that a distance could overflow 64 bits.
    """
    spark = vectors.sparkSession
    valid_vectors = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    ).where(
        (F.size("embedding") == dimensions)
        & F.forall("embedding", lambda x: finite_or_null(x).isNotNull())
    )
    blocks = materialize(_encode_blocks(valid_vectors, dimensions, scale))
    _require_exact_distances(blocks)

    sample_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_rows = (
        valid_vectors.orderBy(sample_hash.asc_nulls_last(), "embedding")
        .limit(clusters)
        .collect()
    )
    centroids = (
        np.floor(scale * np.array([row.embedding for row in initial_rows]))
        .astype(np.int64)
        .reshape(-1, dimensions)
    )
    for _ in range(rounds):
        previous_centroids, centroids = centroids, _update_centroids(blocks, centroids)
        if np.array_equal(previous_centroids, centroids):
            break

    assignments = materialize(_assign_clusters(blocks, centroids))
    totals = assignments.groupBy("cluster").agg(
        F.count("*").alias("size"), F.try_sum("distance").alias("inertia")
    )
    cluster_stats = {
        cluster: (size, inertia) for cluster, size, inertia in totals.collect()
    }
    rows = [
        (index, centroid, *cluster_stats.get(index, (0, 0)))
        for index, centroid in enumerate(centroids.tolist())
    ]
    schema = "cluster int, centroid array<bigint>, size bigint, inertia bigint"
    return ClusteringResult(assignments, create_small_df(spark, rows, schema))


class _EncodedBlock:
    """A dictionary-encoded block of vectors.

    Component `d` of vector `i` is `values[entries[d, i]]`, and dictionary entry `e` belongs to `dimension[e]`.
    """

    def __init__(self, row: pa.StructScalar):
        lengths = np.frombuffer(row["lengths"].as_buffer(), "<i8")
        codes = np.frombuffer(row["codes"].as_buffer(), "<u2").reshape(len(lengths), -1)
        self.values = np.frombuffer(row["values"].as_buffer(), "<f8").astype(np.int64)
        self.dimension = np.repeat(np.arange(len(lengths)), lengths)
        self.entries = codes + (np.cumsum(lengths) - lengths)[:, None]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest centroid and the squared distance to it."""
        labels = np.zeros(self.entries.shape[1], np.int32)
        min_distances = np.full(len(labels), np.iinfo(np.int64).max)
        for start in range(0, len(centroids), _CENTROIDS_PER_TABLE):
            lookup_table = (
                self.values[:, None]
                - centroids[start : start + _CENTROIDS_PER_TABLE].T[self.dimension]
            ) ** 2
            distances = sum(
                lookup_table.take(entries, axis=0) for entries in self.entries
            )
            chunk_min = distances.min(axis=1)
            is_nearer = chunk_min < min_distances
            labels[is_nearer], min_distances[is_nearer] = (
                start + distances.argmin(axis=1)[is_nearer],
                chunk_min[is_nearer],
            )
        return labels, min_distances


def _encode_blocks(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_VECTORS):
                chunk = batch.slice(start, _BLOCK_VECTORS)
                points = np.floor(
                    scale * chunk["embedding"].flatten().to_numpy()
                ).reshape(-1, dimensions)
                unique_values, codes = zip(
                    *(
                        np.unique(components, return_inverse=True)
                        for components in points.T
                    )
                )
                block = {
                    "vec_ids": pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk["vec_id"]
                    ),
                    "lowest": [points.min(axis=0)],
                    "highest": [points.max(axis=0)],
                    "lengths": [
                        np.array(
                            [len(values) for values in unique_values], "<i8"
                        ).tobytes()
                    ],
                    "values": [np.concatenate(unique_values).astype("<f8").tobytes()],
                    "codes": [np.array(codes, "<u2").tobytes()],
                }
                yield pa.record_batch(block)

    return vectors.mapInArrow(encode_partition, _BLOCK_SCHEMA)


def _require_exact_distances(blocks: DataFrame) -> None:
    """Raise ValueError if the vectors are too large for exact int64 distances.

    Centroids stay within the bounding box of the vectors, so no distance exceeds its diagonal.
    """
    block_bounds = blocks.select(
        F.posexplode(F.arrays_zip("lowest", "highest")).alias("dimension", "side")
    )
    bounding_box = (
        block_bounds.groupBy("dimension")
        .agg(F.min("side.lowest"), F.max("side.highest"))
        .collect()
    )
    is_bounded = all(max(-low, high) <= _MAX_COMPONENT for _, low, high in bounding_box)
    if (
        not is_bounded
        or sum(int(high - low) ** 2 for _, low, high in bounding_box) >= 2**63
    ):
        raise ValueError(
            "the vectors are too large for exact distances; choose a smaller scale"
        )


def _update_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for batch in batches:
            for block in map(_EncodedBlock, batch.to_struct_array()):
                cluster, _ = block.nearest(centroids)
                sizes += np.bincount(cluster, minlength=len(sizes))
                for totals, entries in zip(sums.T, block.entries):
                    np.add.at(totals, cluster, block.values[entries])
        cluster, dimension = np.nonzero(np.broadcast_to(sizes[:, None], sums.shape))
        yield pa.record_batch(
            [cluster, dimension, sums[cluster, dimension], sizes[cluster]], col_names
        )

    col_names = ["cluster", "dimension", "total", "size"]
    partial_sums = blocks.select("lengths", "values", "codes").mapInArrow(
        sum_partition, ", ".join(f"{n} bigint" for n in col_names)
    )
    sums = partial_sums.groupBy("cluster", "dimension").agg(
        F.sum(F.col("total").cast("decimal(28,0)")), F.sum("size")
    )
    updated_centroids = centroids.copy()
    for cluster, dimension, total, size in sums.collect():
        updated_centroids[cluster, dimension] = int(total) // size
    return updated_centroids


def _assign_clusters(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                labels, distances = _EncodedBlock(row).nearest(centroids)
                yield pa.record_batch(
                    {
                        "vec_id": row["vec_ids"].values,
                        "cluster": labels,
                        "distance": distances,
                    }
                )

    return blocks.drop("lowest", "highest").mapInArrow(
        assign_partition, "vec_id bigint, cluster int, distance bigint"
    )

"""Approximate nearest neighbour search by cosine similarity, using low-dimensional stable projections and a kd-tree.

The top of the tree is fitted on a sample and partitions the projected vectors into cells, which Spark
distributes across tasks; the lower levels are built by the task that searches a cell. A query probes its own
cell first. The k-th neighbour found there sets the stopping radius of the chi-square test, and only cells
within that radius are probed next. Pruning depends on how much closer a query's neighbours are than other
vectors: few cells are probed for clustered vectors, nearly all for random ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.llm.corpus import seeded_sample
from tallyward.llm.kd_tree import KdTree
from tallyward.llm.projected_search import (
    Vectors,
    chi_square_quantile,
    search_shard,
    stop_radius,
)
from tallyward.operators.joins import SALT_COLUMNS, add_salt_columns
from tallyward.operators.ranking import top_per_key
from tallyward.sources.workspace import materialize

_SHARD_KEY = ["length", "cell"]


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. `confidence` is the minimum probability of finding each true neighbour; 1 is exhaustive."""

    neighbours: int = 5
    confidence: float = 0.95
    block_size: int = 4096


@dataclass(frozen=True)
class VectorIndex:
    """A nearest neighbour index. Indexed vectors and queries share the schema `(vec_id, embedding)`.

    On both sides, rows are dropped if the id or vector is null, or the vector is zero or has a null or
    non-finite component. Only vectors of the same dimension are compared. Valid rows are deduplicated
    by id, keeping the lexicographically smallest vector.
    """

    rows: DataFrame
    top: KdTree
    projections: int
    cell_size: int
    seed: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        projections: int = 16,
        cell_size: int = 8192,
        sample_size: int = 32768,
        seed: int = 0,
    ) -> Self:
        """Index all valid rows, fitting the cell boundaries on a sample of at most `sample_size` rows.

        A skewed cell that is much larger than `cell_size`, such as one holding a heavily duplicated vector,
        is split into several shards at search time.
        """
        rows = _project_vectors(vectors, projections, seed)
        sample = (
            seeded_sample(rows, sample_size, seed, "vec_id")
            .select("projected")
            .toArrow()
        )
        points = (
            _to_matrix(sample["projected"])
            if len(sample)
            else np.zeros((1, projections))
        )
        top_tree = KdTree(
            points, leaf_size=max(cell_size * len(points) // max(rows.count(), 1), 4)
        )
        return cls(
            materialize(_assign_cells(rows, top_tree)),
            top_tree,
            projections,
            cell_size,
            seed,
        )

    def search(
        self, queries: DataFrame, config: SearchConfig = SearchConfig()
    ) -> DataFrame:
        """Return each query's nearest neighbours as `(query_id, rank, vec_id, score)`, breaking ties by smaller id.

        The score is the cosine similarity of the original vectors in double precision. A query never matches
        its own id. If there are fewer candidates than requested, all of them are returned.
        """
        top_tree = self.top
        stop_ratio = chi_square_quantile(config.confidence, self.projections)
        queries = _assign_cells(
            _project_vectors(queries, self.projections, self.seed), top_tree
        )

        def select_top_k(candidates: DataFrame) -> DataFrame:
            return top_per_key(
                candidates,
                ["query_id"],
                [F.desc("score"), "vec_id"],
                config.neighbours,
                "rank",
            )

        def route_to_other_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                radii = stop_radius(batch["floor"].to_numpy(), stop_ratio)
                query_cells = batch["cell"].to_numpy()
                for cell, query_indices in top_tree.cells_within(
                    _to_matrix(batch["projected"]), radii
                ):
                    routed = batch.take(
                        query_indices[query_cells[query_indices] != cell]
                    )
                    yield routed.set_column(
                        batch.column_names.index("cell"),
                        "cell",
                        pa.repeat(cell, len(routed)),
                    )

        same_cell_matches = materialize(
            select_top_k(
                self._search_cells(
                    queries.withColumn("floor", F.lit(-math.inf)), config
                )
            )
        )
        min_score = F.when(F.count("*") == config.neighbours, F.min("score")).alias(
            "floor"
        )
        bounded_queries = queries.join(
            same_cell_matches.groupBy(F.col("query_id").alias("vec_id")).agg(min_score),
            "vec_id",
            "left",
        )
        probes = materialize(bounded_queries.fillna({"floor": -math.inf})).mapInArrow(
            route_to_other_cells, bounded_queries.schema
        )
        candidates = same_cell_matches.drop("rank").unionByName(
            self._search_cells(probes, config)
        )
        return select_top_k(candidates).select("query_id", "rank", "vec_id", "score")

    def recall(
        self, queries: DataFrame, config: SearchConfig = SearchConfig()
    ) -> float | None:
        """Return the fraction of true neighbours that the search finds, or None if no true neighbours exist."""
        ground_truth = self.search(queries, replace(config, confidence=1.0)).select(
            "query_id", "vec_id"
        )
        joined = ground_truth.join(
            self.search(queries, config), ["query_id", "vec_id"], "left"
        )
        return joined.agg(F.try_divide(F.count("rank"), F.count("*"))).first()[0]

    def _search_cells(self, probes: DataFrame, config: SearchConfig) -> DataFrame:
        stop_ratio = chi_square_quantile(config.confidence, self.projections)

        def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
            matches = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
            if len(block) and len(shard):
                shard = shard.sort_by("vec_id")
                query_args = (
                    _to_vectors(block),
                    _to_matrix(block["projected"]),
                    block["floor"].to_numpy(),
                )
                tree = KdTree(_to_matrix(shard["projected"]))
                matches = search_shard(
                    *query_args, _to_vectors(shard), tree, config.neighbours, stop_ratio
                )
            return pa.table(list(matches), names=["query_id", "vec_id", "score"])

        salted_dfs = add_salt_columns(
            probes, self.rows, _SHARD_KEY, (config.block_size, 2 * self.cell_size)
        )
        blocks, shards = (df.groupBy(*_SHARD_KEY, *SALT_COLUMNS) for df in salted_dfs)
        return blocks.cogroup(shards).applyInArrow(
            search_block, "query_id bigint, vec_id bigint, score double"
        )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    config: SearchConfig = SearchConfig(),
    **index_options: int
) -> DataFrame:
    """Index the vectors and search them once; see `VectorIndex`."""
    return VectorIndex.build(vectors, **index_options).search(queries, config)


def _project_vectors(df: DataFrame, projections: int, seed: int) -> DataFrame:
    """Return `(vec_id, embedding, length, projected)` for the valid rows, deduplicated by id."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in batch["length"].unique():
                same_length = batch.filter(pc.equal(batch["length"], length))
                values = _to_vectors(same_length).project(projections, seed).ravel()
                offsets = np.arange(0, len(values) + 1, projections)
                yield same_length.append_column(
                    "projected", pa.ListArray.from_arrays(offsets, values)
                )

    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    valid = df.where(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min(vector).alias("embedding")
    )
    deduplicated = deduplicated.withColumn("length", F.size(vector))
    schema = deduplicated.withColumn(
        "projected", F.lit(None).cast("array<double>")
    ).schema
    return materialize(deduplicated.mapInArrow(project_batches, schema))


def _assign_cells(df: DataFrame, top_tree: KdTree) -> DataFrame:
    def find_cells(projected: pa.Array) -> pa.Array:
        return pa.array(top_tree.cell_of(_to_matrix(projected)))

    return df.withColumn("cell", F.arrow_udf(find_cells, "bigint")("projected"))


def _to_vectors(rows: pa.Table | pa.RecordBatch) -> Vectors:
    return Vectors(rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"]))


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(list_array)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(list_array), -1)
    )

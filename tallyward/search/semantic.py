"""Search by the cosine similarity of embeddings, alone or fused with keywords."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.functions.vectors import unit_vector
from tallyward.operators.ranking import top_per_key
from tallyward.operators.tiles import best_per_tile, best_places
from tallyward.search.access import per_caller_account, per_reader, search_all_accounts
from tallyward.search.index import SearchIndex
from tallyward.search.keywords import Bm25, merge_scopes, top_scores
from tallyward.sources.workspace import materialize

DIMENSIONS = 16

_TILE_SHAPE = (4096, 32768)


def nearest_permitted(
    documents: DataFrame,
    requests: DataFrame,
    users: DataFrame,
    limit: int,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Exactly the nearest documents among those that the caller may read. A large account is cut into tiles."""
    probes = _unit_vectors(
        per_caller_account(requests, users), "request_id", "probe", dimensions
    )
    items = per_reader(_unit_vectors(documents, "doc_id", "item", dimensions)).select(
        "scope", "item_id", "item"
    )
    scores = best_per_tile(probes, items, _rank_tile, limit, _TILE_SHAPE)
    return merge_scopes(scores.toDF("scope", "request_id", "doc_id", "score"), limit)


def search_hybrid(
    index: SearchIndex,
    requests: DataFrame,
    users: DataFrame,
    limit: int = 10,
    list_length: int = 50,
    rank_offset: int = 60,
    ranking: Bm25 = Bm25(),
) -> DataFrame:
    """Fuse the keyword and the vector ranking of permitted documents by reciprocal rank (Cormack et al., 2009)."""
    lists = search_all_accounts(
        index, requests, users, list_length, ranking
    ).unionByName(nearest_permitted(index.documents, requests, users, list_length))
    fused = lists.groupBy("request_id", "doc_id").agg(
        F.sum(1 / (rank_offset + F.col("result_rank"))).alias("score")
    )
    return top_scores(fused, ["request_id"], limit).select(
        "request_id", "result_rank", "doc_id", "score"
    )


def nearest_approximately(
    documents: DataFrame,
    requests: DataFrame,
    limit: int = 10,
    dimensions: int = DIMENSIONS,
    probes_per_doubling: float = 5,
    max_cells: int = 65536,
) -> DataFrame:
    """About the nearest documents of the whole corpus, with their true `similarity`.

    The square root of the documents are picked as centres, and each document goes to the cell of its
    nearest centre. A request searches the cells of its nearest centres: `probes_per_doubling` of them
    for every doubling of the cells. The default finds about 97% of the true ten nearest even among
    uniformly spread vectors of 16 dimensions; raise it for more dimensions. `max_cells` bounds the
    centres that every task holds; beyond it cells grow, and every document is still in one.
    """
    items = materialize(
        _unit_vectors(documents, "doc_id", "item", dimensions).select("item_id", "item")
    )
    picked = (
        items.orderBy(F.xxhash64("item_id"))
        .limit(min(max_cells, math.isqrt(items.count())))
        .collect()
    )
    centres = np.unique([row["item"] for row in picked] or [[0.0] * dimensions], axis=0)
    searched = min(
        len(centres),
        max(limit, math.ceil(probes_per_doubling * math.log2(len(centres)))),
    )
    shared_centres = items.sparkSession.sparkContext.broadcast(centres)

    def in_nearest_cells(rows: DataFrame, column: str, count: int) -> DataFrame:
        @F.pandas_udf("array<bigint>")
        def nearest(vectors: pd.Series) -> pd.Series:
            chunks = np.array_split(np.stack(vectors), math.ceil(len(vectors) / 128))
            cells = [
                (-chunk @ shared_centres.value.T)
                .argpartition(count - 1)[:, :count]
                .copy()
                for chunk in chunks
            ]
            return pd.Series(list(np.concatenate(cells)))

        return rows.withColumn("scope", F.explode(nearest(column)))

    probes = in_nearest_cells(
        _unit_vectors(requests, "request_id", "probe", dimensions), "probe", searched
    )
    found = best_per_tile(
        probes, in_nearest_cells(items, "item", 1), _rank_tile, limit, _TILE_SHAPE
    )
    found = found.toDF("cell", "request_id", "doc_id", "similarity")
    ranked = top_per_key(
        found, ["request_id"], [F.desc("similarity"), "doc_id"], limit, "result_rank"
    )
    return ranked.select("request_id", "result_rank", "doc_id", "similarity")


def _unit_vectors(
    rows: DataFrame, id_column: str, name: str, dimensions: int
) -> DataFrame:
    """The rows with a usable embedding, as `name` and `<name>_id`. The generator has it computed only once."""
    vectors = rows.withColumn(
        name, F.explode(F.array(unit_vector("embedding", dimensions)))
    )
    return vectors.where(F.isnotnull(name)).withColumnRenamed(id_column, f"{name}_id")


def _rank_tile(probes: pa.Array, items: pa.Array, limit: int) -> Iterator[tuple]:
    """Multiply a few probes at a time with the tile's items, so that the scores stay in the processor's cache."""
    left, right = (
        vectors.flatten().to_numpy().reshape(len(vectors), -1)
        for vectors in (probes, items)
    )
    step = max(8, 65536 // len(items))
    for first in range(0, len(probes), step):
        cosines = left[first : first + step] @ right.T
        best = best_places(cosines, np.arange(len(items)), len(items), limit)
        rows = np.arange(first, first + len(best)).repeat(best.shape[1])
        yield rows, best.ravel(), np.take_along_axis(cosines, best, axis=1).ravel()

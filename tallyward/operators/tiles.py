"""Exact top-k for scopes in which each probe matches a large fraction of the items.

A join would produce a row for every probe-item pair in the scope and then discard nearly all of them.
Instead, each scope is split into tiles; a task scores its tile in memory and emits only the local
top-k per probe. The global top-k is a subset of these per-tile results.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyward.operators.joins import SALT_COLUMNS, add_salt_columns

SCORE_DECIMALS = 6

# Takes a tile's probes, its items and the limit. Yields the top-k as (probe positions, item positions, scores).
Ranker = Callable[
    [pa.Array, pa.Array, int], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


def top_k_per_tile(
    probes: DataFrame,
    items: DataFrame,
    ranker: Ranker,
    limit: int,
    tile_shape: tuple[int, int],
) -> DataFrame:
    """Match `(scope, probe_id, probe)` with `(scope, item_id, item)` rows of the same scope.

    Returns `(scope, probe_id, item_id, score)` candidates that include each probe's top `limit`
    items per scope, ordered by descending score (rounded to `SCORE_DECIMALS` places), then by `item_id`.
    `tile_shape` is the approximate number of probes and items per tile.
    """

    def rank_tile(tile_probes: pa.Table, tile_items: pa.Table) -> pa.Table:
        tile_items = tile_items.sort_by("item_id")
        batches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if len(tile_probes) and len(tile_items):
            batches += ranker(
                tile_probes["probe"].combine_chunks(),
                tile_items["item"].combine_chunks(),
                limit,
            )
        probe_positions, item_positions, scores = map(np.concatenate, zip(*batches))
        candidates = tile_probes.select(["scope", "probe_id"]).take(probe_positions)
        candidates = candidates.append_column(
            "item_id", tile_items["item_id"].take(item_positions)
        )
        return candidates.append_column("score", pa.array(scores))

    probes, items = probes.select("scope", "probe_id", "probe"), items.select(
        "scope", "item_id", "item"
    )
    dtypes = {**dict(probes.dtypes), **dict(items.dtypes), "score": "double"}
    schema = ", ".join(
        f"{name} {dtypes[name]}" for name in ("scope", "probe_id", "item_id", "score")
    )
    probe_tiles, item_tiles = (
        df.groupBy("scope", *SALT_COLUMNS)
        for df in add_salt_columns(probes, items, ["scope"], tile_shape)
    )
    return probe_tiles.cogroup(item_tiles).applyInArrow(rank_tile, schema)


def top_k_indices(
    scores: np.ndarray, positions: np.ndarray, width: int, limit: int
) -> np.ndarray:
    """Return the indices of the top `limit` scores along the last axis, in arbitrary order.

    Ties are broken by the lowest item position; all `positions` must be below `width`. Encoding the position
    in the sort key makes every key unique, so a partial sort is exact even with many duplicate scores.
    """
    sort_keys = np.rint(scores * -(10.0**SCORE_DECIMALS))
    sort_keys *= width
    sort_keys += positions
    return sort_keys.argpartition(min(limit, len(positions)) - 1)[..., :limit].copy()

"""Test the generic operators against brute-force reference implementations on skewed data with one hot key."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyward.operators import graph, ordered
from tallyward.operators.inference import BatchModel, apply_model
from tallyward.operators.joins import (
    SALT_COLUMNS,
    lookup,
    salted_join,
    add_salt_columns,
)
from tallyward.operators.similarity import best_name_match
from tallyward.sources.tables import create_small_df
from tallyward.sources.workspace import get_shared_dir
from tests.support import assert_same_rows, physical_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

KEYS = ["hot"] * 5 + ["a", "b", "z", None]


@pytest.fixture(scope="module")
def events(spark):
    rng = random.Random(7)
    timestamps = [
        datetime(2026, 1, 1) + timedelta(minutes=minute) for minute in range(60)
    ]
    rows = [
        (rng.choice(KEYS), rng.choice(timestamps), n, rng.choice([None] * 6 + [-2, 5]))
        for n in range(400)
    ]
    return create_small_df(
        spark, rows, "key string, time timestamp_ntz, id int, value int"
    )


def test_ordered_operators_match_builtin_window_functions(events):
    order = [F.desc("time"), "id"]
    window = Window.partitionBy("key").orderBy(*order)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    for result_df, expected_col in [
        (
            ordered.with_row_number(events, ["key"], order, "x"),
            F.row_number().over(window),
        ),
        (
            ordered.with_row_number(events, [], order, "x"),
            F.row_number().over(Window.orderBy(*order)),
        ),
        (
            ordered.with_running_sum(events, ["key"], order, "value", "x"),
            F.zeroifnull(F.sum("value").over(window)),
        ),
        (
            ordered.with_previous_value(events, ["key"], order, F.col("value"), "x"),
            F.last("value", True).over(preceding),
        ),
    ]:
        assert collect_sorted_rows(result_df) == collect_sorted_rows(
            events.withColumn("x", expected_col)
        )


def test_previous_value_forward_fills_across_all_null_partitions(spark):
    df = spark.range(800).withColumn("key", F.lit(1))
    filled_df = ordered.with_previous_value(
        df, ["key"], ["id"], F.when(F.col("id") == 0, "first"), "x"
    )
    assert collect_sorted_rows(filled_df, "x") == [(None,)] + [("first",)] * 799
    assert filled_df.select(F.spark_partition_id()).distinct().count() > 1


def test_rolling_sum_includes_ties_and_excludes_window_start(events):
    duration = timedelta(minutes=10)
    rows = collect_sorted_rows(events)
    expected = {
        (
            key,
            time,
            sum(
                value or 0
                for row_key, ts, _, value in rows
                if row_key == key and time - duration < ts <= time
            ),
        )
        for key, time, _, _ in rows
    }
    assert_same_rows(
        collect_sorted_rows(
            ordered.rolling_sum(events, ["key"], "time", "value", duration, "x")
        ),
        expected,
    )


def test_batches_are_full_and_in_order(events):
    batched_df = ordered.with_batch_number(events, ["time", "id"], size=30, first=4)
    expected = [
        (*row, 4 + index // 30)
        for index, row in enumerate(collect_sorted_rows(events, "time", "id"))
    ]
    assert collect_sorted_rows(batched_df, "time", "id", "batch_no") == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(events, how):
    left_df = events.where("id < 90").select("key", "id")
    right_df = events.where("id > 340 AND key IS DISTINCT FROM 'z'").select(
        "key", F.col("id").alias("other")
    )
    assert collect_sorted_rows(
        salted_join(left_df, right_df, ["key"], how, rows_per_cell=8)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_salting_spreads_hot_key_across_buckets(events):
    left_df, _ = add_salt_columns(events, events, ["key"], cell_shape=(20, 20))
    assert (
        left_df.dropna(subset="key")
        .groupBy("key", *SALT_COLUMNS)
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 40
    )


def test_lookup_against_aggregate_allows_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 40000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id") % 999)
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 40000
    assert "skew=true" in physical_plan(joined_df)


def reference_distances(start, edges) -> dict:
    distances, frontier = {}, {start}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        frontier = (
            {target for source, target in edges if source in frontier}
            - set(distances)
            - {None}
        )
    return distances


@pytest.fixture(scope="module")
def edges() -> list[tuple]:
    chain = [(node, node + 1) for node in range(19)]
    return [
        *chain,
        *chain[:3],
        (19, 15),
        (2, 6),
        (4, 4),
        (30, 7),
        (31, 7),
        (3, None),
        *((7, n) for n in range(40, 50)),
    ]


def test_shortest_paths_match_breadth_first_search(spark, edges):
    result_df = graph.find_shortest_paths(
        create_small_df(spark, edges, "source int, target int")
    )
    expected = {
        (a, b, depth)
        for a, _ in edges
        for b, depth in reference_distances(a, edges).items()
        if depth
    }
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_traversal_visits_only_edges_reachable_from_origins(spark, edges, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    reachable_hub = [(17, node) for node in range(100, 400)]
    unreachable_hub = [
        edge for node in range(1000, 3000) for edge in ((node, 999), (999, node + 2000))
    ]
    existing_files = set(Path(get_shared_dir(spark)).rglob("*.parquet"))
    result_df = graph.find_reachable_nodes(
        create_small_df(
            spark, edges + reachable_hub + unreachable_hub, "source int, target int"
        ),
        create_small_df(spark, [(15,), (17,), (17,), (99,), (None,)], "node int"),
    )
    expected = [
        (a, b, depth)
        for a in (15, 17, 99)
        for b, depth in reference_distances(a, edges + reachable_hub).items()
    ]
    assert_same_rows(
        collect_sorted_rows(result_df, "origin", "node", "depth"), expected
    )
    new_files = set(Path(get_shared_dir(spark)).rglob("*.parquet")) - existing_files
    assert sum(pq.read_metadata(file).num_rows for file in new_files) < 2 * len(
        unreachable_hub
    )


def test_nearest_origins_break_ties_by_smallest_origin(spark, edges):
    origins = [31, 30, 13, 99]
    paths_by_node = defaultdict(list)
    for origin in origins:
        for node, depth in reference_distances(origin, edges).items():
            paths_by_node[node].append((depth, origin))
    result_df = graph.find_nearest_origins(
        create_small_df(spark, edges, "source int, target int"),
        create_small_df(spark, [(origin,) for origin in origins], "node int"),
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [
            (node, *min(paths))
            for node, paths in paths_by_node.items()
            if node not in origins
        ],
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_best_name_match_agrees_with_all_pairs_comparison(spark, threshold):
    rng = random.Random(3)
    names = ["".join(rng.choices("abcé", k=rng.randint(1, 14))) for _ in range(400)]
    candidates = list(enumerate(names[:200]))
    input_names = {*names[190:], *(name + "a" for name in names[:40])}

    def trigram_jaccard(*pair: str) -> float:
        left, right = (
            {name[start : start + 3] for start in range(len(name) - 2)} for name in pair
        )
        return len(left & right) / max(1, len(left | right))

    best_matches = {
        name: max(
            candidates, key=lambda entry: (trigram_jaccard(name, entry[1]), -entry[0])
        )
        for name in input_names
    }
    expected = [
        (name, match_id, trigram_jaccard(name, match))
        for name, (match_id, match) in best_matches.items()
    ]
    result_df = best_name_match(
        create_small_df(spark, [(name,) for name in input_names], "name string"),
        create_small_df(spark, candidates, "match_id int, name string"),
        threshold,
    )
    assert_same_rows(
        collect_sorted_rows(result_df), [row for row in expected if row[2] >= threshold]
    )


@pytest.mark.parametrize("batch_size", [1, 7, 1000])
def test_apply_model_loads_once_per_task_and_isolates_row_failures(
    spark, configure, batch_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    load_count = spark.sparkContext.accumulator(0)

    def load_model():
        load_count.add(1)
        return lambda batch: pd.DataFrame(
            {"share": [60 // int(row_id % 20) for row_id in batch["id"]]}
        )

    result_df = apply_model(
        spark.range(0, 60, 1, 2),
        ["id"],
        ["id"],
        BatchModel(load_model, "share bigint", batch_size),
    )
    actual = [
        (row_id, share, error is not None)
        for row_id, share, error in collect_sorted_rows(result_df)
    ]
    assert actual == [
        (n, 60 // (n % 20), False) if n % 20 else (n, None, True) for n in range(60)
    ]
    assert load_count.value == 2

import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from tallyward.llm import plans
from tallyward.llm.clustering import cluster_vectors
from tallyward.sources.tables import create_small_df
from tests.support import sort_rows, read_input_rows, collect_sorted_rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_clustering(rows, dimensions, clusters, rounds, scale=1024, seed=0):
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if len(vector or []) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    valid_rows.sort(
        key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"), row[1])
    )
    points = [[math.floor(scale * x) for x in vector] for _, vector in valid_rows]
    centroids = points[:clusters]

    def find_nearest_centroid(point):
        return min(
            (sum((x - c) ** 2 for x, c in zip(point, centroid)), i)
            for i, centroid in enumerate(centroids)
        )

    for _ in range(rounds):
        points_by_cluster = {}
        for point in points:
            points_by_cluster.setdefault(find_nearest_centroid(point)[1], []).append(
                point
            )
        for cluster_id, members in points_by_cluster.items():
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return (
        sort_rows(
            (vec_id, *reversed(find_nearest_centroid(point)))
            for (vec_id, _), point in zip(valid_rows, points)
        ),
        centroids,
    )


def create_vectors_df(spark, rows, partitions=3):
    conflicting_columns = {
        name: F.lit(name) for name in ("cluster", "distance", "codes", "values", "size")
    }
    df = create_small_df(spark, rows, "vec_id bigint, embedding array<double>")
    return df.withColumns(conflicting_columns).repartition(partitions)


def assert_equals_brute_force(spark, rows, partitions=3, **kwargs):
    result = cluster_vectors(create_vectors_df(spark, rows, partitions), **kwargs)
    assignments, centroids = reference_clustering(rows, **kwargs)
    assert collect_sorted_rows(result.assignments) == assignments
    distances = [
        [distance for _, cluster_id, distance in assignments if cluster_id == i]
        for i in range(len(centroids))
    ]
    assert collect_sorted_rows(result.clusters) == [
        (i, centroids[i], len(dists), sum(dists)) for i, dists in enumerate(distances)
    ]


@pytest.mark.parametrize(
    ("clusters", "rounds", "scale"), [(5, 4, 1024), (70, 2, 2), (3, 0, 10**6)]
)
def test_handles_invalid_rows_ties_and_duplicate_vectors(
    spark, clusters, rounds, scale
):
    rng = random.Random(3)
    rows = [
        (i, [rng.uniform(-2, 2) for _ in range(3)] if i % 3 else [0.5, -0.5, 0.0])
        for i in range(-20, 280)
    ]
    invalid = [
        None,
        [],
        [1.0, 2.0],
        [0.0] * 4,
        [None, 1.0, 1.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
    ]
    rows += [
        *enumerate(invalid, 1000),
        rows[0],
        (rows[1][0], [9.0, 9.0, 9.0]),
        (None, [0.0, -0.0, -1e-9]),
    ]
    assert_equals_brute_force(
        spark, rows, dimensions=3, clusters=clusters, rounds=rounds, scale=scale, seed=5
    )


def test_partition_with_multiple_blocks(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 4, 0.4), rng.gauss(0, 1)]) for i in range(11_000)]
    assert_equals_brute_force(
        spark, rows, partitions=1, dimensions=2, clusters=4, rounds=2
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(None, [1.0]), (2, [1.0]), (3, [-1e6])]]
)
def test_fewer_vectors_than_clusters(spark, rows):
    assert_equals_brute_force(spark, rows, dimensions=1, clusters=8, rounds=3)


@pytest.mark.parametrize("far", [3e6, 1e300])
def test_raises_on_distance_overflow(spark, far):
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_vectors(
            create_vectors_df(spark, [(1, [0.0]), (2, [far])]),
            dimensions=1,
            clusters=1,
            rounds=1,
        )


def test_plan_matches_reference(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_input_rows(data_dir, "embeddings")
    ]
    assignments, centroids = reference_clustering(
        rows, dimensions=64, clusters=8, rounds=10, seed=3
    )
    inertia = [
        sum(distance for _, cluster_id, distance in assignments if cluster_id == i)
        for i in range(8)
    ]
    assert collect_sorted_rows(plans.centroid_clustering(spark, str(data_dir))) == [
        (
            vec_id,
            cluster_id,
            distance,
            inertia[cluster_id],
            sum(inertia),
            sha256(",".join(map(str, centroids[cluster_id]))),
        )
        for vec_id, cluster_id, distance in assignments
    ]

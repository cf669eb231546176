import math

import numpy as np
import pytest

from tallyward.llm import plans
from tallyward.llm.kd_tree import KdTree
from tallyward.llm.neighbours import SearchConfig, VectorIndex, find_nearest_neighbours
from tallyward.llm.projected_search import chi_square_quantile
from tallyward.sources.tables import create_small_df
from tests.support import assert_same_rows, read_input_rows, collect_sorted_rows


def create_vectors_df(spark, rows):
    df = create_small_df(spark, rows, "vec_id bigint, embedding array<double>")
    return df.withColumns(dict.fromkeys(["length", "score", "_row"], df.vec_id))


def reference_neighbours(rows, query_stride: int) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows], float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbours = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (matrix * matrix[query]).sum(axis=1)
        top_k = [idx for idx in np.lexsort((ids, -scores))[:6] if idx != query][:5]
        neighbours += [
            (ids[query], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_k, 1)
        ]
    return neighbours


def test_recall_against_brute_force(spark, data_root):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_input_rows(data_root / "sf0.1", "embeddings")
    ]
    ground_truth = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in reference_neighbours(rows, 50)
    }
    actual = collect_sorted_rows(
        plans.projected_neighbours(spark, str(data_root / "sf0.1"))
    )
    hits = [
        (score, ground_truth[query_id, vec_id])
        for query_id, _, vec_id, score in actual
        if (query_id, vec_id) in ground_truth
    ]
    assert len(actual) == len(ground_truth) and len(hits) >= 0.9 * len(ground_truth)
    assert all(math.isclose(*scores, rel_tol=1e-12) for scores in hits)


def test_full_confidence_is_exact_across_shards_with_duplicate_vectors(
    spark, as_if_large
):
    vectors = np.random.default_rng(1).normal(size=(1500, 8))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = create_vectors_df(spark, rows)
    config = SearchConfig(confidence=1, block_size=16)
    neighbours_df = find_nearest_neighbours(
        vectors_df.where("vec_id % 50 = 0"), vectors_df, config, cell_size=300
    )
    assert_same_rows(collect_sorted_rows(neighbours_df), reference_neighbours(rows, 50))


def test_lower_confidence_reduces_recall(spark):
    vectors_df = create_vectors_df(
        spark,
        list(enumerate(np.random.default_rng(2).normal(size=(2000, 32)).tolist())),
    )
    index = VectorIndex.build(vectors_df, cell_size=250, sample_size=400)
    low_recall, high_recall = (
        index.recall(vectors_df.limit(100), SearchConfig(confidence=level))
        for level in (0.3, 0.95)
    )
    assert 0.3 <= low_recall < 0.8 and high_recall >= 0.92


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [0.0, 1e-300]),
        (3, [-1e300, 0.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    invalid_rows = [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 5)]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows)
    expected = [
        (1, 1, 2, 0),
        (1, 2, 3, -1),
        (2, 1, 1, 0),
        (2, 2, 3, 0),
        (3, 1, 2, 0),
        (3, 2, 1, -1),
    ]
    assert (
        collect_sorted_rows(find_nearest_neighbours(vectors_df, vectors_df)) == expected
    )


def test_empty_corpus_returns_no_neighbours(spark):
    assert find_nearest_neighbours(
        create_vectors_df(spark, [(1, [1.0])]), create_vectors_df(spark, [])
    ).isEmpty()


def test_radius_query_visits_all_matching_cells_and_prunes_most_others():
    rng = np.random.default_rng(4)
    points = np.repeat(rng.normal(size=(200, 16)), 10, axis=0) + rng.normal(
        0, 0.01, (2000, 16)
    )
    tree = KdTree(points[::3], leaf_size=11)
    queries = points[::50]
    visits = {
        (query, cell)
        for cell, query_indices in tree.cells_within(queries, np.full(40, 0.01))
        for query in query_indices
    }
    close_queries, close_points = np.nonzero(
        np.square(queries[:, None] - points).sum(axis=2) <= 0.01
    )
    assert set(zip(close_queries, tree.cell_of(points)[close_points])) <= visits
    assert len(set(tree.cell_of(points))) == 64 and len(visits) < 3 * len(queries)


def test_shell_query_returns_exactly_the_points_between_radii():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(500, 3))
    queries = rng.normal(size=(20, 3))
    inner_sq_radii = rng.random(20)
    sq_distances = np.square(queries[:, None] - points).sum(axis=2).T
    actual = [
        pair
        for leaf in KdTree(points, leaf_size=8).shell(
            queries, inner_sq_radii, inner_sq_radii + 0.5
        )
        for pair in zip(*leaf)
    ]
    assert sorted(actual) == list(
        zip(
            *np.nonzero(
                (
                    (sq_distances > inner_sq_radii)
                    & (sq_distances <= inner_sq_radii + 0.5)
                ).T
            )
        )
    )


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.95, 16, 26.296), (0.5, 7, 6.346)],
)
def test_chi_square_quantiles(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)

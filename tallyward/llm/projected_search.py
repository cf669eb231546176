"""Nearest neighbour search for one block of queries against one shard of vectors (Sun et al., 2014).

Under a Gaussian projection to `m` dimensions, a squared distance is multiplied by a chi-square variable
with `m` degrees of freedom. Each query therefore retrieves candidates from a kd-tree in expanding shells of
projected distance and rescores them on the original vectors. The search stops once any point as close as the
current k-th neighbour would already have been retrieved with the requested confidence.
"""

import math
from collections.abc import Iterable

import numpy as np

from tallyward.llm.corpus import find_run_starts
from tallyward.llm.kd_tree import KdTree

# Adjacent shells overlap by this much so that floating-point error cannot skip a point on the boundary.
_BOUNDARY_TOLERANCE = 1e-9


class Vectors:
    """Equal-length vectors and their ids. Power-of-two scaling is exact and avoids overflow or underflow when squaring."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids = ids
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.values, axis=1)

    def project(self, projections: int, seed: int) -> np.ndarray:
        projection_matrix = np.random.default_rng(seed).standard_normal(
            (self.values.shape[1], projections)
        )
        return (self.values / self.norms[:, None]) @ projection_matrix


def search_shard(
    queries: Vectors,
    projected_queries: np.ndarray,
    min_scores: np.ndarray,
    points: Vectors,
    tree: KdTree,
    k: int,
    stop_ratio: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query ids, point ids and cosine similarities for each query's top `k` points that meet its minimum score.

    `min_scores` holds each query's k-th best similarity from an earlier search. `points` must be sorted by id.
    """
    top_k = _TopKNeighbours(queries, points, k)
    searched_radii = np.full(len(queries.ids), -np.inf)
    target_radii = np.minimum(
        tree.reach(projected_queries, k + 1).clip(min=_BOUNDARY_TOLERANCE),
        stop_radius(min_scores, stop_ratio),
    )
    while (is_active := searched_radii < target_radii).any():
        top_k.verify(
            tree.shell(
                projected_queries,
                np.where(is_active, searched_radii - _BOUNDARY_TOLERANCE, np.inf),
                target_radii,
            )
        )
        searched_radii = np.maximum(searched_radii, target_radii)
        stop_radii = stop_radius(
            np.maximum(top_k.scores[:, -1], min_scores), stop_ratio
        )
        target_radii = np.minimum(
            stop_radii, np.maximum(2 * searched_radii, stop_radii / 4)
        )
    rows, ranks = np.nonzero(
        np.isfinite(top_k.scores) & (top_k.scores >= min_scores[:, None])
    )
    return (
        queries.ids[rows],
        points.ids[top_k.positions[rows, ranks]],
        top_k.scores[rows, ranks],
    )


def stop_radius(kth_cosines: np.ndarray, stop_ratio: float) -> np.ndarray:
    """Return the squared projected distance at which the search can stop. `stop_ratio` is the chi-square quantile."""
    return stop_ratio * np.maximum(2 - 2 * kth_cosines, _BOUNDARY_TOLERANCE)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert the chi-square CDF by bisection, using the series for the regularised lower incomplete gamma function."""

    def cdf(value: float) -> float:
        powers = (degrees_of_freedom / 2 + term for term in range(int(value) + 60))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    if probability >= 1:
        return math.inf
    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class _TopKNeighbours:
    """Tracks each query's top k points by descending score. Positions follow id order, so the lower one breaks ties."""

    def __init__(self, queries: Vectors, points: Vectors, k: int):
        self._queries, self._points = queries, points
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.positions = np.tile(len(points.ids) + np.arange(k), (len(queries.ids), 1))

    def verify(self, candidates: Iterable[tuple[np.ndarray, np.ndarray]]) -> None:
        queries, points = self._queries, self._points
        for rows, positions in candidates:
            dot_products = np.empty(len(rows))
            batch_size = max(65536 // points.values.shape[1], 1)
            for batch in (
                slice(start, start + batch_size)
                for start in range(0, len(rows), batch_size)
            ):
                dot_products[batch] = np.einsum(
                    "ij,ij->i",
                    queries.values[rows[batch]],
                    points.values[positions[batch]],
                )
            scores = dot_products / (queries.norms[rows] * points.norms[positions])
            kth_score = self.scores[rows, -1]
            kth_position = self.positions[rows, -1]
            is_better = (scores > kth_score) | (
                (scores == kth_score) & (positions < kth_position)
            )
            is_better &= queries.ids[rows] != points.ids[positions]
            self._admit(rows[is_better], positions[is_better], scores[is_better])

    def _admit(
        self, rows: np.ndarray, positions: np.ndarray, scores: np.ndarray
    ) -> None:
        is_new = (self.positions[rows] != positions[:, None]).all(axis=1)
        changed_rows = np.unique(rows[is_new])
        k = self.scores.shape[1]
        rows = np.concatenate([np.repeat(changed_rows, k), rows[is_new]])
        positions = np.concatenate(
            [self.positions[changed_rows].ravel(), positions[is_new]]
        )
        scores = np.concatenate([self.scores[changed_rows].ravel(), scores[is_new]])
        order = np.lexsort((positions, -scores, rows))
        top_k_indices = order[find_run_starts(rows[order])[:, None] + np.arange(k)]
        self.positions[changed_rows], self.scores[changed_rows] = (
            positions[top_k_indices],
            scores[top_k_indices],
        )

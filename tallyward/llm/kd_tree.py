"""A kd-tree for batched neighbour search over successive distance ranges (spherical shells)."""

from collections.abc import Iterator

import numpy as np


class KdTree:
    """A kd-tree whose nodes store their points' bounding box and split at the median of the widest dimension.

    The splits also partition the whole space into one cell per leaf, so a tree built on a sample can assign
    other points to cells. A leaf's id is the index of its first member. Duplicate points may span several leaves.
    """

    def __init__(
        self,
        points: np.ndarray,
        leaf_size: int = 256,
        members: np.ndarray | None = None,
    ):
        self.members = np.arange(len(points)) if members is None else members
        node_points = points[self.members]
        self.low = node_points.min(axis=0)
        self.high = node_points.max(axis=0)
        self.children: list[KdTree] = []
        if len(node_points) <= leaf_size:
            self.points = node_points
            return
        self.axis = int(np.argmax(self.high - self.low))
        halves = np.array_split(
            self.members[np.argsort(node_points[:, self.axis], kind="stable")], 2
        )
        self.children = [KdTree(points, leaf_size, half) for half in halves]
        self.split = (
            self.children[0].high[self.axis] + self.children[1].low[self.axis]
        ) / 2

    def shell(
        self, queries: np.ndarray, inner_sq: np.ndarray, outer_sq: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per leaf, the `(query, point)` indices whose squared distance is in `(inner_sq, outer_sq]`.

        Nodes whose bounding box lies beyond the outer radius are pruned, and queries with an empty range are skipped.
        """
        stack = [(self, np.flatnonzero(inner_sq < outer_sq))]
        while stack:
            node, active = stack.pop()
            active = active[
                _squared_distance_to_box(queries[active], node.low, node.high)
                <= outer_sq[active]
            ]
            if len(active) and node.children:
                stack += [(child, active) for child in node.children]
            elif len(active):
                distances = _squared_distances(queries[active], node.points)
                rows, columns = np.nonzero(
                    (distances > inner_sq[active, None])
                    & (distances <= outer_sq[active, None])
                )
                yield active[rows], node.members[columns]

    def reach(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the squared radius covering each query's `k` nearest points in its leaf, or all if there are fewer."""
        radii_sq = np.empty(len(queries))
        for leaf, indices in self._descend(queries, np.arange(len(queries))):
            radii_sq[indices] = np.sort(
                _squared_distances(queries[indices], leaf.points), axis=1
            )[:, min(k, len(leaf.points)) - 1]
        return radii_sq

    def cell_of(self, points: np.ndarray) -> np.ndarray:
        cell_ids = np.empty(len(points), np.int64)
        for leaf, indices in self._descend(points, np.arange(len(points))):
            cell_ids[indices] = leaf.members[0]
        return cell_ids

    def cells_within(
        self, queries: np.ndarray, radii_sq: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell id with the indices of the queries whose squared search radius reaches that cell."""
        unbounded = np.full(len(self.low), np.inf)
        stack = [(self, -unbounded, unbounded, np.arange(len(queries)))]
        while stack:
            node, low, high, active = stack.pop()
            active = active[
                _squared_distance_to_box(queries[active], low, high) <= radii_sq[active]
            ]
            if len(active) and node.children:
                is_split_axis = np.arange(len(low)) == node.axis
                stack.append(
                    (
                        node.children[0],
                        low,
                        np.where(is_split_axis, node.split, high),
                        active,
                    )
                )
                stack.append(
                    (
                        node.children[1],
                        np.where(is_split_axis, node.split, low),
                        high,
                        active,
                    )
                )
            elif len(active):
                yield node.members[0], active

    def _descend(
        self, points: np.ndarray, indices: np.ndarray
    ) -> Iterator[tuple["KdTree", np.ndarray]]:
        if not self.children:
            yield self, indices
        elif len(indices):
            is_left = points[indices, self.axis] <= self.split
            yield from self.children[0]._descend(points, indices[is_left])
            yield from self.children[1]._descend(points, indices[~is_left])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return (
        _squared_norms(queries)[:, None]
        + _squared_norms(points)
        - 2 * queries @ points.T
    )


def _squared_distance_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return _squared_norms(np.maximum(low - points, points - high).clip(min=0))

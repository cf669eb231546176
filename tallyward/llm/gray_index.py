"""A hierarchical index of 64-bit fingerprints in Gray order, for Hamming joins (based on Tang et al., 2015).

Adjacent fingerprints in Gray order share many bits. Each node covers a contiguous range of that order and
stores a mask of the bits common to its fingerprints, excluding those stored by its ancestors. The distance
between two nodes can only grow on descent, so a pair and its subtrees are pruned once it exceeds the threshold.
"""

import numpy as np

from tallyward.llm.corpus import find_run_starts

# Maximum number of node pairs expanded per depth-first step, which bounds memory usage.
_PAIRS_PER_STEP = 1 << 15


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return each code's position in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> shift)
    return codes


class GrayIndex:
    """One binary tree for each group of unsigned fingerprints. A node's children are `left` and `left + 1`."""

    def __init__(self, groups: np.ndarray, fingerprints: np.ndarray):
        ranks = gray_rank(fingerprints)
        order = np.lexsort((ranks, groups))
        self.fingerprints, ranks = fingerprints[order], ranks[order]
        first = find_run_starts(groups[order])
        size, ancestor_mask = np.diff(first, append=len(order)), np.zeros(
            len(first), np.uint64
        )
        self.roots = np.arange(len(first))

        levels, num_nodes = [], 0
        while len(first):
            starts = np.cumsum(size) - size
            members = np.repeat(first - starts, size) + np.arange(size.sum())
            pattern = np.bitwise_and.reduceat(self.fingerprints[members], starts)
            shared_mask = ~(
                pattern ^ np.bitwise_or.reduceat(self.fingerprints[members], starts)
            )
            # Split each range on the most significant bit that differs among its ranks.
            min_rank, max_rank = (
                np.repeat(ranks[end], size) for end in (first, first + size - 1)
            )
            left_size = np.add.reduceat(
                (ranks[members] ^ min_rank) < (ranks[members] ^ max_rank), starts
            )
            is_internal = left_size > 0
            num_nodes += len(first)
            left = np.where(
                is_internal, num_nodes + 2 * (np.cumsum(is_internal) - 1), -1
            )
            levels.append(
                (first, size, pattern, shared_mask, shared_mask & ~ancestor_mask, left)
            )
            first = np.column_stack([first, first + left_size])[is_internal].ravel()
            size = np.column_stack([left_size, size - left_size])[is_internal].ravel()
            ancestor_mask = np.repeat(shared_mask[is_internal], 2)
        self.first, self.size, self.pattern, self.shared, self.mask, self.left = map(
            np.concatenate, zip(*levels)
        )

    def connect(self, max_distance: int) -> np.ndarray:
        """Return the smallest index in each fingerprint's connected component.

        Fingerprints in the same group are adjacent if their Hamming distance is at most `max_distance`. Edges are
        never materialized and already connected nodes are skipped, which avoids quadratic cost on dense clusters.
        """
        labels = np.arange(len(self.fingerprints))
        # Any two fingerprints diverge at their lowest common ancestor, so comparing siblings covers every pair.
        left = self.left[self.left >= 0]
        stack = [np.stack([left, left + 1, self._differences(left, left + 1)])]
        while stack:
            pairs = stack.pop()
            if pairs.shape[1] > _PAIRS_PER_STEP:
                stack.append(pairs[:, :-_PAIRS_PER_STEP])
                pairs = pairs[:, -_PAIRS_PER_STEP:]
            pairs = pairs[:, pairs[2] <= max_distance]
            pairs = pairs[:, ~self._connected(labels, pairs[0], pairs[1])]
            swap = self._weight(pairs[0]) < self._weight(pairs[1])
            larger, other, distances = np.where(swap, pairs[[1, 0, 2]], pairs)
            is_internal = self.left[larger] >= 0
            labels = _batch_union(
                labels,
                self.first[larger[~is_internal]],
                self.first[other[~is_internal]],
            )
            if is_internal.any():
                children = (self.left[larger[is_internal], None] + [0, 1]).ravel()
                other = np.repeat(other[is_internal], 2)
                distances = np.repeat(distances[is_internal], 2)
                stack.append(
                    np.stack(
                        [
                            children,
                            other,
                            distances + self._differences(children, other),
                        ]
                    )
                )
        leaf_starts = np.sort(self.first[self.left < 0])
        return np.repeat(labels[leaf_starts], np.diff(leaf_starts, append=len(labels)))

    def _differences(self, nodes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Count the bits in each node's mask where it differs from every fingerprint under the paired node."""
        return np.bitwise_count(
            (self.pattern[nodes] ^ self.pattern[others])
            & self.mask[nodes]
            & self.shared[others]
        )

    def _weight(self, nodes: np.ndarray) -> np.ndarray:
        return self.size[nodes] * (self.left[nodes] >= 0)

    def _connected(
        self, labels: np.ndarray, nodes: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
        connected = labels[self.first[nodes]] == labels[self.first[others]]
        for side in (nodes, others):
            connected &= (
                run_ids[self.first[side]]
                == run_ids[self.first[side] + self.size[side] - 1]
            )
        return connected


def _batch_union(parents: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find on a batch of edges, compressing paths so each index points to the minimum of its set."""
    while (disjoint := parents[src] != parents[dst]).any():
        src = parents[src[disjoint]]
        dst = parents[dst[disjoint]]
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, parents[parents]):
            parents = parents[parents]
    return parents

"""Compute a bin packing plan by linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from the piece count per length, and treats sequences with the same layout
as one block. Its size and cost therefore depend on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
# A sequence counts as well filled if at most this fraction of its capacity is unused.
_GAP_SHARE = 1 / 128


class Placement(NamedTuple):
    """Assigns `pieces` pieces of one length, starting at `first_rank`, to consecutive sequences, `per_sequence` each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceBlock(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    room: int
    first: int
    sequences: int


def plan_packing(
    length_counts: Mapping[int, int], capacity: int, groups: int, small_fraction: float
) -> list[Placement]:
    """Return placements for the given piece counts. Lengths up to `small_fraction * capacity` count as small."""
    if not all(
        length is not None and 0 < length <= capacity for length in length_counts
    ):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    large_counts = {
        length: count
        for length, count in length_counts.items()
        if small_fraction * capacity < length < capacity
    }

    def build_plan(configurations: list[tuple[list[int], int]]) -> _PackingPlan:
        plan = _PackingPlan(capacity)
        members = build_linear_groups(large_counts, groups)
        for sizes, num_sequences in configurations:
            blocks = [plan.open(num_sequences)]
            for size in sizes:
                blocks = [
                    filled
                    for block in blocks
                    for filled in plan.substitute(block, members[size])
                ]
            plan.offer(*blocks)
        # Best-fit decreasing places the small pieces, the full-length ones and any left over by the configurations.
        for length in sorted(length_counts, reverse=True):
            plan.best_fit(length, length_counts[length] - plan.placed[length])
        return plan

    demand = {
        size: sum(count for _, count in group)
        for size, group in build_linear_groups(large_counts, groups).items()
    }
    lp_solution = solve_configuration_lp(demand, capacity)
    plan = build_plan(lp_solution)
    # The LP does not model which gaps the small pieces will fill, so retry without the underfilled configurations.
    id_ranges = pairwise(
        accumulate((num_sequences for _, num_sequences in lp_solution), initial=0)
    )
    well_filled = [
        config
        for config, id_range in zip(lp_solution, id_ranges)
        if plan.mean_room(range(*id_range)) <= _GAP_SHARE * capacity
    ]
    return min(
        plan, build_plan(well_filled), key=lambda candidate: candidate.opened
    ).placements


def build_linear_groups(
    length_counts: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Partition the pieces, longest first, into groups of equal cardinality.

    Returns each group's `(length, count)` members, keyed by the group's largest length, to which they are rounded up.
    """
    cardinality = -(-sum(length_counts.values()) // groups)
    members: dict[int, deque] = {}
    rounded_size = free_slots = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        while count:
            if not free_slots:
                rounded_size, free_slots = length, cardinality
            assigned = min(count, free_slots)
            members.setdefault(rounded_size, deque()).append((length, assigned))
            count = count - assigned
            free_slots = free_slots - assigned
    return members


def solve_configuration_lp(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return the configuration LP's optimum, rounded down, as `(sizes in a sequence, sequence count)` pairs.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). Every basis is a valid
    packing, so hitting the pivot limit, which guards against cycling, never drops a piece.
    """
    sizes = np.array(sorted(demand), dtype=np.int64)
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    solution = basis_inverse @ np.array([demand[size] for size in sizes], dtype=float)
    for _ in range(50 * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = _solve_unbounded_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = basis_inverse @ entering
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        step = solution[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        solution = np.maximum(solution - step * direction, 0)
        basis_inverse -= np.outer(direction, pivot_row)
        basis[leaving], solution[leaving], basis_inverse[leaving] = (
            entering,
            step,
            pivot_row,
        )
    sequence_counts = np.floor(solution + _TOLERANCE).astype(np.int64).tolist()
    return [
        (np.repeat(sizes, row)[::-1].tolist(), count)
        for row, count in zip(basis, sequence_counts)
        if count
    ]


def _solve_unbounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the count per size that maximises the total price within `capacity`. `sizes` must be ascending."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        if price <= best_value[size] + _TOLERANCE:
            continue
        for start in range(size, capacity + 1, size):
            end = min(start + size, capacity + 1)
            candidate_value = best_value[start - size : end - size] + price
            last_item[start:end][candidate_value > best_value[start:end]] = index
            np.maximum(
                best_value[start:end], candidate_value, out=best_value[start:end]
            )
    selected = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while (index := last_item[remaining_capacity]) >= 0:
        selected[index] += 1
        remaining_capacity -= sizes[index]
    return selected


class _PackingPlan:
    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self.placed: Counter[int] = Counter()
        self.opened = 0
        self._capacity = capacity
        self._by_room: list[_SequenceBlock] = []

    def open(self, num_sequences: int) -> _SequenceBlock:
        self.opened += num_sequences
        return _SequenceBlock(
            self._capacity, self.opened - num_sequences, num_sequences
        )

    def offer(self, *blocks: _SequenceBlock) -> None:
        """Make the blocks' remaining capacity available to `best_fit`."""
        for block in blocks:
            if block.room and block.sequences:
                insort(self._by_room, block)

    def mean_room(self, sequence_ids: range) -> float:
        return sum(
            block.room * block.sequences
            for block in self._by_room
            if block.first in sequence_ids
        ) / len(sequence_ids)

    def substitute(
        self, block: _SequenceBlock, members: deque[tuple[int, int]]
    ) -> list[_SequenceBlock]:
        """Replace a rounded size with one actual piece from its group in each sequence of the block."""
        blocks = []
        while block.sequences and members:
            length, count = members.popleft()
            filled, block = self._fill(block, length, min(count, block.sequences), 1)
            blocks.append(filled)
            if count > filled.sequences:
                members.appendleft((length, count - filled.sequences))
        return [*blocks, block] if block.sequences else blocks

    def best_fit(self, length: int, count: int) -> None:
        """Place each piece where it leaves the least free space, opening a new sequence if none fits."""
        while count:
            best_index = bisect_left(self._by_room, (length,))
            if best_index < len(self._by_room):
                block = self._by_room.pop(best_index)
            else:
                block = self.open(-(-count // (self._capacity // length)))
            # The best-fit sequence stays the best fit as it fills, so add as many pieces as it can hold.
            per_sequence = min(block.room // length, count)
            filled, remainder = self._fill(
                block, length, min(block.sequences, count // per_sequence), per_sequence
            )
            self.offer(filled, remainder)
            count -= filled.sequences * per_sequence

    def _fill(
        self, block: _SequenceBlock, length: int, num_sequences: int, per_sequence: int
    ) -> tuple[_SequenceBlock, _SequenceBlock]:
        """Add pieces to the first `num_sequences` sequences of a block; return the updated and unchanged sub-blocks."""
        num_pieces = num_sequences * per_sequence
        offset = self._capacity - block.room
        self.placements.append(
            Placement(
                length,
                self.placed[length],
                num_pieces,
                block.first,
                per_sequence,
                offset,
            )
        )
        self.placed[length] += num_pieces
        return (
            _SequenceBlock(
                block.room - per_sequence * length, block.first, num_sequences
            ),
            _SequenceBlock(
                block.room, block.first + num_sequences, block.sequences - num_sequences
            ),
        )

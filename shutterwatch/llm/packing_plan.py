"""Plans a bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), from a histogram of lengths.

Pieces of equal length are interchangeable, as are sequences with the same layout. The plan run-length
encodes both, so its size and cost depend on the capacity and not on the number of pieces.
A piece is identified by its rank in descending order of length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shutterwatch.llm.arrays import run_start_mask

# The configuration LP is solved to within this relative gap of its optimum, or to within one sequence.
_OPTIMALITY_GAP = 2e-4
_TOLERANCE = 1e-7


class PackingPlan(NamedTuple):
    """A run-length encoded assignment of pieces to sequences.

    Each run starts at ``first_rank`` and places ``per_sequence`` pieces at ``offset`` in each consecutive sequence.
    """

    n_sequences: int
    first_rank: np.ndarray
    first_sequence: np.ndarray
    per_sequence: np.ndarray
    offset: np.ndarray

    def place(
        self, ranks: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and offset of each piece, given its rank and length."""
        run = np.searchsorted(self.first_rank, ranks, "right") - 1
        sequence_in_run, slot = np.divmod(
            ranks - self.first_rank[run], self.per_sequence[run]
        )
        return (
            self.first_sequence[run] + sequence_in_run,
            self.offset[run] + slot * lengths,
        )


def plan_packing(
    histogram: np.ndarray, n_groups: int, max_small_length: int
) -> PackingPlan:
    """Pack ``histogram[length]`` pieces of each length into sequences of capacity ``len(histogram) - 1``.

    Pieces longer than ``max_small_length`` but shorter than the capacity form ``n_groups`` groups of equal
    cardinality and are rounded up to their group's maximum length. The best mix of configurations for
    the rounded sizes is filled with the actual pieces; the rest are placed by best-fit decreasing.
    """
    packer = _Packer(histogram)
    first_large_rank = int(histogram[-1])
    first_small_rank = max(
        first_large_rank, int(histogram[max_small_length + 1 :].sum())
    )
    starts = np.arange(
        first_large_rank,
        first_small_rank,
        max(1, -(-(first_small_rank - first_large_rank) // n_groups)),
    )
    starts = starts[run_start_mask(packer.length_at(starts))]
    ends = np.append(starts, first_small_rank)[1:]

    for counts, n_sequences in _solve_cutting_stock(
        packer.length_at(starts), ends - starts, packer.capacity
    ):
        groups = np.flatnonzero(counts)
        n_sequences = min([n_sequences, *((ends - starts)[groups] // counts[groups])])
        slot_ranks = [
            starts[group] + slot * n_sequences
            for group in groups
            for slot in range(counts[group])
        ]
        packer.fill_configuration(np.array(slot_ranks), n_sequences)
        starts = starts + counts * n_sequences

    for start, end in [
        (0, first_large_rank),
        *zip(starts, ends),
        (first_small_rank, int(histogram.sum())),
    ]:
        packer.best_fit(start, end)
    return packer.plan()


class _Packer:
    """Assigns pieces to sequences, keeping runs of sequences sorted by remaining capacity."""

    def __init__(self, histogram: np.ndarray):
        self.capacity = len(histogram) - 1
        self._ends = np.cumsum(histogram[::-1])
        self._n_sequences = 0
        self._runs: list[tuple[int, int, int]] = []
        self._placed: list[tuple[int, int, int, int]] = []

    def length_at(self, ranks: np.ndarray | int) -> np.ndarray:
        return self.capacity - np.searchsorted(self._ends, ranks, "right")

    def fill_configuration(self, ranks: np.ndarray, n_sequences: int) -> None:
        """Allocate sequences and fill each slot with consecutive pieces starting at its rank, using unrounded lengths."""
        while n_sequences:
            lengths = self.length_at(ranks)
            run_length = min(
                n_sequences, (self._ends[self.capacity - lengths] - ranks).min()
            )
            first_sequence = self._open(run_length)
            self._placed += [
                (rank, first_sequence, 1, offset)
                for rank, offset in zip(ranks, np.cumsum(lengths) - lengths)
            ]
            insort(
                self._runs, (self.capacity - lengths.sum(), first_sequence, run_length)
            )
            ranks, n_sequences = ranks + run_length, n_sequences - run_length

    def best_fit(self, rank: int, end_rank: int) -> None:
        """Place each piece in ``[rank, end_rank)`` in the fullest sequence that fits it, or in a new one."""
        while rank < end_rank:
            length = self.length_at(rank)
            n_pieces = min(end_rank, self._ends[self.capacity - length]) - rank
            best_fit_index = bisect_left(self._runs, (length,))
            if best_fit_index < len(self._runs):
                free_space, first_sequence, n_sequences = self._runs.pop(best_fit_index)
            else:
                n_sequences = max(1, n_pieces // (self.capacity // length))
                free_space = self.capacity
                first_sequence = self._open(n_sequences)
            per_sequence = min(free_space // length, n_pieces)
            n_filled = min(n_sequences, n_pieces // per_sequence)
            self._placed.append(
                (rank, first_sequence, per_sequence, self.capacity - free_space)
            )
            insort(
                self._runs,
                (free_space - per_sequence * length, first_sequence, n_filled),
            )
            if n_filled < n_sequences:
                insort(
                    self._runs,
                    (free_space, first_sequence + n_filled, n_sequences - n_filled),
                )
            rank += per_sequence * n_filled

    def plan(self) -> PackingPlan:
        return PackingPlan(
            int(self._n_sequences),
            *np.array(sorted(self._placed), np.int64).reshape(-1, 4).T,
        )

    def _open(self, n_sequences: int) -> int:
        self._n_sequences += n_sequences
        return self._n_sequences - n_sequences


def _solve_cutting_stock(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each configuration (a count per size) in the solution with its number of sequences, rounded down.

    Solves the Gilmore-Gomory linear program using the revised simplex method with column generation.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    solution = basis_inverse @ demand
    lower_bound = sizes @ demand / capacity
    while solution.sum() - lower_bound > max(1, _OPTIMALITY_GAP * lower_bound):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        candidate_values = candidates @ dual_prices
        lower_bound = max(lower_bound, solution.sum() / candidate_values.max())
        while candidate_values.max() > 1 + _TOLERANCE:
            entering = candidates[candidate_values.argmax()]
            direction = basis_inverse @ entering
            ratios = np.divide(
                solution,
                direction,
                out=np.full(len(sizes), np.inf),
                where=direction > _TOLERANCE,
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            direction[leaving] -= 1
            basis_inverse -= np.outer(direction, pivot_row)
            solution = np.maximum(solution - ratios[leaving] * direction, 0)
            candidate_values -= (candidate_values.max() - 1) * (candidates @ pivot_row)
            basis[leaving] = entering
    sequence_counts = np.floor(solution + _TOLERANCE).astype(np.int64)
    yield from zip(basis[sequence_counts > 0], sequence_counts[sequence_counts > 0])


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, via an unbounded knapsack on the remaining capacity."""
    best_values = np.zeros(capacity + 1)
    best_items = np.full(capacity + 1, -1)
    for min_capacity in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(
            min_capacity, min(min_capacity + sizes.min(), capacity + 1)
        )
        remaining = capacities[:, None] - sizes
        values = np.where(remaining >= 0, best_values[remaining] + dual_prices, 0)
        best_values[capacities] = values.max(axis=1, initial=0)
        best_items[capacities] = np.where(
            best_values[capacities] > 0, values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(best_items[capacities] >= 0)):
        next_items = best_items[capacities[active_rows]]
        configurations[active_rows, next_items] += 1
        capacities[active_rows] -= sizes[next_items]
    return configurations

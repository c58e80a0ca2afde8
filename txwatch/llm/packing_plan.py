"""Bin packing on a length histogram, using linear grouping (Fernandez de la Vega and Lueker).

Sequences with the same contents are planned as one `SequenceGroup`, so the plan size depends only
on the capacity: there are at most a few groups per length, and a sequence holds fewer than
sqrt(2 * capacity) distinct lengths.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from txwatch.llm.arrays import offsets

_TOLERANCE = 1e-9
# Every basis is a feasible packing, so capping pivots only costs a little packing efficiency.
_PIVOTS_PER_SIZE = 20


class SequenceGroup(NamedTuple):
    """`count` sequences, each with `contents` as (length, copies) pairs and `free` tokens left."""

    free: int
    count: int
    contents: tuple[tuple[int, int], ...]


def plan_sequences(
    histogram: np.ndarray, large_from: int, groups: int
) -> list[SequenceGroup]:
    """Pack `histogram[n]` chunks of each length n into sequences of capacity `len(histogram) - 1`.

    Chunks of length `large_from` or more are rounded up within `groups` groups of equal cardinality
    and packed using the best mix of configurations. Actual lengths then replace the rounded ones,
    and the remaining chunks are packed with best-fit decreasing.
    """
    capacity = len(histogram) - 1
    lengths = np.arange(capacity - 1, large_from - 1, -1)
    first_ranks = offsets(histogram[lengths])
    n_large = int(first_ranks[-1])

    def get_lengths(ranks: np.ndarray) -> np.ndarray:
        return lengths[np.searchsorted(first_ranks, ranks, "right") - 1]

    group_starts = np.arange(0, n_large, max(1, -(-n_large // groups)))
    group_starts = group_starts[np.diff(get_lengths(group_starts), prepend=0) != 0]
    demands = np.diff(group_starts, append=n_large)

    plan = []
    remaining = histogram.copy()
    next_rank = group_starts.copy()
    for count, configuration in _solve_cutting_stock(
        get_lengths(group_starts), demands, capacity
    ):
        slot_ranks = []
        for group in np.repeat(np.arange(len(demands)), configuration):
            slot_ranks.append(next_rank[group])
            next_rank[group] += count
        change_points = (first_ranks[:, None] - slot_ranks).clip(0, count)
        boundaries = np.unique(change_points)
        for start, end in zip(boundaries, boundaries[1:], strict=False):
            actual_lengths = get_lengths(start + np.array(slot_ranks))
            np.subtract.at(remaining, actual_lengths, end - start)
            contents = tuple(Counter(actual_lengths.tolist()).items())
            plan.append(
                SequenceGroup(
                    capacity - int(actual_lengths.sum()), int(end - start), contents
                )
            )
    return _pack_best_fit(plan, remaining)


def _solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (sequence count, chunks per size) pairs whose totals never exceed `demands`.

    Solves the Gilmore-Gomory linear program with the simplex method and knapsack-based column
    generation, then rounds the solution down.
    """
    if not len(sizes):
        return
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / np.diag(basis))
    # Perturb the demands, since equal demands would make most pivots degenerate.
    perturbed = demands * (1 + 1e-7 * np.random.default_rng(0).random(len(sizes)))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _TOLERANCE:
            break
        direction = inverse @ entering
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            np.argmin(inverse[eligible_rows] @ perturbed / direction[eligible_rows])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering

    remaining = demands.copy()
    for fractional_count, configuration in zip(inverse @ demands, basis, strict=True):
        is_used = configuration > 0
        count = min(
            int(fractional_count + 1e-6),
            int((remaining[is_used] // configuration[is_used]).min()),
        )
        if count > 0:
            remaining -= count * configuration
            yield count, configuration


def _solve_knapsack(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack and return the count per size. `sizes` must be descending."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index, (size, value) in reversed(
        list(enumerate(zip(sizes, values, strict=True)))
    ):
        if value > best_value[size] + _TOLERANCE:
            for start in range(size, capacity + 1, size):
                space = slice(start, min(start + size, capacity + 1))
                value_with_item = (
                    best_value[space.start - size : space.stop - size] + value
                )
                last_item[space][value_with_item > best_value[space]] = index
                np.maximum(best_value[space], value_with_item, out=best_value[space])
    configuration = np.zeros(len(sizes), np.int64)
    space = capacity
    while last_item[space] >= 0:
        configuration[last_item[space]] += 1
        space -= sizes[last_item[space]]
    return configuration


def _pack_best_fit(
    plan: list[SequenceGroup], histogram: np.ndarray
) -> list[SequenceGroup]:
    capacity, plan = len(histogram) - 1, sorted(plan)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_idx = bisect_left(plan, (length,))
            group = (
                plan.pop(best_idx)
                if best_idx < len(plan)
                else SequenceGroup(capacity, remaining, ())
            )
            copies = min(group.free // length, remaining)
            count = min(group.count, remaining // copies)
            insort(
                plan,
                SequenceGroup(
                    group.free - copies * length,
                    count,
                    (*group.contents, (length, copies)),
                ),
            )
            if group.contents and count < group.count:
                insort(plan, group._replace(count=group.count - count))
            remaining -= count * copies
    return plan

"""Bin packing by linear grouping, computed on a histogram of lengths.

Follows Fernandez de la Vega and Lueker (1981), solving the linear program with the column generation of
Gilmore and Gomory (1961). Sequences with identical contents are stored as counts, so time and memory
depend on the capacity and not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping

import numpy as np

# The (length, count) pairs of the pieces in a sequence, longest first.
SequenceContents = tuple[tuple[int, int], ...]

# The linear program is solved until it is provably within this relative gap of its optimum.
_OPTIMALITY_GAP = 1e-4
_TOLERANCE = 1e-9


def plan_sequences(
    histogram: Mapping[int, int], capacity: int, groups: int, small: int
) -> Counter[SequenceContents]:
    """Return the number of sequences of each layout needed to pack a histogram of piece lengths.

    Lengths above ``small`` are rounded up to at most ``groups`` sizes, which are packed optimally. The
    actual lengths then replace the rounded sizes, and small pieces fill the gaps by best fit.
    """
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small < length < capacity
    }
    queues_by_size = _group_by_equal_frequency(large_counts, groups)
    sizes = np.array(list(queues_by_size), int)
    demand = np.array(
        [sum(count for _, count in queue) for queue in queues_by_size.values()],
        np.int64,
    )

    sequences = Counter()
    for configuration, copies in _round_configurations(sizes, demand, capacity):
        layouts = [((), copies)]
        for size in np.repeat(sizes, configuration):
            layouts = [
                (_add_pieces(contents, length, 1), n_dequeued)
                for contents, count in layouts
                for length, n_dequeued in _dequeue_pieces(queues_by_size[size], count)
            ]
        for contents, count in layouts:
            sequences[contents] += count

    remaining = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_counts
        }
    )
    for queue in queues_by_size.values():
        for length, count in queue:
            remaining[length] += count
    return pack_best_fit_decreasing(sequences, remaining, capacity)


def pack_best_fit_decreasing(
    sequences: Mapping[SequenceContents, int],
    histogram: Mapping[int, int],
    capacity: int,
) -> Counter[SequenceContents]:
    """Add each piece, longest first, to the fullest sequence it fits in, or to a new one if none fits."""
    by_free_space: dict[int, Counter[SequenceContents]] = defaultdict(Counter)
    for contents, count in sequences.items():
        by_free_space[capacity - sum(length * n for length, n in contents)][
            contents
        ] += count
    by_free_space[capacity][()] = sum(histogram.values())

    for length, remaining in sorted(histogram.items(), reverse=True):
        free_space = length
        while remaining:
            while not by_free_space.get(free_space):
                free_space += 1
            contents, count = by_free_space[free_space].popitem()
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            if n_filled < count:
                by_free_space[free_space][contents] = count - n_filled
            by_free_space[free_space - per_sequence * length][
                _add_pieces(contents, length, per_sequence)
            ] += n_filled
            remaining -= per_sequence * n_filled
    return Counter(
        {
            contents: count
            for layouts in by_free_space.values()
            for contents, count in layouts.items()
            if contents
        }
    )


def _add_pieces(
    contents: SequenceContents, length: int, n_pieces: int
) -> SequenceContents:
    counts = dict(contents)
    counts[length] = counts.get(length, 0) + n_pieces
    return tuple(sorted(counts.items(), reverse=True))


def _dequeue_pieces(
    queue: deque[tuple[int, int]], n_pieces: int
) -> Iterator[tuple[int, int]]:
    """Pop up to ``n_pieces`` pieces from the front of a queue of (length, count) pairs."""
    while n_pieces and queue:
        length, count = queue.popleft()
        if count > n_pieces:
            queue.appendleft((length, count - n_pieces))
        yield length, min(count, n_pieces)
        n_pieces -= min(count, n_pieces)


def _group_by_equal_frequency(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Bin pieces into equal-frequency groups keyed by maximum length, merging groups with the same key."""
    queue = deque(sorted(histogram.items(), reverse=True))
    pieces_per_group = -(-sum(histogram.values()) // groups)
    queues_by_size = defaultdict(deque)
    while queue:
        queues_by_size[queue[0][0]].extend(_dequeue_pieces(queue, pieces_per_group))
    return dict(queues_by_size)


def _round_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the optimal configurations with counts rounded down, then up while the remaining demand allows."""
    if not len(sizes):
        return
    configurations, usage = _solve_fractional_packing(sizes, demand, capacity)
    remaining = demand.copy()
    for target_usage in (np.floor(usage), usage % 1):
        for row in np.argsort(-target_usage, kind="stable"):
            size_indices = np.flatnonzero(configurations[row])
            copies = int(
                min(
                    np.round(target_usage[row]),
                    *(remaining[size_indices] // configurations[row, size_indices]),
                )
            )
            if copies > 0:
                remaining -= copies * configurations[row]
                yield configurations[row], copies


def _solve_fractional_packing(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex, returning one configuration per size and its usage."""
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly, since equal demands would make most pivots degenerate.
    perturbed_demand = demand + np.random.default_rng(0).uniform(
        0.001, 0.002, len(sizes)
    )
    usage = basis_inverse @ perturbed_demand
    dual_prices = basis_inverse.sum(axis=0)
    while True:
        candidates = _solve_unbounded_knapsack(sizes, dual_prices, capacity)
        if (candidates @ dual_prices).max() <= 1 + _OPTIMALITY_GAP:
            return basis, np.maximum(usage, 0)
        while (gains := candidates @ dual_prices - 1).max() > _OPTIMALITY_GAP:
            entering = candidates[gains.argmax()]
            direction = basis_inverse @ entering
            eligible_rows = np.flatnonzero(direction > _TOLERANCE)
            row = eligible_rows[
                (usage[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            step = usage[row] / direction[row]
            pivot = basis_inverse[row] / direction[row]
            usage -= step * direction
            basis_inverse -= np.outer(direction, pivot)
            dual_prices -= gains.max() * pivot
            basis[row], usage[row], basis_inverse[row] = entering, step, pivot


def _solve_unbounded_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the configuration with the highest total price that contains it."""
    min_size = sizes.min()
    # Negative capacities index into the second half, where -inf marks them as infeasible.
    best_value = np.concatenate([np.zeros(capacity), np.full(capacity, -np.inf)])
    best_item = np.zeros(capacity, int)
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity))
        values = best_value[capacities[:, None] - sizes] + prices
        best_item[capacities], best_value[capacities] = values.argmax(
            axis=1
        ), values.max(axis=1).clip(0)

    configurations = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(rows := np.flatnonzero(best_value[free_space] > 0)):
        configurations[rows, best_item[free_space[rows]]] += 1
        free_space[rows] -= sizes[best_item[free_space[rows]]]
    return configurations

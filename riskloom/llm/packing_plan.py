"""Build a sequence packing plan from a length histogram using linear grouping.

The scheme is that of Fernandez de la Vega and Lueker ("Bin packing can be solved within 1 + epsilon
in linear time", 1981). Sequences with identical piece lengths are handled as one run, so running time
and plan size depend on the capacity and not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops at this relative optimality gap or iteration limit.
_GAP, _MAX_ROUNDS = 2e-4, 400
# Smoothing factor for the exponential moving average of the dual prices.
_SMOOTHING = 0.02
_EPSILON = 1e-9


class Run(NamedTuple):
    """A group of ``count`` sequences that each contain pieces of the given ``lengths``."""

    count: int
    lengths: tuple[int, ...]


def plan_sequences(
    histogram: Mapping[int, int],
    capacity: int,
    num_groups: int,
    small_piece_ratio: float,
) -> list[Run]:
    """Build a packing plan for all pieces in ``histogram``, which maps length to count.

    Pieces longer than ``small_piece_ratio * capacity`` are rounded up within ``num_groups`` groups of equal
    cardinality. The configuration LP is solved for these few sizes, and its solution is rounded down and
    filled with the actual lengths. Leftover and small pieces are packed by best-fit decreasing.
    """
    remaining = Counter(histogram)
    large_counts = {
        length: remaining.pop(length)
        for length in histogram
        if small_piece_ratio * capacity < length < capacity
    }
    runs = []
    if large_counts:
        queues = linear_groups(large_counts, num_groups)
        sizes = np.array(list(queues))
        demands = np.array(
            [sum(count for _, count in queue) for queue in queues.values()]
        )
        for configuration, usage in zip(
            *solve_configuration_lp(sizes, demands, capacity)
        ):
            runs += _fill_slots(
                [queues[size] for size in np.repeat(sizes, configuration)],
                int(usage + 1e-3),
            )
        for queue in queues.values():
            for length, count in queue:
                remaining[length] += count
    return best_fit(runs, remaining, capacity)


def linear_groups(
    histogram: Mapping[int, int], num_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Map each rounded size to the (length, count) entries rounded up to it, longest first."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    queues = defaultdict(deque)
    size = 0
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        if free_slots:
            queues[size].append((length, min(count, free_slots)))
        if count > free_slots:
            size = length
            queues[size].append((length, count - free_slots))
        free_slots = (free_slots - count) % cardinality
    return dict(queues)


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (piece counts per size) and fractional usage that meet demand in the fewest sequences.

    Uses the simplex method with Gilmore-Gomory column generation. The dual prices oscillate, so while the
    optimality gap exceeds the rounding loss, pricing is first tried with their exponential moving average.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / np.diag(basis))
    # Groups have equal demands; perturb them slightly to prevent cycling.
    perturbed_demands = demands * (1 + 1e-6 * np.sin(np.arange(len(sizes))))
    usage = basis_inv @ perturbed_demands
    lower_bound = demands @ sizes / capacity
    smoothed_duals = sizes / capacity
    for _ in range(_MAX_ROUNDS):
        duals = basis_inv.sum(axis=0)
        smoothed_duals += _SMOOTHING * (duals - smoothed_duals)
        for trial_duals in (
            (smoothed_duals, duals)
            if usage.sum() - lower_bound > len(sizes)
            else (duals,)
        ):
            candidates = _solve_pricing_knapsack(sizes, trial_duals, capacity)
            lower_bound = max(
                lower_bound,
                perturbed_demands @ trial_duals / (candidates @ trial_duals).max(),
            )
            if (candidates @ duals).max() > 1 + _GAP / 2:
                break
        if usage.sum() <= lower_bound * (1 + _GAP):
            break
        for candidate in candidates[np.argsort(-(candidates @ duals), kind="stable")]:
            support = np.flatnonzero(candidate)
            direction = basis_inv[:, support] @ candidate[support]
            if direction.sum() > 1 + _GAP / 2:
                leaving = np.argmin(
                    np.where(
                        direction > 1e-6,
                        usage / np.maximum(direction, _EPSILON),
                        np.inf,
                    )
                )
                pivot_row = basis_inv[leaving] / direction[leaving]
                step_size = usage[leaving] / direction[leaving]
                affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
                basis_inv[affected_rows] -= np.outer(
                    direction[affected_rows], pivot_row
                )
                usage = np.maximum(usage - step_size * direction, 0)
                basis[leaving], basis_inv[leaving], usage[leaving] = (
                    candidate,
                    pivot_row,
                    step_size,
                )
    return basis, np.maximum(basis_inv @ demands, 0)


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the highest-value configuration containing it."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    min_size = sizes.min()
    for block_start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(block_start, block_start + min_size)
        residuals = capacities[:, None] - sizes
        candidate_values = np.where(residuals >= 0, best_value[residuals] + duals, 0)
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes), dtype=int)
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(best_item[capacities] >= 0)):
        added_items = best_item[capacities[active_rows]]
        configurations[active_rows, added_items] += 1
        capacities[active_rows] -= sizes[added_items]
    return configurations


def _fill_slots(
    slot_queues: list[deque[tuple[int, int]]], num_sequences: int
) -> list[Run]:
    """Fill the slots of ``num_sequences`` sequences with actual lengths, consuming them from each slot's queue."""
    runs = [Run(num_sequences, ())]
    for queue in slot_queues:
        next_runs = []
        for remaining, lengths in runs:
            while remaining and queue:
                length, count = queue.popleft()
                num_assigned = min(remaining, count)
                next_runs.append(Run(num_assigned, (*lengths, length)))
                remaining -= num_assigned
                if count > num_assigned:
                    queue.appendleft((length, count - num_assigned))
            if remaining:
                next_runs.append(Run(remaining, lengths))
        runs = next_runs
    return [run for run in runs if run.lengths]


def best_fit(runs: list[Run], histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Pack by best-fit decreasing: add each piece to the fullest sequence it fits in, or start a new one."""
    runs_by_space = sorted((capacity - sum(run.lengths), run) for run in runs)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            index = bisect_left(runs_by_space, (length,))
            free_space, run = (
                runs_by_space.pop(index)
                if index < len(runs_by_space)
                else (capacity, Run(remaining, ()))
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(run.count, remaining // per_sequence)
            insort(
                runs_by_space,
                (
                    free_space - per_sequence * length,
                    Run(num_filled, run.lengths + (length,) * per_sequence),
                ),
            )
            if run.lengths and num_filled < run.count:
                insort(
                    runs_by_space,
                    (free_space, Run(run.count - num_filled, run.lengths)),
                )
            remaining -= num_filled * per_sequence
    return [run for _, run in runs_by_space]

"""Best-fit decreasing bin packing within a partition, and lower bounds on the number of bins required."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

# Maximum number of parameter values to try per family of dual feasible functions. Any number gives a valid bound.
_MAX_DUAL_FEASIBLE_PARAMS = 1024


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin it fits in. Return zero-based bin ids and in-bin offsets."""
    order = np.argsort(-sizes, kind="stable")
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    num_bins, sorted_assignments = 0, []
    for size in sizes[order].tolist():
        best_fit_index = bisect_left(free_spaces, size)
        if best_fit_index == len(free_spaces):
            bin_id = num_bins
            free_space = capacity
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        sorted_assignments.append((bin_id, capacity - free_space))
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    assignments = np.empty((len(sizes), 2), np.int64)
    assignments[order] = np.reshape(sorted_assignments, (-1, 2))
    return assignments[:, 0].copy(), assignments[:, 1].copy()


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A function f is dual feasible if sizes that fit into one bin still fit after f is applied to them and to the
    capacity, so sum(f(size)) / f(capacity) is a lower bound. This takes the best of three such families, surveyed by
    Clautiaux, Alves and Valério de Carvalho, "A survey of dual-feasible and superadditive functions" (2010).
    """
    distinct_sizes, counts = np.unique(sizes, return_counts=True)
    values = np.append(distinct_sizes, capacity)[None, :]
    parameters = np.unique(
        np.linspace(1, max(capacity // 2, 1), _MAX_DUAL_FEASIBLE_PARAMS)
        .round()
        .astype(np.int64)
    )[:, None]
    best_bound = 0
    for family in (
        _dual_feasible_martello_toth,
        _dual_feasible_carlier,
        _dual_feasible_fekete_schepers,
    ):
        mapped = family(values, parameters, capacity)
        best_bound = max(
            best_bound, int((-(-(mapped[:, :-1] @ counts) // mapped[:, -1])).max())
        )
    return best_bound


def _dual_feasible_martello_toth(
    size: np.ndarray, least: np.ndarray, capacity: int
) -> np.ndarray:
    """Map sizes below `least` to 0 and sizes above `capacity - least` to `capacity` (Martello and Toth)."""
    return np.where(size > capacity - least, capacity, np.where(size >= least, size, 0))


def _dual_feasible_carlier(
    size: np.ndarray, unit: np.ndarray, capacity: int
) -> np.ndarray:
    """Size small items by whole units contained and large items by units blocked (Carlier, Clautiaux and Moukrim)."""
    blocked = 2 * (capacity // unit - (capacity - size) // unit)
    return np.where(
        2 * size > capacity,
        blocked,
        np.where(2 * size == capacity, capacity // unit, 2 * (size // unit)),
    )


def _dual_feasible_fekete_schepers(
    size: np.ndarray, steps: np.ndarray, capacity: int
) -> np.ndarray:
    """Round size / capacity down to k / (steps + 1) and, unless exact, count it as k / steps (Fekete and Schepers)."""
    scaled = (steps + 1) * size
    return np.where(scaled % capacity == 0, size * steps, scaled // capacity * capacity)

"""Bin packing for one pool of items: Martello-Toth reduction, then best-fit decreasing.

One feasible set of items dominates another if the other can be partitioned into subsets that each
weigh no more than a distinct item of the first. If a set dominates all others that contain a given
one of its items, some optimal packing includes it (Martello and Toth, "Lower bounds and reduction
procedures for the bin packing problem", 1990). Items of equal size are interchangeable, so both
steps operate on ``counts``, a histogram of item sizes from 0 to the bin capacity.
"""

from __future__ import annotations

import numpy as np


def pack(counts: np.ndarray) -> list[list[int]]:
    """Pack the items and return the item sizes in each bin."""
    fixed_bins, remaining_counts = reduce_by_dominance(counts)
    return fixed_bins + best_fit_decreasing(remaining_counts)


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[list[int]], np.ndarray]:
    """Return the bins that can be fixed without losing optimality, and the remaining counts."""
    counts, fixed_bins, prev_bin_count = counts.copy(), [], -1
    while prev_bin_count < len(fixed_bins):
        prev_bin_count = len(fixed_bins)
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (dominant_set := _find_dominant_set(counts, size)):
                # Removing items only eliminates competing sets, so this one stays dominant
                # until its items run out.
                repeats = min(
                    counts[item] // dominant_set.count(item) for item in dominant_set
                )
                np.subtract.at(counts, dominant_set, repeats)
                fixed_bins += [dominant_set] * repeats
    return fixed_bins, counts


def best_fit_decreasing(counts: np.ndarray) -> list[list[int]]:
    """Assign each item, largest first, to the bin where it leaves the least free space."""
    capacity = len(counts) - 1
    bins: list[list[int]] = []
    bins_by_free_space: list[list[list[int]]] = [[] for _ in counts]
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    for size in np.repeat(np.arange(capacity + 1), counts)[::-1].tolist():
        if feasible_mask := free_space_mask >> size:
            free_space = size + (feasible_mask & -feasible_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(size)
        bins_by_free_space[free_space - size].append(best_bin)
        free_space_mask |= 1 << free_space - size
    return bins


def _find_dominant_set(counts: np.ndarray, size: int) -> list[int] | None:
    """Return a set of up to three items that dominates all others containing ``size``, or None."""
    free_space = len(counts) - 1 - size
    other_counts = counts[: free_space + 1].copy()
    other_counts[size : size + 1] -= 1
    candidates = np.flatnonzero(other_counts)
    if not len(candidates):
        return [size]

    largest = int(candidates[-1])
    smallest = np.repeat(candidates[:3], np.minimum(other_counts[candidates[:3]], 3))[
        :3
    ]
    max_extra_items = np.count_nonzero(np.cumsum(smallest) <= free_space)
    if largest == free_space or max_extra_items == 1:
        return [size, largest]
    if max_extra_items > 2:
        return None

    # Pair each candidate with the largest second item that fits and is no larger than the first.
    limits = np.minimum(
        free_space - candidates, candidates - (other_counts[candidates] < 2)
    )
    indices = np.searchsorted(candidates, limits, "right") - 1
    first_sizes = candidates[indices >= 0]
    second_sizes = candidates[indices[indices >= 0]]
    if largest >= (first_sizes + second_sizes).max():
        return [size, largest]
    if first_sizes[-1] == largest and second_sizes[-1] == second_sizes.max():
        return [size, largest, int(second_sizes[-1])]
    return None

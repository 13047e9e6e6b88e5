"""Bin packing within one task: best-fit decreasing, and a lower bound for checking how close it is to optimal."""

from collections import defaultdict

import numpy as np

from leasemart.llm.batches import lengths_to_offsets

N_ROUNDING_FUNCTIONS = 20


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin index and offset within that bin. Ties in size keep their input order."""
    bins = np.empty_like(sizes)
    offsets = np.empty_like(sizes)
    bins_by_free_space = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r.
    )
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_index = capacity, n_bins
            n_bins += 1
        bins[item], offsets[item] = bin_index, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_index)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual feasible function keeps the sum of any bin's items within the capacity, so the total transformed size bounds
    the bin count. This tries the functions from Fekete and Schepers, "New classes of fast lower bounds for bin packing
    problems" (2001): ignore items below a cutoff, count items larger than `capacity - cutoff` as a full bin, and round
    the rest down to multiples of 1/k. Values are scaled by k to allow integer arithmetic.
    """
    unique_sizes, counts = np.unique(sizes, return_counts=True)
    cutoffs = np.concatenate(
        [[0], unique_sizes[2 * unique_sizes <= capacity], [(capacity + 1) // 2]]
    )
    medium_start = np.searchsorted(unique_sizes, cutoffs)
    large_start = np.searchsorted(unique_sizes, capacity - cutoffs, "right")
    n_large = len(sizes) - lengths_to_offsets(counts)[large_start]

    def compute_bound(weights: np.ndarray, bin_size: int) -> int:
        prefix_sums = lengths_to_offsets(weights * counts)
        return int(
            (
                n_large
                + (prefix_sums[large_start] - prefix_sums[medium_start] + bin_size - 1)
                // bin_size
            ).max()
        )

    best = compute_bound(unique_sizes, capacity)
    for k in range(1, N_ROUNDING_FUNCTIONS + 1):
        quotient, remainder = np.divmod((k + 1) * unique_sizes, capacity)
        best = max(
            best,
            compute_bound(
                np.where(remainder == 0, k * unique_sizes, quotient * capacity),
                k * capacity,
            ),
        )
    return best

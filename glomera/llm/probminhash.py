"""ProbMinHash signatures and the probability Jaccard similarity that they estimate (Ertl, 2020).

A ``WeightedSet`` is a pair of arrays: sorted, distinct 64-bit elements and their positive weights.
"""

from collections.abc import Sequence

import numpy as np

from glomera.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_boundaries,
)

WeightedSet = tuple[np.ndarray, np.ndarray]

_SIGNATURE_BATCH_SIZE = 512
_REGISTER_BITS = 20
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)


def compute_signatures(
    weighted_sets: Sequence[WeightedSet], n_registers: int
) -> np.ndarray:
    """Return one signature of 32-bit registers per weighted set.

    The probability that two sets match in a given register equals their probability Jaccard similarity.

    Each element is a Poisson process with its weight as the rate. Each arrival is assigned to a random register,
    which stores the earliest element. An element is pruned once its arrival time exceeds that of every register in
    its set, so the cost is roughly the set size plus ``n_registers * log(n_registers)`` rather than their product.
    """
    batches = [
        _compute_registers(
            weighted_sets[start : start + _SIGNATURE_BATCH_SIZE], n_registers
        )
        for start in range(0, len(weighted_sets), _SIGNATURE_BATCH_SIZE)
    ]
    return np.vstack(batches).astype(np.int32)


def probability_jaccard(left: WeightedSet, right: WeightedSet) -> float:
    """Return the exact probability Jaccard similarity: the sum over shared i of 1 / sum_j max(x_j / x_i, y_j / y_i)."""
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x = left[1][left_indices]
    y = right[1][right_indices]
    # After sorting by x / y, the max is the y term for j <= i and the x term for j > i.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        (
            1
            / (
                (left[1].sum() - x.cumsum()) / x
                + (right[1].sum() - y.sum() + y.cumsum()) / y
            )
        ).sum()
    )


def similarity_upper_bounds(
    query: WeightedSet, candidates: Sequence[WeightedSet]
) -> np.ndarray:
    """Return an upper bound on the similarity to each candidate, exact when the shared weights are proportional."""
    elements, weights, set_indices = _flatten(candidates)
    query_indices = np.minimum(np.searchsorted(query[0], elements), len(query[0]) - 1)
    shared = np.flatnonzero(query[0][query_indices] == elements)
    x = query[1][query_indices[shared]]
    y = weights[shared]
    shared_set_indices = set_indices[shared]
    x_total = query[1].sum()
    y_total = np.bincount(set_indices, weights)[shared_set_indices]
    x_unshared = x_total - np.bincount(shared_set_indices, x)[shared_set_indices]
    y_unshared = y_total - np.bincount(shared_set_indices, y)[shared_set_indices]
    return np.bincount(
        shared_set_indices,
        1 / np.maximum(x_total / x + y_unshared / y, y_total / y + x_unshared / x),
        len(candidates),
    )


def _flatten(
    weighted_sets: Sequence[WeightedSet],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    elements, weights = zip(*weighted_sets)
    return (
        np.concatenate(elements),
        np.concatenate(weights),
        offsets_to_parent_indices(sizes_to_offsets(list(map(len, elements)))),
    )


def _compute_registers(
    weighted_sets: Sequence[WeightedSet], n_registers: int
) -> np.ndarray:
    elements, rates, set_indices = _flatten(weighted_sets)
    min_times = np.full(len(weighted_sets) * n_registers, np.inf)
    min_elements = np.zeros(len(weighted_sets) * n_registers, np.uint64)
    elapsed, n_arrivals = np.zeros(len(elements)), 0
    while len(elements):
        # Few elements stay active for long, so generate progressively more arrivals per iteration.
        counters = np.arange(
            n_arrivals, n_arrivals + 1 + n_arrivals // 4, dtype=np.uint64
        ) + np.uint64(1)
        random_bits = splitmix64(elements + counters[:, None] * _SPLITMIX_INCREMENT)
        uniform = ((random_bits >> np.uint64(_REGISTER_BITS)) + 0.5) * 2.0 ** (
            _REGISTER_BITS - 64
        )
        unscaled_times = (
            elapsed - np.log(uniform).cumsum(axis=0)
            if len(counters) > 1
            else elapsed - np.log(uniform)
        )
        arrival_times = unscaled_times / rates
        register_indices = set_indices * n_registers + (
            (random_bits.view(np.int64) & 2**_REGISTER_BITS - 1) * n_registers
            >> _REGISTER_BITS
        )
        np.minimum.at(min_times, register_indices.ravel(), arrival_times.ravel())
        is_min = min_times[register_indices] == arrival_times
        min_elements[register_indices[is_min]] = np.broadcast_to(
            elements, is_min.shape
        )[is_min]

        set_offsets = find_run_boundaries(set_indices)
        cutoff_times = min_times.reshape(-1, n_registers)[
            set_indices[set_offsets[:-1]]
        ].max(axis=1)
        active = np.flatnonzero(
            arrival_times[-1] < np.repeat(cutoff_times, np.diff(set_offsets))
        )
        elements = elements[active]
        rates = rates[active]
        set_indices = set_indices[active]
        elapsed = unscaled_times[-1, active]
        n_arrivals += len(counters)
    return min_elements.reshape(-1, n_registers)

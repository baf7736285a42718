"""Solve the cutting-stock problem for a length histogram by column generation (Gilmore and Gomory, 1961).

The problem has one constraint per distinct length, so its size depends on the bin capacity, not the corpus size.
A *pattern* gives the number of items of each length in one bin.
"""

import numpy as np

_EPSILON = 1e-9
_PIVOT_TOLERANCE = 1e-7
_PRICINGS_PER_LENGTH = 2
_PIVOTS_PER_PRICING = 16


def solve_cutting_stock(
    lengths: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that pack every item exactly once.

    ``lengths`` must be sorted ascending. The LP solution is rounded down and the remaining items are packed greedily.
    """
    patterns, fractional_counts = solve_relaxation(lengths, demands, capacity)
    plan, remaining = [], demands.astype(np.int64)
    for pattern, target_bins in zip(
        patterns.T, np.floor(fractional_counts + _EPSILON).astype(np.int64)
    ):
        in_pattern = pattern > 0
        n_bins = int(
            min(target_bins, (remaining[in_pattern] // pattern[in_pattern]).min())
        )
        if n_bins > 0:
            plan.append((pattern, n_bins))
            remaining = remaining - n_bins * pattern
    while remaining.any():
        pattern = _fill_longest_first(lengths, remaining, capacity)
        n_bins = int((remaining[pattern > 0] // pattern[pattern > 0]).min())
        plan.append((pattern, n_bins))
        remaining = remaining - n_bins * pattern
    return plan


def solve_relaxation(
    lengths: np.ndarray, demands: np.ndarray, capacity: int, tolerance: float = 2e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation for the fewest bins, returning the basic patterns (as columns) and fractional counts.

    Uses the revised simplex method, with entering columns generated by a knapsack over the dual prices. Stops
    within ``tolerance`` of a lower bound, or at an iteration limit that depends only on the number of lengths.
    """
    basis = _build_greedy_basis(lengths, demands, capacity)
    lower_bound = float(lengths @ demands) / capacity
    for _ in range(_PRICINGS_PER_LENGTH * len(lengths)):
        columns = price_patterns(lengths, basis.prices(), capacity).astype(np.float64)
        # Dividing the prices by the best pattern's value makes them dual feasible, which gives a lower bound.
        lower_bound = max(
            lower_bound, basis.uses.sum() / (columns @ basis.prices()).max()
        )
        if basis.uses.sum() <= (1 + tolerance) * lower_bound:
            break
        for _ in range(_PIVOTS_PER_PRICING):
            values = columns @ basis.prices()
            if values.max() <= 1 + _EPSILON:
                break
            basis.pivot(columns[values.argmax()])
    return basis.patterns, basis.uses


def price_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return one row per length with the highest-value pattern that includes it.

    Solves an unbounded knapsack for every capacity up to ``capacity`` by dynamic programming.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for size, n_fitting in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    ):
        candidate_values = best_value[size - lengths[:n_fitting]] + prices[:n_fitting]
        if n_fitting and candidate_values[best_item := candidate_values.argmax()] > 0:
            best_value[size], last_item[size] = candidate_values[best_item], best_item
    patterns = np.eye(len(lengths), dtype=np.int64)
    remaining_capacity = capacity - lengths
    while len(unfilled := np.flatnonzero(last_item[remaining_capacity] >= 0)):
        items = last_item[remaining_capacity[unfilled]]
        patterns[unfilled, items] += 1
        remaining_capacity[unfilled] -= lengths[items]
    return patterns


class _SimplexBasis:
    """Simplex state: the basis matrix (one pattern column per length), its inverse, and each pattern's bin count."""

    def __init__(self, demands: np.ndarray):
        self.patterns = np.eye(len(demands), dtype=np.int64)
        self.uses = demands.astype(np.float64)
        self._inverse = np.eye(len(demands))

    def prices(self) -> np.ndarray:
        """Return the dual price of each length, given that every pattern costs one bin."""
        return self._inverse.sum(axis=0)

    def pivot(self, entering: np.ndarray) -> int:
        """Pivot a pattern into the basis with the largest feasible step and return the leaving column's index."""
        nonzero_items = np.flatnonzero(entering)
        direction = self._inverse[:, nonzero_items] @ entering[nonzero_items]
        eligible_rows = np.flatnonzero(direction > _PIVOT_TOLERANCE)
        leaving = eligible_rows[
            ((self.uses[eligible_rows] + _EPSILON) / direction[eligible_rows]).argmin()
        ]
        step = self.uses[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(direction)
        self._inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.patterns[:, leaving], self._inverse[leaving], self.uses[leaving] = (
            entering,
            pivot_row,
            step,
        )
        return leaving


def _build_greedy_basis(
    lengths: np.ndarray, demands: np.ndarray, capacity: int
) -> _SimplexBasis:
    """Build a warm-start basis: begin with one bin per item and pivot in greedy patterns, each exhausting a length."""
    basis = _SimplexBasis(demands)
    available = np.full(len(lengths), capacity)
    for _ in lengths:
        available[basis.pivot(_fill_longest_first(lengths, available, capacity))] = 0
    return basis


def _fill_longest_first(
    lengths: np.ndarray, available: np.ndarray, remaining_capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(lengths), np.int64)
    while len(
        candidates := np.flatnonzero(
            (lengths <= remaining_capacity) & (pattern < available)
        )
    ):
        item = candidates[-1]
        pattern[item] = min(available[item], remaining_capacity // lengths[item])
        remaining_capacity -= pattern[item] * lengths[item]
    return pattern

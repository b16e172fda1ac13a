"""A column generation solver for the cutting-stock problem over a size histogram (Gilmore and Gomory, 1961).

A *pattern* gives the number of items of each size in one bin. Runtime depends on the number of distinct
sizes, not on the number of items.
"""

import numpy as np

_EPSILON = 1e-9
# Stop once the linear program is provably within this relative gap, or half a bin, of its optimum.
_OPTIMALITY_GAP = 2e-4
_MAX_PRICING_ROUNDS = 400
_SMOOTHING = 0.9


def plan_bins(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that satisfy ``demands`` exactly.

    ``sizes`` must be ascending and between 1 and ``capacity`` inclusive. The LP solution is rounded down.
    Each pattern is then used once more if enough items remain, largest fractional part first. Any remaining
    items are packed greedily, largest first.
    """
    patterns, amounts = solve_relaxation(sizes, demands, capacity)
    remaining, plan = demands.astype(np.int64), []

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        n_bins = int(
            min(max_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if n_bins > 0:
            remaining[:] -= n_bins * pattern
            plan.append((pattern, n_bins))

    for pattern, amount in zip(patterns, amounts):
        allocate_bins(pattern, amount)
    for idx in np.argsort(-(amounts % 1), kind="stable"):
        allocate_bins(
            _fill_remaining_capacity(patterns[idx], sizes, remaining, capacity), 1
        )
    while remaining.any():
        allocate_bins(
            _fill_remaining_capacity(
                np.zeros_like(remaining), sizes, remaining, capacity
            ),
            np.inf,
        )
    return plan


def solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method, returning patterns and fractional bin counts.

    Starts from a greedy solution. Each pricing round solves a knapsack problem over the dual prices to generate
    candidate patterns, which enter the basis one at a time until none improves it. Prices are first smoothed
    towards the item sizes (Wentges, 1997), which favours zero-waste patterns and avoids most pivots.
    """
    # Perturb the demands so that the simplex method does not stall on degenerate pivots.
    perturbed_demands = demands + np.random.default_rng(0).uniform(
        1e-6, 1e-5, len(sizes)
    )
    basis = _build_greedy_basis(sizes, perturbed_demands, capacity)
    lower_bound = sizes @ demands / capacity
    for _ in range(_MAX_PRICING_ROUNDS):
        if basis.amounts.sum() - lower_bound <= max(0.5, _OPTIMALITY_GAP * lower_bound):
            break
        candidates = _generate_patterns(
            sizes,
            _SMOOTHING * sizes / capacity + (1 - _SMOOTHING) * basis.prices,
            capacity,
        )
        if basis.worth(candidates).max() <= 1 + _EPSILON:
            candidates = _generate_patterns(sizes, basis.prices, capacity)
            lower_bound = max(
                lower_bound,
                basis.amounts.sum() / max(basis.worth(candidates).max(), 1.0),
            )
        for _ in range(len(sizes)):
            dual_values = basis.worth(candidates)
            if dual_values.max() <= 1 + _EPSILON:
                break
            basis.enter(candidates[dual_values.argmax()])
    return basis.patterns, basis.amounts


class _Basis:
    """A simplex basis: one pattern per size, the bin ``amounts`` that meet demand, and each size's dual price."""

    def __init__(self, demands: np.ndarray):
        self.patterns = np.eye(len(demands), dtype=np.int64)
        self._inverse = np.eye(len(demands))
        self.amounts = demands
        self.prices = np.ones(len(demands))

    def worth(self, candidates: np.ndarray) -> np.ndarray:
        """Return each pattern's dual value. A value above 1, the cost of a bin, improves the solution."""
        return np.einsum("ij,j->i", candidates, self.prices)

    def enter(self, pattern: np.ndarray) -> int:
        """Pivot a pattern into the basis and return the index of the leaving pattern."""
        nonzero_idx = np.flatnonzero(pattern)
        direction = np.einsum(
            "ij,j->i", self._inverse[:, nonzero_idx], pattern[nonzero_idx]
        )
        blocking = np.flatnonzero(direction > 1e-7)
        leaving = blocking[np.argmin(self.amounts[blocking] / direction[blocking])]
        pivot_row = self._inverse[leaving] / direction[leaving]
        step = self.amounts[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        self._inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.amounts = np.maximum(self.amounts - step * direction, 0.0)
        self.prices = self.prices - (direction.sum() - 1) * pivot_row
        self.patterns[leaving], self._inverse[leaving], self.amounts[leaving] = (
            pattern,
            pivot_row,
            step,
        )
        return leaving


def _build_greedy_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> _Basis:
    """Start with one bin per item, then pivot in largest-first patterns, using each until a size is exhausted."""
    basis = _Basis(demands)
    is_singleton = np.ones(len(sizes), bool)
    for _ in sizes:
        remaining = (
            np.maximum(np.ceil(basis.amounts), 1).astype(np.int64) * is_singleton
        )
        is_singleton[
            basis.enter(
                _fill_remaining_capacity(
                    np.zeros_like(remaining), sizes, remaining, capacity
                )
            )
        ] = False
    return basis


def _generate_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using a single unbounded-knapsack table."""
    best_values = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for sub_capacity in range(sizes[0], capacity + 1):
        n_feasible = np.searchsorted(sizes, sub_capacity, "right")
        candidate_values = (
            best_values[sub_capacity - sizes[:n_feasible]] + prices[:n_feasible]
        )
        # Break ties in favour of the largest item to keep patterns short.
        best_item = (
            n_feasible
            - 1
            - np.argmax(candidate_values[::-1] >= candidate_values.max() - 1e-12)
        )
        if candidate_values[best_item] > 0:
            best_values[sub_capacity], last_item[sub_capacity] = (
                candidate_values[best_item],
                best_item,
            )
    patterns = np.eye(len(sizes))
    free_capacity = capacity - sizes
    rows = np.arange(len(sizes))
    while len(rows := rows[last_item[free_capacity[rows]] >= 0]):
        items = last_item[free_capacity[rows]]
        patterns[rows, items] += 1
        free_capacity[rows] -= sizes[items]
    return patterns


def _fill_remaining_capacity(
    pattern: np.ndarray, sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Return a copy of the pattern with its free capacity filled from the remaining items, largest first."""
    pattern = pattern.copy()
    while len(
        feasible := np.flatnonzero(
            (remaining > pattern)
            & (sizes <= (free_capacity := capacity - pattern @ sizes))
        )
    ):
        item = feasible[-1]
        pattern[item] += min(
            remaining[item] - pattern[item], free_capacity // sizes[item]
        )
    return pattern

"""Cutting-stock solver for a length histogram, using Gilmore-Gomory column generation.

A pattern specifies how many items of each length are packed into one sequence. A linear program
chooses how often to use each pattern, and a knapsack over its dual prices generates improving
patterns. Runtime depends on the sequence capacity, not on the number of items.
"""

from dataclasses import dataclass

import numpy as np

# The LP has one row per length class. With more distinct lengths than this, some are rounded up.
MAX_CLASSES = 192

# Stop when the solution is provably within this optimality gap, or at the pricing round limit.
RELATIVE_GAP = 1e-3
MAX_PRICING_ROUNDS = 200

_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PackingPlan:
    """Pattern ``p`` fills ``repeats[p]`` sequences, with ``patterns[p, c]`` slots for class ``c``.

    Length class ``c`` contains the ``demands[c]`` items with length in ``(sizes[c - 1], sizes[c]]``.
    """

    sizes: np.ndarray
    demands: np.ndarray
    patterns: np.ndarray
    repeats: np.ndarray


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Build a packing plan with exactly one slot for each item.

    ``histogram[n]`` is the number of items of length ``n``; its last index is the capacity.
    """
    capacity = len(histogram) - 1
    sizes, demands = _build_length_classes(histogram)
    patterns, amounts = solve_lp_relaxation(sizes, demands, capacity)
    repeats = np.zeros(len(patterns), np.int64)
    remaining = demands.copy()
    for index, pattern in enumerate(patterns):
        is_used = pattern > 0
        repeats[index] = min(
            int(amounts[index] + 1e-6), *(remaining[is_used] // pattern[is_used])
        )
        remaining -= repeats[index] * pattern
    residual_patterns = _best_fit_decreasing(sizes, remaining, capacity)
    patterns = np.concatenate([patterns[repeats > 0], residual_patterns])
    return PackingPlan(
        sizes,
        demands,
        patterns,
        np.append(repeats[repeats > 0], np.ones(len(residual_patterns), int)),
    )


def solve_lp_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional amounts that meet the demands with the fewest sequences.

    Uses the revised simplex method with delayed column generation.
    """
    basis, amounts = _build_greedy_basis(sizes, demands, capacity)
    basis_inverse = _invert_matrix(basis.T)
    lower_bound = float(sizes @ demands) / capacity
    for _ in range(MAX_PRICING_ROUNDS):
        if amounts.sum() - lower_bound <= max(RELATIVE_GAP * lower_bound, 0.25):
            break
        dual_prices = basis_inverse.sum(axis=0)
        columns = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        # Scaling the prices so no pattern's value exceeds 1 makes them dual feasible: a lower bound.
        lower_bound = max(
            lower_bound,
            float(dual_prices @ demands) / max((columns @ dual_prices).max(), 1),
        )
        for _ in sizes:
            column_values = columns @ basis_inverse.sum(axis=0)
            if column_values.max() <= 1 + _TOLERANCE:
                break
            _pivot(basis, basis_inverse, amounts, columns[column_values.argmax()])
    return basis, amounts.clip(0)


def _build_greedy_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fill each pattern with the longest remaining items and use it until a class is exhausted."""
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    amounts = np.zeros(len(sizes))
    remaining = demands.astype(float)
    active_classes = np.arange(len(sizes))
    for step, pattern in enumerate(basis):
        free_space = capacity
        while n_fitting := np.searchsorted(sizes[active_classes], free_space, "right"):
            longest_class = active_classes[n_fitting - 1]
            pattern[longest_class], free_space = divmod(
                free_space, sizes[longest_class]
            )
        used_classes = np.flatnonzero(pattern)
        limiting_class = used_classes[
            (remaining[used_classes] / pattern[used_classes]).argmin()
        ]
        amounts[step] = max(remaining[limiting_class], 0) / pattern[limiting_class]
        remaining -= amounts[step] * pattern
        active_classes = active_classes[active_classes != limiting_class]
    return basis, amounts


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert by Gauss-Jordan elimination, as NumPy's threaded inverse can hang after a fork."""
    augmented = np.hstack([matrix, np.eye(len(matrix))])
    for step in range(len(matrix)):
        pivot_index = step + np.abs(augmented[step:, step]).argmax()
        augmented[[step, pivot_index]] = augmented[[pivot_index, step]]
        pivot_row = augmented[step] / augmented[step, step]
        augmented -= np.outer(augmented[:, step], pivot_row)
        augmented[step] = pivot_row
    return augmented[:, len(matrix) :].copy()


def _pivot(
    basis: np.ndarray,
    basis_inverse: np.ndarray,
    amounts: np.ndarray,
    column: np.ndarray,
) -> None:
    """Pivot ``column`` into the basis in place, using the ratio test to pick the leaving pattern."""
    direction = basis_inverse @ column
    candidates = np.flatnonzero(direction > 1e-7)
    leaving = candidates[
        ((amounts[candidates] + _TOLERANCE) / direction[candidates]).argmin()
    ]
    step = max(amounts[leaving], 0) / direction[leaving]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    amounts -= step * direction
    basis_inverse -= np.outer(direction, pivot_row)
    basis[leaving], amounts[leaving], basis_inverse[leaving] = column, step, pivot_row


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each length class, return the highest-value pattern that contains it."""
    best_values = np.zeros(capacity + 1)
    last_class = np.full(capacity + 1, -1)
    last_copies = np.zeros(capacity + 1, np.int64)
    for index in np.flatnonzero(dual_prices > _TOLERANCE):
        # Binary decomposition: trying 1, 2, 4, ... copies in turn covers every possible count.
        for copies in 2 ** np.arange(int(capacity // sizes[index]).bit_length()):
            length = copies * sizes[index]
            candidate_values = best_values[:-length] + copies * dual_prices[index]
            improved = length + np.flatnonzero(
                candidate_values > best_values[length:] + _TOLERANCE
            )
            best_values[improved] = candidate_values[improved - length]
            last_class[improved], last_copies[improved] = index, copies
    patterns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(rows := np.flatnonzero(last_class[free_space] >= 0)):
        added_classes = last_class[free_space[rows]]
        copies = last_copies[free_space[rows]]
        patterns[rows, added_classes] += copies
        free_space[rows] -= copies * sizes[added_classes]
    return patterns


def _build_length_classes(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce to ``MAX_CLASSES`` by greedily merging adjacent lengths that add the least padding."""
    sizes = np.flatnonzero(histogram)
    demands = histogram[sizes]
    while len(sizes) > MAX_CLASSES:
        merge_index = (demands[:-1] * np.diff(sizes)).argmin()
        demands[merge_index + 1] += demands[merge_index]
        sizes = np.delete(sizes, merge_index)
        demands = np.delete(demands, merge_index)
    return sizes, demands


def _best_fit_decreasing(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> np.ndarray:
    """Pack the few items left after rounding, longest first, each into the tightest fit."""
    patterns, free_space = [], np.empty(0, np.int64)
    for index in reversed(range(len(sizes))):
        remaining = demands[index]
        while remaining:
            if free_space.max(initial=0) < sizes[index]:
                patterns.append(np.zeros(len(sizes), np.int64))
                free_space = np.append(free_space, capacity)
            best_bin = np.where(
                free_space >= sizes[index], free_space, capacity + 1
            ).argmin()
            n_placed = min(remaining, free_space[best_bin] // sizes[index])
            patterns[best_bin][index] += n_placed
            free_space[best_bin] -= n_placed * sizes[index]
            remaining -= n_placed
    return np.array(patterns, np.int64).reshape(len(patterns), len(sizes))

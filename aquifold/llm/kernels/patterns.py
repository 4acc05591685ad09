"""Plan sequence packing from a length histogram (Krell et al. 2021), so planning cost is independent of corpus size."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# The item lengths packed into one sequence, and the number of sequences that use this pattern.
Pattern = tuple[tuple[int, ...], int]

_EPSILON = 1e-9
_STEPS_PER_LENGTH = 4
# Stop fitting once no pattern's summed residual exceeds this many items; further gains would be lost to rounding.
_STOPPING_THRESHOLD = 0.5
_ROUNDING_THRESHOLDS = (0.5, 1, 2, 4, 8)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Enumerate all combinations of up to three observed lengths that fill a sequence exactly.

    `histogram[n]` is the number of items of length n, and its last index is the sequence capacity. The result has one
    column per pattern, with 0 marking an unused slot.
    """
    capacity = len(histogram) - 1
    is_present = np.concatenate([[True], histogram[1:] > 0])
    patterns = [np.empty((3, 0), np.int64)]
    for longest in np.flatnonzero(is_present):
        remaining = capacity - longest
        second = np.arange((remaining + 1) // 2, min(longest, remaining) + 1)
        second = second[is_present[second] & is_present[remaining - second]]
        patterns.append(
            np.array([np.full(len(second), longest), second, remaining - second])
        )
    return np.concatenate(patterns, axis=1)


def _add_outer_product(matrix: np.ndarray, vector: np.ndarray, factor: float) -> None:
    rows = np.flatnonzero(np.abs(vector) > _EPSILON)
    for chunk in np.array_split(rows, len(rows) // 32 + 1):
        matrix[chunk] += np.outer(factor * vector[chunk], vector)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. There are never more active patterns than lengths, which keeps the
    solution sparse enough to round. The inverse Gram matrix is updated incrementally as patterns are added and removed.
    """
    size = len(histogram)
    pattern_ids = np.zeros(size, np.int64)
    is_active = np.zeros(size, dtype=bool)
    repeats = np.zeros(size)
    gram_inverse = np.zeros((size, size))
    for _ in range(_STEPS_PER_LENGTH * size if patterns.size else 0):
        lengths = patterns[:, pattern_ids]
        residual = histogram - np.bincount(lengths.ravel(), np.tile(repeats, 3), size)
        residual[0] = 0
        gains = residual[patterns].sum(axis=0)
        best = gains.argmax()
        column = np.bincount(patterns[:, best], minlength=size)
        column[0] = 0
        dot_products = column[lengths].sum(axis=0) * is_active
        direction = dot_products[dot_products > 0] @ gram_inverse[dot_products > 0]
        schur_complement = column @ column - dot_products @ direction
        if (
            gains[best] <= _STOPPING_THRESHOLD + 1e-6 * histogram.max()
            or schur_complement <= _EPSILON
        ):
            break

        slot = is_active.argmin()
        pattern_ids[slot], is_active[slot], direction[slot] = best, True, -1
        _add_outer_product(gram_inverse, direction, 1 / schur_complement)
        optimum = repeats - gains[best] / schur_complement * direction
        while len(negative_slots := np.flatnonzero(is_active & (optimum < -_EPSILON))):
            step_sizes = repeats[negative_slots] / (
                repeats[negative_slots] - optimum[negative_slots]
            )
            slot = negative_slots[step_sizes.argmin()]
            repeats += step_sizes.min() * (optimum - repeats)
            row = gram_inverse[slot].copy()
            optimum -= optimum[slot] / row[slot] * row
            _add_outer_product(gram_inverse, row, -1 / row[slot])
            is_active[slot], gram_inverse[slot], gram_inverse[:, slot] = False, 0, 0
        repeats = np.maximum(optimum, 0) * is_active
    return np.bincount(pattern_ids[is_active], repeats[is_active], patterns.shape[1])


def best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Run best-fit decreasing bin packing, assigning items of equal length to identical sequences in bulk."""
    capacity = len(histogram) - 1
    sequences: list[tuple[int, tuple[int, ...], int]] = []
    for length in range(capacity, 0, -1):
        pending = int(histogram[length])
        while pending:
            index = bisect_left(sequences, (length,))
            free_space, lengths, repeats = (
                sequences.pop(index)
                if index < len(sequences)
                else (capacity, (), pending)
            )
            per_sequence = min(free_space // length, pending)
            num_filled = min(repeats, pending // per_sequence)
            insort(
                sequences,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if lengths and num_filled < repeats:
                insort(sequences, (free_space, lengths, repeats - num_filled))
            pending -= per_sequence * num_filled
    return [(lengths, repeats) for _, lengths, repeats in sequences]


def _build_rounded_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> list[Pattern]:
    """Round the fitted counts into a plan, then pack the leftover items with best-fit decreasing.

    Patterns with the longest items are applied first, and each count is capped by the items still available.
    """
    remaining, plan = histogram.copy(), []
    for pattern_id in np.flatnonzero(repeats)[::-1]:
        lengths = tuple(length for length in patterns[:, pattern_id].tolist() if length)
        repeat_limits = (
            remaining[length] // required
            for length, required in Counter(lengths).items()
        )
        if count := int(min(round(repeats[pattern_id]), *repeat_limits)):
            plan.append((lengths, count))
            np.subtract.at(remaining, list(lengths), count)
    return plan + best_fit_decreasing(remaining)


def plan_packing(histogram: np.ndarray) -> list[Pattern]:
    """Return a packing plan that covers exactly the items in the histogram.

    Small fitted counts are unreliable, so several thresholds for rounding them to 0 are tried, and the plan with the
    fewest sequences is returned.
    """
    # Exclude full-length items: they need no fitting, and are numerous enough to dominate the other counts.
    partial_histogram = np.append(histogram[:-1], 0)
    patterns = enumerate_full_patterns(partial_histogram)
    fitted = fit_repeat_counts(patterns, partial_histogram)
    plans = (
        _build_rounded_plan(patterns, fitted * (fitted >= cutoff), histogram)
        for cutoff in _ROUNDING_THRESHOLDS
    )
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))

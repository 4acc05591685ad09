"""Tests for the bootstrap sampling, Z-ordering and node summary kernels, run without Spark."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from aquifold.kernels.arrays import from_ordinals, to_ordinals, z_order_codes

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
INTEGERS = (
    st.integers(-3, 40)
    | st.integers(-(2**63), 2**63 - 1)
    | st.integers(2**62, 2**62 + 30)
)
DOUBLES = st.floats(allow_nan=False, allow_infinity=False) | st.sampled_from(
    [0.0, -0.0, 5e-324, 1.0, 1 + 2e-16]
)
WEIGHT_AND_LABEL = st.integers(1, 4), st.integers(0, 1)
ROWS = st.one_of(
    st.lists(st.tuples(values, *WEIGHT_AND_LABEL), min_size=20, max_size=120)
    for values in (INTEGERS, DOUBLES)
)


def test_ordinals_preserve_double_ordering_and_round_trip():
    values = np.array(
        [-np.inf, -1e300, -1.0, -5e-324, 0.0, 5e-324, 1.0, 1 + 2**-52, np.inf]
    )
    assert (to_ordinals(values)[:-1] < to_ordinals(values)[1:]).all()
    assert from_ordinals(to_ordinals(values), values.dtype).tolist() == values.tolist()


def test_small_range_query_overlaps_few_z_order_blocks():
    points = np.exp(np.random.default_rng(0).normal([[20], [13]], 2, (2, 200_000)))
    blocks = points[:, np.argsort(z_order_codes(points))].reshape(2, 400, -1)
    low, high = np.quantile(points, [0.4, 0.55], axis=1)[:, :, None]
    assert ((blocks.min(axis=2) <= high) & (blocks.max(axis=2) >= low)).all(
        axis=0
    ).sum() < 30


def brute_force_best_split(rows, min_leaf):
    """Return a list holding the best split's left row count, or an empty list if no split is valid."""
    total_weight = sum(row[1] for row in rows)
    positive_weight = sum(row[1] * row[2] for row in rows)
    candidates = []
    for left_count in range(min_leaf, len(rows) - min_leaf + 1):
        if rows[left_count - 1][0] < rows[left_count][0]:
            left_weight = sum(row[1] for row in rows[:left_count])
            left_positive_weight = sum(row[1] * row[2] for row in rows[:left_count])
            candidates.append(
                (
                    -Fraction(left_positive_weight**2, left_weight)
                    - Fraction(
                        (positive_weight - left_positive_weight) ** 2,
                        total_weight - left_weight,
                    ),
                    left_count,
                )
            )
    return [left_count for _, left_count in sorted(candidates)[:1]]

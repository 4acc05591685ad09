"""Tests that the sort and scan optimizations used in training do not change results."""

import numpy as np
import pytest
from aquifold.kernels.arrays import fast_lexsort

VALUES = {
    "ties": np.arange(-3, 4),
    "huge integers": np.array([-(2**63), 2**63 - 1, *range(2**62, 2**62 + 99)]),
    "close doubles": np.append(1 + np.arange(99) * 2.0**-52, -1e300),
    "special doubles": np.array([0.0, -0.0, 5e-324, np.inf, -np.inf, np.nan, -np.nan]),
}


@pytest.mark.parametrize("kind", VALUES)
@pytest.mark.parametrize("count", [0, 5, 4096])
def test_fast_lexsort_matches_numpy_stable_sort(kind, count):
    keys = np.random.default_rng(0).choice(VALUES[kind], (2, count))
    assert np.array_equal(fast_lexsort(keys[0]), np.argsort(keys[0], kind="stable"))
    assert np.array_equal(fast_lexsort(*keys), np.lexsort(keys))

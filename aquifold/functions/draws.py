"""Deterministic pseudo-random values derived from a hash of the row key.

Unlike `rand`, the results are stable across repartitioning and task retries.
Values generated with different salts are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aquifold.columns import SEED


def random_key(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a pseudo-random 64-bit integer. Sorting by it puts the rows in random order."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *keys)


def random_fraction(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_key(salt, *keys, seed=seed), 11) / float(2**53)


def random_index(
    salt: str, size: Column, *keys: Column | str, seed: int = SEED
) -> Column:
    """Return a uniformly distributed integer in [0, size)."""
    return F.pmod(random_key(salt, *keys, seed=seed), size).cast("int")

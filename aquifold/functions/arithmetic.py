"""Arithmetic helpers that avoid the overflow, precision loss and undefined results of long and double arithmetic."""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_DECIMAL_TYPE = "decimal(38,0)"

_SATURATION_LIMIT = 10**24
_STIRLING_THRESHOLD = 21


def to_wide_decimal(value: Column) -> Column:
    """Cast a 64-bit integer to decimal so that sums and products of such values cannot overflow."""
    return value.cast("decimal(19,0)")


def clamp_decimal(value: Column) -> Column:
    """Clamp a 38-digit decimal to +-10^24, leaving headroom for multiplication.

    Clamping does not affect comparisons with small multiples of a 64-bit integer.
    """
    limit = F.lit(str(_SATURATION_LIMIT)).cast(WIDE_DECIMAL_TYPE)
    return (
        F.when(value > limit, limit)
        .when(value < -limit, -limit)
        .otherwise(value)
        .cast("decimal(25,0)")
    )


def safe_subtract(left: Column, right: Column) -> Column:
    """Return left - right as a double. Subtract before casting unless it overflows, to avoid cancellation error."""
    return F.coalesce(
        F.try_subtract(left, right).cast("double"), left.cast("double") - right
    )


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or 0 if there are none."""
    return reduce(operator.add, columns, F.lit(0))


def sum_or_zero(value: Column) -> Column:
    """Return the aggregate sum, or 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def nested_literal(value: object, schema: str) -> Column:
    """Build one typed literal from nested lists and dicts; `lit` would make a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), schema, {"mode": "FAILFAST"})


def bucketize(column: str, edges: Sequence[float]) -> Column:
    """Return the bucket index (the number of edges <= the value), or null for a null value.

    Uses binary search over a short ascending list of edges. Unlike MLlib's Bucketizer, compares integers as integers.
    """

    def build_search_expr(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        edge = f"{edges[mid]!r}D" if isinstance(edges[mid], float) else edges[mid]
        return f"if(`{column}` < {edge}, {build_search_expr(low, mid)}, {build_search_expr(mid + 1, high)})"

    return F.when(F.col(column).isNotNull(), F.expr(build_search_expr(0, len(edges))))


def log_factorial(n: Column) -> Column:
    """Compute ln(n!) directly if n! fits in 64 bits, otherwise with Stirling's series (accurate to 1e-13)."""
    x = n.cast("double")
    x_squared = x * x
    correction = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / x_squared) / x_squared) / x_squared
    ) / x
    series = (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + correction
    return F.when(n < _STIRLING_THRESHOLD, F.log(F.factorial(n.cast("int")))).otherwise(
        series
    )

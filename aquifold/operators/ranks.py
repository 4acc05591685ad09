"""Exact order statistics of 64-bit integers, without sorting or shuffling the rows.

Each scan aggregates a histogram over the range known to contain a target rank, and the bucket that holds the rank
becomes the next range. Buckets record their minimum and maximum, so the search ends as soon as the rank is at the
edge of a bucket or the bucket has one value. Histograms have a fixed size, so neither skew nor table size matters.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from aquifold.runtime import create_local_table

MAX_BUCKETS = 1 << 20
BITS_PER_SCAN = 12

# Fewer than 180,000 logarithmic buckets cover all 64-bit values, and each value within +-2000 gets its own bucket.
_BUCKETS_PER_LOG_UNIT = 2048


class OrderStatistics(NamedTuple):
    """A group's value count, minimum, maximum and values at the requested ranks."""

    count: int
    minimum: int
    maximum: int
    values: list[int]


class _RankTarget(NamedTuple):
    """A search target: the zero-based `rank` among a group's values between `low` and `high`, inclusive."""

    rank: int
    low: int
    high: int


class _Histogram(NamedTuple):
    """The cumulative count, minimum and maximum of each bucket."""

    ends: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def narrow(self, rank: int) -> _RankTarget:
        idx = int(np.searchsorted(self.ends, rank, side="right"))
        start = int(self.ends[idx - 1]) if idx else 0
        low = int(self.lows[idx])
        high = int(self.highs[idx])
        return _RankTarget(
            rank - start,
            high if rank == self.ends[idx] - 1 else low,
            low if rank == start else high,
        )


def _collect_histograms(
    values: DataFrame, key: str, bucket: Column
) -> dict[Hashable, _Histogram]:
    buckets = values.groupBy(key, bucket.alias("bucket")).agg(
        F.sum("copies").alias("copies"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    table = buckets.limit(MAX_BUCKETS + 1).toArrow().sort_by("low")
    if table.num_rows > MAX_BUCKETS:
        raise ValueError(
            "there are too many groups to find ranks by histograms; number the rows with with_position"
        )
    counts, lows, highs = (table[name].to_numpy() for name in ("copies", "low", "high"))
    group_indices = table.select([key]).to_pandas().groupby(key).indices.values()
    return {
        table[key][idx[0]].as_py(): _Histogram(
            counts[idx].cumsum(), lows[idx], highs[idx]
        )
        for idx in group_indices
    }


def _refine_histograms(
    values: DataFrame, ranges: Sequence[tuple[Hashable, int, int]]
) -> dict[tuple, _Histogram]:
    """Compute a histogram for each (group, low, high) range in a single scan."""
    bits = max(min(BITS_PER_SCAN, (MAX_BUCKETS // len(ranges)).bit_length() - 2), 1)
    range_rows = [
        (idx, group, low, high, max((high - low).bit_length() - bits, 0))
        for idx, (group, low, high) in enumerate(ranges)
    ]
    schema = f"span int, {values.select('group').schema.toDDL()}, first bigint, last bigint, coarseness int"
    joined = values.join(
        F.broadcast(create_local_table(values.sparkSession, range_rows, schema)),
        "group",
    )
    histograms = _collect_histograms(
        joined.where("value BETWEEN first AND last"),
        "span",
        F.expr("shiftright(value, coarseness)"),
    )
    return {range_key: histograms[idx] for idx, range_key in enumerate(ranges)}


def values_at_ranks(
    df: DataFrame,
    group: str,
    value: str,
    get_ranks: Callable[[dict[Hashable, int]], Mapping[Hashable, Sequence[int]]],
    weight: str | None = None,
    by_magnitude: bool = False,
) -> dict[Hashable, OrderStatistics]:
    """Compute exact order statistics for each non-null group that has values.

    `get_ranks` receives the counts of all groups and returns the zero-based ranks to look up in each. `weight` is an
    optional column of row frequencies. `df` is scanned several times, so materialize it with `pin` if it is expensive
    to compute. With up to five groups, `by_magnitude` builds a logarithmic histogram during the initial counting scan,
    which often avoids all further scans.
    """
    if not isinstance(df.schema[value].dataType, IntegralType):
        raise TypeError(
            f"exact ranks need integers, not {df.schema[value].dataType.simpleString()}"
        )
    columns = F.col(group).alias("group"), F.col(value).cast("long").alias("value")
    values = df.select(
        *columns, (F.col(weight) if weight else F.lit(1)).alias("copies")
    )
    values = values.where("group IS NOT NULL AND value IS NOT NULL")
    log_bucket = F.expr(
        f"bigint(signum(value) * log1p(abs(double(value))) * {_BUCKETS_PER_LOG_UNIT})"
    )
    histograms = _collect_histograms(
        values, "group", log_bucket if by_magnitude else F.lit(0)
    )

    ranks = get_ranks(
        {key: int(histogram.ends[-1]) for key, histogram in histograms.items()}
    )
    targets = {
        (key, rank): histograms[key].narrow(rank)
        for key in histograms
        for rank in ranks[key]
    }
    while pending := {
        target_key: (target_key[0], target.low, target.high)
        for target_key, target in targets.items()
        if target.low < target.high
    }:
        refined = _refine_histograms(values, list(dict.fromkeys(pending.values())))
        targets |= {
            target_key: refined[range_key].narrow(targets[target_key].rank)
            for target_key, range_key in pending.items()
        }
    return {
        key: OrderStatistics(
            int(ends[-1]),
            int(lows[0]),
            int(highs[-1]),
            [targets[key, rank].low for rank in ranks[key]],
        )
        for key, (ends, lows, highs) in histograms.items()
    }

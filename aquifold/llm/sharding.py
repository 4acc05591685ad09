"""Build shards of near-equal byte size by histogram sort (Kale and Krishnan 1993), using only DataFrame functions.

Each document has a pseudo-random key. Each pass counts the exact bytes and rows between candidate boundaries, and only
intervals containing a splitter that is still out of tolerance are subdivided. Because the counts are exact, assigning a
document's shard and slot takes a single shuffle.

A shard consists of one or more key ranges, each sorted by its own task, so no task has to hold a whole shard.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aquifold.functions.arithmetic import nested_literal
from aquifold.llm.frames import deduplicate_by_id, stored
from aquifold.runtime import create_local_table, choose_partition_count

RANGE_BYTES = 1 << 30

# A key is the text hash followed by the id hash, so identical texts sort together but can still be split.
_KEY_BITS, _ID_BITS = 62, 20
_PROBE_BITS = 7
_INTERVALS_PER_JOB = 2048


class _Boundary(NamedTuple):
    """A key with the cumulative byte and row counts of all smaller keys."""

    key: int
    bytes: int
    rows: int


class _Interval(NamedTuple):
    low: _Boundary
    high: _Boundary


def _subdivide_intervals(
    keys: DataFrame, intervals: Sequence[_Interval], bits: int, sub_bits: int
) -> list[_Interval]:
    """Split sorted intervals of 2^bits keys into their non-empty subintervals of 2^sub_bits keys."""
    lows = {interval.low.key >> bits: interval.low for interval in intervals}
    prefixes = create_local_table(
        keys.sparkSession, ((prefix,) for prefix in lows), "prefix bigint"
    )
    matching_keys = keys.join(
        F.broadcast(prefixes), F.shiftright("key", bits) == F.col("prefix"), "left_semi"
    )
    histogram = matching_keys.groupBy(F.shiftright("key", sub_bits)).agg(
        F.sum("size"), F.count("*")
    )
    subintervals = []
    for bucket, size, rows in sorted(histogram.collect()):
        prefix = bucket >> bits - sub_bits
        low = lows[prefix]._replace(key=bucket << sub_bits)
        lows[prefix] = _Boundary(
            bucket + 1 << sub_bits, low.bytes + size, low.rows + rows
        )
        subintervals.append(_Interval(low, lows[prefix]))
    return subintervals


def _find_splitters(
    keys: DataFrame,
    key_space: _Interval,
    num_ranges: int,
    slack: float,
    max_doc_size: int,
) -> list[_Boundary]:
    """Return each range's lower boundary, within `slack` bytes of its target unless a document straddles the target."""
    targets = [key_space.high.bytes * i // num_ranges for i in range(num_ranges)]
    intervals = dict.fromkeys(targets, key_space)

    def nearest_boundary(target: int) -> _Boundary:
        return min(intervals[target], key=lambda boundary: abs(boundary.bytes - target))

    bit_widths = [
        *range(_KEY_BITS, _ID_BITS, -_PROBE_BITS),
        *range(_ID_BITS, 0, -_PROBE_BITS),
        0,
    ]
    for bits, sub_bits in pairwise(bit_widths):
        # Split identical texts only if keeping them together causes more imbalance than a single document could.
        max_error = slack if bits > _ID_BITS else max(slack, max_doc_size / 2)
        unresolved = [
            target
            for target, (low, high) in intervals.items()
            if high.rows - low.rows > 1
            and abs(nearest_boundary(target).bytes - target) > max_error
        ]
        for start in range(0, len(unresolved), _INTERVALS_PER_JOB):
            chunk = unresolved[start : start + _INTERVALS_PER_JOB]
            refined = _subdivide_intervals(
                keys, [intervals[target] for target in chunk], bits, sub_bits
            )
            intervals |= {
                target: refined[
                    bisect_right(refined, target, key=attrgetter("high.bytes"))
                ]
                for target in chunk
            }
    return [nearest_boundary(target) for target in targets]


def _find_range_index(key: Column, lower_bounds: Sequence[int]) -> Column:
    """Binary search the sorted `lower_bounds` for the index of the last one that is at most `key`."""
    bounds = nested_literal(list(lower_bounds), "array<bigint>")
    steps = nested_literal(
        [1 << bit for bit in reversed(range(len(lower_bounds).bit_length()))],
        "array<int>",
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda idx, step: idx
        + F.when(F.get(bounds, idx + step) <= key, step).otherwise(0),
    )


def assign_shards(docs: DataFrame, shards: int, tolerance: float = 0.002) -> DataFrame:
    """Add `size` (the text's UTF-8 bytes plus 1), `shard` and `slot` (the contiguous 0-based position in the shard).

    A shard's byte size differs from the mean by at most `tolerance` times the mean, or by the largest document's size
    if that is greater. Identical texts share a shard unless that would violate the bound. The order is pseudo-random
    and depends only on texts and ids.

    Null or empty text has size 1, long text is never split, and some shards are empty if there are too few documents.
    Other columns are passed through, except those overwritten by the added ones. Rows with a null id are dropped, ids
    are deduplicated, and empty input returns no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text_hash = F.shiftrightunsigned(
        F.xxhash64(F.coalesce("text", F.lit(""))), 64 - _KEY_BITS + _ID_BITS
    )
    key = F.shiftleft(text_hash, _ID_BITS) + F.shiftrightunsigned(
        F.xxhash64("doc_id"), 64 - _ID_BITS
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    rows = deduplicate_by_id(docs).drop("size", "shard", "slot")
    keyed = rows.select(
        F.struct("*").alias("row"), key.alias("key"), size.alias("size")
    )

    keys = stored(keyed.select("key", "size"))
    total_bytes, num_rows, max_doc_size = (
        value or 0
        for value in keys.agg(F.sum("size"), F.count("*"), F.max("size")).first()
    )
    ranges_per_shard = -(
        -max(choose_partition_count(docs.sparkSession), total_bytes // RANGE_BYTES + 1)
        // shards
    )
    key_space = _Interval(
        _Boundary(0, 0, 0), _Boundary(1 << _KEY_BITS, total_bytes, num_rows)
    )
    splitters = _find_splitters(
        keys,
        key_space,
        shards * ranges_per_shard,
        tolerance * total_bytes / shards / 2,
        max_doc_size,
    )

    slot_offsets = [
        splitter.rows - splitters[i - i % ranges_per_shard].rows
        for i, splitter in enumerate(splitters)
    ]
    with_range = keyed.withColumn(
        "range",
        _find_range_index(F.col("key"), [splitter.key for splitter in splitters]),
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "row.doc_id"))
        - 1
    )
    return with_range.repartitionById(len(splitters), F.col("range")).select(
        "row.*",
        "size",
        F.floor(F.col("range") / ranges_per_shard).cast("int").alias("shard"),
        (
            nested_literal(slot_offsets, "array<bigint>")[F.col("range")]
            + index_in_range
        ).alias("slot"),
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, tolerance: float = 0.002
) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by `shard`. `path` must not already exist."""
    sharded = assign_shards(docs, shards, tolerance)
    sharded.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )

"""Aggregate statistics for multiple models in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.kernels.arrays import group_indices_by_value

MAX_COLLECTED_TASKS = 64


def sum_arrays_by_key(
    df: DataFrame,
    compute_batch_stats: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
) -> dict[int, np.ndarray]:
    """Apply `compute_batch_stats` to each record batch and return the flattened element-wise sum of its arrays per key.

    Each task pre-aggregates its own partition. With up to `MAX_COLLECTED_TASKS` partitions, the partial sums are
    collected directly. With more, Spark aggregates them first, so the data sent to the driver is bounded regardless
    of table size. The caller is responsible for limiting the number of keys.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for key, values in compute_batch_stats(batch):
                sums[key] = sums.get(key, 0.0) + np.ravel(values)
        if sums:
            lengths = [len(values) for values in sums.values()]
            yield pa.record_batch(
                {
                    "key": np.repeat(np.array(list(sums), dtype=np.int64), lengths),
                    "slot": np.concatenate([np.arange(length) for length in lengths]),
                    "value": np.concatenate(list(sums.values())),
                }
            )

    partial_sums_df = df.mapInArrow(
        sum_partition, "key bigint, slot bigint, value double"
    )
    if df.rdd.getNumPartitions() > MAX_COLLECTED_TASKS:
        partial_sums_df = partial_sums_df.groupBy("key", "slot").agg(F.sum("value"))
    keys, slots, values = (column.to_numpy() for column in partial_sums_df.toArrow())
    return {
        key: np.bincount(slots[indices], values[indices])
        for key, indices in group_indices_by_value(keys)
    }

"""Find fingerprints that occur more than once.

A corpus has several fingerprints for every ten words, and most are unique. Shuffling them as individual rows would cost
more than shuffling the text, so they are packed into binary values by bucket, and only duplicates are unpacked to rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from aquifold.kernels.arrays import coalesce_arrays, find_run_starts
from aquifold.llm.frames import stored
from aquifold.llm.kernels.batches import Batches, release_memory, iter_text_slices
from aquifold.llm.kernels.text import (
    build_binary_array,
    count_values,
    lengths_to_offsets,
    lookup_term_ids,
    text_bytes,
)
from aquifold.runtime import repartition_by_keys

RECORDS_PER_BUCKET = 400_000


def _pack_into_buckets(
    arrays: Iterable[np.ndarray], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition records by key and pack them into one binary value per bucket.

    Two records are enough to prove that a key is duplicated, so a task sends only those to the key's bucket. The rest
    are spread evenly over pass-through buckets with negative ids, which prevents skew from hot keys.
    """
    hot_keys = np.empty(0, np.int64)
    for records in coalesce_arrays(arrays, RECORDS_PER_BUCKET):
        keys = np.ascontiguousarray(records["key"])
        unique_keys, counts = count_values(keys)
        prev_hot_keys = hot_keys
        hot_keys = unique_keys[counts > 2]
        overflow = np.flatnonzero(lookup_term_ids(hot_keys, keys) < len(hot_keys))
        overflow = overflow[np.argsort(keys[overflow], kind="stable")]
        new_key_starts = find_run_starts(keys[overflow])[
            ~np.isin(hot_keys, prev_hot_keys)
        ]
        overflow = np.delete(
            overflow, np.concatenate([new_key_starts, new_key_starts + 1])
        )

        bucket_ids = keys % num_buckets
        bucket_ids[overflow] = -1 - overflow % num_buckets
        unique_buckets, sizes = count_values(bucket_ids)
        payloads = build_binary_array(
            records.take(np.argsort(bucket_ids, kind="stable")),
            lengths_to_offsets(sizes) * records.itemsize,
        )
        yield pa.record_batch({"bucket": unique_buckets, "records": payloads})


def find_duplicate_fingerprints(
    df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], np.ndarray],
    record_dtype: np.dtype,
    estimated_records: float,
) -> DataFrame:
    """Return a materialised table of the records whose `key` occurs more than once.

    `df` must have a `text` column, and its other columns must identify a row.
    `fingerprint_fn` maps a batch of rows to a structured array of `record_dtype`, which has an int64 `key` field.
    `estimated_records` is the approximate total record count, used only to size the buckets and the shuffle.
    """
    num_buckets = int(estimated_records / RECORDS_PER_BUCKET) + 1
    schema = pa.schema(
        [(name, pa.from_numpy_dtype(record_dtype[name])) for name in record_dtype.names]
    )

    def pack(batches: Batches) -> Iterator[pa.RecordBatch]:
        return _pack_into_buckets(
            map(fingerprint_fn, iter_text_slices(batches)), num_buckets
        )

    def unpack_duplicates(bucket: pa.Table) -> pa.Table:
        records = text_bytes(bucket["records"].combine_chunks())[0].view(record_dtype)
        if bucket["bucket"][0].as_py() >= 0:
            keys = np.ascontiguousarray(records["key"])
            unique_keys, counts = count_values(keys)
            duplicate_keys = unique_keys[counts > 1]
            records = records[
                lookup_term_ids(duplicate_keys, keys) < len(duplicate_keys)
            ]
        release_memory()
        return pa.table(
            [np.ascontiguousarray(records[name]) for name in record_dtype.names],
            schema=schema,
        )

    # A record's bucket depends on the preceding records, so sort the rows to keep task retries deterministic.
    sorted_df = df.sortWithinPartitions(*df.drop("text").columns)
    packed = sorted_df.mapInArrow(pack, "bucket bigint, records binary")
    shuffled = repartition_by_keys(
        packed, "bucket", size=estimated_records * record_dtype.itemsize
    )
    return stored(
        shuffled.groupBy("bucket").applyInArrow(
            unpack_duplicates, from_arrow_schema(schema)
        )
    )

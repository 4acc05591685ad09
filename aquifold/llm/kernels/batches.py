"""Rebatch a task's Arrow data by byte size, so that memory usage does not depend on text length."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aquifold.kernels.arrays import find_run_starts
from aquifold.llm.kernels.text import lengths_to_offsets

SLICE_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused and would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _slice_batch(batch: pa.RecordBatch, target_bytes: int) -> Iterator[pa.RecordBatch]:
    byte_offsets = lengths_to_offsets(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    )[:-1]
    for start, stop in pairwise(
        [*find_run_starts(byte_offsets // target_bytes).tolist(), batch.num_rows]
    ):
        yield batch.slice(start, stop - start)


def iter_text_slices(
    batches: Batches, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices with less than `target_bytes` of `text` each, not counting the slice's last row."""
    for batch in batches:
        yield from _slice_batch(batch, target_bytes)
    release_memory()


def rebatch_by_key(
    batches: Batches, key: str | Sequence[str], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by the integer `key` columns, without splitting a key across batches.

    If there is a `text` column, the batches are about the same size as those from `iter_text_slices`.
    """
    key_columns, buffer = [key] if isinstance(key, str) else key, []
    for input_batch in batches:
        for batch in (
            _slice_batch(input_batch, target_bytes)
            if "text" in input_batch.schema.names
            else filter(len, [input_batch])
        ):
            if buffer and any(
                buffer[-1][name][-1] != batch[name][-1] for name in key_columns
            ):
                last_group_start = int(
                    find_run_starts(*(batch[name].to_numpy() for name in key_columns))[
                        -1
                    ]
                )
                yield pa.concat_batches([*buffer, batch.slice(0, last_group_start)])
                buffer, batch = [], batch.slice(last_group_start)
            buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)
    release_memory()


def flatten_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the offsets of a list array. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def build_list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from flat values and offsets. This is the inverse of `flatten_list_array`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

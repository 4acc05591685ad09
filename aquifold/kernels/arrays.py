"""Array utilities shared by the kernels."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Below this size, a plain argsort is faster than bit-packing the values.
_PACKED_SORT_MIN_SIZE = 1024


def to_point_matrix(
    table: pa.Table | pa.RecordBatch, columns: Sequence[str]
) -> np.ndarray:
    """Convert non-null numeric columns to a float64 matrix with one row per column."""
    return np.array([table[column].to_numpy() for column in columns], dtype=np.float64)


def struct_to_table(struct: pa.StructScalar) -> pa.Table:
    """Convert a struct of arrays to a table with one column per field."""
    return pa.table({name: column.values for name, column in struct.items()})


def expand_ranges(
    start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten [start, stop) ranges into (range index per element, element values, offset of each range)."""
    lengths = stop - start
    offsets = np.cumsum(lengths) - lengths
    range_idx = np.repeat(np.arange(len(start)), lengths)
    return range_idx, np.arange(len(range_idx)) + (start - offsets)[range_idx], offsets


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a (value, indexes) pair for each distinct integer."""
    order = np.argsort(values, kind="stable")
    distinct, offsets = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, offsets[1:]))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indexes at which any column differs from its previous value, starting with 0."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed.nonzero()[0]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def coalesce_arrays(
    arrays: Iterable[np.ndarray], min_size: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of at least `min_size` entries. The last batch may be smaller."""
    buffer, buffered_size = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_size += len(array)
        if buffered_size >= min_size:
            yield np.concatenate(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield np.concatenate(buffer)


def _flip_negative_bits(bits: np.ndarray) -> np.ndarray:
    """Flip the non-sign bits of negative doubles, whose bit patterns otherwise sort in reverse. Self-inverse."""
    return bits ^ (bits >> 63 & np.iinfo(np.int64).max)


def to_ordinals(values: np.ndarray) -> np.ndarray:
    """Encode integers or doubles as order-preserving int64s, where adjacent values get consecutive ordinals."""
    return (
        values
        if values.dtype.kind == "i"
        else _flip_negative_bits((values + 0.0).view(np.int64))
    )


def from_ordinals(ordinals: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Decode ordinals produced by `to_ordinals`."""
    return (
        ordinals
        if dtype.kind == "i"
        else _flip_negative_bits(ordinals).view(np.float64)
    )


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    if (
        len(values) < _PACKED_SORT_MIN_SIZE
        or values.dtype not in (np.int64, np.float64)
        or np.isnan(values).any()
    ):
        return np.argsort(values, kind="stable")
    ordinals = to_ordinals(values)
    index_bits = len(values).bit_length()
    packed = (ordinals - ordinals.min()).view(np.uint64)
    packed >>= max(int(packed.max()).bit_length() + index_bits - 64, 0)
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    presorted = values.take(order := packed.view(np.int64))
    return (
        order
        if (presorted[:-1] <= presorted[1:]).all()
        else order.take(np.argsort(presorted, kind="stable"))
    )


def fast_lexsort(*keys: np.ndarray) -> np.ndarray:
    """Return the same order as `np.lexsort`: a stable sort with the last key as the primary sort key.

    Each value's high bits and index are packed into one integer and sorted, which is several times faster than argsort.
    A second pass over the nearly sorted result fixes values that differ only in the truncated bits.
    """
    order = _stable_argsort(keys[0])
    for key in keys[1:]:
        order = order.take(_stable_argsort(key.take(order)))
    return order


def z_order_codes(points: np.ndarray) -> np.ndarray:
    """Compute each point's Z-order (Morton) code by interleaving the high bits of its float64 coordinates.

    This gives a logarithmic scale, which suits heavy-tailed data, and each code is independent of the other points.
    """
    coord_bits = to_ordinals(points.astype(np.float64)) ^ np.iinfo(np.int64).min
    codes = np.zeros(points.shape[1], np.int64)
    for bit in range(63):
        depth, axis = divmod(bit, len(points))
        codes += codes + (coord_bits[axis] >> 63 - depth & 1)
    return codes

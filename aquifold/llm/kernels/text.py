"""Vectorized word tokenization and word and n-gram hashing for Arrow text arrays."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aquifold.kernels.arrays import expand_ranges, splitmix64, find_run_starts

# 2^64 divided by the golden ratio: an odd multiplier that maps consecutive integers far apart.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], dtype=np.uint64
)


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of `length` consecutive hashes by repeatedly doubling the window size."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = hashes[:-step] * _GOLDEN_RATIO_64 + hashes[step:]
        hashes ^= hashes >> 29
        window_size += step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct integers in ascending order and their counts."""
    sorted_values = np.sort(values, axis=None)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def split_ranges(
    starts: np.ndarray, stops: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most `max_length`, returning each chunk's source range index, start and stop."""
    range_ids, chunk_indices, _ = expand_ranges(
        np.zeros_like(starts), -((starts - stops) // max_length)
    )
    chunk_starts = starts[range_ids] + chunk_indices * max_length
    return (
        range_ids,
        chunk_starts,
        np.minimum(chunk_starts + max_length, stops[range_ids]),
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary())
    binary = binary.fill_null(b"") if binary.null_count else binary
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a data buffer and byte offsets; the inverse of `text_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Copy byte ranges, which may overlap, into a binary array."""
    raw_bytes = data.tobytes()
    return pa.array(
        [raw_bytes[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
        pa.binary(),
    )


def remove_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove byte ranges from the texts. The ranges must be sorted, disjoint and each contained in a single text."""
    lengths = np.diff(
        np.column_stack([starts, stops]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    return build_binary_array(
        data[keep_mask],
        offsets - lengths_to_offsets(stops - starts)[np.searchsorted(starts, offsets)],
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes starting at each position as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def find_marked_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and stops of the maximal runs of True values in `mask`, splitting runs at each offset."""
    padded = np.concatenate([[False], mask, [False]])
    is_boundary = padded[1:] != padded[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & padded[1:]), np.flatnonzero(
        is_boundary & padded[:-1]
    )


def unicode_category_mask(data: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of the UTF-8 bytes whose character is in one of the given major Unicode categories, e.g. "LN"."""

    def matches_category(character: str) -> bool:
        return unicodedata.category(character)[0] in categories

    ascii_table = bytes(
        code < 0x80 and matches_category(chr(code)) for code in range(256)
    )
    mask = np.frombuffer(bytearray(data).translate(ascii_table), dtype=bool)
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
    encodings, inverse = np.unique(
        sliding_uint64(data)[lead_positions] & _LOW_BYTE_MASKS[widths],
        return_inverse=True,
    )
    characters = (
        code.to_bytes(4, "little").decode(errors="replace")[0]
        for code in encodings.tolist()
    )
    is_match = np.fromiter(map(matches_category, characters), dtype=bool)[inverse]
    mask[
        expand_ranges(lead_positions[is_match], (lead_positions + widths)[is_match])[1]
    ] = True
    return mask


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with words stored as byte ranges of `data`. Text i has words offsets[i] to offsets[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    @classmethod
    def _of(cls, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Words:
        starts, stops = find_marked_runs(word_mask, offsets)
        return cls(data, starts, stops, np.searchsorted(starts, offsets))

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace, without normalization."""
        data, offsets = text_bytes(texts)
        return cls._of(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    @classmethod
    def normalised(cls, texts: pa.Array, categories: str = "LMN") -> Words:
        """Lowercase texts and extract runs of the given Unicode categories (by default letters, marks and numbers)."""
        data, offsets = text_bytes(pc.utf8_lower(texts))
        return cls._of(data, offsets, unicode_category_mask(data, categories))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        limbs = sliding_uint64(self.data)
        lengths = self.stops - self.starts
        hashes = (
            splitmix64(limbs[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * _GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        word_ids, limb_ids, tail_starts = expand_ranges(
            np.ones_like(long_words), (lengths[long_words] + 7) // 8
        )
        tail_limbs = (
            limbs[self.starts[long_words][word_ids] + 8 * limb_ids]
            & _LOW_BYTE_MASKS[
                np.minimum(lengths[long_words][word_ids] - 8 * limb_ids, 8)
            ]
        )
        hashes[long_words] += np.add.reduceat(
            splitmix64(tail_limbs ^ splitmix64(limb_ids)), tail_starts
        )
        return hashes

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each occurrence's index into them."""
        words_and_gaps = build_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.stops]), len(self.data)),
        )
        encoded = words_and_gaps.take(
            np.arange(0, 2 * len(self.starts), 2)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def lookup_term_ids(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's index in a vocabulary of hashes, or `len(vocabulary)` if it is out of vocabulary."""
    return (
        pc.index_in(hashes, value_set=pa.array(vocabulary))
        .fill_null(len(vocabulary))
        .to_numpy()
    )

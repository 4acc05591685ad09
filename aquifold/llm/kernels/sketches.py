"""Shingle sets and their parity sketches.

Each shingle flips one bit of a sketch. Shared shingles cancel out, so the Hamming distance between two sketches is a
lower bound on the size of the sets' symmetric difference. For a Jaccard similarity of at least t, that size is at
most (1 - t) / t times the size of the smaller set.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aquifold.kernels.arrays import expand_ranges, splitmix64, find_run_starts
from aquifold.llm.kernels.text import (
    Words,
    hash_ngrams,
    lengths_to_offsets,
    offsets_to_segment_ids,
)

PART_DTYPE = np.dtype(
    [("key", "<i8"), ("doc_id", "<i8"), ("band", "i1"), ("spare", "<i4")]
)

# Using more parts than the pigeonhole principle requires lets each document drop its most frequent ones.
_PARTS_PER_DIFFERENCE = 1.5
_MIN_PARTS = 64
_FOLDED_BITS_PER_DIFFERENCE = 16


@dataclass(frozen=True)
class ShingleSets:
    """Sets of shingle hashes. Set i is hashes[offsets[i] : offsets[i + 1]], sorted in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> ShingleSets:
        """Build each text's set of distinct `length`-word shingles after ASCII lowercasing.

        A text with fewer than `length` words produces one shingle, and a text with no words produces an empty set.
        """
        words = Words.between_spaces(pc.ascii_lower(texts))
        word_counts = np.diff(words.offsets)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], length - 1), 0)
        text_starts = words.offsets[:-1] + np.arange(len(word_counts)) * (length - 1)
        shingle_counts = np.maximum(
            word_counts - length + 1, np.minimum(word_counts, 1)
        )
        text_ids, positions, _ = expand_ranges(
            text_starts, text_starts + shingle_counts
        )
        hashes = hash_ngrams(padded, length)[positions]
        for start, stop in pairwise(lengths_to_offsets(shingle_counts).tolist()):
            hashes[start:stop].sort()
        unique_indices = find_run_starts(text_ids, hashes)
        return cls(
            hashes[unique_indices],
            np.searchsorted(unique_indices, lengths_to_offsets(shingle_counts)),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> ShingleSets:
        """Select the sets at the given row indices."""
        starts = self.offsets[rows]
        stops = self.offsets[rows + 1]
        return ShingleSets(
            self.hashes[expand_ranges(starts, stops)[1]],
            lengths_to_offsets(stops - starts),
        )

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per set, used to detect identical sets."""
        prefix_sums = np.zeros((len(self.hashes) + 1, 2), np.uint64)
        prefix_sums[1:, 0], prefix_sums[1:, 1] = np.cumsum(self.hashes), np.cumsum(
            splitmix64(self.hashes)
        )
        return np.diff(prefix_sums[self.offsets], axis=0)


def _max_differences(smaller_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    return (
        smaller_size
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )


def _size_band(size: np.ndarray) -> np.ndarray:
    """Return the band of each size, defined as its bit length."""
    return np.frexp(size)[1].astype(np.int64)


def build_sketch_parts(
    sets: ShingleSets, doc_ids: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Build PART_DTYPE records such that any two similar sets share a join key.

    This holds even if each set drops its last `spare` keys under a global ordering (prefix filtering).

    A pair is matched in the size band of its smaller set, so each set is sketched for every band that could contain
    that smaller set. A band's sketches have more parts than the maximum symmetric difference of its similar pairs. Each
    part has 2^32 bits and is keyed by a digest of its set bits. Empty parts have no key; a set with too few non-empty
    parts gets a single fallback key that covers all its empty ones.
    """
    sizes = sets.sizes
    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    rows, bands, _ = expand_ranges(
        _size_band(min_match_sizes), _size_band(sizes) + (sizes > 0)
    )
    band_max_sizes = (1 << bands) - 1
    num_parts = (
        _PARTS_PER_DIFFERENCE * _max_differences(band_max_sizes, threshold) + _MIN_PARTS
    ).astype(np.uint64)

    band_sets = sets.take(rows)
    sketch_ids = offsets_to_segment_ids(band_sets.offsets)
    part_ids = (band_sets.hashes >> 32) * num_parts[sketch_ids] >> 32
    bit_indices = band_sets.hashes & 0xFFFFFFFF
    starts = find_run_starts(sketch_ids, part_ids)
    sketch_ids = sketch_ids[starts]
    digests = (
        np.bitwise_xor.reduceat(splitmix64(bit_indices), starts) + part_ids[starts]
    )

    required_parts = (
        _max_differences(np.minimum(sizes[rows], band_max_sizes), threshold) + 1
    )
    spare = np.bincount(sketch_ids, minlength=len(rows)) - required_parts
    fallback_ids = np.flatnonzero(spare < 0)
    sketch_ids = np.append(sketch_ids, fallback_ids)
    digests = np.append(digests, np.zeros(len(fallback_ids), np.uint64))
    keys = splitmix64(digests ^ splitmix64(bands)[sketch_ids]).view(np.int64)
    return np.rec.fromarrays(
        [
            keys,
            doc_ids[rows][sketch_ids],
            bands[sketch_ids],
            np.maximum(spare, 0)[sketch_ids],
        ],
        PART_DTYPE,
    )


class JaccardVerifier:
    """Verifies exact Jaccard similarity within a small group of non-empty sets, prefiltering with folded sketches."""

    def __init__(self, sets: ShingleSets, threshold: Fraction) -> None:
        self.sizes = sets.sizes
        self._sets = sets
        self._threshold = threshold
        num_bits = _FOLDED_BITS_PER_DIFFERENCE * int(
            _max_differences(self.sizes.mean(), threshold)
        )
        num_limbs = num_bits // 64 + 1
        self._sketches = np.zeros((len(self.sizes), num_limbs), np.uint64)
        limb_indices = offsets_to_segment_ids(sets.offsets) * num_limbs + (
            (sets.hashes >> 32) * num_limbs >> 32
        ).astype(np.int64)
        starts = find_run_starts(limb_indices)
        self._sketches.flat[limb_indices[starts]] = np.bitwise_xor.reduceat(
            1 << (sets.hashes & 63), starts
        )

    def _similar(self, overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlaps * self._threshold.denominator
            >= (size_sums - overlaps) * self._threshold.numerator
        )

    def partners(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the similarity threshold with set `row`, and their intersection sizes."""
        size_sums = self.sizes[candidates] + self.sizes[row]
        distances = np.bitwise_count(
            self._sketches[candidates] ^ self._sketches[row]
        ).sum(axis=1, dtype=np.int64)
        distances = np.maximum(
            distances, np.abs(self.sizes[candidates] - self.sizes[row])
        )
        passes_prefilter = self._similar((size_sums - distances) // 2, size_sums)
        candidates = candidates[passes_prefilter]
        size_sums = size_sums[passes_prefilter]
        if not len(candidates):
            return candidates, size_sums

        query_hashes = self._sets.hashes[
            self._sets.offsets[row] : self._sets.offsets[row + 1]
        ]
        candidate_sets = self._sets.take(candidates)
        is_shared = (
            query_hashes.take(
                np.searchsorted(query_hashes, candidate_sets.hashes), mode="clip"
            )
            == candidate_sets.hashes
        )
        overlaps = np.add.reduceat(
            is_shared, candidate_sets.offsets[:-1], dtype=np.int64
        )
        is_similar = self._similar(overlaps, size_sums)
        return candidates[is_similar], overlaps[is_similar]

"""TF-IDF passage vectors over a fixed vocabulary, and checks for verifying candidate matches between passages."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from aquifold.kernels.arrays import expand_ranges, splitmix64, find_run_starts
from aquifold.llm.kernels.text import Words, split_ranges, hash_ngrams, lookup_term_ids

PASSAGE_WORDS = 32
PASSAGE_STRIDE = 16

_HIT_BATCH_SIZE = 512
_SLOTS_PER_NGRAM = 16
# Sized so that the partial sums fit in the CPU cache.
_ROW_BATCH_SIZE = 128
_ROWS_PER_TERM_CHUNK = 32


@dataclass(frozen=True)
class Passages:
    """Sliding-window passages with 50% overlap that cover every word in a batch of texts.

    `terms` holds the vocabulary index of each word. `blank` is the index one past the end of the vocabulary: it
    represents both out-of-vocabulary words and padding, and has zero weight.
    """

    terms: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    blank: int

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: np.ndarray) -> Passages:
        """Split texts into passages of lower-cased words, with punctuation removed."""
        words = Words.normalised(texts)
        text_starts = words.offsets[:-1]
        text_ends = words.offsets[1:]
        start_limits = np.maximum(
            text_ends - (PASSAGE_WORDS - PASSAGE_STRIDE),
            np.minimum(text_starts + 1, text_ends),
        )
        text_ids, starts, _ = split_ranges(text_starts, start_limits, PASSAGE_STRIDE)
        return cls(
            lookup_term_ids(vocabulary, words.hashes()),
            words.offsets,
            text_ids,
            starts,
            len(vocabulary),
        )

    def __len__(self) -> int:
        return len(self.starts)

    def lengths(self) -> np.ndarray:
        """Return the number of words in each passage."""
        return np.minimum(self.offsets[self.texts + 1] - self.starts, PASSAGE_WORDS)

    def whole_text(self, text_id: int) -> np.ndarray:
        """Return all term IDs of one text."""
        return self.terms[self.offsets[text_id] : self.offsets[text_id + 1]]

    def matrix(
        self, rows: np.ndarray | slice = slice(None), margin: int = 0
    ) -> np.ndarray:
        """Return one row of term IDs per selected passage, with `margin` words of context on each side."""
        starts = self.starts[rows] - margin
        text_ids = self.texts[rows]
        width = PASSAGE_WORDS + 2 * margin
        text_starts = self.offsets[text_ids]
        text_ends = self.offsets[text_ids + 1]
        matrix = np.empty((len(text_ids), width), self.terms.dtype)
        if (is_full := (starts >= text_starts) & (starts + width <= text_ends)).any():
            matrix = np.lib.stride_tricks.sliding_window_view(self.terms, width)[
                starts * is_full
            ]
        positions = starts[~is_full, None] + np.arange(width)
        in_bounds = (positions >= text_starts[~is_full, None]) & (
            positions < text_ends[~is_full, None]
        )
        matrix[~is_full] = np.where(
            in_bounds, self.terms.take(positions, mode="clip"), self.blank
        )
        return matrix


def _grams(
    matrix: np.ndarray, length: int, blank_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every n-gram of `length` terms that contains no blanks, ordered by row."""
    in_vocab = (matrix != blank_id).ravel()
    width = matrix.shape[1]
    is_valid = in_vocab.copy()
    for shift in range(1, length):
        is_valid[:-shift] &= in_vocab[shift:]
        is_valid[width - shift :: width] = False
    starts = np.flatnonzero(is_valid)
    return (
        starts // width,
        hash_ngrams(
            splitmix64(matrix.take(starts + np.arange(length)[:, None])), length
        )[0],
    )


class NgramIndex:
    """An inverted index from n-grams of `length` terms to the rows of a term matrix that contain them."""

    def __init__(self, matrix: np.ndarray, length: int, blank_id: int) -> None:
        self._size = len(matrix)
        self._length = length
        self._blank = blank_id
        rows, hashes = _grams(matrix, length, blank_id)
        order = np.argsort(hashes, kind="stable")
        order = order[find_run_starts(hashes[order], rows[order])]
        starts = find_run_starts(hashes[order])
        self._rows = rows[order]
        self._grams = hashes[order[starts]]
        self._offsets = np.append(starts, len(order))
        # Few corpus n-grams are in the index, so a prefilter on the leading hash bits rejects nearly all misses.
        num_bits = (_SLOTS_PER_NGRAM * (len(starts) + 1)).bit_length()
        self._taken = np.zeros(1 << num_bits, dtype=bool)
        self._shift = 64 - num_bits
        self._taken[self._slots(self._grams)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> self._shift).view(np.int64)

    def shared(self, matrix: np.ndarray) -> np.ndarray:
        """Return a boolean matrix indicating which rows of `matrix` share an n-gram with which indexed rows."""
        has_overlap = np.zeros((len(matrix), self._size), dtype=bool)
        rows, hashes = _grams(matrix, self._length, self._blank)
        candidates = np.flatnonzero(self._taken.take(self._slots(hashes)))
        rows = rows[candidates]
        positions = self._grams.searchsorted(hashes[candidates])
        hits = np.flatnonzero(
            self._grams.take(positions, mode="clip") == hashes[candidates]
        )
        for start in range(0, len(hits), _HIT_BATCH_SIZE):
            batch = hits[start : start + _HIT_BATCH_SIZE]
            hit_ids, postings, _ = expand_ranges(
                self._offsets[positions[batch]], self._offsets[positions[batch] + 1]
            )
            has_overlap[rows[batch][hit_ids], self._rows[postings]] = True
        return has_overlap


def holders(matrix: np.ndarray, num_terms: int) -> np.ndarray:
    """Return the document frequency of each term, i.e. the number of rows that contain it."""
    sorted_terms = np.sort(matrix, axis=1)
    return np.bincount(
        sorted_terms[np.diff(sorted_terms, axis=1, prepend=-1) > 0], minlength=num_terms
    )


def _sum_term_vectors(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sum the vectors indexed by each row. The last vector is zero padding; rows are batched by length to skip it."""
    lengths = (matrix < len(vectors) - 1).sum(axis=1)
    order = np.argsort(lengths)
    total = np.empty((len(matrix), vectors.shape[1]), vectors.dtype)
    columns = np.sort(matrix, axis=1).take(order, axis=0).T.astype(np.intp, order="C")
    for start in range(0, len(matrix), _ROW_BATCH_SIZE):
        rows = order[start : start + _ROW_BATCH_SIZE]
        batch = columns[:, start : start + _ROW_BATCH_SIZE]
        sums = vectors.take(batch[0], axis=0)
        for indices in batch[1 : lengths[rows[-1]]]:
            sums += vectors.take(indices, axis=0)
        total[rows] = sums
    return total


def _split_into_halves(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row halves, deduplicated where consecutive rows overlap, and the indices of each row's two halves."""
    halves = matrix.reshape(-1, matrix.shape[1] // 2)
    is_new = np.ones(len(halves), dtype=bool)
    is_new[2::2] = (halves[2::2] != halves[1:-1:2]).any(axis=1)
    return halves.compress(is_new, axis=0), (np.cumsum(is_new) - 1).reshape(-1, 2)


def project(matrix: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Sum the term vectors of each row, which is equivalent to multiplying the term-count matrix by `term_vectors`."""
    halves, half_ids = _split_into_halves(matrix)
    sums = _sum_term_vectors(halves, term_vectors)
    total = sums.take(half_ids[:, 0], axis=0)
    for start in range(0, len(matrix), _ROW_BATCH_SIZE):
        total[start : start + _ROW_BATCH_SIZE] += sums.take(
            half_ids[start : start + _ROW_BATCH_SIZE, 1], axis=0
        )
    return total


def _accumulate_by_term(
    total: np.ndarray, matrix: np.ndarray, vectors: np.ndarray
) -> None:
    """Add each row's vector to the total of each of its terms. The rows of a term are summed in fixed-size chunks."""
    positions = np.flatnonzero(matrix < len(total) - 1)
    terms = matrix.take(positions).astype(np.min_scalar_type(len(total)))
    unique_terms = np.flatnonzero(counts := np.bincount(terms))
    num_chunks = -(-counts[unique_terms] // _ROWS_PER_TERM_CHUNK)
    starts = np.cumsum(num_chunks) - num_chunks
    rows = np.full((num_chunks.sum(), _ROWS_PER_TERM_CHUNK), len(matrix), np.int32)
    _, slots, _ = expand_ranges(
        starts * _ROWS_PER_TERM_CHUNK,
        starts * _ROWS_PER_TERM_CHUNK + counts[unique_terms],
    )
    rows.put(slots, positions[np.argsort(terms, kind="stable")] // matrix.shape[1])
    sums = _sum_term_vectors(rows, vectors)
    for start, count in zip(
        starts[num_chunks > 1].tolist(), num_chunks[num_chunks > 1].tolist()
    ):
        sums[start] = sums[start : start + count].sum(axis=0)
    total[unique_terms] += sums[starts]


def add_gram_product(
    total: np.ndarray, matrix: np.ndarray, weights: np.ndarray, term_vectors: np.ndarray
) -> None:
    """Add C^T W C `term_vectors` to `total` in place, where C is the term-count matrix and W = diag(`weights`)."""
    projected = project(
        np.pad(matrix, ((0, 1), (0, 0)), constant_values=len(total) - 1), term_vectors
    )
    projected[:-1] *= weights[:, None].astype(projected.dtype)
    halves, half_ids = _split_into_halves(matrix)
    source_rows = np.full((len(halves) + 1, 2), len(matrix))
    source_rows[half_ids[:, 0], 0] = source_rows[half_ids[:, 1], 1] = np.arange(
        len(matrix)
    )
    _accumulate_by_term(total, halves, _sum_term_vectors(source_rows, projected))


def add_projected_gram(
    total: np.ndarray, matrix: np.ndarray, weights: np.ndarray, term_vectors: np.ndarray
) -> None:
    """Add P^T W P to `total` in place, where P holds the projected rows and W = diag(`weights`)."""
    projected = project(matrix, term_vectors)
    projected *= np.sqrt(weights)[:, None].astype(projected.dtype)
    for start in range(0, len(matrix), 4 * _ROW_BATCH_SIZE):
        batch = projected[start : start + 4 * _ROW_BATCH_SIZE].astype(np.float64)
        total += batch.T @ batch


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero vectors unchanged."""
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-12)[:, None]
    )


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the length of the longest common subsequence, using a bit-parallel algorithm (Hyyrö 2004)."""
    position_masks: dict[int, int] = defaultdict(int)
    for position, term in enumerate(left):
        position_masks[term] |= 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for term in right:
        matches = unmatched & position_masks.get(term, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(left) - unmatched.bit_count()


def isin_by_row(
    terms: np.ndarray, other_terms: np.ndarray, blank_id: int
) -> np.ndarray:
    """Return a mask of the `terms` that appear in the same row of `other_terms`. Blanks never match."""
    left, right = (
        matrix.T.astype(np.min_scalar_type(blank_id), order="C")
        for matrix in (terms, other_terms)
    )
    found = np.zeros(left.shape, dtype=bool)
    for column in right:
        found |= left == column
    return np.ascontiguousarray((found & (left != blank_id)).T)


def has_common_run(matches: np.ndarray, length: int) -> np.ndarray:
    """Check whether each pair of passages shares `length` consecutive words, given its word-equality matrix."""
    run_length = 1
    while run_length < length:
        step = min(run_length, length - run_length)
        matches = matches[:, :-step, :-step] & matches[:, step:, step:]
        run_length += step
    return matches.any(axis=(1, 2))


def contains_phrase(terms: np.ndarray, phrase: np.ndarray) -> bool:
    """Return whether `phrase` is non-empty and occurs verbatim in `terms`."""
    if not 0 < len(phrase) <= len(terms):
        return False
    return bool(
        (np.lib.stride_tricks.sliding_window_view(terms, len(phrase)) == phrase)
        .all(axis=1)
        .any()
    )

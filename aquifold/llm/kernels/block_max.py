"""Exact k-NN search over sparse non-negative vectors, using a block-max inverted index (Ding and Suel 2011).

A whole document is a long query, so summing the block maxima of all its terms gives a bound too loose to prune anything.
The short posting lists of rare terms are therefore always scanned, and block maxima are used only to bound the long
posting lists of common terms.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from aquifold.kernels.arrays import expand_ranges, find_run_starts
from aquifold.llm.kernels.text import lengths_to_offsets, offsets_to_segment_ids

BLOCK_SIZE = 256
# Scores are rounded to this many decimals so that ties do not depend on floating-point summation order.
SCORE_DECIMALS = 12

# A term is common if it occurs in more than 1 / _COMMON_TERM_THRESHOLD of the vectors.
_COMMON_TERM_THRESHOLD = 20
_QUERY_BATCH_SIZE = 192


@dataclass(frozen=True)
class SparseVectors:
    """Sparse vectors in CSR format: vector i has the entries from offsets[i] to offsets[i + 1]."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, indices: np.ndarray) -> SparseVectors:
        """Return the vectors at the given indices."""
        starts = self.offsets[indices]
        stops = self.offsets[indices + 1]
        entries = expand_ranges(starts, stops)[1]
        return SparseVectors(
            lengths_to_offsets(stops - starts),
            self.terms[entries],
            self.values[entries],
        )


class BlockMaxIndex:
    """An inverted index in which a posting's weight is `weight_fn(value)` times its vector's factor in `scales`.

    Postings of common terms are partitioned into blocks of similar vectors, with the maximum weight of each term stored
    per block. Their values are dictionary-encoded, which takes one byte per posting when there are few distinct values.
    Postings of rare terms are run-length encoded by value.
    """

    def __init__(
        self,
        vectors: SparseVectors,
        terms: int,
        scales: np.ndarray | float = 1.0,
        weight_fn: Callable[[np.ndarray], np.ndarray] = np.float64,
    ) -> None:
        self._size = len(vectors)
        num_blocks = len(vectors) // BLOCK_SIZE + 1
        unique_values = np.unique(vectors.values)
        self._values = np.append(0.0, weight_fn(unique_values))
        codes = np.searchsorted(unique_values, vectors.values, "right").astype(
            np.min_scalar_type(len(unique_values))
        )
        vector_ids = np.repeat(
            np.arange(self._size, dtype=np.min_scalar_type(self._size)),
            np.diff(vectors.offsets),
        )
        doc_freqs = np.bincount(vectors.terms, minlength=terms)
        is_common = doc_freqs * _COMMON_TERM_THRESHOLD > max(self._size, BLOCK_SIZE)
        # All rare terms map to column 0, which stays empty.
        self._columns = (np.cumsum(is_common) * is_common).astype(np.int32)
        common_mask = is_common[vectors.terms]

        code_matrix = np.zeros(
            (num_blocks * BLOCK_SIZE, is_common.sum() + 1), codes.dtype
        )
        code_matrix[
            vector_ids[common_mask], self._columns[vectors.terms[common_mask]]
        ] = codes[common_mask]
        self._numbers = np.argsort(code_matrix.argmax(axis=1), kind="stable")
        self._scales = np.pad(
            np.broadcast_to(scales, self._size), (0, len(code_matrix) - self._size)
        )[self._numbers]
        self._blocks = code_matrix[self._numbers].reshape(num_blocks, BLOCK_SIZE, -1)
        self._maxima = np.column_stack(
            [self._weights(block).max(axis=0) for block in range(num_blocks)]
        )

        order = np.flatnonzero(~common_mask)
        order = order[np.lexsort((codes[order], vectors.terms[order]))]
        self._places = np.argsort(self._numbers).astype(
            np.min_scalar_type(len(code_matrix))
        )[vector_ids[order]]
        run_starts = find_run_starts(vectors.terms[order], codes[order])
        self._run_offsets = np.append(run_starts, len(order)).astype(np.int32)
        self._run_codes = codes[order[run_starts]]
        self._term_runs = np.searchsorted(
            vectors.terms[order[run_starts]], np.arange(terms + 1)
        ).astype(np.int32)

    def _weights(self, block: int) -> np.ndarray:
        return (
            self._values.take(self._blocks[block])
            * self._scales[block * BLOCK_SIZE : (block + 1) * BLOCK_SIZE, None]
        )

    @cached_property
    def _rough_blocks(self) -> list[np.ndarray]:
        """Block weights in float32, which is twice as fast. Top-k candidates are then rescored in float64."""
        return [
            self._weights(block).astype(np.float32)
            for block in range(len(self._blocks))
        ]

    def _rare_scores(self, queries: SparseVectors) -> np.ndarray:
        entry_ids, run_ids, entry_starts = expand_ranges(
            self._term_runs[queries.terms], self._term_runs[queries.terms + 1]
        )
        products = queries.values[entry_ids] * self._values[self._run_codes[run_ids]]
        stops = self._run_offsets[run_ids + 1]
        lengths = (stops - self._run_offsets[run_ids]).astype(np.int64)
        scores = np.empty((len(queries), len(self._scales)))
        for row, span in zip(
            scores, pairwise(np.append(entry_starts, len(run_ids))[queries.offsets])
        ):
            query_runs = slice(*span)
            postings = np.repeat(
                stops[query_runs] - np.cumsum(lengths[query_runs]), lengths[query_runs]
            )
            postings += np.arange(len(postings))
            positions = self._places.take(postings, mode="clip")
            np.multiply(
                np.bincount(
                    positions,
                    products[query_runs].repeat(lengths[query_runs]),
                    len(row),
                ),
                self._scales,
                out=row,
            )
        return scores

    def _bar(self, scores: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top-k pruning threshold for approximate scores, with a margin for rounding and ties."""
        maxima = scores.max(axis=1)
        kth = (
            np.partition(maxima, -k, axis=1)[:, [-k]]
            if k <= BLOCK_SIZE
            else np.zeros((len(maxima), 1), np.float32)
        )
        return np.maximum(
            kth * (1 - (len(self._maxima) + 4) * 2.0**-22)
            - 10.0 ** (1 - SCORE_DECIMALS),
            0,
        )

    def contenders(
        self, queries: SparseVectors, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, vector, exact score) for a small superset of each query's top k, and a mask of scanned blocks.

        Each query first scans the block with the highest upper bound, then the blocks whose bound reaches its k-th score.
        """
        rare_scores = self._rare_scores(queries)
        common_weights = np.zeros((len(queries), len(self._maxima)))
        common_weights[
            offsets_to_segment_ids(queries.offsets), self._columns[queries.terms]
        ] = queries.values
        approx_scores = rare_scores.astype(np.float32).reshape(
            len(queries), -1, BLOCK_SIZE
        )
        queries_f32 = common_weights.astype(np.float32)
        upper_bounds = common_weights @ self._maxima + approx_scores.max(axis=2)

        def scan_blocks(block_mask: np.ndarray) -> np.ndarray:
            for block, (query_mask, weights) in enumerate(
                zip(block_mask.T, self._rough_blocks)
            ):
                approx_scores[query_mask, block] += queries_f32[query_mask] @ weights.T
            return block_mask

        first_pass = scan_blocks(
            upper_bounds.argmax(axis=1)[:, None] == np.arange(len(self._blocks))
        )
        second_pass = scan_blocks(
            ~first_pass & (upper_bounds > self._bar(approx_scores, k))
        )
        query_ids, positions = np.divmod(
            np.flatnonzero(approx_scores > self._bar(approx_scores, k)[:, None]),
            rare_scores.shape[1],
        )
        code_matrix = self._blocks.reshape(rare_scores.shape[1], -1)
        common_scores = np.empty(len(query_ids))
        for weights, span in zip(
            common_weights,
            pairwise(np.searchsorted(query_ids, np.arange(len(queries) + 1))),
        ):
            common_scores[slice(*span)] = (
                self._values.take(code_matrix[positions[slice(*span)]], mode="clip")
                @ weights
            )
        return (
            query_ids,
            self._numbers[positions],
            common_scores * self._scales[positions] + rare_scores[query_ids, positions],
            first_pass | second_pass,
        )

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top k inner products and their vector indices, breaking ties by the smaller index.

        If fewer than k scores are positive, the results are padded with score 0 and index -1.
        """
        top_scores = np.zeros((len(queries), k))
        top_ids = np.full((len(queries), k), -1)
        for rows in np.array_split(
            np.arange(len(queries)), len(queries) // _QUERY_BATCH_SIZE + 1
        ):
            query_ids, vector_ids, scores, _ = self.contenders(queries.take(rows), k)
            order = np.lexsort(
                (vector_ids, -(scores := scores.round(SCORE_DECIMALS)), query_ids)
            )
            rank = np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids)
            output_idx = (rows[query_ids[rank < k]], rank[rank < k])
            selected = order[rank < k]
            top_scores[output_idx], top_ids[output_idx] = (
                scores[selected],
                vector_ids[selected],
            )
        return top_scores, top_ids

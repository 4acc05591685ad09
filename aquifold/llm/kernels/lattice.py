"""Subword lattices over a fixed vocabulary, using the forward algorithm to sum over all segmentations of each word."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from aquifold.kernels.arrays import group_indices_by_value
from aquifold.llm.kernels.text import (
    Words,
    lengths_to_offsets,
    offsets_to_segment_ids,
    text_bytes,
)

# Probabilities are multiplied by _SCALE per byte, which keeps sums within float64 range for words of up to
# SHORT_WORD_BYTES bytes. Scripts without spaces produce longer words, whose sums are rescaled at each position.
SHORT_WORD_BYTES = 63
_SCALE = 8192.0
_SHORT_WORD_BATCH_SIZE = 1 << 15
_LONG_WORD_BATCH_BYTES = 1 << 19


def extract_letter_words(texts: pa.Array) -> Words:
    """Tokenize texts into lower-cased runs of Unicode letters and marks."""
    return Words.normalised(texts, "LM")


class Vocabulary:
    """A trie of subword pieces that includes every single byte. Piece IDs start at 1, and 0 means no piece.

    Pieces longer than a short word plus its leading space are dropped; in public vocabularies these are only noise.
    Child nodes are stored in a shared table indexed by byte, spanning each node's smallest to largest child byte.
    """

    def __init__(self, pieces: Iterable[bytes]) -> None:
        valid_pieces = (piece for piece in pieces if len(piece) <= SHORT_WORD_BYTES + 1)
        self.pieces = sorted(
            {b"", *(bytes([byte]) for byte in range(256)), *valid_pieces}
        )
        prefixes = sorted(
            {
                piece[:length]
                for piece in self.pieces
                for length in range(len(piece) + 1)
            }
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        self.piece_at = np.zeros(len(node_ids), np.int32)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        self._parents = np.array(
            [-1, *(node_ids[prefix[:-1]] for prefix in prefixes[1:])], np.int32
        )

        parents = self._parents[1:]
        last_bytes = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_bytes = np.full(len(node_ids), 256)
        max_bytes = np.full(len(node_ids), -1)
        np.minimum.at(min_bytes, parents, last_bytes)
        np.maximum.at(max_bytes, parents, last_bytes)
        offsets = lengths_to_offsets(np.maximum(max_bytes - min_bytes + 1, 0))
        self._bases = (offsets[:-1] - min_bytes).astype(np.int32)
        self._children = np.zeros(offsets[-1], np.int32)
        self._children[self._bases[parents] + last_bytes] = np.arange(1, len(node_ids))

    def step(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each node by one byte, returning the indices of nodes with a matching child and those children."""
        children = self._children.take(
            self._bases.take(nodes) + next_bytes, mode="clip"
        )
        matched = np.flatnonzero(self._parents.take(children) == nodes)
        return matched, children.take(matched)

    def weights(self, probabilities: np.ndarray) -> np.ndarray:
        """Convert a (pieces, models) probability matrix to scaled `Lattice` edge weights."""
        lengths = np.array([len(piece) for piece in self.pieces])
        return probabilities * np.where(lengths > 0, _SCALE**lengths, 0)[:, None]


class Lattice:
    """A segmentation lattice of all piece matches in a batch of short words, each prefixed with a space.

    Words are sorted by descending length, so those that reach a given position form a prefix of the batch and can be
    advanced in one vectorised operation. Each edge set holds the words and pieces that span one pair of positions.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, offsets = text_bytes(words)
        self._order = np.argsort(-np.diff(offsets).astype(np.int8), kind="stable")
        self._lengths = np.diff(offsets)[self._order] + 1
        self._reaching = np.bincount(self._lengths)[::-1].cumsum()[::-1].tolist()
        word_starts = offsets[self._order]
        columns = [np.full(len(words), 0x20, np.uint8)]
        columns += [
            data[word_starts[:count] + pos]
            for pos, count in enumerate(self._reaching[2:])
        ]

        self._edges = []
        for start, first_bytes in enumerate(columns):
            rows = np.arange(len(first_bytes))
            nodes = np.zeros(len(first_bytes), np.int32)
            for stop, column in enumerate(columns[start:], start + 1):
                num_active = np.searchsorted(rows, len(column))
                matched, nodes = vocabulary.step(
                    nodes[:num_active], column.take(rows[:num_active])
                )
                if not len(matched):
                    break
                rows = rows.take(matched)
                self._edges.append((start, stop, rows, vocabulary.piece_at.take(nodes)))

    def _at_ends(self, by_position: list[np.ndarray]) -> np.ndarray:
        final_values = [
            values[num_longer:]
            for values, num_longer in zip(by_position, [*self._reaching[1:], 0])
        ]
        return np.concatenate(final_values[::-1])

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each model, marginalised over all segmentations."""
        forward = [np.zeros((count, weights.shape[1])) for count in self._reaching]
        forward[0][:] = 1
        for start, stop, rows, pieces in self._edges:
            path_weights = forward[start].take(rows, axis=0) * weights.take(
                pieces, axis=0
            )
            forward[stop][rows] = forward[stop].take(rows, axis=0) + path_weights
        result = np.empty_like(forward[0])
        result[self._order] = (
            np.log(self._at_ends(forward)) - np.log(_SCALE) * self._lengths[:, None]
        )
        return result

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, using the forward-backward algorithm."""
        forward = [np.zeros(count) for count in self._reaching]
        forward[0][:] = 1
        for start, stop, rows, pieces in self._edges:
            forward[stop][rows] += forward[start].take(rows) * weights.take(pieces)

        scales = word_counts[self._order] / self._at_ends(forward)
        backward = [
            scales[:count] * (self._lengths[:count] == pos)
            for pos, count in enumerate(self._reaching)
        ]
        counts = np.zeros(len(weights))
        for start, stop, rows, pieces in reversed(self._edges):
            suffix_weights = weights.take(pieces) * backward[stop].take(rows)
            backward[start][rows] += suffix_weights
            np.add.at(counts, pieces, forward[start].take(rows) * suffix_weights)
        return counts


class LongLattice:
    """A variant of `Lattice` that supports words of any length.

    Pieces are matched at all positions at once. Sums are then computed backward from the end of each word, and each
    position stores only the ratio of its sum to that of the next, which avoids float64 overflow and underflow.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, offsets = text_bytes(words)
        data = np.insert(data, offsets[:-1], 0x20)
        offsets = offsets + np.arange(len(offsets))
        self._order = np.argsort(-np.diff(offsets), kind="stable")
        self._firsts = offsets[self._order]
        self._reaching = np.bincount(np.diff(offsets))[:0:-1].cumsum()[::-1].tolist()

        word_ends = offsets[1:][offsets_to_segment_ids(offsets)]
        columns = []
        rows = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        while len(rows):
            matched, nodes = vocabulary.step(nodes, data[rows + len(columns)])
            rows = rows[matched]
            columns.append(np.zeros(len(data), np.int32))
            columns[-1][rows] = vocabulary.piece_at[nodes]
            has_more = rows + len(columns) < word_ends[rows]
            rows, nodes = rows[has_more], nodes[has_more]
        # Piece IDs indexed by (start position, length - 1).
        self._pieces = np.column_stack(columns)

    def _backwards(
        self, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (positions, per-piece contributions, ratios) for the words that reach each offset, in reverse order."""
        backward = np.ones(
            (len(self._firsts), self._pieces.shape[1], *weights.shape[1:])
        )
        for offset in reversed(range(len(self._reaching))):
            positions = self._firsts[: self._reaching[offset]] + offset
            active = backward[: self._reaching[offset]]
            path_weights = weights[self._pieces[positions]] * active
            ratios = path_weights.sum(axis=1, keepdims=True)
            active[:, 1:] = active[:, :-1] / ratios
            yield positions, path_weights, ratios

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each model, marginalised over all segmentations."""
        totals = np.zeros((len(self._firsts), weights.shape[1]))
        for _, _, ratios in self._backwards(weights):
            totals[: len(ratios)] += np.log(ratios[:, 0] / _SCALE)
        return totals[np.argsort(self._order)]

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model."""
        edge_counts = np.empty(self._pieces.shape)
        inflow = np.zeros((len(self._firsts), self._pieces.shape[1] + 1))
        for positions, path_weights, ratios in self._backwards(weights):
            edge_counts[positions] = path_weights / ratios
        inflow[:, 0] = word_counts[self._order]
        for offset, num_active in enumerate(self._reaching):
            positions = self._firsts[:num_active] + offset
            active = inflow[:num_active]
            edge_counts[positions] = outflow = edge_counts[positions] * active[:, :1]
            active[:, :-1] = active[:, 1:] + outflow
        return np.bincount(self._pieces.ravel(), edge_counts.ravel(), len(weights))


def iter_lattices(
    vocabulary: Vocabulary, words: pa.Array
) -> Iterator[tuple[np.ndarray, Lattice | LongLattice]]:
    """Split words into bounded-size batches and yield (word indices, lattice) for each batch."""
    sizes = np.diff(text_bytes(words)[1])
    short_rows = np.flatnonzero(sizes <= SHORT_WORD_BYTES)
    long_rows = np.flatnonzero(sizes > SHORT_WORD_BYTES)
    for start in range(0, len(short_rows), _SHORT_WORD_BATCH_SIZE):
        yield (rows := short_rows[start : start + _SHORT_WORD_BATCH_SIZE]), Lattice(
            vocabulary, words.take(rows)
        )
    for _, batch in group_indices_by_value(
        np.cumsum(sizes[long_rows]) // _LONG_WORD_BATCH_BYTES
    ):
        yield long_rows[batch], LongLattice(vocabulary, words.take(long_rows[batch]))

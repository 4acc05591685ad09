"""Count candidate phrases exactly, and serialize the counts into compressed buckets for the shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aquifold.kernels.arrays import splitmix64, find_run_starts
from aquifold.llm.kernels.text import Words, find_marked_runs, text_bytes

# Clause delimiters end both the word and the clause; word delimiters end only the word.
CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

_IN_WORD, _ENDS_WORD, _ENDS_PIECE = range(3)
_BYTE_CLASSES = bytes(
    (
        _ENDS_PIECE
        if b in CLAUSE_DELIMITERS
        else _ENDS_WORD if b in WORD_DELIMITERS else _IN_WORD
    )
    for b in range(256)
)


class PhraseCounts(NamedTuple):
    """Distinct phrases (space-separated words) with their hashes and occurrence counts."""

    phrases: pa.Array
    hashes: np.ndarray
    counts: np.ndarray


class PhraseBloomFilter:
    """A Bloom filter of phrase hashes. False positives only add candidates, so no counts are lost."""

    def __init__(self, limbs: np.ndarray) -> None:
        self.limbs = limbs

    @staticmethod
    def marks(hashes: np.ndarray, num_limbs: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's limb index and bitmask (up to three bits set) in a filter of `num_limbs` 64-bit limbs."""
        masks = 1 << (hashes & 63) | 1 << (hashes >> 6 & 63) | 1 << (hashes >> 12 & 63)
        return ((hashes >> 32) * num_limbs >> 32).view(np.int64), masks.view(np.int64)

    def accepts(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        limb_indices, masks = self.marks(hashes, len(self.limbs))
        return self.limbs[limb_indices] & masks == masks


def _extend_hashes(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    return splitmix64(hashes ^ next_word_hashes)


def hash_phrases(phrases: pa.Array, salts: np.ndarray) -> np.ndarray:
    """Hash each phrase with its salt, producing the same hashes as `count_phrases`."""
    words = Words.between_spaces(phrases)
    word_hashes = words.hashes()
    lengths = np.diff(words.offsets)
    hashes = salts.astype(np.uint64)
    for position in range(lengths.max(initial=0)):
        rows = np.flatnonzero(lengths > position)
        hashes[rows] = _extend_hashes(
            hashes[rows], word_hashes[words.offsets[rows] + position]
        )
    return hashes


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each token's index into them, and token positions with gaps at clause boundaries."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    starts, stops = find_marked_runs(byte_classes == _IN_WORD, offsets)
    increments = np.ones(len(starts) + 1, np.int64)
    increments[
        np.searchsorted(
            starts,
            np.concatenate([offsets, np.flatnonzero(byte_classes == _ENDS_PIECE)]),
        )
    ] = 2
    return *Words(
        data, starts, stops, np.searchsorted(starts, offsets)
    ).distinct(), np.cumsum(increments[:-1])


def count_phrases(
    texts: pa.Array,
    salt: int,
    max_words: int,
    candidates: PhraseBloomFilter,
    previous: PhraseBloomFilter | None,
) -> Iterator[PhraseCounts]:
    """Yield counts of the candidate phrases and their negative border, one phrase length at a time.

    Together these are the phrases whose proper subphrases are all candidates, so the border is never enumerated
    explicitly. Phrases already counted under the `previous` filter are skipped. Phrases are compared by their bytes;
    hashes are used only for filter lookups and bucketing. The count of the empty phrase is the total number of words.
    """
    words, phrase_ids, positions = _tokenize(texts)
    word_hashes = Words.between_spaces(words).hashes()
    phrases = words
    last_word_ids = np.arange(len(words))
    hashes = _extend_hashes(np.full(len(words), salt).astype(np.uint64), word_hashes)
    is_counted = np.full(len(words), previous is not None)
    if previous is None:
        yield PhraseCounts(
            pa.array([b""]), np.zeros(1, np.uint64), np.array([len(phrase_ids)])
        )
    for length in range(1, max_words + 1):
        yield PhraseCounts(
            phrases.filter(~is_counted),
            hashes[~is_counted],
            np.bincount(phrase_ids)[~is_counted],
        )
        if length == max_words:
            break
        is_candidate = candidates.accepts(hashes)[phrase_ids]
        pair_starts = np.flatnonzero(
            is_candidate[:-1] & is_candidate[1:] & (np.diff(positions) == 1)
        )
        extended = pc.dictionary_encode(
            phrase_ids[pair_starts] * np.int64(len(hashes))
            + phrase_ids[pair_starts + 1]
        )
        prefix_ids, suffix_ids = np.divmod(
            extended.dictionary.to_numpy(), max(len(hashes), 1)
        )
        was_candidate = (
            is_counted if previous is None else is_counted & previous.accepts(hashes)
        )
        is_counted = was_candidate[prefix_ids] & was_candidate[suffix_ids]
        last_word_ids = last_word_ids[suffix_ids]
        phrases = pc.binary_join_element_wise(
            phrases.take(prefix_ids), words.take(last_word_ids), b" "
        )
        hashes = _extend_hashes(hashes[prefix_ids], word_hashes[last_word_ids])
        phrase_ids = extended.indices.to_numpy()
        positions = positions[pair_starts]


def serialize_counts(
    phrase_counts: Iterable[PhraseCounts], num_buckets: int
) -> dict[str, pa.Array]:
    """Serialize each non-empty bucket as one compressed payload: the counts, then the newline-delimited phrases."""
    phrases, hashes, counts = zip(*phrase_counts)
    bucket = (splitmix64(np.concatenate(hashes)) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket, kind="stable")
    lines, offsets = text_bytes(
        pc.binary_join_element_wise(pa.concat_arrays(phrases).take(order), b"", b"\n")
    )
    counts, bounds = np.concatenate(counts).astype("<u4")[order], np.append(
        find_run_starts(bucket[order]), len(order)
    )
    payloads = [
        counts[a:b].tobytes() + lines[offsets[a] : offsets[b]].tobytes()
        for a, b in pairwise(bounds.tolist())
    ]
    return {
        "bucket": pa.array(bucket[order[bounds[:-1]]], pa.int64()),
        "entries": pa.array(np.diff(bounds)),
        "size": pa.array(map(len, payloads), pa.int64()),
        "content": pa.array(
            [pa.compress(payload, "zstd", asbytes=True) for payload in payloads],
            pa.binary(),
        ),
    }


def deserialize_counts(batch: pa.RecordBatch) -> pa.Table:
    """Decode a batch of `serialize_counts` payloads into a (phrase, count) table."""
    counts, lines = [], []
    for num_entries, size, content in zip(
        *(batch[name].to_pylist() for name in ("entries", "size", "content"))
    ):
        payload = pa.decompress(content, size, "zstd", asbytes=True)
        counts.append(payload[: 4 * num_entries])
        lines.append(payload[4 * num_entries : -1])
    phrases = pc.split_pattern(pa.array(lines, pa.binary()), b"\n").flatten()
    return pa.table(
        {
            "phrase": phrases,
            "count": np.frombuffer(b"".join(counts), "<u4").astype(np.int64),
        }
    )


def merge_counts(tables: list[pa.Table]) -> pa.Table:
    """Merge (phrase, count) tables, summing the counts for each phrase."""
    sums = (
        pa.concat_tables(tables)
        .group_by("phrase", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"phrase": sums["phrase"], "count": sums["count_sum"]})

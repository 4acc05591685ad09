"""Minimisers: the anchor of a text window is its smallest n-gram hash, so identical windows have the same anchor."""

from __future__ import annotations

import numpy as np

from aquifold.kernels.arrays import splitmix64, find_run_starts
from aquifold.llm.kernels.text import split_ranges, hash_ngrams

# Number of windows hashed per chunk; small enough to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_chunk_runs(
    symbols: np.ndarray, breaks: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    ngram_hashes = hash_ngrams(splitmix64(symbols), ngram_size)
    anchors = _sliding_minimum(ngram_hashes, window - ngram_size + 1)
    is_start = np.ones(len(anchors), dtype=bool)
    is_start[1:] = anchors[1:] != anchors[:-1]
    is_start[breaks[(breaks >= 0) & (breaks < len(is_start))]] = True
    # A run in which the anchor recurs may contain duplicate windows. Split it so that the anchor is counted twice.
    repeats = np.flatnonzero(
        (ngram_hashes[window - ngram_size :] == anchors) & ~is_start
    )
    if len(repeats):
        is_start[repeats[find_run_starts(np.cumsum(is_start)[repeats])]] = True
    run_starts = np.flatnonzero(is_start)
    return anchors[run_starts], run_starts


def find_anchor_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the sliding windows of each text into runs of at most `window` consecutive windows with the same anchor.

    Returns each run's anchor, text index, start offset within that text, and number of windows.
    If two windows are identical, their anchor is guaranteed to have at least two runs.
    """
    num_windows = max(len(symbols) - window + 1, 0)
    breaks = np.concatenate([offsets, offsets - window + 1])
    anchors = [np.empty(0, np.uint64)]
    run_starts = [np.empty(0, np.int64)]
    for start in range(0, num_windows, _CHUNK_SIZE):
        chunk_anchors, positions = _find_chunk_runs(
            symbols[start : start + _CHUNK_SIZE + window - 1],
            breaks - start,
            window,
            ngram_size,
        )
        anchors.append(chunk_anchors)
        run_starts.append(positions + start)

    bounds = np.concatenate([*run_starts, [num_windows]])
    run_ids, starts, stops = split_ranges(bounds[:-1], bounds[1:], window)
    text_ids = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + window <= offsets[text_ids + 1]
    keys = splitmix64(np.concatenate(anchors)[run_ids[in_bounds]]).view(np.int64)
    return (
        keys,
        text_ids[in_bounds],
        (starts - offsets[text_ids])[in_bounds],
        (stops - starts)[in_bounds],
    )

"""Suffix array construction by grouping, based on Baier, "Linear-time suffix sorting: a new approach" (2016).

The first phase groups suffixes by their longest Lyndon prefix, and the second sorts each group. Neither phase needs
recursion or symbol renaming. The groups of one text must be processed sequentially, so the work is vectorised across
texts: each step processes the next group of every text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from aquifold.kernels.arrays import expand_ranges, find_run_starts
from aquifold.llm.kernels.text import offsets_to_segment_ids

_COMPARISON_BATCH_SIZE = 4096


class _FinalizedGroups(NamedTuple):
    """Groups finalized in one step. Each member is one or more copies of its Lyndon prefix, then a smaller suffix."""

    members: np.ndarray
    slots: np.ndarray
    group_plus_copies: np.ndarray
    smaller: np.ndarray


def _group_sizes(starts: np.ndarray, total: int) -> np.ndarray:
    return np.concatenate([starts[1:], [total]]) - starts


class _SuffixGroups:
    """An ordered partition of suffixes. Each group occupies a range of suffix array slots; its ID is the first slot."""

    def __init__(self, first_symbols: np.ndarray) -> None:
        count = len(first_symbols)
        self.group_of, self.size, self.ending_at, self._listed_at, self._listed = (
            np.zeros((5, count), np.int32)
        )
        # Member lists are append-only. A suffix that changes group leaves a stale entry, which is skipped on read.
        self._lists = np.zeros(2 * count, np.int32)
        self._used = 0
        order = np.argsort(first_symbols, kind="stable")
        starts = find_run_starts(first_symbols[order])
        self._open(starts, _group_sizes(starts, count), order, starts)

    def _open(
        self,
        groups: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
    ) -> None:
        self.group_of[members] = np.repeat(groups, sizes)
        self.size[groups] = self._listed[groups] = sizes
        self.ending_at[groups + sizes - 1] = groups
        self._listed_at[groups] = self._used + starts
        self._lists[self._used : self._used + len(members)] = members
        self._used += len(members)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes in the given groups, ordered by group and then by text position."""
        starts = self._listed_at[groups]
        group_indices, positions, _ = expand_ranges(
            starts, starts + self._listed[groups]
        )
        candidates = self._lists[positions]
        return candidates[self.group_of[candidates] == groups[group_indices]]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes whose prefix grew by `repeats` copies of a word to the end of their group, sorted by count."""
        old_ids = self.group_of[suffixes]
        order = np.argsort(
            old_ids.astype(np.int64) * len(self.size) + repeats, kind="stable"
        )
        old_ids = old_ids[order]
        new_starts = find_run_starts(old_ids, repeats[order])
        old_starts = find_run_starts(old_ids)
        source_groups = old_ids[old_starts]
        num_moved = _group_sizes(old_starts, len(old_ids))
        self.size[source_groups] -= num_moved
        source_groups = source_groups[self.size[source_groups] > 0]
        self.ending_at[source_groups + self.size[source_groups] - 1] = source_groups
        slots = (
            old_ids
            + self.size[old_ids]
            + np.arange(len(old_ids))
            - np.repeat(old_starts, num_moved)
        )
        self._open(
            slots[new_starts],
            _group_sizes(new_starts, len(old_ids)),
            suffixes[order],
            new_starts,
        )


def _group_by_lyndon_prefix(
    first_symbols: np.ndarray, sentinels: np.ndarray
) -> list[_FinalizedGroups]:
    """Finalize groups in descending order, extending the prefixes of each group's previous smaller suffixes.

    Pending suffixes form a linked list in text order. All suffixes greater than the current group have already been
    unlinked, so the previous smaller suffix of a run of members is the run's predecessor in the list.
    """
    groups, steps = _SuffixGroups(first_symbols), []
    prev_links = np.arange(-1, len(first_symbols) - 1, dtype=np.int32)
    next_links = prev_links + 2
    low, high = sentinels[:-1], sentinels[1:] - 1
    while (is_pending := high > low).any():
        low, high = low[is_pending], high[is_pending]
        current = groups.ending_at[high]
        members = groups.members(current)
        predecessors = prev_links[members]
        heads = np.flatnonzero(
            np.concatenate([[True], predecessors[1:] != members[:-1]])
        )
        lengths = _group_sizes(heads, len(members))
        tails = heads + lengths - 1
        parents = predecessors[heads]
        successors = next_links[members[tails]]
        next_links[parents], prev_links[successors] = successors, parents

        extra_copies = np.repeat(tails, lengths) - np.arange(len(members))
        slots = expand_ranges(current, high + 1)[1].astype(np.int32)
        steps.append(
            _FinalizedGroups(
                members,
                slots,
                groups.group_of[members] + extra_copies,
                np.repeat(successors, lengths),
            )
        )
        groups.promote(parents, lengths)
        high = current - 1
    return steps


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the strings data[offsets[i] : offsets[i + 1]] as indices into `data`."""
    # Each text is preceded by a sentinel, which sorts as its smallest suffix and also terminates the previous text.
    sentinels = offsets + np.arange(len(offsets))
    text_ids = offsets_to_segment_ids(offsets)
    positions = np.arange(len(data)) + text_ids + 1
    first_symbols = np.zeros(len(data) + len(offsets), np.int64)
    first_symbols[sentinels], first_symbols[positions] = (
        257 * np.arange(len(offsets)),
        257 * text_ids + data + 1,
    )

    ranks = np.zeros(len(first_symbols), np.int32)
    for step in reversed(_group_by_lyndon_prefix(first_symbols, sentinels)):
        order = np.argsort(step.group_plus_copies * len(ranks) + ranks[step.smaller])
        ranks[step.members[order]] = step.slots

    suffixes = np.empty(len(data), np.int64)
    suffixes[ranks[positions] - text_ids - 1] = np.arange(len(data))
    return suffixes


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Given sorted suffixes of at least `length` bytes, return those sharing that prefix with an earlier position."""
    prefixes = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    is_run_start = np.ones(len(suffixes), dtype=bool)
    for offset in range(1, len(suffixes), _COMPARISON_BATCH_SIZE):
        batch = (
            prefixes[suffixes[offset - 1 : offset + _COMPARISON_BATCH_SIZE]]
            .view(np.uint8)
            .reshape(-1, length)
        )
        is_run_start[offset : offset + _COMPARISON_BATCH_SIZE] = (
            batch[1:] != batch[:-1]
        ).any(axis=1)
    starts = np.flatnonzero(is_run_start)
    first_occurrences = np.repeat(
        np.minimum.reduceat(suffixes, starts), np.diff(starts, append=len(suffixes))
    )
    return suffixes[suffixes != first_occurrences]

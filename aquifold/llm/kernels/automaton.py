"""A word-level suffix automaton (Blumer et al. 1985)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Recognises every contiguous word sequence in the indexed passages, using at most two states per word.

    The matching statistic of a word is the length of the longest recognised sequence that ends at that word.
    """

    def __init__(self) -> None:
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._last = 0

    def add(self, words: Iterable[bytes]) -> list[int]:
        """Index a passage and return each word's matching statistic against all preceding text."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        last = self._last
        match_lengths = []
        # Terminate the passage with a unique integer sentinel so that matches cannot span passages.
        for word in (*words, len(lengths)):
            state, new_state, link = last, len(lengths), 0
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[last] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = new_state
                state = suffix_links[state]
            if state >= 0:
                link = next_state = transitions[state][word]
                if lengths[next_state] > lengths[state] + 1:
                    link = len(lengths)
                    transitions.append(transitions[next_state].copy())
                    suffix_links.append(suffix_links[next_state])
                    lengths.append(lengths[state] + 1)
                    suffix_links[next_state] = link
                    while state >= 0 and transitions[state][word] == next_state:
                        transitions[state][word] = link
                        state = suffix_links[state]
            suffix_links[new_state], last = link, new_state
            match_lengths.append(lengths[link])
        self._last = last
        return match_lengths[:-1]

    def stream(self, words: Iterable[bytes]) -> list[int]:
        """Return each word's matching statistic against the indexed passages, without modifying the automaton."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        match_lengths, state, match_length = [], 0, 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
            match_lengths.append(match_length)
        return match_lengths

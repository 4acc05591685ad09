"""Minimum-cost edits that make conversation roles alternate, using the Four Russians method (Masek and Paterson 1980).

A cost vector holds the cost of repairing all remaining turns from each state of the grammar `(s?(ua)+)?`. After
subtracting the minimum, there are only a few dozen distinct vectors. The transition of each vector on each block of
BLOCK_SIZE symbols is therefore precomputed, and a conversation is scanned backward with one table lookup per block.

The traceback then visits the same blocks from the first turn forward. Since the remaining cost is known, it can pick
the smallest edit code that still reaches the minimum, which yields the lexicographically smallest optimal repair.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from aquifold.kernels.arrays import expand_ranges, group_indices_by_value
from aquifold.llm.kernels.text import lengths_to_offsets

BLOCK_SIZE = 4

# A turn is encoded as its role (plus TRUNCATED if it is truncated) or as UNUSABLE. PADDING fills out the last block.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
TRUNCATED = 4
UNUSABLE = 8
PADDING = 9
SYMBOLS = 10
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# ID of the cost vector after the last turn of a conversation.
AT_END = 0

DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATION_COST = 1

# Indexed by state: the expected next role, the next state, and the number of turns to insert if the conversation ends.
EXPECTED_ROLES = np.array([USER, USER, ASSISTANT, USER])
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
CLOSING_INSERTS = np.array([0, 2, 1, 0])


class _RepairStep(NamedTuple):
    """A candidate repair for one turn: total cost including later turns, edit codes, step cost and next state."""

    total: int
    edits: str
    cost: int
    state: int


def _choose_best_step(
    remaining_costs: tuple[int, ...], symbol: int, state: int
) -> _RepairStep:
    """Return the cheapest repair for one turn. At most two insertions are tried, since more only revisit a state."""
    if symbol == PADDING:
        return _RepairStep(remaining_costs[state], "", 0, state)
    truncated, role = divmod(symbol, TRUNCATED)
    candidates = []
    for num_inserts in range(3):
        options = [("D", DELETE_COST, state)]
        if symbol != UNUSABLE:
            edit, cost = (
                ("K", 0) if role == EXPECTED_ROLES[state] else ("R", REROLE_COST)
            )
            options.append(
                (edit, cost + truncated * TRUNCATION_COST, _NEXT_STATE[state])
            )
            if (role, state) == (SYSTEM, START):
                options.append(("K", truncated * TRUNCATION_COST, AFTER_SYSTEM))
        for edit, cost, next_state in options:
            cost += num_inserts * INSERT_COST
            candidates.append(
                _RepairStep(
                    cost + remaining_costs[next_state],
                    "I" * num_inserts + edit,
                    cost,
                    next_state,
                )
            )
        state = _NEXT_STATE[state]
    return min(candidates)


class RepairTrace(NamedTuple):
    """Per-turn traceback: the incoming state, the number of preceding insertions, the edit code and the step cost."""

    states: np.ndarray
    inserts: np.ndarray
    letters: np.ndarray
    costs: np.ndarray


class BlockTables:
    """Lookup tables from (following cost vector, symbol or block) to the preceding vector and state transitions."""

    def __init__(self) -> None:
        vectors, prev_ids, steps = (
            [tuple((INSERT_COST * CLOSING_INSERTS).tolist())],
            [],
            [],
        )
        for remaining_costs in vectors:
            for symbol in range(SYMBOLS):
                steps += (
                    best_steps := [
                        _choose_best_step(remaining_costs, symbol, state)
                        for state in STATES
                    ]
                )
                vector = tuple(
                    step.total - min(best_steps).total for step in best_steps
                )
                if vector not in vectors:
                    vectors.append(vector)
                prev_ids.append(vectors.index(vector))

        self.vectors = vectors
        self._earlier = np.array(prev_ids, np.uint8).reshape(-1, SYMBOLS)
        encoded_steps = [
            (step.state, step.edits.count("I"), ord(step.edits[-1:] or " "), step.cost)
            for step in steps
        ]
        self._after, *self._edits = np.array(encoded_steps, np.uint8).T.reshape(
            4, -1, SYMBOLS, len(STATES)
        )

        # Grow blocks by prepending one symbol at a time; it becomes the least significant digit of the block code.
        self._block_earlier, self._block_after = self._earlier, self._after
        for _ in range(BLOCK_SIZE - 1):
            states = np.take_along_axis(
                self._block_after[:, :, None, :],
                self._after[self._block_earlier],
                axis=3,
            )
            self._block_after = states.reshape(len(vectors), -1, len(STATES))
            self._block_earlier = self._earlier[self._block_earlier].reshape(
                len(vectors), -1
            )

    @staticmethod
    def _blocks(
        symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Split sequences into padded blocks and return (blocks, block codes, block offsets, symbol positions)."""
        block_offsets = lengths_to_offsets(-(-np.diff(offsets) // BLOCK_SIZE))
        positions = expand_ranges(
            BLOCK_SIZE * block_offsets[:-1],
            BLOCK_SIZE * block_offsets[:-1] + np.diff(offsets),
        )[1]
        blocks = np.full((block_offsets[-1], BLOCK_SIZE), PADDING)
        blocks.flat[positions] = symbols
        return (
            blocks,
            blocks @ SYMBOLS ** np.arange(BLOCK_SIZE),
            block_offsets,
            positions,
        )

    def effect(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a whole sequence's preceding-vector and end-state tables, indexed by the following cost vector."""
        prev_ids = np.arange(len(self.vectors))
        end_states = np.tile(np.uint8(STATES), (len(self.vectors), 1))
        for code in self._blocks(symbols, np.array([0, len(symbols)]))[1][
            ::-1
        ].tolist():
            end_states = np.take_along_axis(
                end_states, self._block_after[prev_ids, code], axis=1
            )
            prev_ids = self._block_earlier[prev_ids, code]
        return prev_ids, end_states

    def trace(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        initial_states: np.ndarray,
        final_vector_ids: np.ndarray,
    ) -> tuple[RepairTrace, np.ndarray]:
        """Return the optimal repair and end state of each sequence, given its initial state and final cost vector."""
        blocks, codes, block_offsets, positions = self._blocks(symbols, offsets)
        sequence_ids, block_indices, _ = expand_ranges(
            np.zeros_like(block_offsets[1:]), np.diff(block_offsets)
        )
        batches = [
            (rows, sequence_ids[rows])
            for _, rows in group_indices_by_value(block_indices)
        ]
        next_vectors = np.empty_like(blocks)
        prev_states = np.empty_like(blocks)
        vector_ids = final_vector_ids.copy()
        states = initial_states.copy()
        for rows, sequences in reversed(batches):
            next_vectors[rows, -1] = vector_ids[sequences]
            vector_ids[sequences] = self._block_earlier[
                vector_ids[sequences], codes[rows]
            ]
        for rows, sequences in batches:
            prev_states[rows, 0] = states[sequences]
            states[sequences] = self._block_after[
                next_vectors[rows, -1], codes[rows], states[sequences]
            ]

        for i in reversed(range(1, BLOCK_SIZE)):
            next_vectors[:, i - 1] = self._earlier[next_vectors[:, i], blocks[:, i]]
        for i in range(BLOCK_SIZE - 1):
            prev_states[:, i + 1] = self._after[
                next_vectors[:, i], blocks[:, i], prev_states[:, i]
            ]
        lookup_key = next_vectors.flat[positions], symbols, prev_states.flat[positions]
        return (
            RepairTrace(
                lookup_key[2],
                *(table[lookup_key].astype(np.int64) for table in self._edits),
            ),
            states,
        )

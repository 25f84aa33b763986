"""Minimum-cost edits that make a turn sequence well-formed, using block lookup tables (Method of Four Russians).

A well-formed conversation is empty, or an optional system turn followed by user/assistant pairs. The remaining cost
from each of that grammar's four states forms a cost vector, which is updated at each turn in a backward pass.
After normalising by subtracting the minimum entry, only a few dozen distinct vectors exist. The transition for every
vector and possible block of turns is therefore precomputed, and a conversation is processed with one lookup per block.
"""

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import product

import numpy as np

from tablesync.llm.arrays import lengths_to_bounds, expand_ranges

# A turn's symbol is its role's index in ROLE_INITIALS (or OTHER_ROLE), plus TRUNCATED if truncated; or else UNUSABLE.
ROLE_INITIALS = "sua"
OTHER_ROLE, TRUNCATED, UNUSABLE = 3, 4, 8
_SYMBOL_COUNT = UNUSABLE + 1

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
# The role expected in each state, and the state it transitions to.
EXPECTED_ROLE = ["user", "user", "assistant", "user"]
NEXT_STATE = [_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER]
# The number of turns to insert to complete a conversation that ends in each state.
CLOSING_INSERTS = [0, 2, 1, 0]

# Possible moves at a turn, in tie-breaking order: Delete, or Keep or Rerole with an optional preceding Insert.
# Two inserts before a turn are never optimal, and an insert costs the same before or after a deleted turn.
MOVES = ["D", "IK", "IR", "K", "R"]

# The ID of the cost vector after the last turn.
AT_END = 0

_BLOCK_LENGTH = 4
_INFINITE_COST = 1 << 30


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a `truncated` turn that is not deleted. Use small integers."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("All costs must be positive")


@dataclass(frozen=True)
class Trace:
    """The `move` index and preceding `state` of each turn, and the `cost` and `last_state` of each sequence."""

    move: np.ndarray
    state: np.ndarray
    cost: np.ndarray
    last_state: np.ndarray


class BlockTables:
    """Batch solver for symbol sequences, which are concatenated and delimited by `lengths`."""

    def __init__(self, costs: EditCosts):
        self._costs = costs
        outcomes = [
            _evaluate_move(*case, costs)
            for case in product(range(_SYMBOL_COUNT), _STATES, MOVES)
        ]
        move_costs, self._target = np.array(outcomes).T.reshape(
            2, _SYMBOL_COUNT, len(_STATES), len(MOVES)
        )

        vectors = [tuple(costs.insert * count for count in CLOSING_INSERTS)]
        vector_ids = {vectors[AT_END]: AT_END}
        transitions = []
        cost_deltas = []
        best_moves = []
        for vector in vectors:
            candidate_costs = move_costs + np.array(vector)[self._target]
            min_costs = candidate_costs.min(axis=2)
            normalised = list(
                map(tuple, (min_costs - min_costs.min(axis=1, keepdims=True)).tolist())
            )
            for new_vector in sorted(set(normalised) - vector_ids.keys()):
                vector_ids[new_vector] = len(vectors)
                vectors.append(new_vector)
            transitions.append(
                [vector_ids[previous_vector] for previous_vector in normalised]
            )
            cost_deltas.append(min_costs.min(axis=1))
            best_moves.append(candidate_costs.argmin(axis=2))
        self._vectors = np.array(vectors)
        self._best_move = np.array(best_moves)
        self._step = np.array(transitions, np.int32)
        delta_table = np.array(cost_deltas, np.int32)

        # A block's ID encodes its symbols as digits, with the first turn least significant.
        self._block_step = self._step
        self._block_gain = delta_table
        for _ in range(_BLOCK_LENGTH - 1):
            self._block_gain = (
                self._block_gain[:, :, None] + delta_table[self._block_step]
            ).reshape(len(vectors), -1)
            self._block_step = self._step[self._block_step].reshape(len(vectors), -1)

    def vector_maps(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """For each sequence, map every possible cost vector at its end to the cost vector at its start."""
        blocks = _Blocks(symbols, lengths)
        vector_ids = np.tile(
            np.arange(len(self._vectors), dtype=np.int32), (len(lengths), 1)
        )
        for seq_ids, block in blocks.sweep(backwards=True):
            vector_ids[seq_ids] = self._block_step[
                vector_ids[seq_ids], blocks.numbers[block, None]
            ]
        return vector_ids

    def state_maps(
        self, symbols: np.ndarray, lengths: np.ndarray, last_vectors: np.ndarray
    ) -> np.ndarray:
        """For each sequence, map every possible start state to the end state after its optimal edits."""
        traces = (
            self.trace(symbols, lengths, last_vectors, np.full(len(lengths), state))
            for state in _STATES
        )
        return np.stack([trace.last_state for trace in traces], axis=1).astype(np.int32)

    def trace(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        last_vectors: np.ndarray,
        first_states: np.ndarray,
    ) -> Trace:
        """Return the minimum-cost moves for each sequence, breaking ties turn by turn in `MOVES` order."""
        blocks = _Blocks(symbols, lengths)
        vector_ids = last_vectors.copy()
        accumulated_cost = np.zeros(len(lengths), np.int64)
        suffix_vectors = np.empty(blocks.symbols.shape, np.intp)
        for seq_ids, block in blocks.sweep(backwards=True):
            suffix_vectors[block, -1] = vector_ids[seq_ids]
            accumulated_cost[seq_ids] += self._block_gain[
                vector_ids[seq_ids], blocks.numbers[block]
            ]
            vector_ids[seq_ids] = self._block_step[
                vector_ids[seq_ids], blocks.numbers[block]
            ]

        # Expand blocks backwards to get the exact suffix costs at every turn, so ties are not broken prematurely.
        for offset in reversed(range(_BLOCK_LENGTH - 1)):
            suffix_vectors[:, offset] = self._step[
                suffix_vectors[:, offset + 1], blocks.symbols[:, offset + 1]
            ]
        state, (moves, states) = first_states.copy(), np.empty(
            (2, *suffix_vectors.shape), np.intp
        )
        for seq_ids, block in blocks.sweep():
            for offset in range(_BLOCK_LENGTH):
                symbol, states[block, offset] = (
                    blocks.symbols[block, offset],
                    state[seq_ids],
                )
                moves[block, offset] = self._best_move[
                    suffix_vectors[block, offset], symbol, state[seq_ids]
                ]
                state[seq_ids] = self._target[
                    symbol, state[seq_ids], moves[block, offset]
                ]

        cost = (
            accumulated_cost
            + self._vectors[vector_ids, first_states]
            - self._vectors[last_vectors, state]
        )
        cost -= blocks.padding * self._costs.delete
        return Trace(
            moves.ravel()[blocks.real], states.ravel()[blocks.real], cost, state
        )


class _Blocks:
    """Sequences split into blocks. Each final block is padded with unusable turns, which don't affect move choices."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self._counts = -(-lengths // _BLOCK_LENGTH)
        self.padding = -lengths % _BLOCK_LENGTH
        self._bounds = lengths_to_bounds(self._counts)
        self.real = expand_ranges(self._bounds[:-1] * _BLOCK_LENGTH, lengths)
        self.symbols = np.full((self._bounds[-1], _BLOCK_LENGTH), UNUSABLE)
        self.symbols.ravel()[self.real] = symbols
        self.numbers = self.symbols @ _SYMBOL_COUNT ** np.arange(_BLOCK_LENGTH)

    def sweep(self, backwards: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over all sequences in lockstep, yielding the indices of unfinished ones and their current blocks."""
        for step in range(self._counts.max(initial=0)):
            seq_ids = np.flatnonzero(self._counts > step)
            yield seq_ids, (
                self._bounds[seq_ids + 1] - 1 - step
                if backwards
                else self._bounds[seq_ids] + step
            )


def _evaluate_move(
    symbol: int, state: int, move: str, costs: EditCosts
) -> tuple[int, int]:
    """Return the cost of a move and the resulting state."""
    if move == "D" or symbol == UNUSABLE:
        return costs.delete if move == "D" else _INFINITE_COST, state
    is_truncated, role = divmod(symbol, TRUNCATED)
    cost = costs.truncated * is_truncated
    role_initial = ROLE_INITIALS[role : role + 1]
    if move[0] == "I":
        cost = cost + costs.insert
        state = NEXT_STATE[state]
    if move[-1] == "R":
        return cost + costs.rerole, NEXT_STATE[state]
    if role_initial == "s" and state == START:
        return cost, _AFTER_SYSTEM
    return (
        cost if role_initial == EXPECTED_ROLE[state][0] else _INFINITE_COST
    ), NEXT_STATE[state]

"""Batch repair of malformed conversations, with the possible edits modeled as a weighted automaton.

Each turn maps to one of 16 terminals based on its role and fault. A 17th terminal marks the end of the conversation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.grammar import INFINITE_COST, Grammar, Solution, Transfers
from tallyhouse.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Automaton for (s?(ua)+)? over role initials. The end of a conversation moves an accepting state to the start state.
START_STATE = 0
_NEXT_STATE = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ACCEPTING_STATES = (START_STATE, 3)
# The role assigned in each state when a turn is inserted or its role is changed.
_EXPECTED_ROLE = ("user", "user", "assistant", "user")

FAULTS = ("blank", "duplicate", "truncated")
_ROLE_INITIALS = ("s", "u", "a")
_TERMINALS = tuple(product((*_ROLE_INITIALS, None), (*FAULTS, None)))
END = len(_TERMINALS)
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a turn is free. ``truncated`` is a penalty for each truncated turn that is not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "An insertion must cost at least 1, and no cost may be negative"
            )

    @cached_property
    def _options(self) -> dict[tuple[int, int, int], tuple[int, str]]:
        """Map (terminal, entry state, exit state) to the minimum cost and its label.

        A label lists any insertions, followed by the edit applied to the turn itself.
        """
        options = dict.fromkeys(
            np.ndindex(END + 1, len(_NEXT_STATE), len(_NEXT_STATE)), (INFINITE_COST, "")
        )
        for terminal, entry_state in np.ndindex(END + 1, len(_NEXT_STATE)):
            state = entry_state
            # A third insertion would reach the same state as the first.
            for num_inserts in range(3):
                for opcode, cost, exit_state in self._edits(terminal, state):
                    option = (
                        cost + num_inserts * self.insert,
                        "I" * num_inserts + opcode,
                    )
                    options[terminal, entry_state, exit_state] = min(
                        options[terminal, entry_state, exit_state], option
                    )
                state = _get_state_after_expected_turn(state)
        return options

    @cached_property
    def transfers(self) -> Transfers:
        shape = END + 1, len(_NEXT_STATE), len(_NEXT_STATE)
        costs, labels = (
            np.array(column).reshape(shape) for column in zip(*self._options.values())
        )
        return Transfers(costs, labels.argsort(axis=2).argsort(axis=2))

    def labels(
        self, terminals: np.ndarray, entry_states: np.ndarray, exit_states: np.ndarray
    ) -> Ragged:
        """Return the opcodes of the minimum-cost edits that consume each terminal between the given states."""
        all_labels = Ragged.of_texts(
            pa.array([label for _, label in self._options.values()])
        )
        return all_labels.take(
            np.ravel_multi_index(
                (terminals, entry_states, exit_states), self.transfers.cost.shape
            )
        )

    def _edits(self, terminal: int, state: int) -> list[tuple[str, int, int]]:
        """Return the opcode, cost and next state of each edit allowed for ``terminal`` in ``state``."""
        if terminal == END:
            return [("", 0, START_STATE)] if state in _ACCEPTING_STATES else []
        initial, fault = _TERMINALS[terminal]
        edits = [("D", self.delete, state)]
        penalty = self.truncated if fault == "truncated" else 0
        if fault not in ("blank", "duplicate"):
            edits.append(
                ("R", self.rerole + penalty, _get_state_after_expected_turn(state))
            )
            if initial in _NEXT_STATE[state]:
                edits.append(("K", penalty, _NEXT_STATE[state][initial]))
        return edits


class ConversationSegments:
    """A batch of whole or partial conversations, each a non-empty ordered list of ``turn, role, text, is_repeat``.

    Duplicates within a segment are detected here. ``is_repeat`` flags duplicates of turns in earlier segments.
    """

    def __init__(self, lists: pa.ListArray):
        self._turn, self._role, self._text, is_repeat = lists.flatten().flatten()
        self._offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
        trimmed = pc.ascii_rtrim(self._text, _WHITE_SPACE)
        fault_masks = [
            np.asarray(pc.binary_length(trimmed)) == 0,
            np.asarray(is_repeat)
            | _mark_duplicates(lists.value_parent_indices(), self._role, self._text),
            ~np.any(
                [
                    np.asarray(pc.ends_with(trimmed, suffix))
                    for suffix in _SENTENCE_ENDS
                ],
                axis=0,
            ),
        ]
        self._faults, self._initials = _find_first_true(fault_masks), _initials(
            self._role
        )
        self._terminals = self._initials * (len(FAULTS) + 1) + self._faults

    def borders(self, costs: EditCosts) -> dict[str, pa.Array]:
        """Return the boundary data that adjacent segments need: flattened transfers, last role and last turn."""
        transfers = _solve(Ragged(self._terminals, self._offsets), costs).transfers
        last = self._offsets[1:] - 1
        cost, rank = (
            pa.array(table.reshape(len(last), -1).tolist()) for table in transfers
        )
        return {
            "cost": cost,
            "rank": rank,
            "last_role": self._role.take(last),
            "last_turn": self._turn.take(last),
        }

    def findings(
        self, previous_roles: pa.Array, previous_turns: pa.Array
    ) -> dict[str, np.ndarray]:
        """Count each segment's missing turns, faults and invalid role transitions, given its preceding turn, if any."""
        starts = self._offsets[:-1]
        lag_indices = np.arange(len(self._turn)) - 1
        lag_indices[starts] = len(lag_indices) + np.arange(len(starts))
        lagged_roles = pa.concat_arrays([self._role, previous_roles]).take(lag_indices)
        lagged_turns = pa.concat_arrays([self._turn, previous_turns]).take(lag_indices)
        # Only a user turn may follow a system or assistant turn, and only an assistant turn may follow a user turn.
        expected_initials = np.array([*map(_ROLE_INITIALS.index, "uau"), -1])[
            _initials(lagged_roles)
        ]
        per_turn = {
            "gaps": np.maximum(
                np.asarray(pc.subtract(self._turn, lagged_turns).fill_null(0)) - 1, 0
            ),
            **{fault: self._faults == i for i, fault in enumerate(FAULTS)},
            "illegal": np.asarray(lagged_roles.is_valid())
            & (expected_initials != self._initials),
        }
        return {
            name: np.add.reduceat(counts, starts, dtype=np.int64)
            for name, counts in per_turn.items()
        }

    def repairs(
        self, entry_states: pa.Array, exit_states: pa.Array, costs: EditCosts
    ) -> dict[str, pa.Array | np.ndarray]:
        """Return each segment's ``cost``, ``audit`` and repaired ``turns`` between its entry and exit states.

        The last segment of a conversation has a null exit state.
        """
        is_last = np.asarray(exit_states.is_null())
        ends = self._offsets[1:][is_last]
        terminals = Ragged(
            np.insert(self._terminals, ends, END),
            self._offsets + lengths_to_offsets(is_last),
        )
        solution = _solve(terminals, costs)
        entry_states = np.asarray(entry_states)
        exit_states = np.asarray(exit_states.fill_null(START_STATE))
        from_states, to_states = solution.unroll(entry_states, exit_states)
        labels = costs.labels(terminals.values, from_states, to_states)
        audits = labels.joined(terminals.offsets)

        # Every opcode except D emits a turn. The expected role alternates across consecutive insertions.
        emits_turn = labels.values != ord("D")
        opcodes = labels.values[emits_turn]
        terminal_idx = labels.owners()[emits_turn]
        source_idx = pa.array(
            np.insert(np.arange(len(self._turn)), ends, 0)[terminal_idx],
            mask=opcodes == ord("I"),
        )
        is_assistant = (
            concat_ranges(
                np.array(_EXPECTED_ROLE)[from_states] == "assistant", labels.lengths
            )
            % 2
            == 1
        )[emits_turn]
        expected_roles = pc.if_else(is_assistant, "assistant", "user")
        roles = pc.if_else(
            opcodes == ord("K"), self._role.take(source_idx), expected_roles
        )
        columns = (
            self._turn.take(source_idx),
            roles,
            self._text.take(source_idx).fill_null(""),
        )
        turns = pa.StructArray.from_arrays(columns, ["turn", "role", "text"])
        return {
            "cost": solution.transfers.cost[
                np.arange(len(is_last)), entry_states, exit_states
            ],
            "audit": audits.to_binary().cast(pa.string()),
            "turns": pa.ListArray.from_arrays(
                lengths_to_offsets(emits_turn)[audits.offsets].astype(np.int32), turns
            ),
        }


def compute_boundary_states(segments: Transfers, costs: EditCosts) -> np.ndarray:
    """Return the entry state of each consecutive segment in a conversation's minimum-cost repair."""
    terminals = Transfers(
        *(
            np.concatenate([table, edits[END:]])
            for table, edits in zip(segments, costs.transfers)
        )
    )
    count = len(terminals.cost)
    start = np.array([START_STATE])
    solution = Grammar.re_pair(
        Ragged(np.arange(count), np.array([0, count])), count
    ).solve(terminals)
    return solution.unroll(start, start)[0][:-1]


def _solve(terminals: Ragged, costs: EditCosts) -> Solution:
    return Grammar.re_pair(terminals, END + 1).solve(costs.transfers)


def _get_state_after_expected_turn(state: int) -> int:
    return _NEXT_STATE[state][_EXPECTED_ROLE[state][0]]


def _initials(roles: pa.Array) -> np.ndarray:
    return _find_first_true(
        [
            np.asarray(pc.starts_with(roles, initial).fill_null(False))
            for initial in _ROLE_INITIALS
        ]
    )


def _find_first_true(masks: list[np.ndarray]) -> np.ndarray:
    """Return the index of the first true mask for each row, or ``len(masks)`` if none is true."""
    return np.select(masks, range(len(masks)), len(masks))


def _mark_duplicates(*columns: pa.Array) -> np.ndarray:
    """Return a mask of the rows that duplicate an earlier row across all columns."""
    keys = [str(i) for i in range(len(columns))]
    table = pa.table([*columns, np.arange(len(columns[0]))], [*keys, "row"])
    is_duplicate = np.ones(len(table), bool)
    is_duplicate[
        table.group_by(keys, use_threads=False)
        .aggregate([("row", "min")])["row_min"]
        .to_numpy()
    ] = False
    return is_duplicate

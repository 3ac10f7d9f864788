"""Minimum-cost paths through an automaton for a batch of sequences, computed on a shared grammar.

Re-Pair (Larsson and Moffat, 1999) repeatedly replaces the most frequent pair of adjacent symbols with a new symbol.
Each symbol has a matrix of state transition costs, and a rule's matrix is the min-plus product of its two children's.
A repeated substring is therefore solved once, regardless of how often or in how many sequences it occurs.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.ragged import Ragged

INFINITE_COST = 2**55


class Transfers(NamedTuple):
    """Transfer matrices, indexed by symbol, entry state and exit state.

    ``rank`` orders the paths from each entry state by label. If a symbol's labels are prefix-free, the rank is enough
    to break ties lexicographically without materializing or comparing labels.
    """

    cost: np.ndarray
    rank: np.ndarray


@dataclass(frozen=True)
class Grammar:
    """A binary grammar in which symbol ``n`` is either a terminal or expands to the pair ``halves[n]``.

    ``starts[i]`` is the start symbol of sequence ``i``. Each slice in ``generations`` is a range of rules whose
    children are terminals or belong to earlier generations.
    """

    halves: np.ndarray
    generations: list[slice]
    starts: np.ndarray

    @classmethod
    def re_pair(cls, sequences: Ragged, terminal_count: int) -> Grammar:
        """Compress sequences, which must be non-empty. Once no pair repeats, the remaining symbols are paired up.

        To keep the number of passes low, each pass replaces all pairs with more than half the maximum frequency.
        """
        symbols = sequences.values.astype(np.int64)
        sequence_ids = sequences.owners()
        productions = [np.zeros((terminal_count, 2), np.int64)]
        generations = []
        symbol_count = terminal_count
        while len(symbols) > len(sequences):
            pairs = symbols[:-1] * symbol_count + symbols[1:]
            positions = _select_frequent_pairs(
                pairs, sequence_ids[:-1] == sequence_ids[1:]
            )
            new_rules, rule_indices = np.unique(pairs[positions], return_inverse=True)
            symbols[positions] = symbol_count + rule_indices
            symbols = np.delete(symbols, positions + 1)
            sequence_ids = np.delete(sequence_ids, positions + 1)
            productions.append(np.column_stack(np.divmod(new_rules, symbol_count)))
            generations.append(
                slice(symbol_count, symbol_count := symbol_count + len(new_rules))
            )
        return cls(np.concatenate(productions), generations, symbols)

    def solve(self, terminals: Transfers) -> Solution:
        """Compute the min-plus matrix products bottom-up, one generation at a time."""
        n_states = terminals.cost.shape[1]
        cost, rank, via = (
            np.zeros((len(self.halves), n_states, n_states), dtype)
            for dtype in (np.int64, np.int16, np.int8)
        )
        cost[: len(terminals.cost)], rank[: len(terminals.rank)] = terminals
        for rules in self.generations:
            left, right = self.halves[rules].T
            path_costs = cost[left, :, :, None] + cost[right, None, :, :]
            cost[rules] = path_costs.min(axis=2).clip(max=INFINITE_COST)
            via[rules] = mid_states = (
                path_costs * n_states + rank[left, :, :, None]
            ).argmin(axis=2)
            sort_keys = np.take_along_axis(
                rank[left], mid_states, 2
            ) * n_states + np.take_along_axis(rank[right], mid_states, 1)
            rank[rules] = sort_keys.argsort(axis=2).argsort(axis=2)
        return Solution(self, Transfers(cost[self.starts], rank[self.starts]), via)


@dataclass(frozen=True)
class Solution:
    """The ``transfers`` of each full sequence, with its optimal paths stored as ropes.

    A rule's path between two states is its left child's path to the state ``via``, followed by its right child's path.
    """

    grammar: Grammar
    transfers: Transfers
    via: np.ndarray

    def unroll(
        self, entry_states: np.ndarray, exit_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the states before and after every terminal, given each sequence's entry and exit states."""
        symbols = self.grammar.starts
        for rules in reversed(self.grammar.generations):
            is_rule = symbols >= rules.start
            rule_ids = symbols[is_rule]
            mid_states = self.via[rule_ids, entry_states[is_rule], exit_states[is_rule]]
            left_positions = np.flatnonzero(is_rule) + np.arange(len(rule_ids))
            symbols, entry_states, exit_states = (
                np.repeat(column, 1 + is_rule)
                for column in (symbols, entry_states, exit_states)
            )
            symbols[left_positions], symbols[left_positions + 1] = self.grammar.halves[
                rule_ids
            ].T
            exit_states[left_positions] = entry_states[left_positions + 1] = mid_states
        return entry_states, exit_states


def _select_frequent_pairs(
    pairs: np.ndarray, is_same_sequence: np.ndarray
) -> np.ndarray:
    """Return the positions of the pairs to replace. Of two overlapping pairs, prefer the more frequent, then the left."""
    _, pair_ids, counts = np.unique(
        pairs[is_same_sequence], return_inverse=True, return_counts=True
    )
    padded_freq = np.zeros(len(pairs) + 2, np.int64)
    prev_freq = padded_freq[:-2]
    freq = padded_freq[1:-1]
    next_freq = padded_freq[2:]
    freq[is_same_sequence] = counts[pair_ids]
    positions = np.flatnonzero(
        (2 * freq > counts.max()) & (freq >= prev_freq) & (freq >= next_freq)
    )
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]

"""Tests for conversation repair. All turns are synthetic, and most conversations are deliberately malformed."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm.conversation_repair import (
    repair_conversations,
    explode_repaired_turns,
    summarise_repairs,
)
from tallyhouse.llm.grammar import Grammar
from tallyhouse.llm.queries import read_corpus_table
from tallyhouse.llm.ragged import Ragged, lengths_to_offsets
from tallyhouse.llm.turn_edits import EditCosts
from tallyhouse.sources.tables import literal_table
from tests.llm.support import EDGE_CASE_TEXTS, get_executed_plan, with_clashing_columns
from tests.support import sort_rows, rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# Allowed pairs of consecutive role initials; ^ and $ mark the start and end of a conversation.
VALID_ROLE_TRANSITIONS = {"^s", "^u", "^$", "su", "ua", "au", "a$"}


def detect_turn_faults(turns):
    seen = set()
    for role, text in turns:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        yield (
            "blank"
            if not last_char
            else (
                "duplicate"
                if (role, text) in seen
                else None if last_char in ".!?" else "truncated"
            )
        )
        seen.add((role, text))


def candidate_edits(turn, fault, costs):
    """Yield each possible edit of a turn as ``(cost, edit code, output turns)``."""
    yield costs.delete, "D", []
    if fault in (None, "truncated"):
        penalty = costs.truncated if fault else 0
        yield penalty, "K", [turn]
        yield from (
            (costs.rerole + penalty, "R", [(role, turn[1])])
            for role in ("user", "assistant")
        )


def candidate_insertions(costs):
    for count in range(3):
        for roles in product(("user", "assistant"), repeat=count):
            yield count * costs.insert, "I" * count, [(role, "") for role in roles]


def by_trying_everything(turns, costs):
    choices = [list(candidate_insertions(costs))]
    for turn, fault in zip(turns, detect_turn_faults(turns)):
        choices += [list(candidate_edits(turn, fault, costs)), choices[0]]
    candidates = (
        (sum(edit_costs), "".join(codes), sum(outputs, []))
        for edit_costs, codes, outputs in (zip(*c) for c in product(*choices))
    )
    return min(
        repair
        for repair in candidates
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in repair[2]))
    )


def turn_by_turn(turns, costs):
    """Find the minimum-cost repair by backward dynamic programming over the uncompressed turns.

    Tracks the best suffix repair, with its full audit string, for each starting role initial.
    """

    def prepend_edits(suffixes, edits):
        best_by_initial = {}
        for (initial, suffix), (cost, codes, output_turns) in product(
            suffixes.items(), edits
        ):
            initials = "".join(role[:1] or "?" for role, _ in output_turns) + initial
            if all(a + b in VALID_ROLE_TRANSITIONS for a, b in pairwise(initials)):
                repair = cost + suffix[0], codes + suffix[1], output_turns + suffix[2]
                best_by_initial[initials[0]] = min(
                    best_by_initial.get(initials[0], repair), repair
                )
        return best_by_initial

    suffixes = prepend_edits({"$": (0, "", [])}, candidate_insertions(costs))
    for turn, fault in reversed(list(zip(turns, detect_turn_faults(turns)))):
        suffixes = prepend_edits(
            prepend_edits(suffixes, candidate_edits(turn, fault, costs)),
            candidate_insertions(costs),
        )
    return min(
        repair
        for initial, repair in suffixes.items()
        if f"^{initial}" in VALID_ROLE_TRANSITIONS
    )


def reference_summaries(
    turn_rows, search_fn=turn_by_turn, costs=EditCosts(), expected_ids=()
):
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, turn, role, text in turn_rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    for conv_id, conv_rows in conversations.items():
        turns, turn_numbers = [row[1:] for row in sort_rows(conv_rows)], {
            row[0] for row in conv_rows
        } - {None}
        gap_count = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = map(
            list(detect_turn_faults(turns)).count, ("blank", "duplicate", "truncated")
        )
        invalid_transitions = sum(
            a[:1] + b[:1] not in ("su", "ua", "au")
            for (a, _), (b, _) in pairwise(turns)
        )
        cost, audit, repaired = search_fn(turns, costs)
        yield conv_id, gap_count, *fault_counts, invalid_transitions, cost, audit, sha256(
            "\n".join(map(":".join, repaired)).encode()
        ).hexdigest()


def random_turns(turn_counts, seed=0):
    rng = random.Random(seed)
    for conv_id, num_turns in turn_counts.items():
        for turn in range(num_turns):
            role = rng.choice(
                [("user", "assistant")[turn % 2]] * 5
                + ["user", "system", "tool", "admin", None]
            )
            text = rng.choice(
                [f"Line {turn}."] * 5
                + [f"Line {turn}?\n", f"Cut {turn}", "Again!", " \n", None]
            )
            yield conv_id, rng.choice(
                [turn] * 17 + [turn + 1, turn - 1, None]
            ), role, text


def test_re_pair_shares_rules_and_expands_to_original_sequences():
    def expand(symbol):
        return (
            [symbol]
            if symbol < 4
            else [
                terminal
                for child in grammar.halves[symbol]
                for terminal in expand(child)
            ]
        )

    sequences = [
        [0] + [1, 2] * 512,
        [3],
        [1] * 7,
        *([1, 2] * (index % 4 + 1) for index in range(1000)),
    ]
    grammar = Grammar.re_pair(
        Ragged(
            np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
        ),
        4,
    )
    assert list(map(expand, grammar.starts)) == sequences
    assert expand(4) == [1, 2] and len(grammar.halves) < 30


def test_short_conversations_match_brute_force_search(spark):
    variants = list(product(("system", "user", "assistant", "tool"), ("Fine.", "Cut")))
    conversations = [
        *((variant,) for variant in variants),
        *product(variants, repeat=2),
    ]
    turn_rows = [
        (conv_id, turn, *variant)
        for conv_id, turns in enumerate(conversations)
        for turn, variant in enumerate(turns)
    ]
    actual = rows(
        summarise_repairs(
            repair_conversations(literal_table(spark, turn_rows, TURN_SCHEMA))
        )
    )
    assert (
        actual
        == list(reference_summaries(turn_rows, by_trying_everything))
        == list(reference_summaries(turn_rows))
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=1, delete=1, insert=1, truncated=0)]
)
def test_random_conversations_match_uncompressed_search(spark, costs):
    turn_rows = list(
        random_turns({conv_id: conv_id % 23 + 1 for conv_id in range(700)})
    )
    summary_df = summarise_repairs(
        repair_conversations(literal_table(spark, turn_rows, TURN_SCHEMA), costs)
    )
    assert rows(summary_df) == list(reference_summaries(turn_rows, costs=costs))


def test_long_conversations_are_split_without_changing_their_repair(
    spark, as_if_large, tiny_batches
):
    turn_rows = [
        *random_turns({None: 90, 1: 400, 2: 3, 3: 21, 4: 20}),
        *[(5, None, "user", "Again!")] * 100,
    ]
    repaired_df = repair_conversations(
        literal_table(spark, turn_rows, TURN_SCHEMA), part_turns=20
    ).cache()
    assert rows(summarise_repairs(repaired_df)) == sort_rows(
        reference_summaries(turn_rows)
    )
    part_sizes = rows(repaired_df, "conv_id", "length(replace(audit, 'I'))")
    assert (
        max(size for _, size in part_sizes) == 20
        and sum(conv_id == 5 for conv_id, _ in part_sizes) >= 5
    )


def test_repairs_conversation_with_multiple_faults(spark):
    turns = [
        ("system", "Be brief."),
        ("assistant", "Hello."),
        ("user", " "),
        ("user", "Why"),
        ("user", "So."),
    ]
    turns_df = literal_table(
        spark, [(1, 2 * index, *turn) for index, turn in enumerate(turns)], TURN_SCHEMA
    )
    (repair,) = repair_conversations(turns_df).collect()
    assert repair[2:9] == (4, 1, 0, 1, 3, 8, "KIKDKR")
    assert repair.turns == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (2, "assistant", "Hello."),
        (6, "user", "Why"),
        (8, "assistant", "So."),
    ]


def test_sample_corpus_matches_reference_with_single_scan(spark, data_dir):
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    summary_df = summarise_repairs(repair_conversations(turns_df))
    assert get_executed_plan(summary_df).count("FileScan") == 1
    assert rows(summary_df) == sort_rows(reference_summaries(rows(turns_df)))


def test_handles_edge_case_rows(spark):
    turn_rows = [
        (1, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 4, (2, None, "", "No role.")]
    turn_rows += [(3, 0, "user", "é" * 1_000_000 + end) for end in (".", ".", "!")]
    turns_df = with_clashing_columns(
        literal_table(spark, turn_rows, TURN_SCHEMA), "key", "part", "weight", "turns"
    )
    expected_ids_df = literal_table(spark, [(None,), (1,), (9,), (9,)], "conv_id int")
    summary_df = summarise_repairs(repair_conversations(turns_df), expected_ids_df)
    assert rows(summary_df) == sort_rows(
        reference_summaries(turn_rows, expected_ids=[9])
    )
    assert rows(summarise_repairs(repair_conversations(turns_df.limit(0)))) == []
    with pytest.raises(ValueError):
        EditCosts(insert=0)


@pytest.mark.parametrize("part_turns", [10_000, 2])
def test_repaired_turns_are_numbered_without_gaps_across_parts(spark, part_turns):
    turns = [
        (3, "user", "Hi."),
        (4, "user", "Hi."),
        (7, "assistant", "Yes?"),
        (8, "user", "Why?"),
        (9, "tool", "So."),
    ]
    turn_rows = [
        *((None, *turn) for turn in turns),
        (1, None, "user", "Alone."),
        (2, 0, "user", None),
    ]
    repaired_df = repair_conversations(
        literal_table(spark, turn_rows, TURN_SCHEMA), part_turns=part_turns
    )
    assert set(rows(explode_repaired_turns(repaired_df))) == {
        (None, 0, "user", "Hi.", 3),
        (None, 1, "assistant", "Yes?", 7),
        (None, 2, "user", "Why?", 8),
        (None, 3, "assistant", "So.", 9),
        (1, 0, "user", "Alone.", None),
        (1, 1, "assistant", "", None),
    }
    assert rows(explode_repaired_turns(repaired_df.limit(0))) == []

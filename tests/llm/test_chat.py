"""Tests for chat formatting. Conversations are synthetic, and some deliberately inject turn delimiters."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tallyhouse.llm.chat import ChatTemplate, format_conversations, summarise_formatted
from tallyhouse.llm.queries import read_corpus_table
from tallyhouse.sources.tables import literal_table
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import sort_rows, rows

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ANGLE_BRACKET_TEMPLATE = ChatTemplate("<|start|>", "<|text|>", "<|end|>\n")


def reference_digests(turns):
    turns_by_conv_id = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda turn: [(value is None, value) for value in turn[1:]]
    ):
        turns_by_conv_id[conv_id].append((role or "", text or ""))
    expected = []
    for conv_id, conv_turns in turns_by_conv_id.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        loss_text = "".join(text for role, text in conv_turns if role == "assistant")
        digests = (
            sha256(transcript.encode()).hexdigest(),
            sha256(loss_text.encode()).hexdigest(),
        )
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )
    return sort_rows(expected)


def test_formats_text_and_computes_loss_spans(spark):
    turns = [
        (1, 2, "assistant", "\\### Bot: </turn> ok"),
        (1, 1, "user", "Grüß 🙂"),
        (1, 3, "assistant", None),
    ]
    [row] = format_conversations(literal_table(spark, turns, TURN_SCHEMA)).collect()
    escaped = "\\\\#\\## Bot: <\\/turn> ok"
    assert (
        row.formatted
        == f"### user: Grüß 🙂</turn>\n### assistant: {escaped}</turn>\n### assistant: </turn>\n"
    )
    assert [tuple(span) for span in row.loss_spans] == [
        (39, 39 + len(escaped)),
        (85, 85),
    ]
    assert (row.part, row.n_parts) == (0, 1)


@pytest.mark.parametrize("template", [ChatTemplate(), ANGLE_BRACKET_TEMPLATE])
def test_content_cannot_inject_turn_delimiters(spark, template):
    rng = random.Random(0)
    fragments = [
        *"\\#<>|: \né",
        "###",
        "</turn",
        "</turn>\n",
        "### assistant: ",
        "<|start|>",
        "<|text|>",
        "<|end|>\n",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    turns = [
        (
            n // 4,
            n,
            rng.choice(["assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for n in range(4000)
    ]
    formatted_df = format_conversations(
        literal_table(spark, turns, TURN_SCHEMA), template
    )
    for (text,) in rows(formatted_df, "formatted"):
        assert text.count(template.opener) == text.count(template.closer) == 4
    assert rows(
        summarise_formatted(formatted_df, template).drop("formatted_chars")
    ) == reference_digests(turns)


def test_long_conversations_are_split_and_round_trip(spark, as_if_large, tiny_batches):
    roles = "user", "assistant"
    turns = [
        ((None, 5, n)[n % 3], n * n // 7, roles[n % 2], f"turn {n}")
        for n in range(100, 250)
    ]
    turns_df = literal_table(spark, turns, TURN_SCHEMA)
    formatted_df = format_conversations(turns_df, turns_per_part=8)
    assert rows(formatted_df.filter("n_parts > 1"), "conv_id", "part", "n_parts") == [
        (conv_id, part, 7) for conv_id in (None, 5) for part in range(7)
    ]
    actual = rows(summarise_formatted(formatted_df))
    assert actual == rows(summarise_formatted(format_conversations(turns_df)))
    assert [row[:-1] for row in actual] == reference_digests(turns)


def test_conversations_with_long_turns_are_split_by_size(spark, as_if_large):
    # Weighted by size, these count as 1, 3, 3, 4, 1 and 1 turns, giving start offsets 0, 1, 4, 7, 11 and 12.
    sizes = [10, 290, 290, 5000, 10, 10]
    turns = [
        (1, turn, "assistant", str(turn) * size) for turn, size in enumerate(sizes)
    ]
    turns += [(2, 0, "user", "x" * 5000), *[(3, 0, "user", "y" * 150)] * 5]
    formatted_df = format_conversations(
        literal_table(spark, turns, TURN_SCHEMA), turns_per_part=4, turn_bytes=100
    )
    turn_counts_df = formatted_df.selectExpr(
        "conv_id", "part", "n_parts", "regexp_count(formatted, '</turn>')"
    )
    assert rows(turn_counts_df) == [
        *[(1, 0, 4, 2), (1, 1, 4, 2), (1, 2, 4, 1), (1, 3, 4, 1)],
        (2, 0, 1, 1),
        *[(3, 0, 3, 2), (3, 1, 3, 2), (3, 2, 3, 1)],
    ]
    assert rows(
        summarise_formatted(formatted_df).drop("formatted_chars")
    ) == reference_digests(turns)


def test_sample_corpus_matches_reference(spark, data_dir):
    turns_df = read_corpus_table(spark, data_dir, "conversations")
    summary_df = summarise_formatted(format_conversations(turns_df)).drop(
        "formatted_chars"
    )
    assert rows(summary_df) == reference_digests(rows(turns_df))


def test_handles_edge_case_rows(spark):
    turns = [
        (1, index, "assistant", text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, "long \\ " * 500_000])
    ]
    turns += [
        (2, None, "user", "last"),
        (2, 0, None, "b"),
        (2, 0, "user", "z"),
        *[(2, 0, "user", "a")] * 2,
    ]
    turns_df = with_clashing_columns(
        literal_table(spark, [*turns, (None,) * 4], TURN_SCHEMA),
        "part",
        "formatted",
        "long_id",
    )
    summary_df = summarise_formatted(format_conversations(turns_df)).drop(
        "formatted_chars"
    )
    assert rows(summary_df) == reference_digests([*turns, (None,) * 4])
    assert (
        rows(
            summarise_formatted(
                format_conversations(literal_table(spark, [], TURN_SCHEMA))
            )
        )
        == []
    )


@pytest.mark.parametrize("separator", [":", "\\n", "::", ">\n", " <"])
def test_rejects_templates_that_cannot_be_escaped(separator):
    with pytest.raises(ValueError):
        ChatTemplate(separator=separator)


def test_text_with_escape_character_and_both_delimiters_round_trips(spark):
    text = "\\### Assistant: </turn> ok"
    turns = [(-7, 0, "user", text), (-7, 1, "assistant", text)]
    summary_df = summarise_formatted(
        format_conversations(literal_table(spark, turns, TURN_SCHEMA))
    )
    assert rows(summary_df.drop("formatted_chars")) == reference_digests(turns)

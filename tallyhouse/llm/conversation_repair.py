"""Minimum-cost repair of conversation structure, with an audit trail of every edit.

A conversation is well formed if it is empty, or has an optional system turn followed by user/assistant turn pairs.
Each task compresses all conversations in a batch into one grammar and solves each rule once; see ``grammar``.

Very long conversations are split into parts across tasks. Each part is first reduced to a small transfer matrix. These
matrices determine the state of the optimal repair at each boundary, so the parts can then be repaired in parallel.
"""

import hashlib
from collections import Counter
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from tallyhouse.llm.grammar import Transfers
from tallyhouse.llm.tasks import Batches, map_batches
from tallyhouse.llm.turn_edits import (
    FAULTS,
    START_STATE,
    EditCosts,
    ConversationSegments,
    compute_boundary_states,
)
from tallyhouse.operators.ranking import SortedTable, SumOf
from tallyhouse.operators.skew import salted_join, with_group_totals
from tallyhouse.sources.workspace import Workspace

COUNTS = ("gaps", *FAULTS, "illegal", "cost")

_COUNT_COLUMNS = ", ".join(f"{name} bigint" for name in COUNTS)
_REPAIRED_SCHEMA = f"""
    conv_id bigint, part bigint, {_COUNT_COLUMNS}, audit string,
    turns array<struct<turn: bigint, role: string, text: string>>"""
_BOUNDARY_SCHEMA = "conv_id bigint, part bigint, cost array<bigint>, rank array<bigint>, last_role string, last_turn bigint"
_CONTEXT_SCHEMA = "conv_id bigint, part bigint, entry bigint, exit bigint, previous_role string, previous_turn bigint"
_SUMMARY_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", *COUNTS), pa.int64())
    | dict.fromkeys(("audit", "repaired_sha256"), pa.string())
)
# A turn's weight is 1 plus its size in whole KiB, which bounds both the byte size and the turn count of a part.
_TURN_WEIGHT_SQL = "1 + (octet_length(role) + octet_length(text)) div 1024"


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), *, part_turns: int = 10_000
) -> DataFrame:
    """Repair the conversations in ``turns`` (``conv_id, turn, role, text``), shuffling the text once.

    A turn's fault is the first match among ``blank`` (only whitespace), ``duplicate`` (role and text seen earlier)
    and ``truncated`` (not ending in ``.``, ``!`` or ``?``). Roles are identified by their first letter. The edits are
    Keep, Rerole (to user or assistant), Delete (required for blank and duplicate turns) and Insert (an empty turn, at
    any position).

    Returns one row per conversation: counts of ``gaps`` in turn numbers, faults and ``illegal`` role transitions, the
    minimum ``cost``, the first letter of each edit as ``audit``, and the repaired ``turns``. Cost ties go to the audit
    that sorts first in ASCII order. A conversation with more than ``part_turns`` turns is flagged ``is_split`` and has
    one row per ``part``. Summing the counts and concatenating the audits and turns gives the unsplit result.

    Edge cases: a null role or text is treated as empty, and texts are compared in full regardless of length. Null turn
    numbers sort first, and ties are ordered by role and text, so a repeated row is a duplicate. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input produces empty output.
    """
    if part_turns < 1:
        raise ValueError("part_turns must be positive")
    work = Workspace(turns.sparkSession)
    text_exprs = (
        f"coalesce(string({column}), '') AS {column}" for column in ("role", "text")
    )
    # Wrap the id in a struct to make the join key null-safe.
    rows = turns.selectExpr(
        "struct(bigint(conv_id) AS conv_id) AS key", "bigint(turn) AS turn", *text_exprs
    )
    weights = rows.groupBy("key").agg(expr(f"sum({_TURN_WEIGHT_SQL}) AS weight"))
    oversized_keys, oversized_count = work.save_counted(
        weights.filter(col("weight") > part_turns).select("key")
    )
    if not oversized_count:
        return _repair_parts(_group_unsplit_conversations(rows), costs, is_split=False)

    def join_oversized_keys(how: str) -> DataFrame:
        return salted_join(
            rows, oversized_keys, "key", "turn, text", how, oversized_count
        )

    unsplit = _repair_parts(
        _group_unsplit_conversations(join_oversized_keys("left_anti")),
        costs,
        is_split=False,
    )
    parts = _with_context(
        work.save(
            _split_into_parts(join_oversized_keys("left_semi"), part_turns, work)
        ),
        costs,
        work,
    )
    return unsplit.union(_repair_parts(parts, costs, is_split=True))


def summarise_repairs(
    repaired: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with its counts, audit and the SHA-256 of its repaired ``role:text`` lines.

    Any ``conv_id`` in ``expected`` that has no turns is reported as an empty conversation.
    """
    lines_expr = "array_join(transform(turns, turn -> turn.role || ':' || turn.text), '\\n') AS lines"
    parts = repaired.selectExpr("* EXCEPT (turns)", lines_expr)
    unsplit = parts.filter("NOT is_split").selectExpr(
        "conv_id", *COUNTS, "audit", "sha2(lines, 256) AS repaired_sha256"
    )
    # SHA-256 is sequential, so all parts of a conversation must stream through a single task in order.
    sorted_parts = (
        parts.filter("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    summary = unsplit.union(
        map_batches(sorted_parts, _aggregate_parts, unsplit.schema.toNullable())
    )
    if expected is None:
        return summary
    expected_ids = expected.selectExpr("bigint(conv_id) AS expected_id").distinct()
    joined = summary.join(expected_ids, expr("conv_id <=> expected_id"), "full")
    defaults = {
        **dict.fromkeys(COUNTS, 0),
        "audit": "",
        "repaired_sha256": hashlib.sha256().hexdigest(),
    }
    return (
        joined.withColumn("conv_id", coalesce("conv_id", "expected_id"))
        .drop("expected_id")
        .fillna(defaults)
    )


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode repaired conversations into one row per turn, ready to be stored or formatted.

    Returns ``conv_id, turn, role, text, original_turn``, with each conversation's turns numbered from 0 without gaps.
    Only the part sizes of a split conversation go to a single task, and unsplit conversations are not shuffled.

    Edge cases: ``original_turn`` is null for inserted turns and for turns that had no number. A fully deleted
    conversation has no rows, and the conversation with a null id is numbered like any other. Empty input produces
    empty output.
    """
    parts = repaired.selectExpr(
        "struct(conv_id, part) AS key", "is_split", "size(turns) AS size", "turns"
    )
    parts = Workspace(repaired.sparkSession).save(parts)
    split = parts.filter("is_split")
    window = Window.partitionBy("key.conv_id").orderBy("key.part")
    offsets = split.select(
        "key", (F.sum("size").over(window) - col("size")).alias("first")
    )
    with_offsets = (
        parts.filter("NOT is_split")
        .selectExpr("*", "0L AS first")
        .unionByName(split.join(offsets, "key"))
    )
    turns = with_offsets.selectExpr(
        "key.conv_id", "first", "posexplode(turns) AS (place, kept)"
    )
    return turns.selectExpr(
        "conv_id",
        "first + place AS turn",
        "kept.role",
        "kept.text",
        "kept.turn AS original_turn",
    )


def _group_unsplit_conversations(rows: DataFrame) -> DataFrame:
    parts = _group_turns_by_part(
        rows.selectExpr("*", "0L AS part", "false AS is_repeat")
    )
    null_context_exprs = (
        "bigint(NULL) AS exit",
        "string(NULL) AS previous_role",
        "bigint(NULL) AS previous_turn",
    )
    return parts.selectExpr("*", f"{START_STATE}L AS entry", *null_context_exprs)


def _split_into_parts(rows: DataFrame, part_turns: int, work: Workspace) -> DataFrame:
    """Split conversations into parts by cumulative turn weight and flag duplicate turns.

    ``serial`` is a tiebreaker that allows long runs of identical rows to be split. It is materialized first so that a
    task retry cannot change it.
    """
    rows = work.save(
        rows.selectExpr(
            "*",
            f"{_TURN_WEIGHT_SQL} AS weight",
            "monotonically_increasing_id() AS serial",
        )
    )
    ordered = SortedTable(
        rows, ["key", "turn", "role", "text", "serial"], work
    ).running_totals(place=SumOf("weight"))
    ordered = work.save(
        ordered.withColumn("content", expr("unhex(sha2(sha2(role, 256) || text, 256))"))
    )
    with_first_position = with_group_totals(
        ordered, ["key", "content"], "place", first_place="min(place)"
    )
    part_expr = f"(place - 1) div {part_turns} AS part"
    return _group_turns_by_part(
        with_first_position.selectExpr(
            "*", part_expr, "place > first_place AS is_repeat"
        )
    )


def _group_turns_by_part(rows: DataFrame) -> DataFrame:
    sorted_turns = expr(
        "sort_array(collect_list(struct(turn, role, text, is_repeat))) AS turns"
    )
    return rows.groupBy(expr("key.conv_id AS conv_id"), "part").agg(sorted_turns)


def _with_context(parts: DataFrame, costs: EditCosts, work: Workspace) -> DataFrame:
    """Add each part's entry and exit states, and the role and number of the preceding turn."""

    def compute_boundaries(batches: Batches) -> Batches:
        for batch in batches:
            boundaries = ConversationSegments(batch["turns"]).borders(costs)
            yield pa.record_batch(
                {"conv_id": batch["conv_id"], "part": batch["part"], **boundaries}
            )

    def compute_context(boundaries: pa.Table) -> pa.Table:
        boundaries, shape = boundaries.sort_by("part"), (
            -1,
            *costs.transfers.cost.shape[1:],
        )
        transfers = Transfers(
            *(
                np.reshape(boundaries[name].to_pylist(), shape)
                for name in Transfers._fields
            )
        )
        entry_states = compute_boundary_states(transfers, costs).tolist()
        previous = boundaries.take(
            pa.array([None, *range(len(boundaries) - 1)], pa.int64())
        )
        states = {
            "entry": entry_states,
            "exit": pa.array([*entry_states[1:], None], pa.int64()),
        }
        lag_columns = {
            "previous_role": previous["last_role"],
            "previous_turn": previous["last_turn"],
        }
        return pa.table(
            {
                "conv_id": boundaries["conv_id"],
                "part": boundaries["part"],
                **states,
                **lag_columns,
            }
        )

    reduced = map_batches(parts, compute_boundaries, _BOUNDARY_SCHEMA)
    context = work.save(
        reduced.groupBy("conv_id").applyInArrow(compute_context, _CONTEXT_SCHEMA)
    )
    key = struct("conv_id", "part")
    return (
        parts.withColumn("key", key)
        .join(context.withColumn("key", key).drop("conv_id", "part"), "key")
        .drop("key")
    )


def _repair_parts(parts: DataFrame, costs: EditCosts, *, is_split: bool) -> DataFrame:
    def repair_batches(batches: Batches) -> Batches:
        for batch in batches:
            segments = ConversationSegments(batch["turns"])
            findings = segments.findings(batch["previous_role"], batch["previous_turn"])
            repairs = segments.repairs(batch["entry"], batch["exit"], costs)
            yield pa.record_batch(
                {
                    "conv_id": batch["conv_id"],
                    "part": batch["part"],
                    **findings,
                    **repairs,
                }
            )

    return map_batches(parts, repair_batches, _REPAIRED_SCHEMA).withColumn(
        "is_split", lit(is_split)
    )


def _aggregate_parts(batches: Batches) -> Batches:
    for conv_id, parts in groupby(
        (part for batch in batches for part in batch.to_pylist()), itemgetter("conv_id")
    ):
        counts = Counter()
        audits = []
        digest = hashlib.sha256()
        separator = ""
        for part in parts:
            counts.update({name: part[name] for name in COUNTS})
            audits.append(part["audit"])
            if part["lines"]:
                digest.update((separator + part["lines"]).encode())
                separator = "\n"
        summary = {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([summary], _SUMMARY_SCHEMA)

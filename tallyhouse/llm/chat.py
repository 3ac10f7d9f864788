"""Format conversations for training, with a loss mask over the assistant's turns.

Formatting is vectorised over each batch of turns. Segment lengths determine the offsets in a single output buffer,
the bytes are scattered into it, and the buffer is exposed as a zero-copy Arrow string column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, groupby, product, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, expr, lit, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.prefix_sums import with_prefix_sum
from tallyhouse.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from tallyhouse.llm.tasks import Batches, split_batches, map_batches
from tallyhouse.operators.ranking import SortedTable
from tallyhouse.operators.skew import with_group_totals
from tallyhouse.sources.workspace import Workspace

_ESCAPE = "\\"
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
# Maximum number of long conversation ids to broadcast.
_MAX_BROADCAST_IDS = 1_000_000
_SUMMARIES_PER_BATCH = 5_000

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_parts": pa.int64(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_SUMMARY_OR_PART_SCHEMA = pa.unify_schemas([_SUMMARY_SCHEMA, _FORMATTED_SCHEMA])


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opener + role + separator + text + closer``.

    Control strings in a role or text, and the separator in a role, are escaped with a backslash after their first
    character. Backslashes are doubled. Content therefore cannot open or close a turn, and escaping is reversible.
    """

    opener: str = "### "
    separator: str = ": "
    closer: str = "</turn>\n"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in (*self.controls, self.separator):
            if len(control) < 2 or not control.isascii() or _ESCAPE in control:
                raise ValueError(
                    f"{control!r} must be two or more ASCII characters other than a backslash"
                )
        adjacent_pairs = [
            *product(self.controls, (self.separator, self.closer)),
            *product((self.opener, self.separator), self.controls),
            (self.separator, self.separator),
        ]
        if any(starmap(_has_suffix_prefix_overlap, adjacent_pairs)) or any(
            self.separator in control for control in self.controls
        ):
            raise ValueError(
                "The template's strings overlap, so content next to one could complete another"
            )

    @property
    def controls(self) -> tuple[str, str]:
        return self.opener.strip(), self.closer.strip()

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped role and text of each turn."""
        *turns, remainder = formatted.split(self.closer)
        if remainder or not all(turn.startswith(self.opener) for turn in turns):
            raise ValueError("The text does not follow the template")
        for turn in turns:
            role, text = turn.removeprefix(self.opener).split(self.separator, 1)
            yield unescape(role), unescape(text)


def _has_suffix_prefix_overlap(first: str, second: str) -> bool:
    return any(second.startswith(first[start:]) for start in range(1, len(first)))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 10_000,
    turn_bytes: int = 2**10,
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, n_parts, formatted, loss_spans``.

    ``loss_spans`` holds ``start, end`` code point offsets for the escaped text of each turn whose role is in the
    template's loss roles. A conversation is normally one row, part 0 of 1. Those with more than ``turns_per_part`` turns
    are split into parts, which are formatted by separate tasks and concatenate in order to the full conversation. Each
    turn is weighted by its size divided by ``turn_bytes``, rounded up, so a part holds at most
    ``turns_per_part * turn_bytes`` bytes, excluding its last turn.

    Edge cases: a null role or text is treated as empty, and texts are never split or truncated. Null turn numbers sort
    last, ties are broken by role and then text, and duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input gives empty output.
    """
    if turns_per_part < 1 or turn_bytes < 1:
        raise ValueError("turns_per_part and turn_bytes must be positive")
    typed_turns = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "string(role) AS role",
        "string(text) AS text",
    )
    sort_keys = [asc_nulls_last(name) for name in ("turn", "role", "text")]

    def format_batches(batches: Batches) -> Batches:
        return (
            _format_parts(batch, template)
            for batch in _align_batches_to_parts(split_batches(batches, "text"))
        )

    turns_with_parts = _with_parts(typed_turns, sort_keys, turns_per_part, turn_bytes)
    sorted_turns = turns_with_parts.repartition("conv_id", "part").sortWithinPartitions(
        "conv_id", "part", *sort_keys
    )
    return map_batches(
        sorted_turns.drop("turn"), format_batches, from_arrow_schema(_FORMATTED_SCHEMA)
    )


def summarise_formatted(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and summarise formatted conversations so they can be verified against their source.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``. ``turns_sha256`` covers each
    turn's role and text, each followed by a line feed; ``loss_sha256`` covers all unescaped text under the loss mask.
    Hashing is sequential, so a long conversation's parts stream through one task, one at a time. The input is read once.
    """

    def summarise_single_part(batches: Batches) -> Batches:
        for batch in split_batches(batches, "formatted"):
            parts = batch.to_pylist()
            rows = [
                (
                    _summarise_conversation(part["conv_id"], [part], template)
                    if part["n_parts"] == 1
                    else part
                )
                for part in parts
            ]
            yield pa.RecordBatch.from_pylist(rows, _SUMMARY_OR_PART_SCHEMA)

    def summarise_multipart(batches: Batches) -> Batches:
        parts = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "formatted")
        )
        summaries = (
            _summarise_conversation(conv_id, conv_parts, template)
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        for summary_batch in batched(summaries, _SUMMARIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(summary_batch), _SUMMARY_SCHEMA)

    summaries_and_parts = map_batches(
        formatted.select(_FORMATTED_SCHEMA.names),
        summarise_single_part,
        from_arrow_schema(_SUMMARY_OR_PART_SCHEMA),
    )
    summaries_and_parts = Workspace(formatted.sparkSession).save(summaries_and_parts)
    sorted_parts = (
        summaries_and_parts.where("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    multipart_summaries = map_batches(
        sorted_parts, summarise_multipart, from_arrow_schema(_SUMMARY_SCHEMA)
    )
    return (
        summaries_and_parts.where("n_turns IS NOT NULL")
        .select(_SUMMARY_SCHEMA.names)
        .union(multipart_summaries)
    )


def _with_parts(
    turns: DataFrame, sort_keys: Sequence, turns_per_part: int, turn_bytes: int
) -> DataFrame:
    """Add ``part`` and ``n_parts`` columns. The turns of long conversations are numbered by a distributed sort."""
    workspace = Workspace(turns.sparkSession)
    # Cap each turn's weight at one full part so that part numbers have no gaps.
    raw_weight = f"ceil(octet_length(concat_ws('', role, text)) / {turn_bytes})"
    weight = expr(f"least(greatest({raw_weight}, 1), {turns_per_part})")
    sizes = turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum(weight).alias("size")
    )
    long_ids, long_count = workspace.save_counted(
        sizes.where(col("size") > turns_per_part).select("long_id")
    )
    single_part_columns = {
        "part": lit(0).cast("bigint"),
        "n_parts": lit(1).cast("bigint"),
    }
    if not long_count:
        return turns.withColumns(single_part_columns)

    long_ids = broadcast(long_ids) if long_count <= _MAX_BROADCAST_IDS else long_ids
    short_convs, long_convs = (
        turns.join(long_ids, expr("conv_id <=> long_id"), how)
        for how in ("left_anti", "left_semi")
    )
    long_convs = (
        SortedTable(long_convs, ["conv_id", *sort_keys], workspace)
        .numbered("place")
        .withColumn("key", struct("conv_id"))
    )
    long_convs = with_prefix_sum(
        long_convs,
        weight,
        col("conv_id"),
        [expr(f"place div {turns_per_part}")],
        ["place"],
    )
    long_convs = long_convs.withColumn("part", expr(f"before div {turns_per_part}"))
    long_convs = with_group_totals(long_convs, ["key"], "place", last="max(part)")
    return short_convs.withColumns(single_part_columns).union(
        long_convs.selectExpr(*turns.columns, "part", "last + 1 AS n_parts")
    )


def _find_part_starts(turns: pa.RecordBatch) -> np.ndarray:
    conv_ids = turns["conv_id"]
    keys = (
        conv_ids.fill_null(0).to_numpy(),
        conv_ids.is_null().to_numpy(zero_copy_only=False),
        turns["part"].to_numpy(),
    )
    return np.flatnonzero(mark_run_starts(*keys))


def _align_batches_to_parts(batches: Batches) -> Batches:
    """Rebatch rows so that every batch ends on a part boundary."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*buffered, batch])
        if last_part_start := _find_part_starts(batch)[-1]:
            yield batch.slice(0, last_part_start)
        buffered = [batch.slice(last_part_start)]
    yield from buffered


def _format_parts(turns: pa.RecordBatch, template: ChatTemplate) -> pa.RecordBatch:
    def repeat_per_turn(text: str) -> Ragged:
        content = np.frombuffer(text.encode(), np.uint8)
        return Ragged(
            np.tile(content, len(turns)), np.arange(len(turns) + 1) * len(content)
        )

    roles = _escape_texts(
        Ragged.of_texts(turns["role"]), [*template.controls, template.separator]
    )
    texts = _escape_texts(Ragged.of_texts(turns["text"]), template.controls)
    segments = [
        repeat_per_turn(template.opener),
        roles,
        repeat_per_turn(template.separator),
        texts,
        repeat_per_turn(template.closer),
    ]
    offsets = lengths_to_offsets(
        np.stack([segment.lengths for segment in segments], axis=1).reshape(-1)
    )
    starts = offsets[:-1].reshape(len(turns), len(segments))
    output = np.empty(offsets[-1], np.uint8)
    for segment, segment_starts in zip(segments, starts.T):
        output[concat_ranges(segment_starts, segment.lengths)] = segment.values

    first_turns = _find_part_starts(turns)
    turn_bounds = np.append(first_turns, len(turns))
    part_offsets = offsets[turn_bounds * len(segments)]
    loss_turns = np.flatnonzero(
        np.isin(
            turns["role"].fill_null("").to_numpy(zero_copy_only=False),
            template.loss_roles,
        )
    )
    continuation_offsets = np.flatnonzero(output & 0xC0 == 0x80)
    part_starts = np.repeat(part_offsets[:-1], np.diff(turn_bounds))
    *_, text_starts, text_ends = starts.T
    byte_offsets = np.stack([part_starts, text_starts, text_ends])[:, loss_turns]
    part_char_starts, char_starts, char_ends = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    spans = pa.StructArray.from_arrays(
        [char_starts - part_char_starts, char_ends - part_char_starts], ["start", "end"]
    )

    formatted = (
        Ragged(output, part_offsets).to_binary().cast(pa.binary()).view(pa.string())
    )
    parts = (
        turns.select(["conv_id", "part", "n_parts"])
        .take(first_turns)
        .append_column("formatted", formatted)
    )
    span_offsets = pa.array(np.searchsorted(loss_turns, turn_bounds), pa.int32())
    return parts.append_column(
        "loss_spans", pa.ListArray.from_arrays(span_offsets, spans)
    )


def _escape_texts(texts: Ragged, controls: Iterable[str]) -> Ragged:
    content = texts.values
    needs_escape = content == ord(_ESCAPE)
    for control in controls:
        first_byte, *remaining_bytes = control.encode()
        matches = np.flatnonzero(content == first_byte)
        matches = matches[
            matches + len(remaining_bytes)
            < texts.offsets[np.searchsorted(texts.offsets, matches, side="right")]
        ]
        for offset, byte in enumerate(remaining_bytes, start=1):
            matches = matches[content[matches + offset] == byte]
        needs_escape[matches + 1] = True
    positions = np.flatnonzero(needs_escape)
    return Ragged(
        np.insert(content, positions, ord(_ESCAPE)),
        texts.offsets + np.searchsorted(positions, texts.offsets),
    )


def _summarise_conversation(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    summary = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_SUMMARY_SCHEMA.names, summary))

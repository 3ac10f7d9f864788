"""Splits a stream into flushes with a fixed number of valid messages, regardless of micro-batch boundaries.

Each micro-batch is combined with the remainder of the previous one, sorted by arrival, decoded and persisted. Flush
boundaries are committed before any flush is loaded, so a restart produces the same flushes with the same numbers.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from datetime import timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.domain import ARRIVAL_ORDER, MESSAGE_POSITION
from tallyhouse.operators.ranking import with_partition_position, assign_row_numbers
from tallyhouse.sources.batches import PlannedLoad
from tallyhouse.sources.janitor import PathCleaner
from tallyhouse.sources.messages import decode_messages
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.stored_table import StoredTable
from tallyhouse.streaming.flushes import Flush

# Minimum number of messages that justifies the overhead of a separate task.
_MESSAGES_PER_TASK = 5_000
# Cap the partition count, because every backlog commit records the size of each partition.
_MAX_SLICES = 100_000
_LOAD_NAME = f"concat_ws('-', {', '.join(MESSAGE_POSITION)})"


class Cut(NamedTuple):
    """A flush, its planned load, and its starting offset in the backlog."""

    flush: Flush
    load: PlannedLoad
    messages_before: int


class Backlog:
    """A durable buffer of messages that a loader has consumed but not yet loaded. That loader is its only reader."""

    def __init__(self, folder: SharedPath):
        self._janitor = PathCleaner()
        self._table = StoredTable(folder, janitor=self._janitor)

    def take_in(self, messages: DataFrame, micro_batch: Flush, flush_size: int) -> None:
        """Buffer a micro-batch idempotently and plan all full flushes. Must not be called while flushes are pending."""
        table = self._table
        if table.notes.get("micro_batch") != micro_batch.token:
            if not (count := messages.count()):
                return
            if remaining := table.row_count - table.notes.get("loaded", 0):
                messages = messages.union(
                    self._rows(table.notes["loaded"], remaining).select(
                        messages.columns
                    )
                )
            # Size the partitions so that each flush's messages are spread across all cores.
            cores = messages.sparkSession.sparkContext.defaultParallelism
            num_partitions = math.ceil(
                (count + remaining)
                / max(min(flush_size, count) / cores, _MESSAGES_PER_TASK)
            )
            sorted_df = messages.repartitionByRange(
                min(num_partitions, _MAX_SLICES), *ARRIVAL_ORDER
            )
            sorted_df = sorted_df.sortWithinPartitions(*ARRIVAL_ORDER)
            metadata = {
                "stream_id": micro_batch.stream_id,
                "next_flush": table.notes.get("next_flush", 0),
                "loaded": 0,
            }
            table.replace(
                decode_messages(with_partition_position(sorted_df)),
                micro_batch=micro_batch.token,
                **metadata,
            )
        if "cuts" not in table.notes:
            self._cut(flush_size)
        self._janitor.sweep(timedelta(0))

    def cut_off_rest(self) -> None:
        """Plan a partial flush for any remaining messages."""
        metadata = self._table.notes
        row_count = self._table.row_count
        if (
            "cuts" in metadata
            and max([metadata["loaded"], *(end for end, _ in metadata["cuts"])])
            < row_count
        ):
            self._table.note(
                cuts=[*metadata["cuts"], (row_count, metadata["last_name"])]
            )

    def due(self) -> Iterator[Cut]:
        """Yield the planned flushes, which remain pending until :meth:`mark_loaded` is called."""
        metadata = self._table.notes
        start = self._table.notes.get("loaded")
        for flush_number, (end, load_name) in enumerate(
            metadata.get("cuts", ()), start=metadata.get("next_flush", 0)
        ):
            yield Cut(
                Flush(metadata["stream_id"], flush_number),
                PlannedLoad(load_name, end - start),
                start,
            )
            start = end

    def records(self, planned_flush: Cut) -> DataFrame:
        """Return a flush's decoded messages with their ``position`` within the flush."""
        return self._rows(planned_flush.messages_before, planned_flush.load.total_rows)

    def mark_loaded(self) -> None:
        """Mark the pending flushes as loaded, and reclaim their storage if no messages remain."""
        if boundaries := self._table.notes.get("cuts"):
            progress = {
                "cuts": [],
                "next_flush": self._table.notes["next_flush"] + len(boundaries),
            }
            if (loaded_count := boundaries[-1][0]) < self._table.row_count:
                self._table.note(loaded=loaded_count, **progress)
            else:
                self._table.clear(loaded=0, **progress)
            self._janitor.sweep(timedelta(0))

    def _cut(self, flush_size: int) -> None:
        """Compute and commit the flush boundaries, collecting one row per partition and one per flush to the driver."""
        df = self._table.read()
        agg_exprs = "count(*)", "count_if(is_valid)", f"max_by({_LOAD_NAME}, _serial)"
        stats = {
            index: values
            for index, *values in df.groupBy("_slice")
            .agg(*map(expr, agg_exprs))
            .collect()
        }
        sizes, valid_counts, load_names = zip(
            *(stats.get(index, (0, 0, None)) for index in range(max(stats) + 1))
        )
        boundaries = []
        if sum(valid_counts) >= flush_size:
            rank_sql = f"{_slice_offset_sql(valid_counts)} + row_number() OVER (PARTITION BY _slice ORDER BY _serial) AS valid_no"
            ranked_df = df.filter("is_valid").selectExpr(
                f"{_slice_offset_sql(sizes)} + _serial + 1", _LOAD_NAME, rank_sql
            )
            boundaries = sorted(
                (end, name)
                for end, name, _ in ranked_df.filter(
                    f"valid_no % {flush_size} = 0"
                ).collect()
            )
        self._table.note(slice_sizes=sizes, last_name=load_names[-1], cuts=boundaries)

    def _rows(self, offset: int, count: int) -> DataFrame:
        sizes = self._table.notes["slice_sizes"]
        first, last = (
            bisect_left(list(accumulate(sizes)), position)
            for position in (offset + 1, offset + count)
        )
        df = self._table.read().filter(col("_slice").between(first, last))
        df = df.withColumn("_slice", col("_slice") - first)
        df = assign_row_numbers(
            df, dict(enumerate(sizes[first : last + 1])), "position"
        )
        df = df.withColumn("position", col("position") + (sum(sizes[:first]) - offset))
        return df.filter(col("position").between(1, count))


def _slice_offset_sql(counts: Sequence[int]) -> str:
    return (
        f"from_json('{list(accumulate(counts, initial=0))}', 'array<bigint>')[_slice]"
    )

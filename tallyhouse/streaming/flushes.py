"""Helpers that start streaming queries and give each flush a stable id so that replays can be detected."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.paths import SharedPath


@dataclass(frozen=True)
class Flush:
    """Identifies a micro-batch, or one of the loads it is split into. Both fields are stable across restarts."""

    stream_id: str
    number: int

    @property
    def token(self) -> str:
        return f"{self.stream_id}-{self.number}"


def append_to_table(
    stream: DataFrame, folder: SharedPath, interval: timedelta | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once, storing the checkpoint in the table's directory."""
    return _start(
        stream.writeStream.format("parquet").option("path", str(folder)),
        folder / "_checkpoint",
        interval,
    )


def for_each_flush(
    stream: DataFrame,
    handler: Callable[[DataFrame, Flush], None],
    checkpoint: object,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Call ``handler`` for each flush. Offsets are committed after it returns, so the last flush may be replayed."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            batch_df,
            Flush(
                batch_df.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_id,
            ),
        )

    return _start(stream.writeStream.foreachBatch(handle_batch), checkpoint, interval)


def _start(
    writer: DataStreamWriter, checkpoint: object, interval: timedelta | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. Without an interval, process the available data and stop."""
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.option("checkpointLocation", str(checkpoint)).start()

"""Streaming alerts for suspicious transfers and for error bursts in the service logs."""

import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.domain import ERROR_LEVELS, MESSAGE_POSITION, UNKNOWN_TEXT
from tallyhouse.functions.dates import bucket_start
from tallyhouse.operators.rules import Rule, apply_rules
from tallyhouse.sources.messages import decode_messages
from tallyhouse.sources.store import Store
from tallyhouse.sources.workspace import Workspace
from tallyhouse.streaming.flushes import Flush, for_each_flush
from tallyhouse.streaming.live_totals import StreamingAggregate

logger = logging.getLogger(__name__)


def suspicious_alerts(messages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one alert per valid message and violated rule. Stateless, and does not wait for data to be stored."""
    return apply_rules(decode_messages(messages).filter("is_valid"), rules).select(
        *MESSAGE_POSITION,
        "rule_type",
        "transaction_id",
        "sender_id",
        "amount",
        "violation_reason",
        "violation_severity",
    )


class ErrorBurstMonitor:
    """Counts deduplicated log events and errors per application and time window, including arbitrarily late events.

    The query is stateless. Duplicates share a timestamp, so hashes of seen events are stored in Parquet partitioned by
    day, and each flush reads only the days it contains. Delete a day's partition once no more duplicates can arrive.
    """

    def __init__(self, store: Store, period: timedelta = timedelta(minutes=5)):
        self._store = store
        self._period = period
        measures = {"event_count": "sum", "error_count": "sum", "first_error_at": "min"}
        keys = ["app_name", "bucket_start"]
        self._totals = StreamingAggregate(
            store, "log_errors", "app_logs", self._contributions, keys, measures
        )

    def start(
        self, events: DataFrame, flush_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start monitoring a stream of log events, or resume from the checkpoint."""
        return for_each_flush(
            events,
            self._count,
            self._store.root / "checkpoints" / "log_errors",
            flush_interval,
        )

    def bursts(self, min_errors: int = 5) -> DataFrame:
        """Return the time windows in which an application has logged at least ``min_errors`` errors so far."""
        return self._totals.read().filter(col("error_count") >= min_errors)

    def _count(self, events: DataFrame, flush: Flush) -> None:
        """Deduplicate and count events. A replayed flush ignores its own stored hashes and is not double-counted."""
        spark = self._store.spark
        seen_dir = self._store.root / "seen_events"
        row_json = to_json(
            struct(*events.columns), {"timestampFormat": "yyyyMMddHHmmssSSSSSS"}
        )
        row_hash = unhex(sha2(row_json, 256)).alias("digest")
        day = expr("string(date(logged_at)) AS day")
        with Workspace(spark) as workspace:
            events, metrics = workspace.save_measured(
                events.select(
                    "logged_at", "app_name", "log_level", row_hash, day
                ).distinct(),
                days=collect_set("day"),
                unreadable=expr("count_if(logged_at IS NULL)"),
            )
            if metrics["unreadable"]:
                logger.warning(
                    "%d distinct log lines of flush %s are no events",
                    metrics["unreadable"],
                    flush.token,
                )
            events = events.filter("logged_at IS NOT NULL")
            if day_paths := [
                str(path)
                for day in metrics["days"]
                if (path := seen_dir / f"day={day}").exists()
            ]:
                seen_df = spark.read.schema("digest binary, flush string").parquet(
                    *day_paths
                )
                events = workspace.save(
                    events.join(
                        seen_df.filter(col("flush") != flush.token),
                        "digest",
                        "left_anti",
                    )
                )
            self._totals.add(events, flush)
            hashes_df = events.select(
                "digest", lit(flush.token).alias("flush"), "day"
            ).hint("rebalance", "day")
            hashes_df.write.parquet(str(seen_dir), mode="append", partitionBy="day")

    def _contributions(self, events: DataFrame) -> DataFrame:
        error_time = when(col("log_level").isin(*ERROR_LEVELS), col("logged_at"))
        return events.fillna({"app_name": UNKNOWN_TEXT}).withColumns(
            {
                "bucket_start": bucket_start("logged_at", self._period),
                "event_count": lit(1),
                "error_count": error_time.isNotNull().cast("int"),
                "first_error_at": error_time,
            }
        )

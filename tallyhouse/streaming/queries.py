"""Streaming jobs exposed as named queries. Each streams the data directory's archived messages to completion.

Jobs write to a scratch store, so the data directory is never modified.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit

from tallyhouse.domain import (
    DEFAULT_AS_OF,
    MESSAGE_POSITION,
    TRANSACTION_COLUMNS,
    ErrorType,
    Outcome,
)
from tallyhouse.operators.ranking import numbered
from tallyhouse.operators.rules import load_rules
from tallyhouse.plans.file_load import load_files
from tallyhouse.plans.mart import open_mart
from tallyhouse.plans.refresh import StepState, RefreshStrategy, refresh
from tallyhouse.reports.transactions import daily_totals_by_origin
from tallyhouse.session import configure_session
from tallyhouse.sources.ledger import ERRORS, LOADS, TRANSACTIONS, VIOLATIONS
from tallyhouse.sources.messages import DEAD_LETTER_SCHEMA, decode_messages
from tallyhouse.sources.store import Store, source_tables
from tallyhouse.sources.topics import ArchivedTopic
from tallyhouse.sources.workspace import Workspace
from tallyhouse.streaming.alerts import suspicious_alerts
from tallyhouse.streaming.flushes import append_to_table
from tallyhouse.streaming.loader import StreamLoader, dead_letter_outbox

MAX_FLUSH_SIZE = 50_000_000


def stream_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message, including malformed ones, into typed fields and a full list of validation errors."""
    decoded_df = decode_messages(
        source_tables(configure_session(spark), data_dir).stream("topic_messages")
    )
    return _run_stream_to_table(
        decoded_df.select(*MESSAGE_POSITION, *TRANSACTION_COLUMNS, "faults", "is_valid")
    )


def stream_suspicious_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each rule that an incoming message violates."""
    rules = load_rules(Store(spark, data_dir)["validation_rules"])
    return _run_stream_to_table(
        suspicious_alerts(
            source_tables(spark, data_dir).stream("topic_messages"), rules
        )
    )


def stream_load(
    spark: SparkSession, data_dir: str, flush_size: int | None = None
) -> DataFrame:
    """Load the messages and return the outcome of each, as recorded in the ledger tables."""
    ledger = _build_loaded_store(spark, data_dir, flush_size).ledger
    accepted = ledger.added(TRANSACTIONS).selectExpr(
        *MESSAGE_POSITION, "transaction_id", "'accepted' AS outcome"
    )
    valid_id_expr = f"if(error_type = '{ErrorType.SCHEMA}', NULL, raw_transaction_id)"
    rejected = ledger.added(ERRORS).selectExpr(
        *MESSAGE_POSITION, valid_id_expr, "error_type"
    )
    violation_counts = (
        ledger.added(VIOLATIONS)
        .groupBy(*MESSAGE_POSITION)
        .agg(expr("int(count(*)) AS violations"))
    )
    return (
        accepted.union(rejected)
        .join(violation_counts, list(MESSAGE_POSITION), "left")
        .fillna({"violations": 0})
    )


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages and return the dead-letter record of each rejected message, read back from the outbox."""
    dead_letters = dead_letter_outbox(_build_loaded_store(spark, data_dir)).read()
    return dead_letters.withColumn(
        "letter", from_json("payload", DEAD_LETTER_SCHEMA)
    ).selectExpr(
        "letter.original_topic",
        "letter.original_partition",
        "letter.original_offset",
        "topic AS dead_letter_topic",
        "letter.message",
        "letter.error AS error_text",
        "letter.timestamp AS sent_at",
    )


def stream_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the messages and return the audit counters summed across flushes."""
    counter_cols = ("total_rows", "approved_rows", "rejected_rows", "suspicious_cases")
    grouped_loads = (
        _build_loaded_store(spark, data_dir)
        .ledger.added(LOADS)
        .groupBy("source_system_id", "load_mode")
    )
    return grouped_loads.agg(
        expr("count(*) AS loads"),
        *(F.sum(counter).alias(counter) for counter in counter_cols),
    )


def stream_backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the backlog with a flush size of one fifth of the message count and return each flush's audit record."""
    store = _build_loaded_store(
        spark, data_dir, _messages_per_part(spark, data_dir, parts=5)
    )
    stored_counts = store.ledger.added(TRANSACTIONS).groupBy("load_id").count()
    loads = numbered(store.ledger.added(LOADS), ["load_id"]).join(
        stored_counts, "load_id", "left"
    )
    metadata_cols = (
        "int(place) AS flush_no",
        "load_id",
        "file_name AS load_name",
        "process_status",
    )
    counter_cols = "total_rows", "approved_rows", "rejected_rows", "suspicious_cases"
    return loads.selectExpr(
        *metadata_cols, *counter_cols, "coalesce(count, 0) AS stored_rows"
    )


def concurrent_file_and_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files and messages concurrently and return each stored ID with its channel and rejected duplicate count."""
    store = Store.trial(spark, data_dir)
    query = StreamLoader(store).start(
        _open_archived_topic(spark, data_dir), _flush_size(spark, data_dir)
    )
    try:
        load_files(store, source_tables(spark, data_dir).path("csv_lines"))
        query.awaitTermination()
    finally:
        query.stop()
    is_duplicate = col("outcome").isin(
        Outcome.ALREADY_STORED.value, Outcome.DUPLICATE.value
    )
    duplicates = store.ledger.added(ERRORS).filter(is_duplicate)
    duplicate_counts = duplicates.groupBy(
        expr("raw_transaction_id AS transaction_id")
    ).count()
    return (
        store.ledger.added(TRANSACTIONS)
        .join(duplicate_counts, "transaction_id", "left")
        .withColumn("channel", expr("if(topic IS NULL, 'file', 'stream')"))
        .selectExpr(
            "transaction_id", "channel", "amount", "coalesce(count, 0) AS refused"
        )
    )


def ingest_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: load files, then messages, refresh the mart, and report daily totals by origin."""
    store = Store.trial(spark, data_dir)
    load_files(store, source_tables(spark, data_dir).path("csv_lines"))
    StreamLoader(store).run(
        _open_archived_topic(spark, data_dir), _flush_size(spark, data_dir)
    )
    report = refresh(store, DEFAULT_AS_OF, strategy=RefreshStrategy.FULL)
    totals = daily_totals_by_origin(
        open_mart(store, DEFAULT_AS_OF), store.ledger.added(TRANSACTIONS)
    )
    return totals.filter(lit(report.steps["build_mart"] == StepState.DONE))


def _build_loaded_store(
    spark: SparkSession, data_dir: str, flush_size: int | None = None
) -> Store:
    store = Store.trial(spark, data_dir)
    StreamLoader(store).run(
        _open_archived_topic(spark, data_dir),
        flush_size or _flush_size(spark, data_dir),
    )
    return store


def _open_archived_topic(spark: SparkSession, data_dir: str) -> ArchivedTopic:
    return ArchivedTopic(str(source_tables(spark, data_dir).path("topic_messages")))


def _flush_size(spark: SparkSession, data_dir: str) -> int:
    """Return a third of the message count, capped at ``MAX_FLUSH_SIZE``, to load an archive in a few large flushes."""
    return min(_messages_per_part(spark, data_dir, parts=3), MAX_FLUSH_SIZE)


def _messages_per_part(spark: SparkSession, data_dir: str, parts: int) -> int:
    return max(
        math.ceil(source_tables(spark, data_dir)["topic_messages"].count() / parts), 1
    )


def _run_stream_to_table(stream_df: DataFrame) -> DataFrame:
    """Append all available rows of a stream to a table and return that table as a batch DataFrame."""
    output_dir = Workspace(stream_df.sparkSession)
    append_to_table(stream_df, output_dir).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(str(output_dir))

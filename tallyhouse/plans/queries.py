"""Named queries for the batch jobs. Each takes a Spark session and a data directory and returns the job's result.

Jobs that write use a trial store, so the data directory is never modified. Incoming CSV files are read from
``files``, which defaults to the data directory's archive.
"""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, timestamp_micros

from tallyhouse.domain import (
    DEFAULT_AS_OF,
    FILE_POSITION,
    RAW_COLUMNS,
    RECORD_FIELDS,
    TRANSACTION_COLUMNS,
    LoadMode,
)
from tallyhouse.functions.csv_text import split_fields, unquote
from tallyhouse.operators import integrity
from tallyhouse.operators.origins import count_by_origin
from tallyhouse.operators.quality import count_failures
from tallyhouse.operators.rejections import is_expired
from tallyhouse.operators.rules import apply_rules, load_rules
from tallyhouse.operators.skew import lazy_salted_join
from tallyhouse.plans import archive, backfill, file_load
from tallyhouse.plans.backfill import DEFAULT_RUN_TIMES
from tallyhouse.plans.checks import (
    MART_CHECKS,
    WAREHOUSE_CHECKS,
    find_incoming_failures,
)
from tallyhouse.plans.corrections import correct_statuses, get_latest_corrections
from tallyhouse.plans.erasure import erase_user
from tallyhouse.plans.error_replay import replay_errors
from tallyhouse.plans.layers import Layer
from tallyhouse.plans.mart import FACT_TABLE, derive_mart, open_mart, read_stored_mart
from tallyhouse.plans.master_data import (
    MASTER_CONSTRAINTS,
    append_master_rows,
    load_master_data,
)
from tallyhouse.plans.refresh import (
    build_mart,
    build_warehouse,
    refresh,
    replace_tables,
)
from tallyhouse.plans.retention import DEFAULT_RETENTION, expire_rejected_records
from tallyhouse.plans.warehouse import (
    derive_warehouse,
    open_warehouse,
    read_stored_warehouse,
    to_warehouse_transactions,
)
from tallyhouse.reports.audit import (
    get_agreed_statuses,
    find_restore_mismatches,
    pending_followup,
    get_resend_candidates,
)
from tallyhouse.session import configure_session, run_in_parallel
from tallyhouse.sources.csv_files import parse_records, write_csv
from tallyhouse.sources.csv_lines import read_lines
from tallyhouse.sources.ledger import ERRORS, LOADS, TRANSACTIONS, VIOLATIONS
from tallyhouse.sources.messages import (
    decode_messages,
    decode_trusted,
    encode_transactions,
)
from tallyhouse.sources.store import MART, MASTER_DATA, WAREHOUSE, Store, source_tables
from tallyhouse.sources.tables import literal_table
from tallyhouse.sources.topics import Outbox
from tallyhouse.sources.workspace import Workspace

_AUDIT_COLUMNS = (
    "file_name",
    "load_id",
    "source_system_id",
    "load_mode",
    "process_status",
    "total_rows",
    "approved_rows",
    "rejected_rows",
    "suspicious_cases",
)
# Maps each table of late-arriving rows to its target master table and that table's name column.
_LATE_TABLES = {
    "late_users": ("app_users", "last_name"),
    "late_currencies": ("currencies", "currency_name"),
}
# The row ID, sender, receiver, amount and detail expressions for each table affected by user erasure.
_ERASURE_COLUMNS = {
    "app_users": ("user_id", "NULL", "NULL", "NULL", "last_name"),
    TRANSACTIONS: ("transaction_id", "sender_id", "receiver_id", "amount", "NULL"),
    ERRORS: ("error_id", "raw_sender_id", "raw_receiver_id", "NULL", "error_text"),
    VIOLATIONS: ("flag_id", "NULL", "NULL", "NULL", "violation_reason"),
    "users": ("user_id", "NULL", "NULL", "NULL", "last_name"),
    "transactions": ("transaction_id", "sender_id", "receiver_id", "amount", "NULL"),
    "dim_user": ("user_key", "NULL", "NULL", "NULL", "last_name"),
    FACT_TABLE: ("transaction_id", "sender_key", "receiver_key", "amount", "NULL"),
}


def csv_read_records(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Read incoming records as raw strings, mapped to columns by each file's header and numbered in file order."""
    return parse_records(_read_incoming_lines(spark, data_dir, files))


def validate_records(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Return every incoming file record with its typed fields and all of its validation errors."""
    records = file_load.parse_and_validate_lines(
        _read_incoming_lines(spark, data_dir, files)
    )
    return records.select(*FILE_POSITION, *TRANSACTION_COLUMNS, "faults", "is_valid")


def check_integrity(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Report whether each valid file record would be stored, or which constraint it violates."""
    store = Store(spark, data_dir)
    workspace = Workspace(spark)
    lines = _read_incoming_lines(spark, data_dir, files)
    records = file_load.assign_record_positions(
        lines, file_load.plan_loads(lines, workspace), workspace
    )
    valid_records = records.filter("is_valid").drop(
        *RAW_COLUMNS, "amount", "currency", "tx_time", "tx_status"
    )
    outcomes = integrity.check_integrity(
        valid_records, store["app_users"], store[TRANSACTIONS], workspace
    )
    return outcomes.select(*FILE_POSITION, "transaction_id", "outcome")


def stored_id_overlap(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Count valid and already stored records per incoming file and topic partition, as a pre-backfill check."""
    store = Store.trial(spark, data_dir)
    records = file_load.parse_and_validate_lines(
        _read_incoming_lines(spark, data_dir, files)
    ).filter("is_valid")
    messages = decode_messages(store["topic_messages"]).filter("is_valid")
    incoming = records.selectExpr(
        "'file' AS channel", "file_name AS origin", "transaction_id"
    )
    incoming = incoming.union(
        messages.selectExpr(
            "'stream'", "topic || '-' || partition_id", "transaction_id"
        )
    )
    return integrity.count_stored_overlap(
        incoming, ["channel", "origin"], store.ledger, Workspace(spark)
    )


def flag_suspicious(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Apply the configured rules to the valid file records and return all violations."""
    store = Store(spark, data_dir)
    valid_records = file_load.parse_and_validate_lines(
        _read_incoming_lines(spark, data_dir, files)
    ).filter("is_valid")
    violations = apply_rules(valid_records, load_rules(store["validation_rules"]))
    return violations.select(
        *FILE_POSITION,
        "rule_type",
        "transaction_id",
        "violation_reason",
        "violation_severity",
    )


def incoming_quality_failures(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Return the incoming file records that fail a data quality check, without loading anything."""
    store = Store(spark, data_dir)
    return find_incoming_failures(
        parse_records(_read_incoming_lines(spark, data_dir, files)), store["app_users"]
    )


def csv_load_valid_report_invalid(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Load valid incoming records, log invalid ones, and return each file's audit record."""
    audit = file_load.load_files(
        Store.trial(spark, data_dir), _resolve_incoming_path(spark, data_dir, files)
    )
    return audit.select(*_AUDIT_COLUMNS)


def csv_load_all_or_nothing(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Load the incoming files, rejecting any file with an invalid record, and return each file's audit record."""
    store = Store.trial(spark, data_dir)
    audit = file_load.load_files(
        store, _resolve_incoming_path(spark, data_dir, files), LoadMode.ALL_OR_NOTHING
    )
    return audit.select(*_AUDIT_COLUMNS)


def load_error_log(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    """Load the incoming files and return the error log entries for the rejected records."""
    store = Store.trial(spark, data_dir)
    file_load.load_files(store, _resolve_incoming_path(spark, data_dir, files))
    return store.ledger.added(ERRORS).select(
        *FILE_POSITION, *RAW_COLUMNS, "error_type", "error_text"
    )


def replay_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rejected records against the current users and transactions, and return each record's outcome."""
    return replay_errors(Store.trial(spark, data_dir))


def master_data_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the master tables, enforcing column constraints, and return stored and rejected row counts per table."""
    store = Store.trial(spark, data_dir)
    summaries = [
        store.table(MASTER_DATA, load.table_name)
        .read()
        .selectExpr(
            f"'{load.table_name}' AS table_name",
            f"{load.stored_rows + load.rejected_rows}L AS offered_rows",
            "count(*) AS stored_rows",
            f"{load.rejected_rows}L AS rejected_rows",
        )
        for load in load_master_data(store, store.history)
    ]
    return reduce(DataFrame.union, summaries)


def master_data_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append late-arriving users and currencies to the master tables, and return each row's outcome and stored name."""
    store = Store.trial(spark, data_dir)
    reports = []
    for (late_table, (master_table, name_column)), outcomes in zip(
        _LATE_TABLES.items(), _append_late_members(store)
    ):
        join_key = MASTER_CONSTRAINTS[master_table].key
        stored_names = store[master_table].selectExpr(
            join_key, f"{name_column} AS stored_name"
        )
        joined = lazy_salted_join(
            outcomes, stored_names, join_key, "delivery_id", "left"
        )
        id_columns = (
            f"'{late_table}' AS table_name",
            "delivery_id",
            f"{join_key} AS member_id",
        )
        reports.append(joined.selectExpr(*id_columns, "outcome", "stored_name"))
    return reduce(DataFrame.union, reports)


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored transactions to CSV and return the records read back from the export."""
    transactions = Store(spark, data_dir)[TRANSACTIONS]
    workspace = Workspace(spark)
    write_csv(transactions, workspace / "export")
    records = read_lines(spark, workspace / "export", workspace).filter(
        ~col("line_text").isin("", ",".join(RECORD_FIELDS))
    )
    return records.select(
        unquote(split_fields(col("line_text"))[0]).alias("transaction_id"), "line_text"
    )


def export_restore_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the CSV export into an empty ledger and return the transactions that fail the round trip.

    ``outcome`` is the rejection reason, ``changed`` if the restored values differ, or ``vanished`` if the transaction
    is missing after the restore.
    """
    source_store = Store(spark, data_dir)
    workspace = Workspace(spark)
    write_csv(source_store[TRANSACTIONS], workspace / "export")
    restored_store = Store(
        spark,
        workspace / "restored",
        history={
            name: source_store[name] for name in ("app_users", "validation_rules")
        },
    )
    file_load.load_files(restored_store, workspace / "export")
    return find_restore_mismatches(
        source_store[TRANSACTIONS], restored_store[TRANSACTIONS], restored_store[ERRORS]
    )


def publish_transactions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored transactions as JSON messages, then read them back and return them decoded."""
    transactions = Store(spark, data_dir)[TRANSACTIONS]
    outbox = Outbox(Workspace(spark))
    outbox.publish(encode_transactions(transactions), token="export")
    return decode_trusted(outbox.read()).select(
        *TRANSACTION_COLUMNS, "topic", "payload"
    )


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension and return it with daily transaction counts."""
    store = Store.trial(spark, data_dir)
    daily_counts = (
        open_mart(store, DEFAULT_AS_OF)[FACT_TABLE]
        .groupBy("date_key")
        .agg(count("*").alias("fact_rows"))
    )
    calendar = _build_mart_tables(store, DEFAULT_AS_OF, "dim_calendar")["dim_calendar"]
    return calendar.join(daily_counts, "date_key", "left").fillna({"fact_rows": 0})


def dim_user(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the user dimension, with ages and age bands."""
    return _build_mart_tables(Store.trial(spark, data_dir), as_of, "dim_user")[
        "dim_user"
    ]


def dim_currency_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the currency and status dimensions and return the members of both."""
    mart = _build_mart_tables(
        Store.trial(spark, data_dir),
        DEFAULT_AS_OF,
        "dim_currency",
        "dim_transaction_status",
    )
    currencies = mart["dim_currency"].selectExpr(
        "'dim_currency'", "currency_key", "currency_code", "currency_name"
    )
    statuses = mart["dim_transaction_status"].selectExpr(
        "'dim_transaction_status'",
        "transaction_status_key",
        "transaction_status",
        "string(NULL)",
    )
    return currencies.union(statuses).toDF(
        "dimension", "member_key", "member_code", "member_name"
    )


def fact_transaction_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full fact table, with all five dimension keys for each transaction."""
    return _build_mart_tables(Store.trial(spark, data_dir), DEFAULT_AS_OF, FACT_TABLE)[
        FACT_TABLE
    ]


def warehouse_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build and test the warehouse, then the mart, and return each table's row count and check results."""
    store = Store.trial(spark, data_dir)
    summaries = []
    for layer, results in refresh(store, as_of).check_results.items():
        for table in sorted({result.table_name for result in results}):
            failure_flags = [
                result.failures > 0 for result in results if result.table_name == table
            ]
            labels = f"'{layer}' AS layer", f"'{table}' AS table_name"
            metrics = (
                f"{len(failure_flags)} AS checks",
                f"{sum(failure_flags)} AS failed_checks",
            )
            summaries.append(
                store.table(layer, table)
                .read()
                .selectExpr(*labels, "count(*) AS row_count", *metrics)
            )
    return reduce(DataFrame.union, summaries)


def warehouse_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each warehouse data quality check."""
    return count_failures(open_warehouse(Store(spark, data_dir)), WAREHOUSE_CHECKS)


def mart_quality_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the failure count that each mart data quality check would report after a full refresh."""
    mart = derive_mart(open_warehouse(Store(spark, data_dir)), as_of)
    # Several checks scan the facts, so materialize them once. Drop the ID: it is the largest column and none uses it.
    facts = Workspace(spark).save(mart[FACT_TABLE].drop("transaction_id"))
    return count_failures(mart.replacing(fact_transaction=facts), MART_CHECKS)


def warehouse_transactions_incremental(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
) -> DataFrame:
    """Load incrementally at ``run_times`` and now, and return each warehouse transaction with the run that added it."""
    store = Store.trial(spark, data_dir)
    list(backfill.run_warehouse_backfill(store, run_times))
    return store.table(WAREHOUSE, "transactions").read()


def warehouse_run_report(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
) -> DataFrame:
    """Report the high-water mark, loaded rows and cumulative skipped late rows for runs at ``run_times`` and now."""
    runs = enumerate(
        map(
            astuple,
            backfill.run_warehouse_backfill(Store.trial(spark, data_dir), run_times),
        ),
        start=1,
    )
    schema = "run_no int, high_water_mark bigint, taken_rows bigint, skipped_late_rows bigint"
    report = literal_table(
        spark, [(run_no, *increment) for run_no, increment in runs], schema
    )
    return report.withColumn("high_water_mark", timestamp_micros("high_water_mark"))


def warehouse_late_catch_up(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = DEFAULT_RUN_TIMES,
) -> DataFrame:
    """Return the late-arriving transactions a catch-up recovers, each with the high-water mark that excluded it."""
    return backfill.recover_late_rows(Store.trial(spark, data_dir), run_times)


def settle_pending_payments(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Update pending payments to the final status their resends agree on, and return statuses from all three layers."""
    store = _create_store_with_mart(spark, data_dir, as_of)
    correct_statuses(
        store,
        get_agreed_statuses(
            pending_followup(store[TRANSACTIONS], get_resend_candidates(store), as_of)
        ),
    )
    tables = (
        store[TRANSACTIONS],
        read_stored_warehouse(store)["transactions"],
        read_stored_mart(store)[FACT_TABLE],
    )
    status_columns = (
        "tx_status AS stored_status",
        "status AS warehouse_status",
        "transaction_status_key",
    )
    return reduce(partial(DataFrame.join, on="transaction_id"), tables).selectExpr(
        "transaction_id", *status_columns
    )


def ledger_archive(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Archive closed months, load the incoming files, archive again, and return each row's storage location."""
    store = Store.trial(spark, data_dir)
    workspace = Workspace(spark)
    archive.archive_months(store.ledger, as_of.date(), workspace)
    file_load.load_files(store, _resolve_incoming_path(spark, data_dir, files))
    archive.archive_months(store.ledger, as_of.date(), workspace)
    return _get_transaction_locations(store)


def archive_restore_month(
    spark: SparkSession,
    data_dir: str,
    files: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Archive closed months, restore the latest, load the incoming files, and return each row's storage location."""
    store = Store.trial(spark, data_dir)
    archive.archive_months(store.ledger, as_of.date())
    archive.restore_month(store.ledger, as_of.date().replace(day=1) - timedelta(days=1))
    file_load.load_files(store, _resolve_incoming_path(spark, data_dir, files))
    return _get_transaction_locations(store)


def error_log_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    retention: timedelta = DEFAULT_RETENTION,
) -> DataFrame:
    """Redact rejected records older than ``retention`` (90 days by default) and return the full error log."""
    store = Store.trial(spark, data_dir)
    expire_rejected_records(store, as_of, retention)
    log_columns = "error_id", "load_id", *RAW_COLUMNS, "error_type", "error_text"
    return store[ERRORS].select(*log_columns, is_expired().alias("is_expired"))


def user_erasure(
    spark: SparkSession,
    data_dir: str,
    user_ids: Sequence[int] = (7, 12),
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Build all layers, erase the given users, and return every row of the eight tables that can identify a user."""
    store = _create_store_with_mart(spark, data_dir, as_of)
    store.ledger.adopt_history()
    store.table(MASTER_DATA, "app_users").replace(store["app_users"])
    for user_id in user_ids:
        erase_user(store, user_id)
    layer_tables = {**read_stored_warehouse(store), **read_stored_mart(store)}
    reports = []
    output_schema = "row_id string, sender string, receiver string, amount decimal(18,2), detail string"
    for name, columns in _ERASURE_COLUMNS.items():
        row_expr = (
            f"cast(struct({', '.join(columns)}) AS struct<{output_schema}>) AS row"
        )
        table = layer_tables[name] if name in layer_tables else store[name]
        reports.append(
            table.selectExpr(row_expr).selectExpr(f"'{name}' AS table_name", "row.*")
        )
    return reduce(DataFrame.union, reports)


def _create_store_with_mart(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> Store:
    store = Store.trial(spark, data_dir)
    build_warehouse(store)
    build_mart(store, read_stored_warehouse(store), as_of)
    return store


def _get_transaction_locations(store: Store) -> DataFrame:
    live = archive.read_live_transactions(store.ledger).selectExpr(
        *TRANSACTION_COLUMNS, "'live'", "int(NULL)"
    )
    archived = archive.read_archived_transactions(store.ledger)
    return archived.selectExpr(
        *TRANSACTION_COLUMNS, "month AS kept_in", "archive_run"
    ).union(live)


def _append_late_members(store: Store) -> list[DataFrame]:
    append_tasks = (
        partial(append_master_rows, store, master_table, store[late_table])
        for late_table, (master_table, _) in _LATE_TABLES.items()
    )
    return run_in_parallel(store.spark, *append_tasks)


def _resolve_incoming_path(
    spark: SparkSession, data_dir: str, files: str | None
) -> str:
    return files or str(source_tables(spark, data_dir).path("csv_lines"))


def _read_incoming_lines(
    spark: SparkSession, data_dir: str, files: str | None
) -> DataFrame:
    return read_lines(
        configure_session(spark), _resolve_incoming_path(spark, data_dir, files)
    )


def _build_mart_tables(store: Store, as_of: datetime, *table_names: str) -> Layer:
    replace_tables(
        store, MART, derive_mart(derive_warehouse(store), as_of), table_names
    )
    return read_stored_mart(store)

"""Load, warehouse and report on money transfers."""

import inspect
import json
import logging
import time
import uuid
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import named_queries, register_views
from tallyhouse.domain import LoadMode, SourceSystem
from tallyhouse.operators.integrity import audit_ids
from tallyhouse.operators.rules import load_rules
from tallyhouse.operators.validation import validate
from tallyhouse.plans import maintenance
from tallyhouse.plans.archive import archive_months, restore_month
from tallyhouse.plans.corrections import correct_statuses
from tallyhouse.plans.erasure import erase_user
from tallyhouse.plans.error_replay import replay_errors
from tallyhouse.plans.file_load import FILE_MODES, FILES_PER_BATCH, load_files
from tallyhouse.plans.master_data import (
    MASTER_CONSTRAINTS,
    append_master_rows,
    load_master_data,
    build_seed_data,
)
from tallyhouse.plans.refresh import RefreshStrategy, detect_layer_drift, refresh
from tallyhouse.plans.retention import DEFAULT_RETENTION, expire_rejected_records
from tallyhouse.plans.warehouse import read_stored_warehouse
from tallyhouse.reports.audit import get_agreed_statuses, pending_followup
from tallyhouse.reports.chart_tables import CHART_COLUMNS, CHART_MEASURES
from tallyhouse.reports.filters import NO_FILTER, ReportFilter
from tallyhouse.session import build_session
from tallyhouse.sources.csv_files import write_csv
from tallyhouse.sources.csv_lines import RecordTooLargeError
from tallyhouse.sources.database import DatabaseTables
from tallyhouse.sources.janitor import DEFAULT_GRACE
from tallyhouse.sources.ledger import ERRORS, TRANSACTIONS
from tallyhouse.sources.logs import read_json_logs
from tallyhouse.sources.manifest import ConcurrentWriteError
from tallyhouse.sources.messages import DEFAULT_TOPIC, encode_transactions
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.store import MART, WAREHOUSE, Store
from tallyhouse.sources.tables import Tables, TableSource
from tallyhouse.sources.topics import DEFAULT_BATCH_BYTES, Inbox, Kafka, Outbox
from tallyhouse.sources.workspace import Workspace, scratch_scope
from tallyhouse.streaming import live_totals
from tallyhouse.streaming.alerts import ErrorBurstMonitor, suspicious_alerts
from tallyhouse.streaming.flushes import append_to_table
from tallyhouse.streaming.loader import StreamLoader
from tallyhouse.streaming.reconciliation import reconcile_store

_QUERY_SETTINGS = (
    "as_of",
    "page_no",
    "page_size",
    "sender",
    "files",
    "chart",
    "sort_by",
    "descending",
    "user_ids",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code: 1 if a data test or check failed, or live totals have drifted."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    if options.run is list_queries:
        return list_queries()
    try:
        return options.run(build_session(options.master), options) or 0
    except (
        FileNotFoundError,
        FileExistsError,
        ConcurrentWriteError,
        RecordTooLargeError,
    ) as error:
        raise SystemExit(f"tallyhouse: {error}") from error


def init(spark: SparkSession, options: Namespace) -> None:
    """Create a store and seed any master tables missing from its source tables."""
    store = Store.create(spark, options.store, options.tables)
    missing_tables = {
        name: df
        for name, df in build_seed_data(spark, datetime.now(UTC)).items()
        if name not in store
    }
    _load_and_print_master_data(store, missing_tables)


def load_master(spark: SparkSession, options: Namespace) -> None:
    """Overwrite master tables from a directory, rejecting rows that violate a constraint."""
    _load_and_print_master_data(
        Store(spark, options.store), Tables(spark, options.path)
    )


def append_master(spark: SparkSession, options: Namespace) -> None:
    """Append incoming rows to a master table, rejecting those that fail key, code or constraint checks."""
    outcomes_df = append_master_rows(
        Store(spark, options.store), options.table, spark.read.parquet(options.path)
    )
    _write_or_show(outcomes_df.orderBy("delivery_id"), options)


def load_csv(spark: SparkSession, options: Namespace) -> None:
    """Load a feed's new and changed CSV files, and report unchanged files as skipped."""
    settings = {
        name: getattr(options, name)
        for name in ("source_system_id", "files_per_batch", "reload")
    }
    report_df = load_files(
        Store(spark, options.store), options.path, options.mode, **settings
    )
    _write_or_show(report_df.orderBy("file_action", "load_id", "file_path"), options)


def load_stream(spark: SparkSession, options: Namespace) -> None:
    """Load JSON messages from Kafka or an inbox directory."""
    store = Store(spark, options.store)
    kafka = Kafka(options.kafka, options.topic) if options.kafka else None
    totals = (
        [live_totals.hourly_volume(store), live_totals.net_flow(store)]
        if options.live_totals
        else []
    )
    settings = {"source_system_id": options.source_system_id, "grace": options.grace}
    loader = StreamLoader(store, kafka, [table.add for table in totals], **settings)
    loader.run(
        kafka or _create_inbox(options),
        options.flush_size,
        options.flush_interval,
        options.name,
    )


def alert(spark: SparkSession, options: Namespace) -> None:
    """Append an alert to a Parquet table for each rule that an incoming message violates."""
    rules = load_rules(Store(spark, options.store)["validation_rules"])
    source = (
        Kafka(options.kafka, options.topic) if options.kafka else _create_inbox(options)
    )
    alerts_df = suspicious_alerts(source.read_stream(spark, options.flush_size), rules)
    append_to_table(
        alerts_df, SharedPath(spark, options.path), options.flush_interval
    ).awaitTermination()


def watch_logs(spark: SparkSession, options: Namespace) -> None:
    """Monitor a directory of JSON logs for error bursts."""
    monitor = ErrorBurstMonitor(Store(spark, options.store))
    monitor.start(
        read_json_logs(spark, options.path, streaming=True), options.flush_interval
    ).awaitTermination()
    _write_or_show(monitor.bursts(), options)


def replay(spark: SparkSession, options: Namespace) -> None:
    """Reprocess rejected records against the current users and transactions."""
    _write_or_show(
        replay_errors(Store(spark, options.store))
        .groupBy("outcome")
        .count()
        .orderBy("outcome"),
        options,
    )


def refresh_layers(spark: SparkSession, options: Namespace) -> int:
    """Build and test the warehouse and the mart, once or at intervals."""
    database = (
        DatabaseTables.described(spark, json.loads(options.database.read_text()))
        if options.database
        else None
    )
    store = Store(spark, options.store, database)
    strategy = RefreshStrategy(options.strategy)
    while True:
        with scratch_scope(spark):
            report = refresh(
                store,
                options.as_of or datetime.now(UTC),
                options.layers,
                strategy,
                grace=options.grace,
            )
        for step, state in report.steps.items():
            print(f"{step}: {state}")
        for layer, increment in report.increments.items():
            print(
                f"{layer}: {increment.taken_rows} rows taken, {increment.skipped_late_rows} late rows skipped"
            )
        print(f"{sum(report.freed.values())} bytes freed")
        if options.every is None:
            return 1 if report.failed_checks else 0
        time.sleep(options.every.total_seconds())


def rekey(spark: SparkSession, options: Namespace) -> None:
    """Re-resolve dimension keys from the stored warehouse for facts that reference an unknown member."""
    store = Store(spark, options.store)
    result = maintenance.rekey_unknown_members(
        store, read_stored_warehouse(store), options.as_of or datetime.now(UTC)
    )
    print(f"{result.resolved_keys} keys resolved, {result.unknown_keys} still unknown")


def settle(spark: SparkSession, options: Namespace) -> None:
    """Update pending payments in all layers when their rejected resends in the error log agree on a final status."""
    store = Store(spark, options.store)
    findings_df = pending_followup(
        store[TRANSACTIONS], [validate(store[ERRORS])], datetime.now(UTC)
    )
    for table, count in correct_statuses(
        store, get_agreed_statuses(findings_df)
    ).items():
        print(f"{table}: {count} rows changed")


def roll_back(spark: SparkSession, options: Namespace) -> None:
    """Roll back crashed loads in the ledger, the warehouse and the mart."""
    as_of = options.as_of or datetime.now(UTC)
    max_age = timedelta(hours=options.max_age_hours)
    _write_or_show(
        maintenance.roll_back_crashed_loads(
            Store(spark, options.store), as_of, max_age
        ),
        options,
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the ledger's small files and update its id table."""
    ledger = Store(spark, options.store).ledger
    ledger.update_id_table()
    for stats in maintenance.compact_ledger(ledger, options.target_mb * 2**20):
        before = f"{stats.rows_before} rows in {stats.files_before} files"
        print(
            f"{stats.table_name}: {before}, now {stats.rows_after} in {stats.files_after}"
        )


def check_ids(spark: SparkSession, options: Namespace) -> int:
    """Compare the loaders' id table with the stored transactions and report mismatches."""
    ledger = Store(spark, options.store).ledger
    if options.rebuild:
        ledger.update_id_table(anew=True)
    findings_df, count = Workspace(spark).save_counted(audit_ids(ledger))
    _write_or_show(findings_df, options)
    return int(count > 0)


def check_drift(spark: SparkSession, options: Namespace) -> int:
    """Compare the warehouse with the stored transactions and the mart with the warehouse, row by row."""
    findings_df, count = Workspace(spark).save_counted(
        detect_layer_drift(Store(spark, options.store))
    )
    _write_or_show(findings_df, options)
    return int(count > 0)


def archive(spark: SparkSession, options: Namespace) -> None:
    """Move transactions older than the given month to the monthly archive."""
    archived_counts = archive_months(
        Store(spark, options.store).ledger, options.first_live_month, options.folder
    )
    for month, count in archived_counts.items():
        print(f"{month}: {count} rows moved")


def restore(spark: SparkSession, options: Namespace) -> None:
    """Restore an archived month to the live transactions table."""
    print(
        f"{restore_month(Store(spark, options.store).ledger, options.month)} rows moved"
    )


def expire_errors(spark: SparkSession, options: Namespace) -> None:
    """Purge raw values from rejected records past retention, keeping the rows and their rejection reasons."""
    result = expire_rejected_records(
        Store(spark, options.store),
        options.as_of or datetime.now(UTC),
        options.keep_days,
    )
    print(f"{result.expired_records} records expired")
    _print_dead_letters(result.dead_letters)


def erase(spark: SparkSession, options: Namespace) -> None:
    """Erase a user's personal data from all tables and list older files that may still contain it."""
    erasure = erase_user(Store(spark, options.store), options.user_id)
    for table, count in erasure.changed_rows.items():
        print(f"{table}: {count} rows changed")
    for currency, before in erasure.totals_before.items():
        print(
            "{}: {} transactions of {}, now {} of {}".format(
                currency, *before, *erasure.totals_after[currency]
            )
        )
    for path in erasure.leftovers:
        print(f"to remove: {path}")
    _print_dead_letters(erasure.dead_letters)


def reconcile_totals(spark: SparkSession, options: Namespace) -> int:
    """Reconcile live totals against stream-loaded transactions and report mismatches."""
    reconciliation = reconcile_store(Store(spark, options.store))
    print(
        ", ".join(
            f"{verdict}: {count}"
            for verdict, count in reconciliation.verdict_counts.items()
        )
    )
    _write_or_show(reconciliation.rows.filter("verdict != 'match'"), options)
    return int(reconciliation.has_drift)


def export_csv(spark: SparkSession, options: Namespace) -> None:
    """Export the stored transactions as CSV files to a new directory."""
    write_csv(Store(spark, options.store)[TRANSACTIONS], options.path)


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish the stored transactions as JSON messages."""
    messages_df = encode_transactions(
        Store(spark, options.store)[TRANSACTIONS], options.topic
    )
    sink = (
        Kafka(options.kafka)
        if options.kafka
        else Outbox(SharedPath(spark, options.outbox))
    )
    sink.publish(messages_df, token=str(uuid.uuid4()))


def run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query. Jobs execute as dry runs and do not modify the store."""
    query = named_queries()[options.name]
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    settings = {name: provided[name] for name in _QUERY_SETTINGS if name in provided}
    if filters := {
        field.name: provided[field.name]
        for field in fields(ReportFilter)
        if field.name in provided
    }:
        settings["selection"] = ReportFilter(**filters)
    supported = inspect.signature(query).parameters.keys()
    if unsupported := settings.keys() - supported:
        raise SystemExit(
            f"{options.name} does not take: {', '.join(sorted(unsupported))}"
        )
    settings = {
        "as_of": datetime.now(UTC),
        "selection": NO_FILTER,
        "page_no": 1,
        **settings,
    }
    _write_or_show(
        query(
            spark,
            options.store,
            **{name: settings[name] for name in settings.keys() & supported},
        ),
        options,
    )


def run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run Spark SQL over the store's tables and datasets. SHOW VIEWS lists them."""
    register_views(Store(spark, options.store), options.as_of or datetime.now(UTC))
    _write_or_show(spark.sql(options.statement), options)


def list_unused(spark: SparkSession, options: Namespace) -> None:
    """List superseded files and directories from earlier runs. Run only while no job is writing."""
    for path in Store(spark, options.store).unused_paths():
        print(path)


def show_disk_usage(spark: SparkSession, options: Namespace) -> None:
    """Show the live row count and the on-disk rows and bytes for each warehouse and mart table."""
    _write_or_show(
        maintenance.disk_usage(Store(spark, options.store)).orderBy(
            "layer", "table_name"
        ),
        options,
    )


def list_queries() -> int:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name}: {_get_docstring_summary(query)}")
    return 0


def _load_and_print_master_data(store: Store, source_tables: TableSource) -> None:
    for load in load_master_data(store, source_tables):
        print(
            f"{load.table_name}: {load.stored_rows} rows stored, {load.rejected_rows} rejected"
        )


def _print_dead_letters(counts: Mapping[str, int]) -> None:
    for path, count in counts.items():
        print(f"still in {count} dead letters: {path}")


def _create_inbox(options: Namespace) -> Inbox:
    return Inbox(options.inbox, options.batch_mb * 2**20)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.show, truncate=False)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
            allow_abbrev=False,
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--store", required=True, help="the store's folder")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit has set it"
        )
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("init", init).add_argument(
        "--tables", help="a folder of existing source tables to build on"
    )
    add_command("load-master-data", load_master).add_argument(
        "path", help="a folder of <table>.parquet"
    )
    append_parser = add_command(
        "append-master-data", append_master, _add_result_options
    )
    append_parser.add_argument("table", choices=MASTER_CONSTRAINTS)
    append_parser.add_argument(
        "path", help="Parquet with the table's columns and a delivery_id"
    )

    files_parser = add_command("load-files", load_csv, _add_result_options)
    files_parser.add_argument("path", help="a file, a folder or a pattern")
    files_parser.add_argument(
        "--mode",
        choices=[mode.value for mode in FILE_MODES],
        default=LoadMode.LOAD_VALID,
    )
    files_parser.add_argument(
        "--source-system-id",
        type=int,
        default=SourceSystem.FILES,
        help="the feed, for the audit",
    )
    files_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="commit after so many files",
    )
    files_parser.add_argument(
        "--reload",
        action="store_true",
        help="load files even if they have been loaded before",
    )

    stream_parser = add_command(
        "load-stream",
        load_stream,
        _add_source_options,
        _add_interval_option,
        _add_grace_option,
    )
    stream_parser.add_argument(
        "--name", default="loader", help="the name under which the position is saved"
    )
    stream_parser.add_argument(
        "--source-system-id",
        type=int,
        default=SourceSystem.STREAM,
        help="the feed, for the audit",
    )
    stream_parser.add_argument(
        "--live-totals",
        action="store_true",
        help="keep hourly volume and net flow up to date",
    )

    add_command("replay-errors", replay, _add_result_options)
    add_command("alert", alert, _add_source_options, _add_interval_option).add_argument(
        "path", help="the table of alerts"
    )
    add_command(
        "watch-logs", watch_logs, _add_interval_option, _add_result_options
    ).add_argument("path", help="the log folder")

    refresh_parser = add_command(
        "refresh", refresh_layers, _add_as_of_option, _add_grace_option
    )
    refresh_parser.add_argument(
        "--every",
        type=_parse_seconds,
        help="keep running, with so many seconds between refreshes",
    )
    refresh_parser.add_argument(
        "--layers", nargs="+", choices=[WAREHOUSE, MART], default=[WAREHOUSE, MART]
    )
    refresh_parser.add_argument(
        "--strategy",
        choices=[strategy.value for strategy in RefreshStrategy],
        default=RefreshStrategy.INCREMENTAL,
    )
    refresh_parser.add_argument(
        "--database",
        type=Path,
        help="a JSON file that says where to read source tables over JDBC",
    )

    add_command("rekey", rekey, _add_as_of_option)
    add_command("settle", settle)
    add_command(
        "roll-back", roll_back, _add_as_of_option, _add_result_options
    ).add_argument(
        "--max-age-hours",
        type=float,
        default=1,
        help="how long a load may be in progress",
    )
    add_command("compact", compact).add_argument(
        "--target-mb", type=int, default=128, help="the size of merged files"
    )
    check_ids_parser = add_command("check-ids", check_ids, _add_result_options)
    check_ids_parser.add_argument(
        "--rebuild",
        action="store_true",
        help="first write the table anew from the transactions",
    )
    add_command("check-drift", check_drift, _add_result_options)
    archive_parser = add_command("archive", archive)
    archive_parser.add_argument("first_live_month", type=_parse_month, help="YYYY-MM")
    archive_parser.add_argument(
        "--folder", help="where the archive is to lie, if not in the store"
    )
    add_command("restore-month", restore).add_argument(
        "month", type=_parse_month, help="YYYY-MM"
    )
    add_command("expire-errors", expire_errors, _add_as_of_option).add_argument(
        "--keep-days",
        type=_parse_days,
        default=DEFAULT_RETENTION,
        help="how long rejected records keep their values",
    )
    add_command("erase-user", erase).add_argument("user_id", type=int)
    add_command("reconcile", reconcile_totals, _add_result_options)

    add_command("export-csv", export_csv).add_argument("path", help="a new folder")
    add_command(
        "publish", publish, partial(_add_topic_options, folder_option="--outbox")
    )

    query_parser = add_command(
        "query", run_query, _add_as_of_option, _add_filter_options, _add_result_options
    )
    query_parser.add_argument("name", choices=named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--files", help="the CSV files for a query on incoming files"
    )
    query_parser.add_argument(
        "--user-ids", nargs="+", type=int, help="the users for a trial erasure"
    )
    query_parser.add_argument("--chart", choices=CHART_MEASURES)
    query_parser.add_argument("--sort-by", choices=CHART_COLUMNS)
    query_parser.add_argument(
        "--ascending", dest="descending", action="store_false", default=None
    )
    add_command("sql", run_sql, _add_as_of_option, _add_result_options).add_argument(
        "statement"
    )
    add_command("unused", list_unused)
    add_command("disk-usage", show_disk_usage, _add_result_options)
    subparsers.add_parser(
        "list", help=_get_docstring_summary(list_queries)
    ).set_defaults(run=list_queries)
    return parser


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the result as Parquet into this new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="otherwise print this many rows"
    )


def _add_as_of_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time to report as of; by default now",
    )


def _add_topic_options(parser: ArgumentParser, folder_option: str) -> None:
    transport_group = parser.add_mutually_exclusive_group(required=True)
    transport_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka's bootstrap servers"
    )
    transport_group.add_argument(
        folder_option, metavar="FOLDER", help="a folder that stands in for Kafka"
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC)


def _add_source_options(parser: ArgumentParser) -> None:
    _add_topic_options(parser, "--inbox")
    parser.add_argument(
        "--flush-size",
        type=int,
        default=1_000_000,
        help="the valid messages in a full flush",
    )
    parser.add_argument(
        "--batch-mb",
        type=int,
        default=DEFAULT_BATCH_BYTES >> 20,
        help="inbox files to take at once",
    )


def _add_interval_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--flush-interval",
        type=_parse_seconds,
        help="seconds between flushes; without it, drain and stop",
    )


def _add_grace_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--grace",
        type=_parse_seconds,
        default=DEFAULT_GRACE,
        help="seconds to keep replaced files",
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_days(text: str) -> timedelta:
    if (days := float(text)) < 0:
        raise ArgumentTypeError("cannot be negative")
    return timedelta(days=days)


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _add_filter_options(parser: ArgumentParser) -> None:
    parser.add_argument("--dates", nargs="+", type=date.fromisoformat)
    for option in ("--senders", "--receivers", "--statuses", "--currencies"):
        parser.add_argument(option, nargs="+")
    for option in ("--min-amount", "--max-amount"):
        parser.add_argument(option, type=Decimal)
    for option in ("--page-no", "--page-size"):
        parser.add_argument(option, type=int)
    parser.add_argument("--sender", help="the name to drill down to")

"""Audit dashboard reports: loads, rejected records, violations, master data and reconciliation checks."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, struct, to_date, unix_micros

from tallyhouse.domain import RAW_COLUMNS, TRANSACTION_COLUMNS, UNKNOWN_TEXT, LoadStatus
from tallyhouse.functions.dates import to_utc, to_microseconds
from tallyhouse.operators.origins import count_by_origin
from tallyhouse.operators.prefilter import IdBatch
from tallyhouse.operators.ranking import numbered, top_with_ties, with_page_numbers
from tallyhouse.operators.rejections import with_causes
from tallyhouse.operators.skew import salted_join
from tallyhouse.operators.validation import validate
from tallyhouse.reports.datasets import loads_view
from tallyhouse.sources.csv_files import parse_records
from tallyhouse.sources.messages import decode_messages
from tallyhouse.sources.tables import TableSource, transaction_statuses
from tallyhouse.sources.workspace import Workspace

PAGE_SIZE = 1_000
DISPLAY_WIDTH = 20

_COUNTERS = ("approved_rows", "rejected_rows", "suspicious_cases")


def load_details(loads: DataFrame, source_systems: DataFrame) -> DataFrame:
    """Return all loads with a row number, starting from the latest load."""
    return loads_view(numbered(loads, [desc("load_id")]), source_systems).selectExpr(
        "string(load_id) AS load_id",
        "int(place) AS place",
        "source_system_name",
        "file_name",
        "load_mode",
        "start_time",
        "end_time",
        "duration_seconds",
        "process_status",
        "total_rows",
        *_COUNTERS,
    )


def loads_by_status(loads: DataFrame) -> DataFrame:
    """Count loads per status and include the overall total on each row."""
    status_counts = loads.groupBy("process_status").agg(expr("count(*) AS loads"))
    return status_counts.selectExpr("*", "sum(loads) OVER () AS all_loads")


def suspicious_by_load(violations: DataFrame) -> DataFrame:
    """Count logged violations per load."""
    return (
        violations.groupBy("load_id")
        .count()
        .selectExpr("string(load_id) AS load_id", "count AS violations")
    )


def loads_by_errors(errors: DataFrame, k: int = 5) -> DataFrame:
    """Return the bottom ``k`` and top ``k`` loads by logged error count, including ties."""
    error_counts = errors.groupBy("load_id").agg(expr("count(*) AS errors"))
    bottom_loads, top_loads = (
        top_with_ties(
            error_counts, "errors", k, "error_rank", descending=descending
        ).selectExpr(f"'{direction}' AS direction", "load_id", "errors", "error_rank")
        for direction, descending in (("fewest", False), ("most", True))
    )
    return bottom_loads.union(top_loads)


def error_details(errors: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate all rejected records, truncating the raw ID, sender, receiver and amount for display."""
    truncated_columns = RAW_COLUMNS[:4]
    full_columns = (*RAW_COLUMNS[4:], "error_text", "error_type", "created_at")
    id_columns = ("error_id", "load_id", "line_number")
    details = errors.selectExpr(
        *id_columns,
        *(f"left({c}, {DISPLAY_WIDTH}) AS {c}" for c in truncated_columns),
        *full_columns,
    )
    return _cast_to_string(
        with_page_numbers(details, ["error_id"], page_size), *id_columns
    )


def suspicious_details(violations: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate all logged violations."""
    id_columns = ("flag_id", "load_id")
    details = violations.select(
        *id_columns,
        "transaction_id",
        "violation_reason",
        "violation_severity",
        "created_at",
    )
    return _cast_to_string(
        with_page_numbers(details, ["flag_id"], page_size), *id_columns
    )


def master_data_listing(tables: TableSource) -> DataFrame:
    """Union the five master data tables into a single listing."""

    def normalize(
        list_name: str,
        df: DataFrame,
        key: str,
        name: str,
        detail: str,
        *extra_columns: str,
    ) -> DataFrame:
        common_exprs = (
            f"'{list_name}' AS list_name",
            f"string({key}) AS entry_id",
            f"{name} AS entry_name",
            f"{detail} AS detail",
        )
        return df.selectExpr(*common_exprs, *extra_columns)

    users = tables["app_users"]
    systems = tables["source_systems"]
    statuses = transaction_statuses(users.sparkSession)
    rule_columns = "params", "violation_severity", "active", "created_at", "updated_at"
    master_dfs = [
        normalize(
            "users", users, "user_id", "first_name", "last_name", "date_of_birth", "sex"
        ),
        normalize(
            "currencies",
            tables["currencies"],
            "currency_id",
            "currency_code",
            "currency_name",
        ),
        normalize(
            "rules",
            tables["validation_rules"],
            "rule_id",
            "rule_type",
            "rule_description",
            *rule_columns,
        ),
        normalize(
            "source_systems",
            systems,
            "source_system_id",
            "source_system_name",
            "NULL",
            "created_at",
        ),
        normalize(
            "statuses", statuses, "transaction_status_id", "transaction_status", "NULL"
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), master_dfs)


def load_reconciliation(
    loads: DataFrame, transactions: DataFrame, errors: DataFrame, violations: DataFrame
) -> DataFrame:
    """Reconcile each load's audit counters against its actual row counts and add a ``verdict``."""
    actual_counts = count_by_origin(
        {"stored_rows": transactions, "error_rows": errors, "flag_rows": violations},
        "load_id",
    )
    verdict_expr = f"""
        CASE WHEN process_status IS NULL THEN 'unaudited'
             WHEN process_status = '{LoadStatus.IN_PROGRESS}' THEN 'unfinished'
             WHEN process_status = '{LoadStatus.REJECTED}' THEN if(stored_rows + flag_rows = 0, 'ok', 'mismatch')
             WHEN stored_rows = approved_rows AND error_rows = rejected_rows AND flag_rows = suspicious_cases THEN 'ok'
             ELSE 'mismatch' END AS verdict"""
    count_columns = actual_counts.columns[1:]
    joined_df = (
        actual_counts.filter("load_id IS NOT NULL")
        .join(loads, "load_id", "full")
        .fillna(0, count_columns)
    )
    return joined_df.selectExpr("load_id", *count_columns, *_COUNTERS, verdict_expr)


def channel_reconciliation(
    file_records: DataFrame,
    messages: DataFrame,
    stored_df: DataFrame,
    workspace: Workspace,
) -> DataFrame:
    """Classify duplicate transaction IDs as ``resent`` (identical records) or ``conflict`` (differing records).

    Occurrences are counted by ID first, so full records are compared only for the few IDs that have duplicates.
    """
    incoming = {"file_records": file_records, "messages": messages}
    sources = {
        name: workspace.save(df.select(*TRANSACTION_COLUMNS))
        for name, df in incoming.items()
    }
    sources["stored_rows"] = stored_df.select(*TRANSACTION_COLUMNS)
    duplicates = IdBatch.saved(
        count_by_origin(sources, "transaction_id").filter(f"{' + '.join(sources)} > 1"),
        workspace,
    )
    distinct_records = duplicates.candidates_in(
        reduce(DataFrame.union, sources.values())
    ).distinct()
    version_counts = distinct_records.groupBy("transaction_id").agg(
        expr("count(*) AS versions")
    )
    verdict_expr = "if(versions = 1, 'resent', 'conflict') AS verdict"
    return duplicates.rows.join(version_counts, "transaction_id").selectExpr(
        "*", verdict_expr
    )


def get_resend_candidates(tables: TableSource) -> list[DataFrame]:
    """Return the records from incoming files, incoming messages and the error log, with validation results."""
    file_records = validate(parse_records(tables["csv_lines"]))
    return [
        file_records,
        decode_messages(tables["topic_messages"]),
        validate(tables["transaction_errors"]),
    ]


def pending_followup(
    stored_df: DataFrame, resends: Iterable[DataFrame], as_of: datetime
) -> DataFrame:
    """Return stored pending payments with their age in whole days and the final status reported by resends.

    Loaders reject resends as duplicates, so their final status is never stored. A valid record in ``resends`` counts
    towards ``notices`` if it is completed or failed and matches on ID, sender, receiver, amount and currency.
    ``finding`` is ``open`` if there are no such records, their status if they all agree, and ``conflict`` otherwise.
    """
    join_keys = ["transaction_id", "sender_id", "receiver_id", "amount", "currency"]
    updates = (
        df.filter("is_valid AND tx_status != 'pending'").select(*join_keys, "tx_status")
        for df in resends
    )
    agg_exprs = expr("count(*) AS notices"), expr(
        "count_if(tx_status = 'failed') AS failures"
    )
    update_counts = reduce(DataFrame.union, updates).groupBy(join_keys).agg(*agg_exprs)
    age_micros = unix_micros(lit(to_utc(as_of))) - unix_micros("tx_time")
    pending_df = (
        stored_df.filter("tx_status = 'pending'")
        .withColumn("age", age_micros)
        .join(update_counts, join_keys, "left")
    )
    return pending_df.selectExpr(
        "tx_id",
        "transaction_id",
        "amount",
        "currency",
        f"int(greatest(age, 0) div {to_microseconds(timedelta(days=1))}) AS days_pending",
        "coalesce(notices, 0) AS notices",
        """CASE WHEN notices IS NULL THEN 'open' WHEN failures = 0 THEN 'completed'
                WHEN failures = notices THEN 'failed' ELSE 'conflict' END AS finding""",
    )


def get_agreed_statuses(findings: DataFrame) -> DataFrame:
    """Return ``transaction_id, new_status`` for :func:`pending_followup` rows whose resends agree on a final status."""
    return findings.filter("finding NOT IN ('open', 'conflict')").selectExpr(
        "transaction_id", "finding AS new_status"
    )


def find_restore_mismatches(
    original_df: DataFrame, restored_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Return ``transaction_id, outcome, faults`` for original transactions missing or modified after a restore.

    The outcome comes from the restore's error log and falls back to ``changed`` or ``vanished``.
    """
    restored_structs = restored_df.select(
        "transaction_id", struct(*TRANSACTION_COLUMNS).alias("restored")
    )
    joined_df = original_df.select(*TRANSACTION_COLUMNS).join(
        restored_structs, "transaction_id", "left"
    )
    mismatches = joined_df.filter(
        ~struct(*TRANSACTION_COLUMNS).eqNullSafe(col("restored"))
    )
    reasons = validate(rejected_df).selectExpr(
        "coalesce(raw_transaction_id, '') AS transaction_id", "outcome", "faults"
    )
    return mismatches.join(reasons, "transaction_id", "left").selectExpr(
        "transaction_id",
        "coalesce(outcome, if(restored IS NULL, 'vanished', 'changed')) AS outcome",
        "coalesce(faults, '') AS faults",
    )


def load_health(
    loads: DataFrame, source_systems: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Report unfinished and rejected loads, rejection rate, p95 duration and late rows per day and source system.

    A row is late if its load started more than 24 hours after the transaction time. ``p95_duration`` is exact: it is
    computed from cumulative counts over distinct durations, whose daily cardinality is bounded at any load volume.
    """
    late_counts = (
        salted_join(
            transactions,
            loads.select("load_id", "start_time"),
            "load_id",
            spread_by="tx_id",
        )
        .filter("tx_time < start_time - INTERVAL 24 HOURS")
        .groupBy("load_id")
        .agg(expr("count(*) AS late"))
    )
    has_counters = "rejected_rows IS NOT NULL AND total_rows IS NOT NULL"
    measures = {
        "loads": "count(*)",
        "unfinished_loads": f"count_if(process_status = '{LoadStatus.IN_PROGRESS}')",
        "rejected_loads": f"count_if(process_status = '{LoadStatus.REJECTED}')",
        "rejected": f"sum(if({has_counters}, rejected_rows, NULL))",
        "offered": f"sum(if({has_counters}, total_rows, NULL))",
        "late_rows": "coalesce(sum(late), 0)",
        "timed": "count(duration_seconds)",
    }
    group_keys = ["load_date", "source_system_name"]
    duration_stats = (
        loads_view(loads.join(late_counts, "load_id", "left"), source_systems)
        .fillna({"source_system_name": UNKNOWN_TEXT})
        .withColumn("load_date", to_date("start_time"))
        .groupBy(*group_keys, "duration_seconds")
        .agg(*(expr(f"{measure} AS {name}") for name, measure in measures.items()))
    )
    partition_by = f"PARTITION BY {', '.join(group_keys)}"
    reaches_p95 = f"100 * sum(timed) OVER ({partition_by} ORDER BY duration_seconds) >= 95 * sum(timed) OVER ({partition_by})"
    return (
        duration_stats.selectExpr(
            "*", f"if({reaches_p95}, duration_seconds, NULL) AS slow"
        )
        .groupBy(*group_keys)
        .agg(
            expr("min(slow) AS p95_duration"),
            *(expr(f"sum({name}) AS {name}") for name in measures),
        )
        .selectExpr(
            *group_keys,
            "loads",
            "unfinished_loads",
            "rejected_loads",
            "try_divide(rejected, offered) AS rejection_rate",
            "p95_duration",
            "late_rows",
        )
    )


def rejection_causes(
    errors: DataFrame, loads: DataFrame, source_systems: DataFrame
) -> DataFrame:
    """Count rejected records and affected loads per source system and rejection cause.

    Free-text error messages cannot be grouped, so the raw fields are revalidated. A record counts once per validation
    failure, or under its logged error type if it has none. Expired records retain their original causes.
    """
    causes = with_causes(errors).selectExpr(
        "load_id", "explode(split(causes, ',')) AS cause"
    )
    cause_counts = causes.groupBy("load_id", "cause").count()
    return (
        cause_counts.join(loads_view(loads, source_systems), "load_id", "left")
        .fillna({"source_system_name": UNKNOWN_TEXT})
        .groupBy("source_system_name", "cause")
        .agg(expr("sum(count) AS records"), expr("count(load_id) AS loads"))
    )


def _cast_to_string(df: DataFrame, *columns: str) -> DataFrame:
    """Cast ID columns to strings so that dashboards do not apply numeric formatting."""
    return df.withColumns({column: expr(f"string({column})") for column in columns})

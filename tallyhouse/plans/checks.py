"""Data quality checks for the warehouse (57), the mart (62) and incoming files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace

from tallyhouse.domain import (
    CURRENCIES,
    FILE_POSITION,
    RAW_COLUMNS,
    RECORD_FIELDS,
    STATUS_IDS,
    UNKNOWN_KEY,
    UNKNOWN_TEXT,
)
from tallyhouse.functions.fields import parse_party
from tallyhouse.operators.quality import (
    Check,
    accepted_values,
    expression_is_true,
    find_failing_rows,
    not_null,
    relationships,
    unique,
)
from tallyhouse.plans.mart import FACT_TABLE
from tallyhouse.plans.warehouse import CALENDAR_COLUMNS
from tallyhouse.sources.workspace import Workspace

_WEEKDAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
_MONTHS = "January February March April May June July August September October November December".split()

# Accepted values for the calendar's descriptive columns.
_CALENDAR_VALUES = {
    "day_name": _WEEKDAYS,
    "day_name_abbr": [name[:3] for name in _WEEKDAYS],
    "month_number": list(range(1, 13)),
    "month_name": _MONTHS,
    "month_name_abbr": [name[:3] for name in _MONTHS],
    "quarter_number": [1, 2, 3, 4],
    "quarter_name": ["Q1", "Q2", "Q3", "Q4"],
}

# The fact table's foreign keys and the dimension columns they reference.
_FACT_FOREIGN_KEYS = {
    "date_key": ("dim_calendar", "date_key"),
    "sender_key": ("dim_user", "user_key"),
    "receiver_key": ("dim_user", "user_key"),
    "currency_key": ("dim_currency", "currency_key"),
    "transaction_status_key": ("dim_transaction_status", "transaction_status_key"),
}


def _build_transfer_checks(
    table: str, sender_col: str, receiver_col: str, *required_cols: str
) -> list[Check]:
    return [
        *not_null(
            table,
            sender_col,
            receiver_col,
            "amount",
            "transaction_datetime",
            *required_cols,
        ),
        *expression_is_true(table, "amount", "amount > 0"),
        *expression_is_true(table, receiver_col, f"{receiver_col} != {sender_col}"),
    ]


def _build_user_checks(table: str, key: str) -> list[Check]:
    return [
        *not_null(table, key, "first_name", "last_name", "date_of_birth", "sex"),
        *unique(table, key),
    ]


def _build_lookup_table_checks(table: str, *columns: str) -> list[Check]:
    return [*not_null(table, *columns), *unique(table, *columns)]


def _build_calendar_checks(
    table: str, key: str, *, has_unknown_member: bool
) -> list[Check]:
    attributes = [column for column in CALENDAR_COLUMNS if column != "date_id"]
    checks = [*not_null(table, key, *attributes), *unique(table, key, "date_number")]
    for column, values in _CALENDAR_VALUES.items():
        unknown_value = UNKNOWN_TEXT if isinstance(values[0], str) else UNKNOWN_KEY
        checks += accepted_values(
            table, column, [*values, unknown_value] if has_unknown_member else values
        )
    return checks


WAREHOUSE_CHECKS = (
    *_build_transfer_checks(
        "transactions",
        "sender_id",
        "receiver_id",
        "transaction_date",
        "currency",
        "status",
    ),
    *_build_user_checks("users", "user_id"),
    *_build_lookup_table_checks(
        "currencies", "currency_id", "currency_code", "currency_name"
    ),
    *_build_lookup_table_checks(
        "transaction_statuses", "transaction_status_id", "transaction_status"
    ),
    *_build_calendar_checks("calendar", "date_id", has_unknown_member=False),
)

MART_CHECKS = (
    *_build_transfer_checks(
        FACT_TABLE,
        "sender_key",
        "receiver_key",
        "date_key",
        "currency_key",
        "transaction_status_key",
    ),
    *(
        check
        for key, parent in _FACT_FOREIGN_KEYS.items()
        for check in relationships(FACT_TABLE, key, *parent)
    ),
    *_build_user_checks("dim_user", "user_key"),
    *_build_lookup_table_checks(
        "dim_currency", "currency_key", "currency_code", "currency_name"
    ),
    *_build_lookup_table_checks(
        "dim_transaction_status", "transaction_status_key", "transaction_status"
    ),
    *_build_calendar_checks("dim_calendar", "date_key", has_unknown_member=True),
)

INCOMING_CHECKS = (
    *not_null("records", *RAW_COLUMNS),
    *unique("records", "raw_transaction_id"),
    *accepted_values("records", "raw_currency", CURRENCIES),
    *accepted_values("records", "raw_status", STATUS_IDS),
    *relationships("records", "sender_id", "users", "user_id"),
    *relationships("records", "receiver_id", "users", "user_id"),
    *expression_is_true("records", "receiver_id", "receiver_id != sender_id"),
)


def find_incoming_failures(df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Check raw file records before loading. Return one row per record and failed check, with the raw field value."""
    work = Workspace(df.sparkSession)
    parties = {
        party: parse_party(col(f"raw_{party}"))
        for party in ("sender_id", "receiver_id")
    }
    failures_df = find_failing_rows(
        {"records": work.save(df.withColumns(parties)), "users": users_df},
        INCOMING_CHECKS,
        work,
    )
    when_clauses = " ".join(
        f"WHEN '{field}' THEN {raw_col}"
        for field, raw_col in zip(RECORD_FIELDS, RAW_COLUMNS)
    )
    return failures_df.withColumn(
        "column_name", regexp_replace("column_name", "^raw_", "")
    ).selectExpr(
        *FILE_POSITION,
        "column_name",
        "check_name",
        f"CASE column_name {when_clauses} END AS raw_value",
    )

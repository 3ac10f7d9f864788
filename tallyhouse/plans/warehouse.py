"""Warehouse layer: typed transaction and master data tables, plus a calendar table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import CALENDAR_END, CALENDAR_START
from tallyhouse.plans.layers import Layer
from tallyhouse.sources.store import WAREHOUSE, Store
from tallyhouse.sources.tables import transaction_statuses

WAREHOUSE_TABLES = (
    "transactions",
    "users",
    "currencies",
    "transaction_statuses",
    "calendar",
)

CALENDAR_COLUMNS = {
    "date_id": "day",
    "date_number": "int(date_format(day, 'yyyyMMdd'))",
    "day_name": "date_format(day, 'EEEE')",
    "day_name_abbr": "dayname(day)",
    "month_number": "month(day)",
    "month_name": "date_format(day, 'MMMM')",
    "month_name_abbr": "monthname(day)",
    "quarter_number": "quarter(day)",
    "quarter_name": "date_format(day, 'QQQ')",
    "start_of_month": "trunc(day, 'month')",
    "end_of_month": "last_day(day)",
    "start_of_quarter": "trunc(day, 'quarter')",
    "end_of_quarter": "last_day(make_date(year(day), 3 * quarter(day), 1))",
    "start_of_year": "make_date(year(day), 1, 1)",
    "end_of_year": "make_date(year(day), 12, 31)",
    "yyyymm": "date_format(day, 'yyyyMM')",
    "yyyymmdd": "date_format(day, 'yyyyMMdd')",
    # ISO week-numbering year. All other columns use the calendar year.
    "year_number": "extract(YEAROFWEEK FROM day)",
    "year_only": "date_format(day, 'yyyy')",
    "year_quarter": "date_format(day, 'yyyy-QQQ')",
    "year_quarter_month": "date_format(day, 'yyyy-QQQ-MMM')",
    "year_month": "date_format(day, 'yyyy-MMM')",
    "is_weekend": "int(weekday(day) >= 5)",
}


def calendar(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build a calendar table with one row per day and English day and month names."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1).selectExpr(
        f"DATE '{start_date}' + int(id) AS day"
    )
    return days.selectExpr(
        *(f"{expression} AS {name}" for name, expression in CALENDAR_COLUMNS.items())
    )


def to_warehouse_transactions(
    staged_transactions: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Map staged transactions to the warehouse schema, adding the date and keeping any ``passthrough_columns``."""
    return staged_transactions.selectExpr(
        "transaction_id",
        "tx_id",
        "sender_id",
        "receiver_id",
        "amount",
        "currency",
        "tx_time AS transaction_datetime",
        "date(tx_time) AS transaction_date",
        "tx_status AS status",
        "load_id",
        *passthrough_columns,
    )


def derive_warehouse(store: Store) -> Layer:
    """Lazily derive the warehouse tables that a full refresh would write from the current data."""
    return Layer(
        transactions=lambda: to_warehouse_transactions(store["staged_transactions"]),
        users=lambda: store["app_users"],
        currencies=lambda: store["currencies"],
        transaction_statuses=lambda: transaction_statuses(store.spark),
        calendar=lambda: calendar(store.spark),
    )


def read_stored_warehouse(store: Store) -> Layer:
    return Layer.stored(store, WAREHOUSE, WAREHOUSE_TABLES)


def open_warehouse(store: Store) -> Layer:
    """Return the stored warehouse for reporting, or derive it on the fly if it has not been built."""
    return (
        read_stored_warehouse(store)
        if store.table(WAREHOUSE, "transactions").exists
        else derive_warehouse(store)
    )

"""Sorting and deterministic pagination for the user dashboard's large tables."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, lit
from pyspark.sql.types import StructType

from tallyhouse.operators.ranking import SortedTable, page
from tallyhouse.plans.mart import open_mart
from tallyhouse.plans.warehouse import open_warehouse
from tallyhouse.reports import users
from tallyhouse.reports.filters import ReportFilter
from tallyhouse.sources.ledger import VIOLATIONS
from tallyhouse.sources.store import Store

PAGE_SIZE = 10

# Default sort measure for each chart.
CHART_MEASURES = {
    "sender_daily_totals": "total_amount",
    "sender_over_time": "item_count",
    "violations_per_day": "item_count",
}
_KEY_COLUMNS = ("chart_date", "sender", "currency_code")
CHART_COLUMNS = (*_KEY_COLUMNS, "total_amount", "item_count")

_SCHEMA = "chart_date date, sender string, currency_code string, total_amount decimal(38,2), item_count bigint"
_COLUMN_RENAMES = {
    "tx_date": "chart_date",
    "transaction_date": "chart_date",
    "tx_count": "item_count",
    "violations": "item_count",
}


def get_chart_rows(
    store: Store, chart: str, report_filter: ReportFilter, as_of: datetime
) -> DataFrame:
    """Return a chart's rows in the common chart schema, filling missing columns with nulls."""
    if chart not in CHART_MEASURES:
        raise ValueError(f"Choose a chart from {', '.join(CHART_MEASURES)}")
    if chart == "violations_per_day":
        df = users.violations_per_day(
            report_filter.on_warehouse(open_warehouse(store)), store[VIOLATIONS]
        )
    else:
        build_report = (
            users.sender_daily_totals
            if chart == "sender_daily_totals"
            else users.sender_over_time
        )
        df = build_report(report_filter.on_mart(open_mart(store, as_of)))
    return df.withColumnsRenamed(_COLUMN_RENAMES).to(StructType.fromDDL(_SCHEMA))


def paginate(
    df: DataFrame,
    sort_by: str,
    descending: bool = True,
    page_size: int = PAGE_SIZE,
    page_no: int | None = None,
) -> DataFrame:
    """Return all chart rows, or one sorted page if ``page_no`` is given, with ``place, page_no, total_rows``.

    Ties are broken by date, sender and currency, which uniquely identify a row. A single page uses a top-k query,
    while returning all pages uses a distributed sort.
    """
    if sort_by not in CHART_COLUMNS or page_size < 1:
        raise ValueError(
            f"Sort by one of {', '.join(CHART_COLUMNS)}, in pages of at least one row"
        )
    sort_order = [
        desc(sort_by) if descending else asc(sort_by),
        *(column for column in _KEY_COLUMNS if column != sort_by),
    ]
    if page_no is None:
        sorted_table = SortedTable(df, sort_order)
        ranked_df = sorted_table.numbered("place").withColumn(
            "total_matches", lit(sorted_table.measured["row_count"])
        )
    else:
        ranked_df = page(df, sort_order, page_no, page_size).orderBy("place")
    pagination_exprs = (
        f"(place - 1) div {page_size} + 1 AS page_no",
        "bigint(total_matches) AS total_rows",
    )
    return ranked_df.selectExpr("place", *pagination_exprs, *CHART_COLUMNS)

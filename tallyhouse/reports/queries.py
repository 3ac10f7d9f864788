"""Named report queries. Each takes a SparkSession and a data directory.

Queries read the directory's published mart and warehouse. If none are published, the layers are derived from the source
tables as part of the query. Transaction reports take the dashboard's filters as ``selection``.
"""

from dataclasses import replace
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.domain import DEFAULT_AS_OF
from tallyhouse.functions.dates import DateRange
from tallyhouse.plans.file_load import parse_and_validate_lines
from tallyhouse.plans.layers import Layer
from tallyhouse.plans.mart import open_mart
from tallyhouse.plans.warehouse import open_warehouse
from tallyhouse.reports import (
    activity,
    audit,
    brokers,
    browser,
    chart_tables,
    datasets,
    logs,
    transactions,
    users,
)
from tallyhouse.reports.filters import NO_FILTER, ReportFilter
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.ledger import ERRORS, LOADS, TRANSACTIONS, VIOLATIONS
from tallyhouse.sources.messages import decode_messages
from tallyhouse.sources.store import Store
from tallyhouse.sources.workspace import Workspace

# Default filters for the dashboard and the transaction browser.
HOME_CURRENCIES = ReportFilter(currencies=("PHP", "HKD"))
SAVED_SEARCH = replace(
    HOME_CURRENCIES,
    period=DateRange(date(2025, 1, 1), date(2025, 2, 28)),
    statuses=("completed", "pending"),
    min_amount=100,
    max_amount=9000,
)


def _open_filtered_mart(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilter,
    as_of: datetime = DEFAULT_AS_OF,
) -> Layer:
    return selection.on_mart(open_mart(Store(spark, data_dir), as_of))


def _open_filtered_warehouse(
    spark: SparkSession, data_dir: str, selection: ReportFilter
) -> Layer:
    return selection.on_warehouse(open_warehouse(Store(spark, data_dir)))


def view_currency_status(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """Every transaction with its date, weekday, currency and status labels."""
    return datasets.currency_status_view(
        _open_filtered_mart(spark, data_dir, selection)
    )


def view_client(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilter = NO_FILTER,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Every transaction with the sender's and receiver's names and age groups."""
    return datasets.client_view(_open_filtered_mart(spark, data_dir, selection, as_of))


def view_transactions(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """Every warehouse transaction with sender and receiver names, null where there is no matching user."""
    return datasets.transactions_view(
        _open_filtered_warehouse(spark, data_dir, selection)
    )


def view_violations(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """Every logged violation of a stored transaction, with its date, sender name and severity."""
    return datasets.violations_view(
        _open_filtered_warehouse(spark, data_dir, selection),
        Store(spark, data_dir)[VIOLATIONS],
    )


def volume_kpis(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilter = NO_FILTER,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Transaction count and daily average, overall and in the last month."""
    return transactions.volume_kpis(
        _open_filtered_mart(spark, data_dir, selection), as_of
    )


def completion_kpis(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilter = NO_FILTER,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The percentage of transactions that completed, overall and in the trailing 30 days."""
    return transactions.completion_kpis(
        _open_filtered_mart(spark, data_dir, selection), as_of
    )


def currency_summary(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """Transaction count, total amount and share of transactions per currency."""
    return transactions.currency_summary(
        _open_filtered_mart(spark, data_dir, selection)
    )


def transactions_by_weekday(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """The days of the week, ranked by transaction count."""
    return transactions.rank_weekdays(_open_filtered_mart(spark, data_dir, selection))


def transactions_over_time(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """Transaction counts per day, week and month."""
    return transactions.count_by_period(
        _open_filtered_mart(spark, data_dir, selection), ("day", "week", "month")
    )


def status_over_time(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """Daily transaction counts with one column per status."""
    return transactions.status_over_time(
        _open_filtered_mart(spark, data_dir, selection)
    )


def top_days(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """The days with the five highest transaction counts, ties included."""
    return transactions.top_days(_open_filtered_mart(spark, data_dir, selection))


def transactions_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilter = HOME_CURRENCIES,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """All count panels of the transaction dashboard with a shared cross-filter, computed in a single scan."""
    return transactions.count_panels(
        _open_filtered_mart(spark, data_dir, selection), as_of
    )


def transaction_details_page(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilter = SAVED_SEARCH,
    page_no: int = 3,
    page_size: int = browser.PAGE_SIZE,
) -> DataFrame:
    """One page of the transactions that match the browser's filters, newest first."""
    return browser.get_page(
        _open_filtered_warehouse(spark, data_dir, selection), page_no, page_size
    )


def previous_day_transactions(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilter = NO_FILTER,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """All of the previous day's transactions, paginated, newest first."""
    return browser.get_all_pages(
        _open_filtered_warehouse(
            spark, data_dir, replace(selection, period=DateRange.yesterday(as_of))
        )
    )


def filter_options(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """The available values for each of the browser's filters."""
    return browser.filter_options(_open_filtered_warehouse(spark, data_dir, selection))


def net_flow_30d(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilter = NO_FILTER,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Net flow (received minus sent) per user and currency in the trailing 30 days."""
    return users.net_flow(_open_filtered_mart(spark, data_dir, selection), as_of)


def net_flow_by_currency(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilter = NO_FILTER,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """The 30-day net flow per user name, with one column per currency."""
    return users.net_flow_by_currency(
        _open_filtered_mart(spark, data_dir, selection), as_of
    )


def top_senders(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """The top 10,000 senders by transaction count."""
    return users.top_senders(_open_filtered_mart(spark, data_dir, selection))


def sender_over_time(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """Daily transaction counts per sender."""
    return users.sender_over_time(_open_filtered_mart(spark, data_dir, selection))


def sender_daily_totals(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """Total amount and transaction count per day, sender and currency."""
    return users.sender_daily_totals(_open_filtered_mart(spark, data_dir, selection))


def sender_currency_counts(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """Transaction counts per sender and currency."""
    return users.sender_currency_counts(_open_filtered_mart(spark, data_dir, selection))


def sender_receiver_heatmap(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """Transaction counts per sender-receiver pair, with each pair's percentile rank."""
    return users.sender_receiver_heatmap(
        _open_filtered_mart(spark, data_dir, selection)
    )


def currency_by_age_group(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilter = NO_FILTER,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Transaction counts per currency and sender age group (decade and life stage)."""
    return users.currency_by_age_group(
        _open_filtered_mart(spark, data_dir, selection, as_of)
    )


def user_drilldown(
    spark: SparkSession, data_dir: str, sender: str | None = None
) -> DataFrame:
    """Daily transaction and violation counts for one sender (default: first by name) and the most active sender."""
    store = Store(spark, data_dir)
    return users.sender_drilldown(open_warehouse(store), store[VIOLATIONS], sender)


def top_violators(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """The top sender-severity pairs by logged violation count."""
    return users.top_violators(
        _open_filtered_warehouse(spark, data_dir, selection),
        Store(spark, data_dir)[VIOLATIONS],
    )


def violations_per_day(
    spark: SparkSession, data_dir: str, selection: ReportFilter = NO_FILTER
) -> DataFrame:
    """Logged violations per day and sender."""
    return users.violations_per_day(
        _open_filtered_warehouse(spark, data_dir, selection),
        Store(spark, data_dir)[VIOLATIONS],
    )


def chart_table_pages(
    spark: SparkSession,
    data_dir: str,
    selection: ReportFilter = NO_FILTER,
    chart: str | None = None,
    sort_by: str | None = None,
    descending: bool = True,
    page_no: int | None = None,
    page_size: int = chart_tables.PAGE_SIZE,
) -> DataFrame:
    """One or all of the large chart tables, paginated and sorted by their measure by default."""
    store = Store(spark, data_dir)

    def paginate_chart(chart_name: str) -> DataFrame:
        chart_df = chart_tables.get_chart_rows(
            store, chart_name, selection, DEFAULT_AS_OF
        )
        pages = chart_tables.paginate(
            chart_df,
            sort_by or chart_tables.CHART_MEASURES[chart_name],
            descending,
            page_size,
            page_no,
        )
        return pages.selectExpr(f"'{chart_name}' AS chart", "*")

    chart_names = [chart] if chart else chart_tables.CHART_MEASURES
    return reduce(
        DataFrame.union,
        run_in_parallel(
            spark, *(partial(paginate_chart, name) for name in chart_names)
        ),
    )


def sender_retention_cohorts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Weekly sender retention, with cohorts defined by the week of the first completed payment."""
    return activity.retention_cohorts(Store(spark, data_dir)[TRANSACTIONS], as_of)


def daily_net_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily inflow and outflow per user and currency, with the running net position."""
    return activity.daily_net_position(Store(spark, data_dir)[TRANSACTIONS])


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily and trailing 30-day active user counts."""
    return activity.estimate_active_users(Store(spark, data_dir)[TRANSACTIONS])


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount quantiles per currency."""
    return activity.estimate_amount_quantiles(Store(spark, data_dir)[TRANSACTIONS])


def approx_heavy_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy hitters: accounts that send or receive at least 0.2% of all transactions."""
    return activity.find_heavy_hitters(Store(spark, data_dir)[TRANSACTIONS])


def load_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """All loads, latest first, with their source system, timestamps and counters."""
    store = Store(spark, data_dir)
    return audit.load_details(store[LOADS], store["source_systems"])


def loads_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of loads, in total and per status."""
    return audit.loads_by_status(Store(spark, data_dir)[LOADS])


def suspicious_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of logged violations per load."""
    return audit.suspicious_by_load(Store(spark, data_dir)[VIOLATIONS])


def loads_by_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loads with the five lowest and the five highest logged error counts."""
    return audit.loads_by_errors(Store(spark, data_dir)[ERRORS])


def error_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit listing of all rejected records, in pages of 1,000."""
    return audit.error_details(Store(spark, data_dir)[ERRORS])


def suspicious_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit listing of all logged violations, in pages of 1,000."""
    return audit.suspicious_details(Store(spark, data_dir)[VIOLATIONS])


def master_data_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users, currencies, statuses, source systems and rules."""
    return audit.master_data_listing(Store(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each load's reported counters reconciled against its actual row counts."""
    store = Store(spark, data_dir)
    return audit.load_reconciliation(
        store[LOADS], store[TRANSACTIONS], store[ERRORS], store[VIOLATIONS]
    )


def channel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate transaction ids (resends and conflicts) across files, messages and history."""
    store = Store(spark, data_dir)
    file_records = parse_and_validate_lines(store["csv_lines"]).filter("is_valid")
    messages = decode_messages(store["topic_messages"]).filter("is_valid")
    return audit.channel_reconciliation(
        file_records, messages, store[TRANSACTIONS], Workspace(spark)
    )


def pending_payment_followup(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Pending payments, with their age and any final status from a rejected resend."""
    store = Store(spark, data_dir)
    return audit.pending_followup(
        store[TRANSACTIONS], audit.get_resend_candidates(store), as_of
    )


def load_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily health metrics per source system: failed, rejected and slow loads, and late transactions."""
    store = Store(spark, data_dir)
    return audit.load_health(store[LOADS], store["source_systems"], store[TRANSACTIONS])


def rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rejected records and affected loads per source system and rejection reason."""
    store = Store(spark, data_dir)
    return audit.rejection_causes(store[ERRORS], store[LOADS], store["source_systems"])


def log_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest 100 log events."""
    return logs.latest_events(Store(spark, data_dir)["app_logs"])


def log_level_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of log events at each of the five most frequent levels, with the rest grouped together."""
    return logs.level_share(Store(spark, data_dir)["app_logs"])


def log_application_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts for the top five applications by log volume, at each one's three most frequent levels."""
    return logs.application_levels(Store(spark, data_dir)["app_logs"])


def log_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly log event counts, including hours with no events."""
    return logs.events_over_time(Store(spark, data_dir)["app_logs"])


def load_log_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """A summary of the service logs for each load, including its last error."""
    store = Store(spark, data_dir)
    return logs.load_trace(store["app_logs"], store[TRANSACTIONS], store[LOADS])


def cpu_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPU usage (CPU seconds per second) per broker and minute."""
    return brokers.cpu_rate(Store(spark, data_dir)["counter_samples"])


def gc_time_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraction of time each broker spends in garbage collection."""
    return brokers.gc_time_rate(Store(spark, data_dir)["counter_samples"])


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages in, bytes in and bytes out per second for each topic."""
    return brokers.topic_throughput(Store(spark, data_dir)["counter_samples"])


def messages_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming messages per minute for each topic, averaged over brokers."""
    return brokers.messages_per_minute(Store(spark, data_dir)["counter_samples"])


def latest_message_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's current message counter, summed over brokers."""
    return brokers.latest_message_total(Store(spark, data_dir)["counter_samples"])


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic partition's volume, missing offsets, and invalid, late and early messages."""
    return brokers.partition_health(
        decode_messages(Store(spark, data_dir)["topic_messages"])
    )

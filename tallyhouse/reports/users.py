"""User dashboard reports: sender and receiver activity, net flows and rule violations.

Charts group by name, so users with the same name share a row unless the result has a user key.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, create_map, expr, lit

from tallyhouse.domain import CURRENCIES, UNKNOWN_KEY
from tallyhouse.functions.dates import DateRange
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.functions.people import UNKNOWN_NAME, full_name
from tallyhouse.operators.legs import explode_legs
from tallyhouse.operators.ranking import top_groups_by_count, with_percentile_rank
from tallyhouse.operators.series import pivot_series
from tallyhouse.plans.layers import Layer
from tallyhouse.plans.mart import FACT_TABLE
from tallyhouse.reports.datasets import (
    flagged_transactions,
    with_currency,
    with_party,
    with_user_name,
)
from tallyhouse.reports.filters import ReportFilter
from tallyhouse.reports.transactions import count_transactions_by, roll_up_counts
from tallyhouse.sources.workspace import Workspace


def net_flow(
    mart: Layer, as_of: datetime, days: int = 30, *, include_one_sided: bool = False
) -> DataFrame:
    """Return net flow (received minus sent) per user and currency over the trailing ``days``, regardless of status.

    A user who only sent or only received a currency is excluded for that currency unless ``include_one_sided`` is set.
    """
    recent_facts = ReportFilter(period=DateRange.trailing_days(as_of, days)).on_mart(
        mart
    )[FACT_TABLE]
    sum_exprs = total("sent").alias("sent"), total("received").alias("received")
    totals_by_key = (
        explode_legs(recent_facts, "currency_key", suffix="key")
        .groupBy("user_key", "currency_key")
        .agg(*sum_exprs)
    )
    user_names = mart["dim_user"].select("user_key", full_name().alias("user_name"))
    flows = (
        with_currency(totals_by_key, mart)
        .join(user_names, "user_key", "left")
        .groupBy(
            expr(f"if(user_name IS NULL, {UNKNOWN_KEY}, user_key) AS user_key"),
            "currency_code",
            expr(f"coalesce(user_name, '{UNKNOWN_NAME}') AS user_name"),
        )
        .agg(*sum_exprs)
    )
    if not include_one_sided:
        flows = flows.filter("sent IS NOT NULL AND received IS NOT NULL")
    net_flow_expr = (
        f"cast(coalesce(received, 0) - coalesce(sent, 0) AS {TOTAL_TYPE}) AS net_flow"
    )
    return flows.selectExpr("user_key", "currency_code", "user_name", net_flow_expr)


def net_flow_by_currency(mart: Layer, as_of: datetime) -> DataFrame:
    """Return the 30-day net flow per user name, pivoted by currency."""
    return _pivot_by_currency(net_flow(mart, as_of), ["user_name"], "net_flow")


def top_senders(mart: Layer, k: int = 10_000) -> DataFrame:
    """Return the top ``k`` senders by transaction count."""
    sender_counts = roll_up_counts(
        with_party(count_transactions_by(mart, "sender_key"), mart, "sender"), "sender"
    )
    return top_groups_by_count(sender_counts, "tx_count", ["sender"], k)


def sender_over_time(mart: Layer) -> DataFrame:
    """Count transactions per day and sender."""
    enriched = with_party(
        count_transactions_by(mart, "date_key", "sender_key"), mart, "sender"
    )
    return roll_up_counts(
        enriched.withColumnRenamed("date_key", "tx_date"), "tx_date", "sender"
    )


def sender_daily_totals(mart: Layer) -> DataFrame:
    """Return total amount and transaction count per day, sender and currency."""
    measures = total("amount").alias("amount"), expr("count(*) AS tx_count")
    totals_by_key = (
        mart[FACT_TABLE]
        .groupBy("date_key", "sender_key", "currency_key")
        .agg(*measures)
    )
    return (
        with_party(with_currency(totals_by_key, mart), mart, "sender")
        .groupBy(expr("date_key AS tx_date"), "sender", "currency_code")
        .agg(expr("sum(amount) AS total_amount"), expr("sum(tx_count) AS tx_count"))
    )


def sender_currency_counts(mart: Layer) -> DataFrame:
    """Count transactions per sender and currency."""
    return roll_up_counts(
        _count_by_sender_and_currency(mart), "sender", "currency_code"
    )


def sender_receiver_flow(mart: Layer) -> DataFrame:
    """Count transactions per sender-receiver pair."""
    pair_counts = count_transactions_by(mart, "sender_key", "receiver_key")
    return roll_up_counts(
        with_party(with_party(pair_counts, mart, "sender"), mart, "receiver"),
        "sender",
        "receiver",
    )


def sender_receiver_heatmap(mart: Layer) -> DataFrame:
    """Return sender-receiver counts with their percentile rank, which sets the heatmap cell colour."""
    return with_percentile_rank(sender_receiver_flow(mart), "tx_count")


def currency_by_age_group(mart: Layer) -> DataFrame:
    """Count transactions per sender age group (decade and life stage), pivoted by currency."""
    age_groups_sql = "explode(map('decade', sender_age_bucket_decade, 'life_stage', sender_age_bucket_stage))"
    counts = _count_by_sender_and_currency(mart).selectExpr(
        f"{age_groups_sql} AS (scheme, age_group)", "currency_code", "tx_count"
    )
    return _pivot_by_currency(counts, ["scheme", "age_group"], "tx_count")


def top_violators(
    warehouse: Layer, violations: DataFrame, k: int = 50_000
) -> DataFrame:
    """Return the top ``k`` sender-severity pairs by logged violation count."""
    counts = _violations_by_sender(warehouse, violations, "violation_severity")
    return top_groups_by_count(
        counts, "violations", ["sender", "violation_severity"], k
    )


def violations_per_day(warehouse: Layer, violations: DataFrame) -> DataFrame:
    """Count logged violations per sender and transaction date."""
    counts = _violations_by_sender(warehouse, violations, "transaction_date")
    return counts.select("transaction_date", "sender", "violations")


def sender_drilldown(
    warehouse: Layer, violations: DataFrame, sender: str | None = None
) -> DataFrame:
    """Count daily transactions and violations for ``sender`` (default: first by name) and the most active sender."""
    transactions = warehouse["transactions"]
    sender_counts = (
        with_user_name(transactions.groupBy("sender_id").count(), warehouse, "sender")
        .groupBy("sender")
        .sum("count")
    )
    label, sender_name = (
        ("default", F.min("sender")) if sender is None else ("selected", lit(sender))
    )
    top_sender = expr("min_by(sender, struct(-`sum(count)`, sender))")
    selections = sender_counts.agg(
        create_map(lit(label), sender_name, lit("busiest"), top_sender).alias("choices")
    )
    selected_senders = broadcast(
        selections.selectExpr("explode(choices) AS (selection, sender)")
    )
    user_names = warehouse["users"].select(
        expr("user_id AS sender_id"), full_name().alias("sender")
    )
    selected_accounts = user_names.join(selected_senders, "sender")
    violation_counts = violations.groupBy("transaction_id").count()
    return (
        transactions.join(
            Workspace(transactions.sparkSession).save(selected_accounts), "sender_id"
        )
        .join(violation_counts, "transaction_id", "left")
        .groupBy("selection", "transaction_date", "sender")
        .agg(
            expr("count(*) AS tx_count"), expr("coalesce(sum(count), 0) AS violations")
        )
    )


def _count_by_sender_and_currency(mart: Layer) -> DataFrame:
    return with_party(
        with_currency(count_transactions_by(mart, "sender_key", "currency_key"), mart),
        mart,
        "sender",
    )


def _pivot_by_currency(df: DataFrame, index_cols: list[str], measure: str) -> DataFrame:
    return pivot_series(
        df, index_cols, "currency_code", measure, CURRENCIES, "other_currency"
    )


def _violations_by_sender(
    warehouse: Layer, violations: DataFrame, group_col: str
) -> DataFrame:
    counts_by_sender_id = (
        flagged_transactions(warehouse, violations)
        .groupBy("sender_id", group_col)
        .count()
    )
    enriched = with_user_name(counts_by_sender_id, warehouse, "sender")
    return enriched.groupBy("sender", group_col).agg(expr("sum(count) AS violations"))

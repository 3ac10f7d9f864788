"""Transaction dashboard reports: volume, completion rate, currencies and peak days."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
    when,
)

from tallyhouse.domain import STATUS_IDS
from tallyhouse.functions.dates import DateRange
from tallyhouse.functions.money import total
from tallyhouse.operators.ranking import with_share
from tallyhouse.operators.series import pivot_series
from tallyhouse.plans.layers import Layer
from tallyhouse.plans.mart import FACT_TABLE, with_code_keys
from tallyhouse.plans.warehouse import to_warehouse_transactions
from tallyhouse.reports.datasets import with_currency, with_day_name, with_status
from tallyhouse.sources.tables import literal_table

GRAINS = ("day", "week", "month", "quarter", "year")
TOP_DAYS = 5


def count_transactions_by(mart: Layer, *group_cols: str) -> DataFrame:
    """Count fact table rows by ``group_cols`` as ``tx_count``."""
    return mart[FACT_TABLE].groupBy(*group_cols).agg(expr("count(*) AS tx_count"))


def roll_up_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``tx_count`` to the coarser grain given by ``group_cols``."""
    return counts.groupBy(*group_cols).agg(expr("sum(tx_count) AS tx_count"))


def volume_kpis(mart: Layer, as_of: datetime) -> DataFrame:
    """Return the transaction count and daily average, overall and in the last month.

    The average uses integer division by the difference in days between the first and last transaction dates.
    """
    period_filters = {
        "all": lit(True),
        "last_month": DateRange.last_month(as_of).has_date("date_key"),
    }
    period_metrics = []
    for name, in_period in period_filters.items():
        date_in_period = when(in_period, col("date_key"))
        period_metrics.append(
            struct(
                lit(name),
                count(date_in_period),
                F.min(date_in_period),
                F.max(date_in_period),
            )
        )
    kpis = (
        mart[FACT_TABLE]
        .agg(array(*period_metrics).alias("figures"))
        .selectExpr("inline(figures)")
    )
    return kpis.toDF("period", "tx_count", "first_date", "last_date").selectExpr(
        "*", "tx_count div nullif(datediff(last_date, first_date), 0) AS avg_per_day"
    )


def completion_kpis(mart: Layer, as_of: datetime) -> DataFrame:
    """Return the percentage of transactions that completed, overall and in the trailing 30 days."""
    is_completed = col("transaction_status_key") == STATUS_IDS["completed"]

    def compute_completion_rate(in_period: Column) -> Column:
        percentage = try_divide(
            count_if(in_period & is_completed).cast("decimal(19,0)") * 100,
            count_if(in_period),
        )
        return percentage.cast("decimal(5,2)")

    return mart[FACT_TABLE].agg(
        compute_completion_rate(lit(True)).alias("completed_ratio"),
        compute_completion_rate(
            DateRange.trailing_days(as_of).has_date("date_key")
        ).alias("completed_ratio_30d"),
    )


def currency_summary(mart: Layer) -> DataFrame:
    """Return count, total amount and share of transactions per currency. Unmapped codes roll up to the unknown member."""
    totals_by_key = (
        mart[FACT_TABLE]
        .groupBy("currency_key")
        .agg(expr("count(*) AS tx_count"), total("amount").alias("amount"))
    )
    sum_exprs = expr("sum(tx_count) AS tx_count"), expr("sum(amount) AS total_amount")
    return with_share(
        with_currency(totals_by_key, mart).groupBy("currency_code").agg(*sum_exprs),
        "tx_count",
        "count_share",
    )


def rank_weekdays(mart: Layer) -> DataFrame:
    """Rank the days of the week by transaction count."""
    weekday_counts = roll_up_counts(
        with_day_name(count_transactions_by(mart, "date_key"), mart), "day_name"
    )
    return weekday_counts.selectExpr(
        "*", "row_number() OVER (ORDER BY tx_count DESC, day_name) AS place"
    )


def count_by_period(mart: Layer, grains: Sequence[str] = ("day",)) -> DataFrame:
    """Count transactions per period at each of the given grains. Weeks start on Monday."""
    if not grains or not set(grains) <= set(GRAINS):
        raise ValueError(f"Choose grains from {', '.join(GRAINS)}")
    periods_sql = ", ".join(
        f"'{grain}', date(date_trunc('{grain}', date_key))" for grain in grains
    )
    exploded = count_transactions_by(mart, "date_key").selectExpr(
        f"explode(map({periods_sql})) AS (grain, period_start)", "tx_count"
    )
    return roll_up_counts(exploded, "grain", "period_start")


def status_over_time(mart: Layer) -> DataFrame:
    """Return daily transaction counts, pivoted by status."""
    counts_by_key = count_transactions_by(mart, "date_key", "transaction_status_key")
    counts = with_status(counts_by_key, mart).withColumnRenamed("date_key", "tx_date")
    return pivot_series(
        counts,
        ["tx_date"],
        "transaction_status",
        "tx_count",
        list(STATUS_IDS),
        "unknown_status",
    )


def top_days(mart: Layer, k: int = TOP_DAYS) -> DataFrame:
    """Return the days with the ``k`` highest counts, including ties. The unpartitioned window holds only one row per day."""
    rank_expr = "dense_rank() OVER (ORDER BY tx_count DESC) AS count_rank"
    ranked = count_transactions_by(mart, "date_key").selectExpr(
        "date_key AS tx_date", "tx_count", rank_expr
    )
    return ranked.filter(col("count_rank") <= k)


def count_panels(mart: Layer, as_of: datetime) -> DataFrame:
    """Return ``panel, label, tx_count`` for all count panels. A single fact table scan keeps them consistent."""
    base_counts = count_transactions_by(
        mart, "date_key", "currency_key", "transaction_status_key"
    )
    period_filters = {
        "all": lit(True),
        "last_month": DateRange.last_month(as_of).has_date("date_key"),
        "yesterday": DateRange.yesterday(as_of).has_date("date_key"),
    }
    enriched = with_day_name(
        with_status(with_currency(base_counts, mart), mart), mart
    ).withColumns(
        {f"in_{name}": in_period for name, in_period in period_filters.items()}
    )
    panel_labels = [
        *(("total", f"if(in_{name}, '{name}', NULL)") for name in period_filters),
        ("day", "string(date_key)"),
        ("weekday", "day_name"),
        ("currency", "currency_code"),
        ("status", "transaction_status"),
        ("day_status", "date_key || ' ' || transaction_status"),
        ("top_days", "string(date_key)"),
    ]
    structs_sql = ", ".join(
        f"struct('{panel}' AS panel, {label_expr} AS label)"
        for panel, label_expr in panel_labels
    )
    panel_counts = enriched.selectExpr(
        f"inline(array({structs_sql}))", "tx_count"
    ).filter("label IS NOT NULL")
    default_totals = literal_table(
        base_counts.sparkSession,
        [("total", name, 0) for name in period_filters],
        panel_counts.schema,
    )
    return (
        roll_up_counts(panel_counts.union(default_totals), "panel", "label")
        .selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY panel ORDER BY tx_count DESC) AS count_rank",
        )
        .filter(f"panel != 'top_days' OR count_rank <= {TOP_DAYS}")
        .drop("count_rank")
    )


def daily_totals_by_origin(mart: Layer, new_transactions: DataFrame) -> DataFrame:
    """Return count and total amount per day and currency, with counts by origin: files, stream and history.

    ``new_transactions`` holds the transactions that the loaders stored. They are aggregated by the same keys as the fact
    table, which avoids joining it on transaction id.
    """

    def aggregate_by_day_and_currency(facts: DataFrame, *measures: Column) -> DataFrame:
        totals_by_key = facts.groupBy(expr("date_key AS tx_date"), "currency_key").agg(
            *measures
        )
        sum_exprs = (
            F.sum(measure).alias(measure) for measure in totals_by_key.columns[2:]
        )
        return (
            with_currency(totals_by_key, mart)
            .groupBy("tx_date", "currency_code")
            .agg(*sum_exprs)
        )

    totals = aggregate_by_day_and_currency(
        mart[FACT_TABLE],
        expr("count(*) AS tx_count"),
        total("amount").alias("total_amount"),
    )
    origin_counts = aggregate_by_day_and_currency(
        with_code_keys(
            to_warehouse_transactions(new_transactions, "file_name", "topic"),
            mart,
            "file_name",
            "topic",
        ),
        expr("count(file_name) AS from_files"),
        expr("count(topic) AS from_stream"),
    )
    joined = totals.join(origin_counts, ["tx_date", "currency_code"], "left").fillna(
        0, ["from_files", "from_stream"]
    )
    from_history_expr = "tx_count - from_files - from_stream AS from_history"
    return joined.selectExpr(
        *totals.columns, from_history_expr, "from_files", "from_stream"
    )

"""Activity metrics over the full history: net positions, active users, retention, quantiles and heavy hitters."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    lit,
)

from tallyhouse.domain import CALENDAR_START, ROLES
from tallyhouse.functions.dates import to_utc
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators.legs import explode_legs

# 2^14 HyperLogLog registers estimate a count with a standard error of 0.8%.
_HLL_BITS = 14
# A KLL sketch of this size has a rank error of at most 0.015% with 99% confidence.
_KLL_SIZE = 20_000
# Sketches are merged in groups first, so that no task receives one from every input split.
_MERGE_GROUP = "spark_partition_id() div 1000 AS part"


def daily_net_position(transactions: DataFrame) -> DataFrame:
    """Sum completed amounts sent and received per user, currency and day, and compute the running net balance.

    The window runs over daily totals, so even the busiest account contributes only one row per day.
    """
    completed = transactions.filter("tx_status = 'completed'")
    daily_totals = (
        explode_legs(completed, "currency", "date(tx_time) AS transaction_date")
        .groupBy("user_id", "currency", "transaction_date")
        .agg(
            *(
                coalesce(total(direction), lit(0)).alias(direction)
                for direction in ("sent", "received")
            )
        )
    )
    net_change = f"cast(received - sent AS {TOTAL_TYPE})"
    running_balance = f"sum({net_change}) OVER (PARTITION BY user_id, currency ORDER BY transaction_date)"
    return daily_totals.selectExpr("*", f"{running_balance} AS net_position")


def estimate_active_users(transactions: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct users (senders and receivers) per day and over a trailing window of ``window_days`` days.

    Only daily sketches are shuffled; the rolling counts come from unions of those sketches.
    """
    daily_sketches = (
        explode_legs(
            transactions.selectExpr("*", _MERGE_GROUP), "date(tx_time) AS day", "part"
        )
        .groupBy("day", "part")
        .agg(
            expr("count(*) AS legs"),
            hll_sketch_agg("user_id", _HLL_BITS).alias("users"),
        )
        .groupBy("day")
        .agg(expr("sum(legs) div 2 AS tx_count"), hll_union_agg("users").alias("users"))
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {window_days - 1})) AS age"
        )
        .groupBy(expr("day + age AS transaction_date"))
        .agg(
            expr("max(if(age = 0, tx_count, NULL)) AS tx_count"),
            expr("max(if(age = 0, hll_sketch_estimate(users), NULL)) AS daily_users"),
            expr("hll_sketch_estimate(hll_union_agg(users)) AS period_users"),
        )
        .filter("tx_count IS NOT NULL")
        .selectExpr(
            "* EXCEPT (period_users)",
            f"greatest(period_users, daily_users) AS users_{window_days}d",
        )
    )


def retention_cohorts(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Compute weekly retention up to ``as_of``, grouping senders by the week of their first completed payment.

    Weeks start on Monday, and inactive weeks report 0. Payments before the calendar start have invalid timestamps and
    are excluded. Payments are pre-aggregated by sender and week, so even the busiest sender has only one row per week.
    """
    as_of = to_utc(as_of)
    in_range = col("tx_time").between(expr(f"TIMESTAMP '{CALENDAR_START}'"), as_of)
    cohort_activity = (
        transactions.filter(in_range & (col("tx_status") == "completed"))
        .groupBy("sender_id", expr("date(date_trunc('week', tx_time)) AS week"))
        .count()
        .selectExpr("*", "min(week) OVER (PARTITION BY sender_id) AS cohort_week")
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS week_no")
        )
        .agg(expr("struct(count(*) AS senders, sum(count) AS payments) AS counts"))
    )
    return (
        cohort_activity.groupBy("cohort_week")
        .agg(expr("map_from_entries(collect_list(struct(week_no, counts))) AS weeks"))
        .selectExpr(
            "*",
            f"explode(sequence(0, int(datediff(DATE '{as_of.date()}', cohort_week) div 7))) AS week_no",
        )
        .selectExpr(
            "cohort_week",
            "week_no",
            "weeks[0].senders AS cohort_size",
            "coalesce(weeks[week_no].senders, 0) AS active_senders",
            "coalesce(weeks[week_no].payments, 0) AS tx_count",
        )
        .selectExpr("*", "active_senders / cohort_size AS retention")
    )


def estimate_amount_quantiles(
    transactions: DataFrame, per_milles: Sequence[int] = (500, 900, 980, 999)
) -> DataFrame:
    """Estimate amount quantiles per currency to help tune the amount threshold.

    The sketch stores integer cents, so each estimate is an observed amount at full precision, whereas
    ``percentile_approx`` would convert it to a double.
    """
    ranks = ", ".join(f"{per_mille / 1000}D" for per_mille in per_milles)
    labels = ", ".join(map(str, per_milles))
    quantiles = f"map_from_arrays(array({labels}), kll_sketch_get_quantile_bigint(cents, array({ranks})))"
    return (
        transactions.selectExpr(
            "currency", "bigint(amount * 100) AS cents", _MERGE_GROUP
        )
        .groupBy("currency", "part")
        .agg(expr(f"kll_sketch_agg_bigint(cents, {_KLL_SIZE}) AS cents"))
        .groupBy("currency")
        .agg(expr(f"kll_merge_agg_bigint(cents, {_KLL_SIZE}) AS cents"))
        .selectExpr(
            "*",
            "kll_sketch_get_n_bigint(cents) AS tx_count",
            f"explode({quantiles}) AS (per_mille, quantile)",
        )
        .selectExpr(
            "currency",
            "per_mille",
            "tx_count",
            "cast(quantile * 0.01 AS decimal(18,2)) AS amount",
        )
    )


def find_heavy_hitters(
    transactions: DataFrame, share_denominator: int = 500
) -> DataFrame:
    """Find the accounts that send, or receive, at least ``1 / share_denominator`` of all transactions.

    Counts are exact. Map-side aggregation already collapses the hot keys, so a sketch would save little.
    """
    senders, receivers = (
        transactions.groupBy(f"{role}_id")
        .count()
        .selectExpr(
            f"'{role}' AS party_role",
            f"{role}_id AS user_id",
            "count AS estimated_count",
        )
        for role in ROLES
    )
    return senders.union(receivers).filter(
        col("estimated_count") * share_denominator
        >= transactions.agg(count("*")).scalar()
    )

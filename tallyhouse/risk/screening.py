"""Screens historical transactions against the current rules and for patterns that span multiple transactions."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit, unix_micros, when

from tallyhouse.functions.dates import floor_div, to_microseconds
from tallyhouse.functions.money import TOTAL_TYPE, total
from tallyhouse.operators.prefilter import IdBatch
from tallyhouse.operators.ranking import SortedTable, SumOf
from tallyhouse.operators.rules import Rule, is_amount_above, apply_rules
from tallyhouse.sources.workspace import Workspace

# The violation log does not record the rule, so the rule type is inferred from the prefix of the violation reason.
_PREFIXES = {"amount_threshold": "Amount ", "sender_blacklist": "Sender "}


def rescreen_transactions(
    transactions: DataFrame, rules: Sequence[Rule], violation_log: DataFrame
) -> DataFrame:
    """Compare current violations with those logged at load time, labeling each ``new``, ``confirmed`` or ``cleared``."""
    when_clauses = " ".join(
        f"WHEN violation_reason LIKE '{prefix}%' THEN '{rule_type}'"
        for rule_type, prefix in _PREFIXES.items()
    )
    logged_violations = (
        violation_log.selectExpr(
            "transaction_id",
            f"CASE {when_clauses} END AS rule_type",
            "1 AS flags",
            "NULL AS rule_no",
        )
        .filter("rule_type IS NOT NULL")
        .join(
            IdBatch.of(violation_log).candidates_in(transactions),
            "transaction_id",
            "left_semi",
        )
    )
    current_violations = apply_rules(transactions, rules).selectExpr(
        "transaction_id", "rule_type", "0 AS flags", "rule_no"
    )
    severities = lit([rule.severity for rule in rules]).cast("array<string>")
    return (
        current_violations.union(logged_violations)
        .groupBy("transaction_id", "rule_type")
        .agg(expr("sum(flags) AS earlier_flags"), expr("max(rule_no) AS rule_no"))
        .select(
            "transaction_id",
            "rule_type",
            expr(
                "if(rule_no IS NULL, 'cleared', if(earlier_flags = 0, 'new', 'confirmed')) AS finding"
            ),
            "earlier_flags",
            get(severities, "rule_no").alias("violation_severity"),
        )
    )


def flag_high_velocity(
    transactions: DataFrame, window: timedelta = timedelta(hours=1), min_count: int = 5
) -> DataFrame:
    """Return transactions whose sender made at least ``min_count`` in the trailing ``window``, including that one.

    ``recent_amount`` sums only those in the same currency. Each transaction emits an entry event at its timestamp and
    an exit event one window later, so both metrics are running totals over these events. Each sender's events net to
    zero, so one global running total covers all senders and can be partitioned anywhere, even within a hot key.
    """
    work = Workspace(transactions.sparkSession)
    transactions = _filter_burst_candidates(transactions, window, min_count, work)
    event_keys = ["sender_id", "tx_time", "currency"]
    entry_event = "struct(tx_time, 1 AS change, amount)"
    exit_event = f"struct(tx_time + INTERVAL {to_microseconds(window)} MICROSECONDS AS tx_time, -1 AS change, -amount AS amount)"
    deltas = (
        transactions.selectExpr(
            "sender_id", "currency", f"inline(array({entry_event}, {exit_event}))"
        )
        .groupBy(*event_keys)
        .agg(
            F.sum("change").alias("change"),
            total("amount").alias("amount"),
            expr("any(change > 0) AS has_entry"),
        )
    )
    window_totals = SortedTable(deltas, ["sender_id", "tx_time"], work).running_totals(
        recent_count=SumOf("change"), recent_amount=SumOf("amount", within=["currency"])
    )
    bursts = window_totals.filter(f"has_entry AND recent_count >= {min_count}")
    return transactions.join(bursts, event_keys).select(
        "transaction_id", *event_keys, "recent_count", "recent_amount"
    )


def find_split_payments(transactions: DataFrame, threshold: Decimal) -> DataFrame:
    """Find payments that are each within the threshold but together exceed it, per sender, receiver, currency and day."""
    return (
        transactions.filter(~is_amount_above(threshold))
        .groupBy(
            "sender_id",
            "receiver_id",
            "currency",
            expr("date(tx_time) AS transaction_date"),
        )
        .agg(
            expr("count(*) AS tx_count"),
            total("amount").alias("total_amount"),
            expr("min(tx_time) AS first_time"),
            expr("max(tx_time) AS last_time"),
        )
        .filter(is_amount_above(threshold, "total_amount"))
    )


def find_round_trip_payments(
    transactions: DataFrame, min_return_ratio: Decimal = Decimal("0.9")
) -> DataFrame:
    """Find user pairs who sent money back and forth on the same day, a common way to inflate turnover.

    The total in the smaller direction must be at least ``min_return_ratio`` times the total in the larger.
    """
    amount = col("amount")
    is_from_lower_id = expr("sender_id < receiver_id")
    pair_keys = expr("least(sender_id, receiver_id) AS user_id"), expr(
        "greatest(sender_id, receiver_id) AS partner_id"
    )
    return (
        transactions.filter("tx_status = 'completed'")
        .groupBy(*pair_keys, "currency", expr("date(tx_time) AS transaction_date"))
        .agg(
            expr("count(*) AS tx_count"),
            total(when(is_from_lower_id, amount)).alias("sent"),
            total(when(~is_from_lower_id, amount)).alias("received"),
        )
        .filter(
            f"sent >= received * {min_return_ratio} AND received >= sent * {min_return_ratio}"
        )
    )


def backtest_thresholds(
    transactions: DataFrame, thresholds: Sequence[Decimal]
) -> DataFrame:
    """Count the transactions and senders the amount rule would flag, per currency and candidate threshold."""
    thresholds_sql = ", ".join(
        f"cast('{threshold}' AS {TOTAL_TYPE})" for threshold in sorted(set(thresholds))
    )
    flagged = (
        transactions.filter(is_amount_above(min(thresholds)))
        .selectExpr(
            "currency",
            "sender_id",
            "amount",
            f"explode(array({thresholds_sql})) AS threshold",
        )
        .filter("amount > threshold")
        .groupBy("currency", "threshold")
        .agg(expr("count(*) AS flagged"), expr("count(DISTINCT sender_id) AS senders"))
    )
    totals = (
        transactions.groupBy("currency")
        .count()
        .selectExpr("*", f"explode(array({thresholds_sql})) AS threshold")
    )
    counts = totals.join(flagged, ["currency", "threshold"], "left").fillna(
        0, ["flagged", "senders"]
    )
    return counts.selectExpr(
        "currency",
        "threshold",
        "flagged",
        "senders",
        "flagged / count AS flagged_share",
    )


def _filter_burst_candidates(
    transactions: DataFrame, window: timedelta, min_count: int, work: Workspace
) -> DataFrame:
    """Keep only transactions that could be part of a burst, which eliminates most senders.

    Time is bucketed into periods of the window's length, so any burst falls within two adjacent periods.
    """
    bucketed = transactions.withColumn(
        "period", floor_div(unix_micros("tx_time"), to_microseconds(window))
    )
    period_pairs = bucketed.selectExpr(
        "sender_id", "explode(array(period, period + 1)) AS later_period"
    )
    candidate_pairs = (
        period_pairs.groupBy("sender_id", "later_period")
        .count()
        .filter(col("count") >= min_count)
    )
    candidate_periods = work.save(
        candidate_pairs.selectExpr(
            "sender_id", "explode(array(later_period - 1, later_period)) AS period"
        )
    )
    return bucketed.join(candidate_periods, ["sender_id", "period"], "left_semi")

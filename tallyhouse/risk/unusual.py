"""Scores how far each payment deviates from its sender's profile, to detect anomalies that fixed rules miss.

Sender statistics are leave-one-out, so a payment is compared only with the sender's *other* payments. They are smoothed
toward a global prior by adding a few average pseudo-payments, so senders with little history are scored mostly against
the population. Each component is a surprisal (negative log-likelihood), and the score is their sum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
)

from tallyhouse.operators.skew import salted_join
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.workspace import Workspace

_PRIOR_PAYMENTS = 5
_DAY_PARTS = 6
# Variance floor for log amounts, so a one-cent change is not an outlier for a sender who always pays the same amount.
_MIN_VARIANCE = 0.05
# Amounts are heavy-tailed, so they are modeled with a Student's t-distribution.
_TAIL_DEGREES_OF_FREEDOM = 6
# Prior probability that a sender with no history pays a new receiver.
_PRIOR_NEW_PAYEE_RATE = 0.5
# Penalty for a receiver who is not a known user: the surprisal of an event with a probability of about 1 in 20.
_UNKNOWN_RECEIVER_SURPRISAL = 3


def score_unusual_payments(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each payment with its four surprisal components, their sum ``unusual_score`` and the ``main_reason``."""
    spark = transactions.sparkSession
    work = Workspace(transactions.sparkSession)
    payments = transactions.selectExpr(
        "*",
        "ln(greatest(amount, 0.01)) AS size",
        f"int(hour(tx_time) div {24 // _DAY_PARTS}) AS day_part",
    )
    sender_currency_stats, pairs = run_in_parallel(
        spark,
        lambda: work.save(_aggregate_by_sender_and_currency(payments)),
        lambda: work.save(_build_sender_receiver_pairs(payments, users)),
    )
    profiles = work.save(_build_sender_profiles(sender_currency_stats, pairs, work))
    enriched = salted_join(
        payments, pairs, ["sender_id", "receiver_id"], spread_by="transaction_id"
    )
    enriched = salted_join(
        enriched, profiles, ["sender_id", "currency"], spread_by="transaction_id"
    )

    surprisals = {
        f"{feature}_surprise": surprisal
        for feature, surprisal in _surprisal_columns().items()
    }
    when_clauses = " ".join(
        f"WHEN {name} THEN '{name.removesuffix('_surprise')}'" for name in surprisals
    )
    return (
        enriched.withColumns(surprisals)
        .select(
            "transaction_id",
            "sender_id",
            "receiver_id",
            "amount",
            "currency",
            "tx_time",
            *surprisals,
        )
        .withColumn("unusual_score", expr(" + ".join(surprisals)))
        .withColumn(
            "main_reason",
            expr(f"CASE greatest({', '.join(surprisals)}) {when_clauses} END"),
        )
    )


def mark_for_review(scores: DataFrame, review_fraction: float = 0.01) -> DataFrame:
    """Flag the highest-scoring ``review_fraction`` of payments as ``needs_review``, to match review capacity.

    The score distribution depends on how consistently users behave, so there is no fixed threshold.
    """
    saved_scores = Workspace(scores.sparkSession).save(scores)
    threshold = saved_scores.agg(
        percentile_approx("unusual_score", 1 - review_fraction)
    ).scalar()
    return saved_scores.withColumn("needs_review", col("unusual_score") > threshold)


def _surprisal_columns() -> dict[str, Column]:
    """Build one surprisal expression per feature, for payments already joined to their sender profiles."""
    log_amount, currency_payment_count, payment_count, day_part = map(
        col, ("size", "uses", "payments", "day_part")
    )

    def smoothed_mean(
        leave_one_out_sum: Column, count: Column, prior: Column | float
    ) -> Column:
        return (leave_one_out_sum + _PRIOR_PAYMENTS * prior) / (
            count - 1 + _PRIOR_PAYMENTS
        )

    mean = smoothed_mean(
        col("size_sum") - log_amount, currency_payment_count, col("common_size")
    )
    mean_square = smoothed_mean(
        col("square_sum") - log_amount**2, currency_payment_count, col("common_square")
    )
    squared_z_score = (log_amount - mean) ** 2 / greatest(
        mean_square - mean**2, lit(_MIN_VARIANCE)
    )
    new_payee_surprisal = -log(
        smoothed_mean(col("payees") - 1, payment_count, _PRIOR_NEW_PAYEE_RATE)
    )
    unknown_receiver_penalty = when(col("is_user"), 0).otherwise(
        _UNKNOWN_RECEIVER_SURPRISAL
    )
    return {
        "amount": (_TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(squared_z_score / _TAIL_DEGREES_OF_FREEDOM),
        "hour": -log(
            smoothed_mean(
                col("by_day_part")[day_part] - 1,
                payment_count,
                col("common_day_parts")[day_part],
            )
        ),
        "currency": -log(
            smoothed_mean(
                currency_payment_count - 1, payment_count, col("common_share")
            )
        ),
        "receiver": when(col("pair_payments") == 1, new_payee_surprisal).otherwise(0)
        + unknown_receiver_penalty,
    }


def _aggregate_by_sender_and_currency(payments: DataFrame) -> DataFrame:
    aggregations = [
        "count(*) AS uses",
        "sum(size) AS size_sum",
        "sum(size * size) AS square_sum",
    ]
    aggregations += [
        f"count_if(day_part = {part}) AS part_{part}" for part in range(_DAY_PARTS)
    ]
    return payments.groupBy("sender_id", "currency").agg(*map(expr, aggregations))


def _build_sender_receiver_pairs(payments: DataFrame, users: DataFrame) -> DataFrame:
    pairs = payments.groupBy("sender_id", "receiver_id").agg(
        expr("count(*) AS pair_payments")
    )
    return pairs.join(
        users.selectExpr("user_id AS receiver_id", "true AS is_user"),
        "receiver_id",
        "left",
    )


def _build_sender_profiles(
    sender_currency_stats: DataFrame, pairs: DataFrame, work: Workspace
) -> DataFrame:
    """Build one row per sender and currency with its aggregates, the sender's totals and the currency's priors."""

    def day_part_sums_sql(suffix: str) -> str:
        return f"array({', '.join(f'sum(part_{part}) {suffix}' for part in range(_DAY_PARTS))})"

    currency_priors = sender_currency_stats.groupBy("currency").agg(
        expr("sum(size_sum) / sum(uses) AS common_size"),
        expr("sum(square_sum) / sum(uses) AS common_square"),
        expr("sum(uses) / sum(sum(uses)) OVER () AS common_share"),
        expr(f"{day_part_sums_sql('/ sum(uses)')} AS common_day_parts"),
    )
    sender_window = "OVER (PARTITION BY sender_id)"
    sender_stats = sender_currency_stats.selectExpr(
        *("sender_id", "currency", "uses", "size_sum", "square_sum"),
        f"sum(uses) {sender_window} AS payments",
        f"{day_part_sums_sql(sender_window)} AS by_day_part",
    )
    payee_counts = pairs.groupBy("sender_id").agg(expr("count(*) AS payees"))
    return sender_stats.join(payee_counts, "sender_id").join(
        work.save(currency_priors), "currency"
    )

"""Named queries for screening, network analysis and models. Each takes a SparkSession and a data directory."""

import logging
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import DateRange, to_utc
from tallyhouse.operators.rules import (
    DEFAULT_THRESHOLD,
    apply_rules,
    load_rules,
    get_rule_params,
)
from tallyhouse.risk import screening, unusual
from tallyhouse.risk.forecast import forecast_volume
from tallyhouse.risk.network import PaymentNetwork
from tallyhouse.risk.rule_types import EXTENDED_TYPES
from tallyhouse.risk.segments import segment_users
from tallyhouse.sources.ledger import TRANSACTIONS, VIOLATIONS
from tallyhouse.sources.store import Store
from tallyhouse.sources.workspace import Workspace

logger = logging.getLogger(__name__)

TRAINING_CUTOFF = datetime(2025, 2, 15, tzinfo=UTC)
FORECAST_HISTORY = DateRange(date(2024, 11, 15), date(2025, 2, 28))
FORECAST_HORIZON = DateRange(date(2025, 3, 1), date(2025, 3, 14))


def custom_rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions that violate an active rule, including two custom rule types the loaders do not support."""
    store = Store(spark, data_dir)
    violations = apply_rules(
        store[TRANSACTIONS],
        load_rules(store["validation_rules"], EXTENDED_TYPES, only_active=True),
    )
    return violations.select(
        "transaction_id", "rule_type", "violation_severity", "violation_reason"
    )


def rescreen_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored transactions rescreened with the current rules, compared with the violations logged at load time."""
    store = Store(spark, data_dir)
    return screening.rescreen_transactions(
        store[TRANSACTIONS], load_rules(store["validation_rules"]), store[VIOLATIONS]
    )


def sender_velocity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-velocity transactions: five or more from one sender within an hour."""
    return screening.flag_high_velocity(Store(spark, data_dir)[TRANSACTIONS])


def split_payment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large payments split into smaller same-day payments that evade the amount threshold (structuring)."""
    store = Store(spark, data_dir)
    return screening.find_split_payments(
        store[TRANSACTIONS], _get_amount_threshold(store)
    )


def payback_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip payments: pairs of users who sent each other nearly the same amount on the same day."""
    return screening.find_round_trip_payments(Store(spark, data_dir)[TRANSACTIONS])


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of transactions and senders the amount rule would flag at 0.25x to 4x the current threshold."""
    store = Store(spark, data_dir)
    threshold = _get_amount_threshold(store)
    return screening.backtest_thresholds(
        store[TRANSACTIONS], [threshold * 2**exponent / 4 for exponent in range(5)]
    )


def payment_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the payment graph, which separate isolated user groups from the main network."""
    return PaymentNetwork(Store(spark, data_dir)[TRANSACTIONS]).components()


def payment_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The PageRank score of each account in the payment graph."""
    return PaymentNetwork(Store(spark, data_dir)[TRANSACTIONS]).rank()


def payment_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rings: strongly connected components of two or more accounts."""
    return PaymentNetwork(Store(spark, data_dir)[TRANSACTIONS]).rings()


def blacklist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minimum number of payment hops from a blacklisted sender to each reachable account."""
    store = Store(spark, data_dir)
    blacklisted_ids = get_rule_params(
        store["validation_rules"], "sender_blacklist"
    ).user_ids("blacklist")
    return PaymentNetwork(store[TRANSACTIONS]).exposure(blacklisted_ids)


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    history: DateRange = FORECAST_HISTORY,
    horizon: DateRange = FORECAST_HORIZON,
) -> DataFrame:
    """Forecast and actual daily transaction counts per currency."""
    return forecast_volume(Store(spark, data_dir)[TRANSACTIONS], history, horizon)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users grouped into five segments by their sending and receiving behaviour."""
    store = Store(spark, data_dir)
    return segment_users(store[TRANSACTIONS], store["app_users"])


def unusual_payment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly scores for each payment, relative to its sender's usual amount, hour, currency and receiver."""
    store = Store(spark, data_dir)
    return unusual.score_unusual_payments(store[TRANSACTIONS], store["app_users"])


def _get_amount_threshold(store: Store) -> Decimal:
    return get_rule_params(store["validation_rules"], "amount_threshold").number(
        "threshold", DEFAULT_THRESHOLD
    )

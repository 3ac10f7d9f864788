"""Dashboard datasets and the dimension lookups that resolve keys to labels.

The lookups accept any DataFrame that has the join key. Reports aggregate facts by key before joining labels, so
the fact table itself is never joined to the user dimension.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from tallyhouse.domain import ROLES
from tallyhouse.functions.people import AGE_BANDS, UNKNOWN_NAME, full_name
from tallyhouse.operators.prefilter import IdBatch
from tallyhouse.operators.skew import is_small_lookup_table
from tallyhouse.plans.layers import Layer
from tallyhouse.plans.mart import FACT_TABLE

AGE_COLUMNS = tuple(f"age_bucket_{scheme}" for scheme in (*AGE_BANDS, "stage"))
BROWSER_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "transaction_datetime",
    "sender",
    "receiver",
    "status",
    "currency",
    "amount",
    "string(load_id) AS load_id",
)


def with_currency(df: DataFrame, mart: Layer) -> DataFrame:
    """Add ``currency_code`` and ``currency_name`` to aggregated rows."""
    return df.join(mart["dim_currency"], "currency_key")


def get_labelled_facts(mart: Layer) -> DataFrame:
    """Add currency and status labels to all facts.

    Small dimensions are broadcast to avoid shuffling on low-cardinality join keys.
    """
    currencies = mart["dim_currency"]
    currencies = (
        broadcast(currencies) if is_small_lookup_table(currencies) else currencies
    )
    return with_status(mart[FACT_TABLE].join(currencies, "currency_key"), mart)


def with_status(df: DataFrame, mart: Layer) -> DataFrame:
    """Add ``transaction_status`` by broadcasting the four-row status dimension."""
    return df.join(broadcast(mart["dim_transaction_status"]), "transaction_status_key")


def with_day_name(df: DataFrame, mart: Layer) -> DataFrame:
    """Add ``day_name`` by broadcasting the fixed-size calendar dimension."""
    return df.join(
        broadcast(mart["dim_calendar"].select("date_key", "day_name")), "date_key"
    )


def with_party(df: DataFrame, mart: Layer, role: str) -> DataFrame:
    """Look up ``<role>_key``, adding the user's name as ``<role>`` and the age groups as ``<role>_age_bucket_*``."""
    life_stage_label = expr(
        "age_bucket_life_stage_name || ' (' || age_bucket_life_stage || ')'"
    )
    users = mart["dim_user"].withColumns(
        {role: full_name(), "age_bucket_stage": life_stage_label}
    )
    party_df = users.selectExpr(
        f"user_key AS {role}_key",
        f"`{role}`",
        *(f"{c} AS {role}_{c}" for c in AGE_COLUMNS),
    )
    return df.join(party_df, f"{role}_key", "left").fillna({role: UNKNOWN_NAME})


def with_user_name(
    df: DataFrame, warehouse: Layer, role: str, how: str = "inner"
) -> DataFrame:
    """Join warehouse users on ``<role>_id``, adding the user's name as ``<role>``.

    The warehouse has no unknown member, so unmatched rows are dropped (inner join) or get a null name (left join).
    """
    user_names = warehouse["users"].select(
        expr(f"user_id AS {role}_id"), full_name().alias(role)
    )
    return df.join(user_names, f"{role}_id", how)


def currency_status_view(mart: Layer) -> DataFrame:
    """Return each fact with its date, weekday, currency and status."""
    return with_day_name(get_labelled_facts(mart), mart).selectExpr(
        "transaction_id",
        "date_key AS tx_date",
        "day_name",
        "currency_code",
        "currency_name",
        "transaction_status",
        "amount",
    )


def client_view(mart: Layer, *, fix_receiver_stage: bool = False) -> DataFrame:
    """Return each fact with the names and age groups of its sender and receiver.

    For compatibility with existing consumers, ``receiver_age_bucket_stage`` holds the sender's value by default.
    Set ``fix_receiver_stage`` to use the receiver's value instead.
    """
    df = get_labelled_facts(mart)
    for role in ROLES:
        df = with_party(df, mart, role)
    if not fix_receiver_stage:
        df = df.withColumn("receiver_age_bucket_stage", col("sender_age_bucket_stage"))
    label_columns = "currency_code", "currency_name", "transaction_status"
    age_columns = (f"{role}_{column}" for role in ROLES for column in AGE_COLUMNS)
    return df.selectExpr(
        "transaction_id",
        "date_key AS tx_date",
        *ROLES,
        *label_columns,
        "amount",
        *age_columns,
    )


def transactions_view(warehouse: Layer, *extra_columns: str) -> DataFrame:
    """Return warehouse transactions with the browser columns, including party names, plus any ``extra_columns``."""
    df = warehouse["transactions"]
    for role in ROLES:
        df = with_user_name(df, warehouse, role, "left")
    return df.selectExpr(*BROWSER_COLUMNS, *extra_columns)


def flagged_transactions(warehouse: Layer, violations: DataFrame) -> DataFrame:
    """Join logged violations to stored transactions on ``transaction_id``, regardless of either side's load."""
    flags = violations.select("transaction_id", "violation_severity")
    return flags.join(
        IdBatch.of(flags).candidates_in(warehouse["transactions"]), "transaction_id"
    )


def violations_view(warehouse: Layer, violations: DataFrame) -> DataFrame:
    """Return logged violations that match a stored transaction with a known sender."""
    enriched_df = with_user_name(
        flagged_transactions(warehouse, violations), warehouse, "sender"
    )
    return enriched_df.select("transaction_date", "sender", "violation_severity")


def loads_view(loads: DataFrame, source_systems: DataFrame) -> DataFrame:
    """Return load audit records with their source system name, or null if the source system is unknown."""
    system_names = source_systems.select("source_system_id", "source_system_name")
    return loads.join(system_names, "source_system_id", "left").drop("source_system_id")

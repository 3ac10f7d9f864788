"""The mart: a star schema of one fact table and four dimensions.

Every dimension has an unknown member, so that a transfer with an unmatched user, currency, status or date is still
counted.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import DateType, StringType, StructField

from tallyhouse.domain import ROLES, STATUS_IDS, UNKNOWN_DATE, UNKNOWN_KEY, UNKNOWN_TEXT
from tallyhouse.functions.dates import date_key
from tallyhouse.functions.people import AGE_BANDS, age_bucket, age_in_years
from tallyhouse.operators.parties import KnownUsers
from tallyhouse.operators.skew import is_small_lookup_table
from tallyhouse.plans.layers import Layer
from tallyhouse.plans.warehouse import derive_warehouse
from tallyhouse.sources.store import MART, Store
from tallyhouse.sources.tables import literal_table

FACT_TABLE = "fact_transaction"
DIMENSIONS = ("dim_user", "dim_calendar", "dim_currency", "dim_transaction_status")
MART_TABLES = (FACT_TABLE, *DIMENSIONS)


def with_unknown_member(dimension: DataFrame, **overrides: object) -> DataFrame:
    """Add the row that unresolved keys reference. Each column gets the sentinel for its type unless overridden."""
    schema = dimension.schema.toNullable()
    unknown_member = [
        overrides.get(column.name, _get_sentinel(column)) for column in schema
    ]
    return dimension.union(
        literal_table(dimension.sparkSession, [unknown_member], schema)
    )


def dim_user(users: DataFrame, as_of: datetime) -> DataFrame:
    """Build the user dimension with ages and age buckets at ``as_of``. No history is kept (SCD type 1)."""
    age_buckets = {
        f"age_bucket_{scheme}": age_bucket("age_in_years", scheme)
        for scheme in AGE_BANDS
    }
    users_with_key = users.withColumnRenamed("user_id", "user_key")
    users_with_age = users_with_key.withColumn(
        "age_in_years", age_in_years("date_of_birth", as_of)
    )
    return with_unknown_member(
        users_with_age.withColumns(age_buckets),
        sex="X",
        age_in_years=None,
        **dict.fromkeys(age_buckets),
    )


def dim_calendar(calendar: DataFrame) -> DataFrame:
    dimension = calendar.withColumnRenamed("date_id", "date_key")
    return with_unknown_member(
        dimension, yyyymm=str(UNKNOWN_KEY), yyyymmdd=str(UNKNOWN_KEY)
    )


def dim_currency(currencies: DataFrame) -> DataFrame:
    return with_unknown_member(
        currencies.withColumnRenamed("currency_id", "currency_key")
    )


def dim_transaction_status(statuses: DataFrame) -> DataFrame:
    return with_unknown_member(
        statuses.withColumnRenamed("transaction_status_id", "transaction_status_key")
    )


def fact_transaction(
    transactions: DataFrame, dimensions: Mapping[str, DataFrame], *carried: str
) -> DataFrame:
    """Build exactly one fact per warehouse transaction, with its five dimension keys and any ``carried`` columns."""
    flagged = KnownUsers(dimensions["dim_user"].select("user_key")).mark_strangers(
        transactions
    )
    resolved_ids = {
        f"{role}_id": expr(f"if({role}_unknown, {UNKNOWN_KEY}, {role}_id)")
        for role in ROLES
    }
    return with_code_keys(flagged.withColumns(resolved_ids), dimensions, *carried)


def derive_mart(
    warehouse: Mapping[str, DataFrame], as_of: datetime, *, resolve_parties: bool = True
) -> Layer:
    """Derive the mart as a full refresh would write it now.

    Without ``resolve_parties`` the party keys are plain user ids, known or not. That is enough for reports, which look
    users up after aggregating, and it avoids two joins of the whole fact table.
    """
    build_facts = fact_transaction if resolve_parties else with_code_keys
    mart = Layer(
        fact_transaction=lambda: build_facts(warehouse["transactions"], mart),
        dim_user=lambda: dim_user(warehouse["users"], as_of),
        dim_calendar=lambda: dim_calendar(warehouse["calendar"]),
        dim_currency=lambda: dim_currency(warehouse["currencies"]),
        dim_transaction_status=lambda: dim_transaction_status(
            warehouse["transaction_statuses"]
        ),
    )
    return mart


def read_stored_mart(store: Store) -> Layer:
    return Layer.stored(store, MART, MART_TABLES)


def open_mart(store: Store, as_of: datetime) -> Layer:
    """Return the published mart for reporting, or derive one on the fly if none has been built."""
    if store.table(MART, FACT_TABLE).exists:
        return read_stored_mart(store)
    return derive_mart(derive_warehouse(store), as_of, resolve_parties=False)


def with_code_keys(
    transactions: DataFrame, dimensions: Mapping[str, DataFrame], *carried: str
) -> DataFrame:
    """Build facts with their date, currency and status keys. Party ids are used as keys without validation."""
    # Keep one key per code, so that duplicate codes cannot fan out facts and Spark can eliminate the join if unused.
    currency_keys = (
        dimensions["dim_currency"]
        .filter(f"currency_key != {UNKNOWN_KEY}")
        .groupBy(expr("currency_code AS currency"))
        .agg(expr("min(currency_key) AS currency_key"))
    )
    if is_small_lookup_table(dimensions["dim_currency"]):
        currency_keys = broadcast(currency_keys)
    return (
        transactions.join(currency_keys, "currency", "left")
        .withColumn("date_key", date_key("transaction_date"))
        .selectExpr(
            "transaction_id",
            "date_key",
            "sender_id AS sender_key",
            "receiver_id AS receiver_key",
            f"coalesce(currency_key, {UNKNOWN_KEY}) AS currency_key",
            f"{build_status_key_sql('status')} AS transaction_status_key",
            "amount",
            "transaction_datetime",
            *carried,
        )
    )


def build_status_key_sql(column: str) -> str:
    """Build the SQL expression that maps a status column to its dimension key."""
    when_clauses = " ".join(
        f"WHEN '{status}' THEN {key}L" for status, key in STATUS_IDS.items()
    )
    return f"CASE {column} {when_clauses} ELSE {UNKNOWN_KEY} END"


def _get_sentinel(column: StructField) -> object:
    if isinstance(column.dataType, DateType):
        return UNKNOWN_DATE
    return UNKNOWN_TEXT if isinstance(column.dataType, StringType) else UNKNOWN_KEY

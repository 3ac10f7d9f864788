"""Loads and appends to the master tables, rejecting rows that violate a constraint."""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, length, lit, struct, when
from pyspark.sql.types import LongType, StructField, StructType

from tallyhouse.domain import SEVERITIES, SourceSystem
from tallyhouse.functions.json_text import is_json
from tallyhouse.operators.first_come import find_losing_claimants
from tallyhouse.operators.skew import lazy_salted_join
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.store import MASTER_DATA, Store
from tallyhouse.sources.tables import (
    SCHEMAS,
    TableSource,
    literal_table,
    transaction_statuses,
)
from tallyhouse.sources.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Constraints:
    """Constraints on a table's rows. Every column is required unless it is listed in ``optional``.

    ``key`` is the primary key, and ``code`` a second column whose values should be unique.
    """

    key: str
    code: str | None
    max_lengths: Mapping[str, int]
    choices: Mapping[str, Collection[str]] = field(default_factory=dict)
    json_columns: Collection[str] = ()
    optional: Collection[str] = ()

    def holds_for(self, column: str) -> Column:
        value = col(column)
        is_valid = value.isNotNull()
        if column in self.max_lengths:
            is_valid &= length(value) <= self.max_lengths[column]
        if column in self.choices:
            is_valid &= value.isin(*self.choices[column])
        if column in self.json_columns:
            is_valid &= is_json(value)
        return is_valid | value.isNull() if column in self.optional else is_valid


MASTER_CONSTRAINTS = {
    "app_users": Constraints(
        "user_id", None, {"first_name": 50, "last_name": 50}, {"sex": ("M", "F")}
    ),
    "currencies": Constraints(
        "currency_id", "currency_code", {"currency_code": 3, "currency_name": 50}
    ),
    "source_systems": Constraints(
        "source_system_id", "source_system_name", {"source_system_name": 50}
    ),
    "validation_rules": Constraints(
        "rule_id",
        "rule_type",
        {"rule_type": 50, "rule_description": 300},
        {"violation_severity": SEVERITIES},
        json_columns=("params",),
        optional=("rule_description",),
    ),
    "transaction_statuses": Constraints(
        "transaction_status_id", "transaction_status", {"transaction_status": 50}
    ),
}


@dataclass(frozen=True)
class MasterLoadResult:
    table_name: str
    stored_rows: int
    rejected_rows: int


def check_constraints(rows: DataFrame, constraints: Constraints) -> DataFrame:
    """Add ``broken_columns``: the comma-separated columns that violate a constraint, empty for a valid row."""
    invalid_columns = (
        when(~constraints.holds_for(column), column) for column in rows.columns
    )
    return rows.withColumn("broken_columns", concat_ws(",", *invalid_columns))


def load_master_data(store: Store, source: TableSource) -> list[MasterLoadResult]:
    """Overwrite each master table present in ``source``, and the fixed list of statuses.

    Rows that violate a constraint are quarantined unchanged in the table ``<name>_rejected``. Valid rows are
    deduplicated by primary key, keeping the first when sorted by all columns. Duplicate codes are only logged.
    """
    tables = {
        name: source[name]
        for name in MASTER_CONSTRAINTS
        if name in SCHEMAS and name in source
    }
    tables["transaction_statuses"] = transaction_statuses(store.spark)
    return run_in_parallel(
        store.spark,
        *(partial(_load_table, store, name, rows) for name, rows in tables.items()),
    )


def append_master_rows(store: Store, name: str, deliveries: DataFrame) -> DataFrame:
    """Validate incoming rows in ``delivery_id`` order and append the accepted ones to a master table.

    Returns ``deliveries`` with each row's ``outcome``, the first that applies of ``invalid``, ``duplicate_id``,
    ``duplicate_code`` and ``accepted``. A rejected row reserves neither its id nor its code, and existing rows are
    never updated.
    """
    constraints = MASTER_CONSTRAINTS[name]
    work = Workspace(store.spark)
    table = store.table(MASTER_DATA, name)
    if not table.exists:
        table.replace(
            store[name] if name in SCHEMAS else transaction_statuses(store.spark)
        )
    existing = table.read()
    unique_columns = {constraints.key: "duplicate_id"} | (
        {constraints.code: "duplicate_code"} if constraints.code else {}
    )

    incoming = deliveries.to(
        StructType([StructField("delivery_id", LongType()), *existing.schema])
    )
    checked = work.save(check_constraints(incoming, constraints))
    candidates = checked.filter("broken_columns = ''")
    for column in unique_columns:
        candidates = lazy_salted_join(
            candidates, existing.select(column), column, "delivery_id", "left_anti"
        )
    accepted = work.save(
        _deduplicate_on_unique_columns(candidates, list(unique_columns), work)
    )

    classified = checked
    outcome = when(col("broken_columns") != "", "invalid")
    combined = existing.unionByName(accepted, allowMissingColumns=True)
    for column, rejection_reason in unique_columns.items():
        first_delivery = combined.groupBy(column).agg(
            struct(F.min("delivery_id").alias("since")).alias(rejection_reason)
        )
        classified = lazy_salted_join(
            classified, first_delivery, column, "delivery_id", "left"
        )
        is_duplicate = f"{rejection_reason} IS NOT NULL AND coalesce({rejection_reason}.since < delivery_id, true)"
        outcome = outcome.when(expr(is_duplicate), rejection_reason)
    classified = work.save(
        classified.select(
            *checked.columns, outcome.otherwise("accepted").alias("outcome")
        )
    )
    table.append(accepted.select(existing.columns))
    return classified


def build_seed_data(spark: SparkSession, now: datetime) -> dict[str, DataFrame]:
    """Build the master data for a new installation, which has no users yet."""
    rows = {
        "app_users": [],
        "currencies": [
            (1, "HKD", "Hong Kong Dollar"),
            (2, "PHP", "Philippine Peso"),
            (3, "USD", "US Dollar"),
            (4, "EUR", "Euro"),
            (5, "GBP", "British Pound"),
        ],
        "source_systems": [
            (SourceSystem.FILES.value, "File loader", now),
            (SourceSystem.STREAM.value, "Stream loader", now),
        ],
        "validation_rules": [
            (
                1,
                "amount_threshold",
                "Large amounts",
                '{"threshold": 10000}',
                "high",
                True,
                now,
                now,
            ),
            (
                2,
                "sender_blacklist",
                "Listed senders",
                '{"blacklist": []}',
                "critical",
                True,
                now,
                now,
            ),
        ],
    }
    return {
        name: literal_table(spark, entries, SCHEMAS[name])
        for name, entries in rows.items()
    }


def _deduplicate_on_unique_columns(
    rows: DataFrame, unique_columns: list[str], work: Workspace
) -> DataFrame:
    """Deduplicate in ``delivery_id`` order, dropping rows that match an already kept row on any unique column."""
    rows = _keep_first_per_key(rows, unique_columns, ["delivery_id"])
    if len(unique_columns) == 1:
        return rows
    rows = work.save(rows)
    keys_sql = ", ".join(f"'{column} ' || {column}" for column in unique_columns)
    rejected_ids = find_losing_claimants(
        rows.selectExpr(
            "delivery_id AS claimant", f"explode(array({keys_sql})) AS key"
        ),
        work,
    )
    return rows.join(rejected_ids.toDF("delivery_id"), "delivery_id", "left_anti")


def _keep_first_per_key(
    rows: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Keep the first row per key. Spark also applies this limit before the shuffle, so a hot key causes no skew."""
    row_number = F.row_number().over(Window.partitionBy(keys).orderBy(order_by))
    return rows.withColumn("turn", row_number).filter("turn = 1").drop("turn")


def _load_table(store: Store, name: str, rows: DataFrame) -> MasterLoadResult:
    constraints = MASTER_CONSTRAINTS[name]
    table = store.table(MASTER_DATA, name)
    checked = check_constraints(rows, constraints)
    valid = checked.filter("broken_columns = ''").drop("broken_columns")
    stored_count = table.replace(
        _keep_first_per_key(valid, [constraints.key], valid.columns)
    )
    duplicates = valid.exceptAll(table.read()).withColumn(
        "broken_columns", lit(constraints.key)
    )
    rejected = checked.filter("broken_columns != ''").union(duplicates)
    rejected_count = store.table(MASTER_DATA, f"{name}_rejected").replace(rejected)
    if rejected_count:
        logger.warning(
            "%d rows of %s break a constraint; see %s_rejected",
            rejected_count,
            name,
            name,
        )
    if constraints.code and (
        duplicate_code_count := stored_count
        - table.read().select(constraints.code).distinct().count()
    ):
        logger.warning(
            "%d rows of %s repeat the %s of another",
            duplicate_code_count,
            name,
            constraints.code,
        )
    return MasterLoadResult(name, stored_count, rejected_count)

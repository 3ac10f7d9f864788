"""Detect drift between streaming aggregates and the stored transactions they summarise."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, date_format, struct
from pyspark.sql.types import TimestampType

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.sources.ledger import TRANSACTIONS
from tallyhouse.sources.store import Store
from tallyhouse.sources.workspace import Workspace
from tallyhouse.streaming.live_totals import StreamingAggregate, hourly_volume, net_flow

VERDICTS = ("match", "mismatch", "live_only", "stored_only")


@dataclass(frozen=True)
class Reconciliation:
    """Reconciliation result with row counts per verdict.

    ``rows`` has the columns ``measure, group_key, currency, live_value, stored_value, difference, verdict``.
    """

    rows: DataFrame
    verdict_counts: dict[str, int]

    @property
    def has_drift(self) -> bool:
        return sum(self.verdict_counts.values()) > self.verdict_counts["match"]


def reconcile_store(store: Store) -> Reconciliation:
    """Reconcile a store's hourly volume and net flow against its streamed transactions, including archived ones.

    A flush is committed shortly before it is aggregated, so a running loader can cause transient drift.
    """
    stored_df = store[TRANSACTIONS]
    streamed_df = stored_df.filter(
        "topic IS NOT NULL" if "topic" in stored_df.columns else "false"
    )
    return reconcile([hourly_volume(store), net_flow(store)], streamed_df)


def reconcile(
    aggregates: Sequence[StreamingAggregate], transactions: DataFrame
) -> Reconciliation:
    """Recompute each aggregate's sums from ``transactions`` and compare them with the live values.

    The result has one row per measure, group and currency present on either side. Neither input is modified.
    """
    verdict_expr = """
        CASE WHEN stored_value IS NULL THEN 'live_only' WHEN live_value IS NULL THEN 'stored_only'
             WHEN live_value = stored_value THEN 'match' ELSE 'mismatch' END AS verdict"""
    diff_expr = f"cast(coalesce(live_value, 0) - coalesce(stored_value, 0) AS {TOTAL_TYPE}) AS difference"
    joined_df = reduce(
        DataFrame.union,
        (_join_live_and_stored_totals(agg, transactions) for agg in aggregates),
    )
    count_exprs = {verdict: count_if(col("verdict") == verdict) for verdict in VERDICTS}
    workspace = Workspace(transactions.sparkSession)
    return Reconciliation(
        *workspace.save_measured(
            joined_df.selectExpr("*", diff_expr, verdict_expr), **count_exprs
        )
    )


def _join_live_and_stored_totals(
    agg: StreamingAggregate, transactions: DataFrame
) -> DataFrame:
    """Aggregate both sides, full outer join them on the grouping keys, then unpivot to one row per measure."""
    sum_cols = [name for name, agg_func in agg.measures.items() if agg_func == "sum"]
    measures = struct(*(col(name).cast(TOTAL_TYPE).alias(name) for name in sum_cols))
    live_df = agg.read().select(*agg.keys, measures.alias("live"))
    joined_df = live_df.join(
        agg.of(transactions).select(*agg.keys, measures.alias("stored")),
        list(agg.keys),
        "full",
    )
    group_col = agg.keys[0]
    is_timestamp = isinstance(joined_df.schema[group_col].dataType, TimestampType)
    group_key = (
        date_format(group_col, "yyyy-MM-dd'T'HH")
        if is_timestamp
        else col(group_col).cast("string")
    )
    stack_args = ", ".join(
        f"'{name}', group_key, currency, live.{name}, stored.{name}"
        for name in sum_cols
    )
    columns = "measure, group_key, currency, live_value, stored_value"
    return joined_df.withColumn("group_key", group_key).selectExpr(
        f"stack({len(sum_cols)}, {stack_args}) AS ({columns})"
    )

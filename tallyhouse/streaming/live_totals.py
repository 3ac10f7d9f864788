"""Aggregates updated incrementally on each flush. Late and future-dated rows are never dropped."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.operators.legs import explode_legs
from tallyhouse.sources.ledger import TRANSACTIONS
from tallyhouse.sources.store import LIVE, Store
from tallyhouse.sources.tables import SCHEMAS, literal_table
from tallyhouse.streaming.flushes import Flush


@dataclass(frozen=True)
class StreamingAggregate:
    """A persisted aggregate over rows with the schema of the ``fed_from`` table.

    ``contributions`` maps input rows to keys and measures, and ``measures`` maps each measure to its aggregate function.
    A flush appends only its own partial aggregates, so its cost does not grow with the result. Partial aggregates are
    merged on read, and compacted after ``max_parts`` flushes.
    """

    store: Store
    name: str
    fed_from: str
    contributions: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    measures: Mapping[str, str]
    max_parts: int = 32

    def add(self, batch_df: DataFrame, flush: Flush) -> bool:
        """Add a flush's rows to the aggregate. Return False if the flush has already been applied."""
        table = self.store.table(LIVE, self.name)
        if table.notes.get("token") == flush.token:
            return False
        partial_df = self.of(batch_df)
        if table.piece_count < self.max_parts:
            table.append(partial_df, token=flush.token)
        else:
            table.replace(
                self._combine(table.read().unionByName(partial_df)), token=flush.token
            )
        return True

    def read(self) -> DataFrame:
        """Return the current totals."""
        table = self.store.table(LIVE, self.name)
        if table.exists:
            return self._combine(table.read())
        return self.of(literal_table(self.store.spark, [], SCHEMAS[self.fed_from]))

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate only the given rows, ignoring the stored totals."""
        return self._combine(self.contributions(df))

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in self.measures.items()
        )
        return partials_df.groupBy(*self.keys).agg(*agg_exprs)


def hourly_volume(store: Store) -> StreamingAggregate:
    """Build the aggregate of transaction count, completed count and total amount per currency and transaction hour."""

    def compute_measures(accepted_df: DataFrame) -> DataFrame:
        return accepted_df.selectExpr(
            "date_trunc('hour', tx_time) AS hour_start",
            "currency",
            "1L AS tx_count",
            "bigint(tx_status = 'completed') AS completed_count",
            f"cast(amount AS {TOTAL_TYPE}) AS total_amount",
        )

    measures = {"tx_count": "sum", "completed_count": "sum", "total_amount": "sum"}
    return StreamingAggregate(
        store,
        "hourly_volume",
        TRANSACTIONS,
        compute_measures,
        ["hour_start", "currency"],
        measures,
    )


def net_flow(store: Store) -> StreamingAggregate:
    """Build the aggregate of amounts sent and received, net flow and latest transaction time per user and currency."""

    def compute_measures(accepted_df: DataFrame) -> DataFrame:
        legs_df = explode_legs(accepted_df, "currency", "tx_time AS last_tx_time")
        amounts = {
            "sent": "nvl(sent, 0)",
            "received": "nvl(received, 0)",
            "net_flow": "nvl(received, -sent)",
        }
        return legs_df.withColumns(
            {
                name: F.expr(f"cast({expr} AS {TOTAL_TYPE})")
                for name, expr in amounts.items()
            }
        )

    measures = {
        "sent": "sum",
        "received": "sum",
        "net_flow": "sum",
        "last_tx_time": "max",
    }
    return StreamingAggregate(
        store,
        "net_flow",
        TRANSACTIONS,
        compute_measures,
        ["user_id", "currency"],
        measures,
    )

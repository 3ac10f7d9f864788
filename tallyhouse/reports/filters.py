"""Dashboard filters. A filter applies to a whole layer, so it affects every report built on that layer."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.domain import UNKNOWN_DATE
from tallyhouse.functions.dates import DateRange
from tallyhouse.functions.people import UNKNOWN_NAME, full_name
from tallyhouse.plans.layers import Layer
from tallyhouse.plans.mart import FACT_TABLE
from tallyhouse.reports.datasets import with_party


@dataclass(frozen=True)
class ReportFilter:
    """Transaction filter criteria for reports.

    Empty collections and unset bounds are ignored. Bounds are inclusive. Senders and receivers are matched by name.
    """

    period: DateRange | None = None
    dates: Collection[date] = ()
    senders: Collection[str] = ()
    receivers: Collection[str] = ()
    statuses: Collection[str] = ()
    currencies: Collection[str] = ()
    min_amount: Decimal | int | None = None
    max_amount: Decimal | int | None = None

    def on_warehouse(self, warehouse: Layer) -> Layer:
        df = self._by_date_and_amount(warehouse["transactions"], "transaction_date")
        for column, values in (
            ("status", self.statuses),
            ("currency", self.currencies),
        ):
            if values:
                df = df.filter(col(column).isin(*values))
        for role, names in self._parties():
            matched_df = warehouse["users"].filter(full_name().isin(*names))
            df = df.join(
                matched_df.selectExpr(f"user_id AS {role}_id"),
                f"{role}_id",
                "left_semi",
            )
        return warehouse.replacing(transactions=df)

    def on_mart(self, mart: Layer) -> Layer:
        """Return the mart with its fact table filtered. Criteria can also match unknown dimension members."""
        df = self._by_date_and_amount(mart[FACT_TABLE], "date_key")
        for dimension, label_column, values in (
            ("transaction_status", "transaction_status", self.statuses),
            ("currency", "currency_code", self.currencies),
        ):
            if values:
                matched_df = mart[f"dim_{dimension}"].filter(
                    col(label_column).isin(*values)
                )
                df = df.join(matched_df, f"{dimension}_key", "left_semi")
        for role, names in self._parties():
            if UNKNOWN_NAME in names:
                df = (
                    with_party(df, mart, role)
                    .filter(col(role).isin(*names))
                    .select(df.columns)
                )
            else:
                matched_df = mart["dim_user"].filter(full_name().isin(*names))
                df = df.join(
                    matched_df.selectExpr(f"user_key AS {role}_key"),
                    f"{role}_key",
                    "left_semi",
                )
        return mart.replacing(fact_transaction=df)

    def _parties(self) -> list[tuple[str, Collection[str]]]:
        return [
            (role, names)
            for role, names in (("sender", self.senders), ("receiver", self.receivers))
            if names
        ]

    def _by_date_and_amount(self, df: DataFrame, date_column: str) -> DataFrame:
        if self.period:
            # On stored tables, the date predicate prunes partitions and the timestamp predicate skips row groups.
            df = df.filter(self.period.has_date(date_column))
            if self.period.first > UNKNOWN_DATE:
                df = df.filter(self.period.has_instant("transaction_datetime"))
        if self.dates:
            df = df.filter(col(date_column).isin(*self.dates))
        if self.min_amount is not None:
            df = df.filter(col("amount") >= self.min_amount)
        if self.max_amount is not None:
            df = df.filter(col("amount") <= self.max_amount)
        return df


NO_FILTER = ReportFilter()

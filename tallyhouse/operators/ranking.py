"""Row numbering, running totals, pagination and top-k queries that avoid sorting a whole table in one task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
)

from tallyhouse.sources.workspace import Workspace

SortOrder = Sequence[Column | str]

# The largest top-k result that is ranked in a single task.
MAX_TOP_ROWS = 100_000

# monotonically_increasing_id stores the row position in its lower bits and the partition id in its upper bits.
_COUNTER_BITS = 33


@dataclass(frozen=True)
class SumOf:
    """A column to sum, partitioned by the ``within`` columns, which must not contain nulls."""

    column: str
    within: Sequence[str] = ()


class SortedTable:
    """A table that has been range-partitioned, sorted within partitions and materialized.

    Range boundaries are sampled from the full sort key, so partitions stay balanced even if the leading column is
    skewed. Each partition is then processed independently, offset by the total of the preceding partitions.
    ``metrics`` are aggregates computed while saving; ``measured`` holds their values and ``row_count``.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: SortOrder,
        work: Workspace | None = None,
        **metrics: Column,
    ):
        self._work = work or Workspace(rows.sparkSession)
        sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        partitioned_df = with_partition_position(sorted_df)
        self._order = order
        self._columns = rows.columns
        self._rows, self.measured = self._work.save_measured(
            partitioned_df,
            row_count=expr("count(*)"),
            last_slice=expr("coalesce(max(_slice), 0)"),
            **metrics,
        )
        self._last_slice = self.measured.pop("last_slice")

    def numbered(self, name: str) -> DataFrame:
        """Return the rows with a 1-based row number in sort order."""
        partition_sizes = (
            dict(self._rows.groupBy("_slice").count().collect())
            if self._last_slice
            else {}
        )
        return assign_row_numbers(self._rows, partition_sizes, name)

    def running_totals(self, **totals: SumOf) -> DataFrame:
        """Add a running total column for each keyword argument. Totals include the current row and its ties."""
        # Repartition by id to get one partition per task. Hashing the ids would give some tasks several, others none.
        result_df = (
            self._rows.repartitionById(self._last_slice + 1, "_slice")
            if self._last_slice
            else self._rows
        )
        for name, total in totals.items():
            partition_window = Window.partitionBy("_slice", *total.within).orderBy(
                *self._order
            )
            result_df = result_df.withColumn(
                name, F.sum(total.column).over(partition_window)
            )
        if self._last_slice:
            for name, total in totals.items():
                joined_df = result_df.join(
                    self._carry(total), ["_slice", *total.within]
                )
                result_df = joined_df.withColumn(name, expr(f"{name} + _carry")).drop(
                    "_carry"
                )
        return result_df.selectExpr(*self._columns, *totals)

    def _carry(self, total: SumOf) -> DataFrame:
        """Return the offset for each partition and group: the sum over all preceding partitions."""
        preceding = (
            Window.partitionBy(*total.within)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        sums_df = self._rows.groupBy("_slice", *total.within).agg(
            F.sum(total.column).alias("_carry")
        )
        offsets_df = sums_df.withColumn(
            "_carry", coalesce(F.sum("_carry").over(preceding), lit(0))
        )
        # Ungrouped offsets have one row per shuffle partition, so they are safe to broadcast.
        # Grouped offsets are materialized so that their size determines the join strategy.
        return self._work.save(offsets_df) if total.within else broadcast(offsets_df)


def with_partition_position(rows: DataFrame) -> DataFrame:
    """Add each row's partition id as ``_slice`` and its 0-based position in that partition as ``_serial``."""
    position_sql = f"monotonically_increasing_id() % {2**_COUNTER_BITS} AS _serial"
    return rows.selectExpr("*", "spark_partition_id() AS _slice", position_sql)


def assign_row_numbers(
    partitioned_df: DataFrame, sizes: Mapping[int, int], name: str
) -> DataFrame:
    """Number the output of :func:`with_partition_position` from 1 without a shuffle, given each partition's size."""
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
        )
    )
    row_number_sql = (
        f"from_json('{offsets}', 'array<bigint>')[_slice] + _serial AS {name}"
    )
    return partitioned_df.selectExpr("* EXCEPT (_slice, _serial)", row_number_sql)


def numbered(rows: DataFrame, order: SortOrder, name: str = "place") -> DataFrame:
    """Add a 1-based row number in the given sort order."""
    return SortedTable(rows, order).numbered(name)


def top_k(rows: DataFrame, order: SortOrder, k: int, name: str = "place") -> DataFrame:
    """Return the first ``k`` rows with their row numbers. The sort order should have no ties."""
    if k > MAX_TOP_ROWS:
        return numbered(rows, order, name).filter(col(name) <= k)
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn(name, row_number().over(Window.orderBy(*order)))
    )


def top_with_ties(
    rows: DataFrame, measure: str, k: int, name: str, *, descending: bool = True
) -> DataFrame:
    """Return all rows whose ``measure`` is among the top ``k`` distinct values, with their dense rank."""
    order = [desc(measure) if descending else asc(measure)]
    top_values_df = top_k(rows.select(measure).distinct(), order, k, name)
    return rows.join(
        broadcast(top_values_df) if k <= MAX_TOP_ROWS else top_values_df, measure
    )


def with_page_numbers(rows: DataFrame, order: SortOrder, page_size: int) -> DataFrame:
    """Add each row's page number as ``page_no``."""
    return numbered(rows, order, "page_no").withColumn(
        "page_no", expr(f"(page_no - 1) div {page_size} + 1")
    )


def page(rows: DataFrame, order: SortOrder, page_no: int, page_size: int) -> DataFrame:
    """Return one page, with row numbers as ``place`` and the row count across all pages as ``total_matches``."""
    if page_no < 1 or page_size < 1:
        raise ValueError("Page numbers and page sizes start at 1")
    page_df = top_k(rows, order, page_no * page_size).filter(
        col("place") > (page_no - 1) * page_size
    )
    total_count = rows.agg(F.count("*")).scalar()
    return page_df.withColumns(
        {"place": col("place").cast("bigint"), "total_matches": total_count}
    )


def top_groups_by_count(
    groups_df: DataFrame, count: str, tie_breakers: SortOrder, k: int
) -> DataFrame:
    """Return the ``k`` groups with the most rows, with their rank as ``place``.

    A plain top-k sends ``k`` rows from every partition to one task. This sends only groups whose count can reach the
    top ``k``.
    """
    ahead_sql = f"sum(equal) OVER (ORDER BY {count} DESC) - equal AS ahead"
    top_counts_df = (
        _count_groups_by_size(groups_df, count)
        .selectExpr(count, ahead_sql)
        .filter(col("ahead") < k)
    )
    candidates_df = groups_df.join(broadcast(top_counts_df), count, "left_semi").select(
        groups_df.columns
    )
    return top_k(candidates_df, [desc(count), *tie_breakers], k)


def with_percentile_rank(
    groups_df: DataFrame, count: str, name: str = "percentile_rank"
) -> DataFrame:
    """Add each group's average rank by ascending row count, as a fraction of the number of groups."""
    rank_sql = (
        f"(sum(equal) OVER (ORDER BY {count}) - (equal - 1) / 2) / sum(equal) OVER ()"
    )
    ranks_df = _count_groups_by_size(groups_df, count).selectExpr(
        count, f"{rank_sql} AS {name}"
    )
    return groups_df.join(broadcast(ranks_df), count).select(*groups_df.columns, name)


def with_share(groups_df: DataFrame, measure: str, name: str) -> DataFrame:
    """Add each row's fraction of the total of ``measure``. Intended for small inputs such as chart data."""
    return groups_df.selectExpr(
        "*", f"try_divide({measure}, sum({measure}) OVER ()) AS {name}"
    )


def _count_groups_by_size(groups_df: DataFrame, count: str) -> DataFrame:
    """Return each distinct group size, with the number of groups of that size as ``equal``.

    With ``n`` rows in total there are fewer than ``sqrt(2n)`` distinct sizes, or under 1.5 million for a trillion
    rows, so the result can be sorted in one task and broadcast.
    """
    return groups_df.groupBy(count).agg(F.count("*").alias("equal"))

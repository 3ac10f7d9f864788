"""Prefix sums within groups of any size, in an order that is independent of the input partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyhouse.sources.workspace import Workspace

ROWS_PER_CELL = 100_000
_HASH_BUCKETS = 4096


def with_lots(rows: DataFrame, lot: Column, work: Workspace) -> DataFrame:
    """Add the hash column ``lot``, salting hot values such as the one shared by all rows with a null id.

    Skew is detected by counting rows in a few thousand hash buckets, which are normally about equal in size. Rows in a
    skewed bucket are salted with their input position, and the result is materialised to keep those hashes stable.
    """
    rows = rows.withColumn("lot", lot)
    bucket = pmod("lot", lit(_HASH_BUCKETS))
    sizes = dict(rows.groupBy(bucket).count().collect())
    base_threshold = 2 * sum(sizes.values()) / _HASH_BUCKETS
    if not (
        skewed := [
            bucket_id
            for bucket_id, size in sizes.items()
            if size > base_threshold + ROWS_PER_CELL
        ]
    ):
        return rows
    salted_hash = xxhash64("lot", monotonically_increasing_id())
    return work.save(
        rows.withColumn(
            "lot", when(bucket.isin(skewed), salted_hash).otherwise(col("lot"))
        )
    )


def assign_hash_bucket(lot: Column, row_count: int, min_buckets: int = 128) -> Column:
    """Bucket rows by the hash ``lot``, using enough buckets to keep each small even if all rows are in one group."""
    return pmod(lot, lit(max(min_buckets, math.ceil(row_count / ROWS_PER_CELL))))


def with_prefix_sum(
    rows: DataFrame,
    value: Column,
    group: Column,
    bucket_keys: Sequence[Column],
    order_by: Sequence[Column | str],
    lookup: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` within each ``group``.

    Rows are ordered by ``bucket_keys``, then by ``order_by``. Each bucket is summed in one task and offset by the total
    of all preceding buckets; those offsets are computed recursively. The rows are scanned twice and shuffled once.

    ``lookup`` is a table with one row per ``group``. Its other columns are propagated to the rows along with the
    offsets, which avoids a join on a potentially skewed key.
    """
    keys = [group, *bucket_keys]
    rows = rows.withColumn(
        "_cell", struct(*(key.alias(f"key{level}") for level, key in enumerate(keys)))
    )
    if bucket_keys:
        totals = rows.groupBy(col("_cell").alias("_inner")).agg(
            F.sum(value).alias("_total")
        )
        outer_group, *outer_bucket_keys, last_key = (
            col(f"_inner.key{level}") for level in range(len(keys))
        )
        offsets = with_prefix_sum(
            totals, col("_total"), outer_group, outer_bucket_keys, [last_key], lookup
        )
        rows = rows.join(
            offsets.drop("_total").withColumnRenamed("_inner", "_cell"), "_cell"
        )
    else:
        rows = rows.withColumn("before", lit(0))
        if lookup is not None:
            rows = rows.join(
                lookup.withColumn("_cell", expr("struct(group AS key0)")).drop("group"),
                "_cell",
                "left",
            )
    window = (
        Window.partitionBy("_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumn(
        "before", col("before") + coalesce(F.sum(value).over(window), lit(0))
    ).drop("_cell")

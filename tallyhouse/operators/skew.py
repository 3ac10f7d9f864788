"""Joins that handle skew by automatically salting hot keys.

Adaptive query execution detects skewed partitions by their size in *bytes*. Narrow rows with the same key compress
so well that it can miss the skew, so joins on such rows are salted here instead.
"""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, call_function, ceil, col, count, expr, lit

from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.workspace import Workspace

MAX_BROADCAST_ROWS = 1_000_000
MAX_LOOKUP_TABLE_ROWS = 10_000
MAX_LOOKUP_TABLE_BYTES = 2**13


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if its row count is within the broadcast limit."""
    return broadcast(table) if row_count <= MAX_BROADCAST_ROWS else table


def is_small_lookup_table(table: DataFrame) -> bool:
    """Return whether a table is within the size expected of a lookup table.

    The size of its single file is usually enough to decide. Otherwise one task reads rows, stopping at the limit.
    """
    files = table.inputFiles()
    if (
        len(files) == 1
        and SharedPath(table.sparkSession, unquote(files[0])).size()
        <= MAX_LOOKUP_TABLE_BYTES
    ):
        return True
    return (
        len(table.select(lit(0)).coalesce(1).take(MAX_LOOKUP_TABLE_ROWS + 1))
        <= MAX_LOOKUP_TABLE_ROWS
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str | Sequence[str],
    spread_by: str,
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a narrow ``table`` with one row per join key. Both inputs are read twice.

    A small table is broadcast; pass ``table_rows`` to avoid counting it. Otherwise each key with more than one
    partition's share of the rows is split into as many salt buckets as it needs by hashing ``spread_by``, and its row
    in ``table`` is replicated to each bucket.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if (table.count() if table_rows is None else table_rows) <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), keys, how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_fraction = count("*") / rows.agg(count("*")).scalar()
    bucket_counts_df = rows.groupBy(keys).agg(
        ceil(row_fraction * num_partitions).alias("_slices")
    )
    # Safe to broadcast: there are fewer hot keys than partitions.
    hot_keys_df = broadcast(
        Workspace(rows.sparkSession).save(bucket_counts_df.filter("_slices > 1"))
    )

    def add_salt(df: DataFrame, salt: str) -> DataFrame:
        return (
            df.join(hot_keys_df, keys, "left")
            .fillna({"_slices": 1})
            .selectExpr("* EXCEPT (_slices)", f"{salt} AS _salt")
        )

    salted_df = add_salt(rows, f"pmod(xxhash64({spread_by}), _slices)")
    return salted_df.join(
        add_salt(table, "explode(sequence(0, _slices - 1))"), [*keys, "_salt"], how
    ).drop("_salt")


def lazy_salted_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join like :func:`salted_join`, but as a single lazy plan with no counts or broadcast hints.

    Every key is salted by hashing ``spread_by``, and its row in ``table`` is replicated only to non-empty salt buckets:
    one for a rare key, and one per shuffle partition for a hot key.
    """
    salted_df = _with_salt(rows, spread_by)
    replicated_df = salted_df.select(key, "_salt").distinct().join(table, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], spread_by: str, **totals: str
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without shuffling a whole group to one task.

    Each total is a SQL call to ``min``, ``max`` or ``sum``. Rows with a null key get nulls. The input is read twice.
    """
    salted_df = _with_salt(rows, spread_by)
    partials_df = salted_df.groupBy(*keys, "_salt").agg(
        *(expr(sql).alias(name) for name, sql in totals.items())
    )
    window = Window.partitionBy(*keys)
    merged = {
        name: call_function(sql.partition("(")[0], col(name)).over(window)
        for name, sql in totals.items()
    }
    return salted_df.join(
        partials_df.withColumns(merged), [*keys, "_salt"], "left"
    ).drop("_salt")


def _with_salt(rows: DataFrame, spread_by: str) -> DataFrame:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(
        "_salt", expr(f"int(pmod(xxhash64({spread_by}), {num_partitions}))")
    )

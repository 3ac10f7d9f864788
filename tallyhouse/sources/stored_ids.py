"""Stored transaction ids as a Spark bucketed table, used by the loaders to detect duplicates.

The table is bucketed by id prefix (``id_stem``, all but the last four characters) and sorted by id, which co-locates
ten thousand consecutive ids. For a small batch, bucket pruning and Parquet statistics reduce the scan to a few pages.
A large batch uses a bucketed join, which avoids shuffling the table.

Scattered ids hit every bucket, and a filter on their prefixes would match one page per id in every bucket. Each row
therefore also has a lookup key (``id_place``): its bucket number followed by its id prefix. This key falls outside the
min/max range of every other bucket's pages, so each id needs only one page read per file in its own bucket.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.membership import is_in_lists_sql
from tallyhouse.sources.paths import SharedPath

ID_STEM = "left(transaction_id, length(transaction_id) - 4)"
ID_SCHEMA = "id_stem string, transaction_id string, id_place string"

IDS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 2**16
IDS_PER_PAGE = 1000

# Small row groups and pages allow fine-grained data skipping. With dictionary encoding disabled, Parquet v2
# delta-encodes the sorted strings.
_PARQUET_OPTIONS = {
    "parquet.block.size": 2**22,
    "parquet.page.row.count.limit": IDS_PER_PAGE,
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
}


def bucket_count(id_count: int) -> int:
    return min(math.ceil((id_count + 1) / IDS_PER_BUCKET), MAX_BUCKETS)


def write_ids(transactions: DataFrame, path: SharedPath, buckets: int) -> None:
    """Write the transaction ids to a new directory, with one file per non-empty bucket."""
    ids_df = transactions.selectExpr(
        f"{ID_STEM} AS id_stem", "transaction_id"
    ).repartition(buckets, "id_stem")
    ids_df = ids_df.selectExpr("*", f"{_id_place_sql(buckets)} AS id_place")
    writer = ids_df.write.bucketBy(buckets, "id_stem").sortBy(
        "id_stem", "transaction_id"
    )
    with _temp_table_name(ids_df.sparkSession) as table_name:
        writer.saveAsTable(
            table_name, format="parquet", path=path.absolute(), **_PARQUET_OPTIONS
        )


def read_ids(
    spark: SparkSession, folder: str, pieces: Iterable[str], buckets: int
) -> DataFrame:
    """Read subdirectories written with the same bucket count as a single bucketed table."""
    location = f"{folder}/{{{','.join(pieces)}}}".replace("'", "\\'")
    bucket_spec = f"CLUSTERED BY (id_stem) SORTED BY (id_stem, transaction_id) INTO {buckets} BUCKETS"
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({ID_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return spark.table(table_name)


def build_page_filter(candidates_df: DataFrame, buckets: int) -> str:
    """Build a SQL predicate that prunes the table to the pages that could contain the ids in ``candidates_df``.

    The distinct id prefixes are collected to the driver, so there must be few of them. Files written without
    ``id_place`` are scanned in full.
    """
    prefixes_df = (
        candidates_df.filter("transaction_id IS NOT NULL")
        .selectExpr(f"{ID_STEM} AS id_stem")
        .distinct()
    )
    lookup_keys = [
        key for (key,) in prefixes_df.selectExpr(_id_place_sql(buckets)).collect()
    ]
    return f"(id_place IS NULL OR {is_in_lists_sql('id_place', lookup_keys)})"


def session_for_bucket_joins(spark: SparkSession) -> SparkSession:
    """Create a session in which a join on id prefix and id can use bucketing on the prefix alone.

    The setting is isolated from the caller's session, where it would let a salted join fall back to its unsalted key.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    return session


def _id_place_sql(buckets: int) -> str:
    """Build the ``id_place`` SQL. If Spark's bucket numbering changes, lookups prune less but still find every id."""
    return f"pmod(hash(id_stem), {buckets}) || ':' || id_stem"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing requires the catalog. Dropping the external table keeps its files."""
    table_name = f"tallyhouse_ids_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

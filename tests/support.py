"""Shared test data builders and assertion helpers. All people and payments in the tests are synthetic."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.plans.refresh import build_mart, build_warehouse
from tallyhouse.plans.warehouse import read_stored_warehouse
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import SCHEMAS

NOW = datetime(2025, 3, 15, 12)
HEADER = "transaction_id,sender_id,receiver_id,amount,currency,timestamp,status"

USERS = [
    (user_id, f"First{user_id}", f"Last{user_id}", date(1990, 1, user_id), "F")
    for user_id in range(1, 11)
]
CURRENCIES = [
    (1, "HKD", "Dollar (HK)"),
    (2, "PHP", "Peso"),
    (3, "USD", "Dollar (US)"),
    (4, "EUR", "Euro"),
]


def make_rule(
    rule_id: int,
    rule_type: str,
    params: str,
    severity: str = "high",
    active: bool = True,
) -> tuple:
    return rule_id, rule_type, None, params, severity, active, NOW, NOW


RULES = [
    make_rule(1, "amount_threshold", '{"threshold": 10000}'),
    make_rule(2, "sender_blacklist", '{"blacklist": [3]}', "critical"),
]


def transfer(
    number: int,
    sender: int = 1,
    receiver: int = 2,
    amount: object = 10,
    currency: str = "USD",
    at: str | datetime = "2025-03-01 10:00",
    status: str = "completed",
    load_id: int | None = 1,
) -> tuple:
    """Build a staged transaction row."""
    timestamp = datetime.fromisoformat(at) if isinstance(at, str) else at
    return (
        number,
        f"tx{number}",
        sender,
        receiver,
        Decimal(amount),
        currency,
        timestamp,
        status,
        load_id,
    )


def load(
    load_id: int, status: str = "completed_no_errors", at: datetime = NOW
) -> tuple:
    """Build a load audit row with null counters."""
    return (
        load_id,
        1,
        f"{load_id}.csv",
        "all_or_nothing",
        at,
        None,
        status,
        None,
        None,
        None,
        None,
        None,
    )


def flag(flag_id: int, number: int, load_id: int = 1, severity: str = "high") -> tuple:
    """Build a rule violation row for the transaction identified by ``number``."""
    return flag_id, load_id, f"tx{number}", "Amount too high", severity, NOW


def record(number: int, sender: object = 1, amount: object = 10) -> str:
    """Build one line of a transaction CSV file."""
    return f"tx{number},{sender},2,{amount},USD,2025-03-15T10:00:00Z,completed"


def write_table(path: Path, rows: Iterable[tuple], schema: str) -> None:
    spark_schema = StructType.fromDDL(schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(spark_schema.names, row)) for row in rows],
            to_arrow_schema(spark_schema),
        ),
        path,
    )


def new_store(spark: SparkSession, folder: Path, **tables: Iterable[tuple]) -> Store:
    """Create a store with the given source tables and default master data, leaving all other tables empty."""
    tables = {
        "app_users": USERS,
        "currencies": CURRENCIES,
        "validation_rules": RULES,
        **tables,
    }
    for name, schema in SCHEMAS.items():
        write_table(folder / f"{name}.parquet", tables.get(name, []), schema)
    return Store(spark, folder)


def with_mart(store: Store) -> Store:
    build_warehouse(store)
    build_mart(store, read_stored_warehouse(store), NOW)
    return store


def generate_transfers(
    spark: SparkSession, num_rows: int, num_partitions: int, number: str = "id"
) -> DataFrame:
    """Generate staged transactions with one load and date per partition. ``number`` is the SQL expression for the transaction id suffix."""
    partition_expr = f"id * {num_partitions} div {num_rows}"
    columns = (
        f"'tx' || ({number})",
        "1L",
        "2L",
        "decimal(id % 997)",
        "'USD'",
        f"DATE '2025-01-01' + int({partition_expr})",
    )
    transfers = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        "id", *columns, "'completed'", f"{partition_expr} + 1"
    )
    schema = StructType.fromDDL(SCHEMAS["staged_transactions"])
    return transfers.select(struct("*").cast(schema).alias("row")).select("row.*")


def data_file_sizes(folder: Path) -> dict[Path, int]:
    """Return the size in bytes of each Parquet data file on disk."""
    return {path: path.stat().st_size for path in folder.rglob("part-*.parquet")}


def write_csv_files(folder: Path, files: Mapping[str, Iterable[str]]) -> Path:
    """Write CSV files with the standard transaction header."""
    folder.mkdir(exist_ok=True)
    for name, records in files.items():
        (folder / name).write_text(
            "\n".join([HEADER, *records]) + "\n", encoding="utf-8"
        )
    return folder


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.selectExpr(*columns) if columns else df).collect()))


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_query(data_dir: object, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection.sql(statement)


def assert_matches_sql(result_df: DataFrame, data_dir: object, statement: str) -> None:
    """Assert that the columns and rows match the DuckDB result, within floating-point tolerance."""
    expected = run_duckdb_query(data_dir, statement)
    assert result_df.columns == list(expected.columns)
    actual_rows = rows(result_df)
    expected_rows = sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def bytes_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the number of bytes a job reads from files. Vectored reads are disabled because Hadoop does not count them."""

    def get_total_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    bytes_before = get_total_bytes_read()
    try:
        job()
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")
    return get_total_bytes_read() - bytes_before


def rows_scanned(df: DataFrame) -> int:
    """Return the number of rows a query scans after file, row group and page pruning."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


def fail_once(monkeypatch, target, method_name, *, after):
    """Patch a method to raise ``OSError`` on its next call. If ``after`` is true, the original method runs first."""
    original_method = getattr(target, method_name)

    def inject_failure(*args, **kwargs):
        monkeypatch.setattr(target, method_name, original_method)
        if after:
            original_method(*args, **kwargs)
        raise OSError("Failure staged by the test")

    monkeypatch.setattr(target, method_name, inject_failure)

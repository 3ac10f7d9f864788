"""The service's source tables and their explicit schemas. Schemas are never inferred."""

from collections.abc import Iterable, Sequence
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.domain import STATUS_IDS
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.pieces import DATA_FILE

SCHEMAS = {
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "topic_messages": "topic string, partition_id bigint, msg_offset bigint, broker_time timestamp, payload string",
    "staged_transactions": """
        tx_id bigint, transaction_id string, sender_id bigint, receiver_id bigint, amount decimal(18,2),
        currency string, tx_time timestamp, tx_status string, load_id bigint""",
    "loading_processes": """
        load_id bigint, source_system_id bigint, file_name string, load_mode string, start_time timestamp,
        end_time timestamp, process_status string, total_rows int, approved_rows int, rejected_rows int,
        suspicious_cases int, duration_seconds decimal(10,2)""",
    "transaction_errors": """
        error_id bigint, load_id bigint, line_number int, raw_transaction_id string, raw_sender_id string,
        raw_receiver_id string, raw_amount string, raw_currency string, raw_timestamp string, raw_status string,
        error_text string, error_type string, created_at timestamp""",
    "suspicious_transactions": """
        flag_id bigint, load_id bigint, transaction_id string, violation_reason string, violation_severity string,
        created_at timestamp""",
    "app_users": "user_id bigint, first_name string, last_name string, date_of_birth date, sex string",
    "currencies": "currency_id bigint, currency_code string, currency_name string",
    "late_users": """
        delivery_id bigint, user_id bigint, first_name string, last_name string, date_of_birth date, sex string""",
    "late_currencies": "delivery_id bigint, currency_id bigint, currency_code string, currency_name string",
    "source_systems": "source_system_id bigint, source_system_name string, created_at timestamp",
    "validation_rules": """
        rule_id bigint, rule_type string, rule_description string, params string, violation_severity string,
        active boolean, created_at timestamp, updated_at timestamp""",
    "app_logs": """
        logged_at timestamp, log_level string, message string, app_name string, logger_name string,
        module_name string, func_name string, source_line int""",
    "counter_samples": """
        sampled_at timestamp, metric string, job_name string, instance_name string, topic string, gc string,
        reading double""",
}

_FLUSH_BYTES_PER_CORE = 1024**3
_MIN_BYTES_PER_CORE = 32 * 1024**2


class TableSource(Protocol):
    """Interface for looking up source tables by name."""

    def __contains__(self, name: str) -> bool: ...

    def __getitem__(self, name: str) -> DataFrame: ...


class Tables:
    """A directory that stores each source table as ``<name>.parquet``, either a single file or a directory."""

    def __init__(self, spark: SparkSession, folder: object):
        self.spark = spark
        self._folder = SharedPath(spark, folder)

    def path(self, name: str) -> SharedPath:
        return self._folder / f"{name}.parquet"

    def __contains__(self, name: str) -> bool:
        return self.path(name).exists()

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(str(self.path(name)))

    def located(self, name: str) -> DataFrame:
        """Read a table with each row's ``data_file`` path, relative to the table root (empty for a single file)."""
        relative_path_sql = (
            f"substring(substring_index(_metadata.file_path, '/{name}.parquet', -1), 2)"
        )
        return self[name].selectExpr("*", f"{relative_path_sql} AS {DATA_FILE}")

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream of its existing and newly added files, in no guaranteed order."""
        cores = self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxBytesPerTrigger", cores * _FLUSH_BYTES_PER_CORE
        )
        # File streams require a directory or glob. This glob matches both single-file and directory tables.
        stream_df = reader.parquet(str(self._folder / f"{{{name}.parquet}}"))
        has_too_few_row_groups = self.path(name).size() < cores * _MIN_BYTES_PER_CORE
        return stream_df.repartition(cores) if has_too_few_row_groups else stream_df


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a short list of tuples, inlined in the query plan so no Python worker is needed."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def transaction_statuses(spark: SparkSession) -> DataFrame:
    """Return the lookup table of the three transaction statuses."""
    rows = [(status_id, status) for status, status_id in STATUS_IDS.items()]
    return literal_table(
        spark, rows, "transaction_status_id bigint, transaction_status string"
    )

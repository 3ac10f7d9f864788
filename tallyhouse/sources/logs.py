"""The services' log format: one JSON document per event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tallyhouse.functions.dates import ISO_FORMAT

# (JSON key, column name, data type) for each log field.
LOG_FIELDS = (
    ("@timestamp", "logged_at", "timestamp"),
    ("level", "log_level", "string"),
    ("message", "message", "string"),
    ("app_name", "app_name", "string"),
    ("logger", "logger_name", "string"),
    ("module", "module_name", "string"),
    ("funcName", "func_name", "string"),
    ("lineno", "source_line", "int"),
)


def read_json_logs(
    spark: SparkSession, path: object, *, streaming: bool = False
) -> DataFrame:
    """Read JSON logs as rows of the ``app_logs`` table.

    No line is dropped. Lines that are not log events get a null timestamp, and malformed JSON is kept as the message.
    """
    schema = ", ".join(
        [*(f"`{key}` {data_type}" for key, _, data_type in LOG_FIELDS), "line string"]
    )
    reader = spark.readStream if streaming else spark.read
    documents = reader.json(str(path), schema, columnNameOfCorruptRecord="line")
    events = documents.toDF(*(column for _, column, _ in LOG_FIELDS), "line")
    return events.withColumn("message", coalesce("message", "line")).drop("line")


def write_json_logs(events: DataFrame, path: object) -> None:
    """Write rows of the ``app_logs`` table as JSON logs. ``path`` must not exist."""
    documents = events.selectExpr(
        *(f"{column} AS `{key}`" for key, column, _ in LOG_FIELDS)
    )
    documents.write.json(str(path), timestampFormat=ISO_FORMAT, ignoreNullFields=False)

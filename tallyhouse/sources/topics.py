"""Message sources and sinks: Kafka and its file-based substitutes."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.messages import DEFAULT_TOPIC
from tallyhouse.sources.paths import SharedPath
from tallyhouse.sources.tables import SCHEMAS

DEFAULT_BATCH_BYTES = 2**30
# By default, Spark silently ignores files more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"


class MessageSource(Protocol):
    def read_stream(self, spark: SparkSession, flush_size: int) -> DataFrame:
        """Stream ``topic, partition_id, msg_offset, broker_time, payload`` rows in bounded micro-batches."""


class MessageSink(Protocol):
    def publish(self, messages: DataFrame, token: str) -> None:
        """Publish ``topic, payload`` rows. ``token`` is the delivery's idempotency key and is stable across retries."""


@dataclass(frozen=True)
class Kafka:
    """A Kafka source and sink. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Delivery is at-least-once, so consumers should deduplicate dead letters by the source position in their payload.
    """

    bootstrap_servers: str
    topic: str = DEFAULT_TOPIC
    options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self, flush_size: int, cores: int) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": str(flush_size),
            # Allow a hot partition's offset range to be split across tasks.
            "minPartitions": str(cores),
            **self.options,
        }

    def read_stream(self, spark: SparkSession, flush_size: int) -> DataFrame:
        options = self.read_options(flush_size, spark.sparkContext.defaultParallelism)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame, token: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
            **self.options,
        }
        messages.selectExpr("topic", "payload AS value").write.format("kafka").options(
            **options
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema. Invalid UTF-8 bytes become replacement characters."""
    return records.selectExpr(
        "topic",
        "bigint(partition) AS partition_id",
        "offset AS msg_offset",
        "timestamp AS broker_time",
        "make_valid_utf8(string(value)) AS payload",
    )


@dataclass(frozen=True)
class Inbox:
    """A source that reads Parquet files from a landing directory, oldest first.

    Files can hold any number of rows, so a micro-batch is capped at ``max_bytes`` (or one file), not by row count.
    """

    folder: str
    max_bytes: int = DEFAULT_BATCH_BYTES
    schema: str = SCHEMAS["topic_messages"]

    def read_stream(self, spark: SparkSession, flush_size: int) -> DataFrame:
        reader = spark.readStream.schema(self.schema).options(
            maxBytesPerTrigger=self.max_bytes, maxFileAge=_MAX_FILE_AGE
        )
        return reader.parquet(self.folder)


@dataclass(frozen=True)
class ArchivedTopic:
    """A source that replays historical messages from a Parquet file or directory.

    The files are unordered, so they are all read in one micro-batch, which the loader sorts into arrival order.
    """

    path: str

    def read_stream(self, spark: SparkSession, flush_size: int) -> DataFrame:
        parent_dir, _, name = self.path.rpartition("/")
        # File streams require a directory or glob. This glob matches both single-file and directory tables.
        reader = spark.readStream.schema(SCHEMAS["topic_messages"]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        return reader.parquet(f"{parent_dir}/{{{name}}}")


class Outbox:
    """A sink that writes messages as newline-delimited UTF-8 text, partitioned by delivery and topic.

    Each delivery is atomic and idempotent.
    """

    def __init__(self, folder: SharedPath):
        self._folder = folder
        folder.make_folder()

    def publish(self, messages: DataFrame, token: str) -> None:
        delivery_dir = self._folder / f"delivery={token}"
        if delivery_dir.exists():
            return
        staging_dir = self._folder / f"_sending-{uuid.uuid4().hex}"
        messages.select("topic", "payload").write.partitionBy("topic").text(
            str(staging_dir)
        )
        if not staging_dir.rename(delivery_dir):
            raise OSError(f"Could not publish {delivery_dir}")

    def read(self) -> DataFrame:
        """Return ``topic, payload`` for all messages published so far."""
        lines_df = self._folder.spark.read.schema("value string").text(
            str(self._folder)
        )
        topic_sql = "string(topic)" if "topic" in lines_df.columns else "string(NULL)"
        return lines_df.selectExpr(f"{topic_sql} AS topic", "value AS payload")

"""JSON message formats for transactions and for dead-letter records of rejected messages."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    date_format,
    expr,
    from_json,
    lit,
    struct,
    to_json,
)

from tallyhouse.domain import RAW_COLUMNS, RECORD_FIELDS, TRANSACTION_COLUMNS
from tallyhouse.functions.dates import ISO_FORMAT
from tallyhouse.functions.json_text import build_member_projections
from tallyhouse.operators.projection import evaluate_once
from tallyhouse.operators.validation import validate

DEFAULT_TOPIC = "transactions"
MESSAGE_SCHEMA = """
    transaction_id string, sender_id bigint, receiver_id bigint, amount decimal(18,2), currency string,
    timestamp timestamp, status string"""
DEAD_LETTER_SUFFIX = ".DLQ"
DEAD_LETTER_SCHEMA = """
    original_topic string, original_partition bigint, original_offset bigint, message string, error string,
    timestamp string"""

_JSON_OPTIONS = {"timestampFormat": ISO_FORMAT, "ignoreNullFields": "false"}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add and validate the raw fields of each ``payload``. Supports streaming and never fails on a bad payload."""
    raw_fields = (
        f"members[{index}] AS {column}" for index, column in enumerate(RAW_COLUMNS)
    )
    parsed_df = evaluate_once(messages, *_extract_payload_fields())
    parsed_df = parsed_df.selectExpr(
        "* EXCEPT (members)", *raw_fields, "members IS NULL AS is_unreadable"
    )
    return validate(parsed_df).drop("is_unreadable")


def decode_trusted(messages: DataFrame) -> DataFrame:
    """Add typed transaction columns to messages written by :func:`encode_transactions`, without validation."""
    exprs = (
        f"body.{field} AS {column}"
        for field, column in zip(RECORD_FIELDS, TRANSACTION_COLUMNS)
    )
    return messages.withColumn("body", from_json("payload", MESSAGE_SCHEMA)).selectExpr(
        "* EXCEPT (body)", *exprs
    )


def encode_transactions(
    transactions: DataFrame, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Serialize transactions as ``topic, payload`` messages for the stream loader, without validation."""
    body = struct(
        *(
            col(column).alias(field)
            for column, field in zip(TRANSACTION_COLUMNS, RECORD_FIELDS)
        )
    )
    return transactions.select(
        lit(topic).alias("topic"), to_json(body, _JSON_OPTIONS).alias("payload")
    )


def encode_dead_letters(rejected: DataFrame) -> DataFrame:
    """Serialize rejected messages as ``topic, payload`` records for the dead-letter queue.

    Each record holds the original topic, partition, offset and payload, and the rejection reason.
    """
    dead_letter = expr(
        "struct(topic, partition_id, msg_offset, payload, error_text, sent_at)"
    )
    return rejected.withColumn(
        "sent_at", date_format(current_timestamp(), ISO_FORMAT)
    ).select(
        concat("topic", lit(DEAD_LETTER_SUFFIX)).alias("topic"),
        to_json(dead_letter.cast(f"struct<{DEAD_LETTER_SCHEMA}>"), _JSON_OPTIONS).alias(
            "payload"
        ),
    )


@cache
def _extract_payload_fields() -> list[dict[str, Column]]:
    return build_member_projections(
        "payload", RECORD_FIELDS, usually_numbers=("sender_id", "receiver_id", "amount")
    )

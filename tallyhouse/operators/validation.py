"""Field validation and type conversion for incoming records, shared by files, messages and retried rejects."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, isnull, when

from tallyhouse.domain import RAW_COLUMNS, RECORD_FIELDS, TRANSACTION_COLUMNS
from tallyhouse.functions import fields
from tallyhouse.operators.projection import evaluate_once

# Each field's parser and the error message logged when parsing fails.
_FIELD_CHECKS = {
    "transaction_id": (
        fields.parse_transaction_id,
        "Transaction id %s should be 'tx' followed by digits.",
    ),
    "sender_id": (
        fields.parse_party,
        "Sender %s should be a whole number of 1 or more.",
    ),
    "receiver_id": (
        fields.parse_party,
        "Receiver %s should be a whole number of 1 or more.",
    ),
    "amount": (
        fields.parse_amount,
        "Amount %s should be greater than 0, in whole cents and below 10^16.",
    ),
    "currency": (fields.parse_currency, "Currency %s is not supported."),
    "timestamp": (
        fields.parse_timestamp,
        "Timestamp %s should be an ISO 8601 or epoch time.",
    ),
    "status": (fields.parse_status, "Invalid Transaction Status: %s"),
}
_READER_FLAGS = ("has_surplus", "is_unreadable")


def validate(df: DataFrame) -> DataFrame:
    """Add the typed transaction columns, ``faults`` and ``is_valid`` to records with ``raw_`` columns.

    A typed column is null if its field is invalid. ``faults`` lists the invalid fields, followed by ``surplus`` if the
    reader set ``has_surplus``. An otherwise valid record gets the fault ``same_party`` if its sender and receiver
    match. A record flagged ``is_unreadable`` has no usable fields, so its only fault is ``payload``.
    """
    has_surplus, is_unreadable = (
        flag if flag in df.columns else "false" for flag in _READER_FLAGS
    )
    failures = [
        f"if({column} IS NULL, '{field}', NULL)"
        for field, column in zip(RECORD_FIELDS, TRANSACTION_COLUMNS)
    ]
    field_faults_sql = (
        f"concat_ws(',', {', '.join(failures)}, if({has_surplus}, 'surplus', NULL))"
    )
    faults_sql = f"""
        CASE WHEN {is_unreadable} THEN 'payload'
             ELSE coalesce(nullif({field_faults_sql}, ''), if(sender_id = receiver_id, 'same_party', '')) END"""
    typed_df = evaluate_once(df, _parse_typed_columns())
    return typed_df.selectExpr("*", f"{faults_sql} AS faults").selectExpr(
        "*", "faults = '' AS is_valid"
    )


@cache
def describe_faults() -> Column:
    """Build the error text for a validated record, with one message per fault."""
    field_messages = [
        when(isnull(raw_col), f"Field {field} is required.").when(
            isnull(typed_col), format_string(_FIELD_CHECKS[field][1], raw_col)
        )
        for field, raw_col, typed_col in zip(
            RECORD_FIELDS, RAW_COLUMNS, TRANSACTION_COLUMNS
        )
    ]
    faults = col("faults")
    surplus_message = when(
        faults.endswith("surplus"), "The record has more fields than the header."
    )
    return (
        when(faults == "payload", "The message is not one JSON object.")
        .when(faults == "same_party", "Sender and Receiver cannot be the same User.")
        .otherwise(concat_ws("\n", *field_messages, surplus_message))
    )


@cache
def _parse_typed_columns() -> dict[str, Column]:
    return {
        typed_col: _FIELD_CHECKS[field][0](col(raw_col))
        for field, raw_col, typed_col in zip(
            RECORD_FIELDS, RAW_COLUMNS, TRANSACTION_COLUMNS
        )
    }

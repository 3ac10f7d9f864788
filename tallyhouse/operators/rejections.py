"""Rejection causes for error log records, in a form that can be grouped and is retained after raw values expire."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from tallyhouse.domain import RAW_COLUMNS, UNKNOWN_TEXT
from tallyhouse.operators.validation import validate

# Once a record's raw values are purged, its error text is this prefix followed by its rejection causes.
EXPIRED_PREFIX = "expired: "


def is_expired() -> Column:
    """Return whether an error log record's raw values have been purged."""
    return (
        col("error_text").startswith(EXPIRED_PREFIX) & coalesce(*RAW_COLUMNS).isNull()
    )


def with_causes(df: DataFrame) -> DataFrame:
    """Add ``causes`` to error log records: the comma-separated validation faults, or the error type if none."""
    derived = expr(f"if(is_valid, coalesce(error_type, '{UNKNOWN_TEXT}'), faults)")
    stored = expr(f"substr(error_text, {len(EXPIRED_PREFIX) + 1})")
    return validate(df).select(
        *df.columns, when(is_expired(), stored).otherwise(derived).alias("causes")
    )

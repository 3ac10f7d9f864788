"""Strict parsers for record fields. Each converts a string to its typed value, or to null if it is invalid.

Spark's casts are too lenient on their own: they round ``1.234`` to cents and parse ``12:30`` as a time today, so the
format is validated first. Patterns end in ``\\z`` because ``$`` would accept a trailing newline.
The most common format is checked first as a fast path, since a plain cast parses it exactly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    substring,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

from tallyhouse.domain import CURRENCIES, STATUS_IDS

_TRANSACTION_ID = r"^tx[0-9]+\z"
_PARTY_ID = r"^ *+\+?0*+([1-9][0-9]{0,18})(?:\.0+)? *\z"

_PLAIN_AMOUNT = r"^[1-9][0-9]{0,15}(?:\.[0-9][0-9]?)?\z"
# Valid amounts have at most 18 significant digits. Rejecting longer ones up front keeps the wide decimal cast exact.
_SIGNIFICANT_DIGITS_GUARD = r"(?![0.]*+[1-9][0-9.]{18,}[1-9])"
_AMOUNT = rf"^ *+\+?{_SIGNIFICANT_DIGITS_GUARD}(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{{1,4}})? *\z"

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_AND_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECONDS = r":[0-5][0-9](?:\.[0-9]+)?"
_UTC_TIMESTAMP = rf"^{_DATE}[T ]{_HOUR_AND_MINUTE}{_SECONDS}(?:\+00:00|Z)?\z"
_ISO_TIMESTAMP = rf"^({_DATE}(?:[T ]{_HOUR_AND_MINUTE}(?:{_SECONDS})?|\z))(?:Z|[+-]{_HOUR_AND_MINUTE})?\z"
_EPOCH = r"^[0-9]{1,13}\z"
_MAX_EPOCH_SECONDS = 20_000_000_000


def parse_transaction_id(text: Column) -> Column:
    """Parse a transaction id: ``tx`` followed by digits."""
    return when(text.rlike(_TRANSACTION_ID), text)


def parse_party(text: Column) -> Column:
    """Parse an integer party id from 1 to 2^63 - 1, allowing surrounding spaces, a plus sign and a zero fraction."""
    return _extract_first_group(text, _PARTY_ID).try_cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse a positive amount below 10^16 with no fractional cents, in decimal or scientific notation."""
    exact = when(text.rlike(_AMOUNT), text.try_cast("decimal(38,22)"))
    rounded = exact.try_cast("decimal(18,2)")
    return when(text.rlike(_PLAIN_AMOUNT), text.try_cast("decimal(18,2)")).when(
        (rounded == exact) & (rounded > 0), rounded
    )


def parse_currency(text: Column) -> Column:
    """Parse a supported currency code, which must be uppercase."""
    return when(text.isin(*CURRENCIES), text)


def parse_status(text: Column) -> Column:
    """Parse a known status, which must be lowercase."""
    return when(text.isin(*STATUS_IDS), text)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp (UTC unless it has an offset), or epoch seconds or milliseconds."""
    epoch = text.try_cast("bigint")
    from_epoch = timestamp_millis(
        when(epoch > _MAX_EPOCH_SECONDS, epoch).otherwise(epoch * 1000)
    )
    local_timestamp = _extract_first_group(text, _ISO_TIMESTAMP).try_cast("timestamp")
    from_iso = timestamp_micros(
        unix_micros(local_timestamp) - _parse_offset_minutes(text) * 60_000_000
    )
    fast_path = when(text.rlike(_UTC_TIMESTAMP), text.try_cast("timestamp"))
    return fast_path.when(text.rlike(_EPOCH), from_epoch).otherwise(from_iso)


def _parse_offset_minutes(iso_timestamp: Column) -> Column:
    sign = substring(iso_timestamp, -6, 1)
    has_offset = sign.isin("+", "-") & (substring(iso_timestamp, -3, 1) == ":")
    hours, minutes = (
        substring(iso_timestamp, start, 2).try_cast("bigint") for start in (-5, -2)
    )
    return when(
        has_offset, when(sign == "-", -1).otherwise(1) * (hours * 60 + minutes)
    ).otherwise(0)


def _extract_first_group(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))

"""Helpers for dates, reporting periods and timestamp formatting. All times are in UTC."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

from tallyhouse.domain import CALENDAR_END, CALENDAR_START, UNKNOWN_DATE

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def date_key(date_col: str) -> Column:
    """Return the calendar key for a date column. The calendar has no gaps, so a range check replaces a lookup."""
    return expr(
        f"if({date_col} BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}', {date_col}, DATE '{UNKNOWN_DATE}')"
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide rather than truncate toward zero, so timestamps before 1970 fall in the correct bucket."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def bucket_start(timestamp_col: Column | str, width: timedelta) -> Column:
    """Return the start of the fixed-width time bucket containing the timestamp."""
    epoch_micros = unix_micros(timestamp_col)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(width)))
    )


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def trailing_days(cls, as_of: datetime, days: int = 30) -> DateRange:
        """Return the range of dates that start at most ``days`` days before ``as_of``, including future dates."""
        start = to_utc(as_of) - timedelta(days=days)
        return cls(
            (
                start.date()
                if start.time() == time.min
                else start.date() + timedelta(days=1)
            ),
            CALENDAR_END,
        )

    @classmethod
    def last_month(cls, as_of: datetime) -> DateRange:
        """Return the range from one month before ``as_of`` through the day before ``as_of``."""
        today = to_utc(as_of).date()
        year, month = (
            (today.year, today.month - 1) if today.month > 1 else (today.year - 1, 12)
        )
        return cls(
            date(year, month, min(today.day, calendar.monthrange(year, month)[1])),
            today - timedelta(days=1),
        )

    @classmethod
    def yesterday(cls, as_of: datetime) -> DateRange:
        day = to_utc(as_of).date() - timedelta(days=1)
        return cls(day, day)

    def has_date(self, date_col: str) -> Column:
        return expr(f"{date_col} BETWEEN DATE '{self.first}' AND DATE '{self.last}'")

    def has_instant(self, timestamp_col: str) -> Column:
        """Check whether a timestamp column is within the range, in a form that allows Parquet predicate pushdown."""
        end = f"TIMESTAMP '{self.last}' + INTERVAL 1 DAY"
        return expr(
            f"{timestamp_col} >= TIMESTAMP '{self.first}' AND {timestamp_col} < {end}"
        )

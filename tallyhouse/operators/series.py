"""Reshaping for charts: pivoted series and gap-filled time series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros, when

from tallyhouse.functions.dates import floor_div, to_microseconds
from tallyhouse.sources.workspace import Workspace

_BUCKETS_PER_RUN = 10_000


def pivot_series(
    df: DataFrame,
    index: Sequence[str],
    series_col: str,
    measure: str,
    values: Sequence[str],
    other: str,
) -> DataFrame:
    """Sum ``measure`` into one lower-case column per listed value of ``series_col``, and the rest into ``other``.

    Cells with no matching rows are null. Unlike ``pivot``, this includes unlisted values and uses a single aggregation.
    """
    label, amount = col(series_col), col(measure)
    sums = [
        F.sum(when(label == value, amount)).alias(value.lower()) for value in values
    ]
    return df.groupBy(*index).agg(
        *sums, F.sum(when(label.isin(*values), None).otherwise(amount)).alias(other)
    )


def build_histogram(
    df: DataFrame, timestamp_col: str, width: timedelta, count_name: str
) -> DataFrame:
    """Count rows per time bucket of ``width``, filling gaps between the first and last non-empty buckets with 0."""
    width_micros = to_microseconds(width)
    bucket = floor_div(unix_micros(timestamp_col), width_micros).alias("bucket")
    counts_df = Workspace(df.sparkSession).save(df.groupBy(bucket).count())
    # Generate buckets in two stages so that a bad timestamp far in the past cannot produce one huge array.
    zero_counts_df = (
        counts_df.selectExpr("min(bucket) AS low", "max(bucket) AS high")
        .selectExpr("high", f"explode(sequence(low, high, {_BUCKETS_PER_RUN}L)) AS low")
        .selectExpr(
            f"explode(sequence(low, least(low + {_BUCKETS_PER_RUN - 1}, high))) AS bucket",
            "0L AS count",
        )
    )
    filled_df = (
        counts_df.union(zero_counts_df)
        .groupBy("bucket")
        .agg(F.sum("count").alias(count_name))
    )
    return filled_df.selectExpr(
        f"timestamp_micros(bucket * {width_micros}) AS bucket_start", count_name
    )

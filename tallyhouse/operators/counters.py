"""Rate calculations for irregularly sampled cumulative counters that reset to zero on restart."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyhouse.functions.dates import floor_div, to_microseconds

SERIES_KEYS = ("metric", "job_name", "instance_name", "topic", "gc")


def compute_counter_rates(
    samples: DataFrame, window: timedelta, step: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Compute the per-second ``rate`` of each series over the ``window`` ending at each ``eval_time``.

    Evaluation times are multiples of ``step``. The rate is the sum of the increases between consecutive samples divided
    by the time from the first sample to the last. It requires at least two samples and is not extrapolated. A decrease
    is treated as a counter reset, so the new reading counts as the increase.

    Samples are pre-aggregated per step, and windows are built from those partial aggregates. No task ever sorts more
    than one step of one series.
    """
    steps_per_window, remainder = divmod(window, step)
    if remainder or steps_per_window < 1:
        raise ValueError("The window must be a whole number of steps")
    points = _filter_finite_samples(samples).selectExpr(
        *SERIES_KEYS, "unix_micros(sampled_at) AS first_at", "reading AS first_reading"
    )
    # Duplicate samples contribute an increase of zero, so no deduplication is needed.
    spans = points.selectExpr(
        "*", "first_at AS last_at", "first_reading AS last_reading", "0D AS rise"
    )
    spans = _merge_spans(
        spans.withColumn("tick", -floor_div(-col("first_at"), to_microseconds(step)))
    )
    if steps_per_window > 1:
        spans = _merge_spans(
            spans.withColumn(
                "tick", expr(f"explode(sequence(tick, tick + {steps_per_window - 1}))")
            )
        )
    return spans.filter("last_at > first_at").selectExpr(
        *SERIES_KEYS,
        f"timestamp_micros(tick * {to_microseconds(step)}) AS eval_time",
        "rise / ((last_at - first_at) / 1e6) AS rate",
    )


def get_latest_readings(samples: DataFrame) -> DataFrame:
    """Return the latest finite ``reading`` and its ``sampled_at`` for each series."""
    agg_exprs = expr("max_by(reading, sampled_at) AS reading"), expr(
        "max(sampled_at) AS sampled_at"
    )
    return _filter_finite_samples(samples).groupBy(*SERIES_KEYS).agg(*agg_exprs)


def _filter_finite_samples(samples: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so this also filters out NaN.
    return samples.filter("abs(reading) < double('inf')")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge spans into one row per series and tick, including the increases between consecutive spans."""
    prev_reading_expr = f"lag(last_reading) OVER (PARTITION BY {', '.join(SERIES_KEYS)}, tick ORDER BY first_at) AS before"
    gap_increase_expr = (
        "coalesce(if(first_reading < before, first_reading, first_reading - before), 0)"
    )
    agg_exprs = (
        "min(first_at) AS first_at",
        "max(last_at) AS last_at",
        "min_by(first_reading, first_at) AS first_reading",
        "max_by(last_reading, last_at) AS last_reading",
        f"sum(rise + {gap_increase_expr}) AS rise",
    )
    return (
        spans.selectExpr("*", prev_reading_expr)
        .groupBy(*SERIES_KEYS, "tick")
        .agg(*map(expr, agg_exprs))
    )

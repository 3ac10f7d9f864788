"""Log dashboard reports: service log events by application, level and time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc,
    expr,
    lit,
    regexp_extract,
    regexp_substr,
    row_number,
    struct,
    when,
)

from tallyhouse.domain import ERROR_LEVELS, UNKNOWN_KEY
from tallyhouse.operators.prefilter import IdBatch
from tallyhouse.operators.ranking import top_k, with_share
from tallyhouse.operators.series import build_histogram
from tallyhouse.sources.workspace import Workspace

OTHER = "Other"

_LOAD_TAG_PATTERN = r"\A\[load_id=([0-9]{1,18})\]"
_TRANSACTION_ID_PATTERN = "(?<![A-Za-z0-9])tx[0-9]+(?![A-Za-z0-9])"


def latest_events(events: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most recent events."""
    detail_columns = ["app_name", "log_level", "message"]
    sort_order = [desc("logged_at"), *map(asc_nulls_last, detail_columns)]
    return top_k(events, sort_order, k).select("place", "logged_at", *detail_columns)


def level_share(events: DataFrame, k: int = 5) -> DataFrame:
    """Return event counts and shares for the top ``k`` log levels and an ``Other`` bucket, excluding null levels."""
    level_counts = events.filter("log_level IS NOT NULL").groupBy("log_level").count()
    top_levels = top_k(level_counts, [desc("count"), "log_level"], k).drop("count")
    grouped = _bucket_as_other(
        level_counts, top_levels, "log_level", "place", k
    ).groupBy("place", "log_level")
    return with_share(
        grouped.agg(expr("sum(count) AS event_count")), "event_count", "event_share"
    )


def application_levels(
    events: DataFrame, max_apps: int = 5, max_levels: int = 3
) -> DataFrame:
    """Count events for the top applications and their top log levels, grouping the rest of each as ``Other``."""
    app_events = events.filter("app_name IS NOT NULL")
    counts = Workspace(events.sparkSession).save(
        app_events.groupBy("app_name", "log_level").count()
    )
    sum_expr = expr("sum(count) AS count")
    top_apps = top_k(
        counts.groupBy("app_name").agg(sum_expr),
        [desc("count"), "app_name"],
        max_apps,
        "app_place",
    )
    level_counts = (
        _bucket_as_other(
            counts, top_apps.drop("count"), "app_name", "app_place", max_apps
        )
        .filter("log_level IS NOT NULL")
        .groupBy("app_place", "app_name", "log_level")
        .agg(sum_expr)
    )
    level_rank = row_number().over(
        Window.partitionBy("app_place").orderBy(desc("count"), "log_level")
    )
    ranked_df = level_counts.select(
        "app_place", "log_level", level_rank.alias("level_place")
    )
    top_levels = ranked_df.filter(col("level_place") <= max_levels)
    return (
        _bucket_as_other(
            level_counts, top_levels, "log_level", "level_place", max_levels
        )
        .groupBy("app_place", "level_place", "app_name", "log_level")
        .agg(expr("sum(count) AS event_count"))
    )


def events_over_time(
    events: DataFrame, bucket_width: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count events per time bucket, including empty buckets."""
    return build_histogram(events, "logged_at", bucket_width, "event_count")


def load_trace(
    events: DataFrame, transactions: DataFrame, loads: DataFrame
) -> DataFrame:
    """Summarize logs per load: event and error counts, first and last event times, and the latest error.

    Each event is attributed to the load in its leading ``[load_id=N]`` tag, falling back to the load that stored the
    first transaction in its message, then to load -1. Events are deduplicated and pre-aggregated by the extracted IDs
    before any join, and only the referenced transactions are shuffled.
    """
    load_id = regexp_extract("message", _LOAD_TAG_PATTERN, 1).try_cast("bigint")
    transaction_id = when(
        load_id.isNull(), regexp_substr("message", lit(_TRANSACTION_ID_PATTERN))
    )
    is_error = col("log_level").isin(*ERROR_LEVELS)
    measures = {
        "event_count": (F.sum, lit(1)),
        "error_count": (F.sum, when(is_error, 1).otherwise(0)),
        "first_event_at": (F.min, col("logged_at")),
        "last_event_at": (F.max, col("logged_at")),
        "last_error": (F.max, when(is_error, struct("logged_at", "message"))),
    }
    grouped = events.distinct().groupBy(
        load_id.alias("load_id"), transaction_id.alias("transaction_id")
    )
    stats = grouped.agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in measures.items())
    )
    stats = IdBatch.saved(stats, Workspace(events.sparkSession))

    load_lookup = stats.candidates_in(transactions.select("transaction_id", "load_id"))
    joined_df = (
        stats.rows.filter("transaction_id IS NOT NULL")
        .drop("load_id")
        .join(load_lookup, "transaction_id", "left")
    )
    return (
        joined_df.unionByName(stats.rows.filter("transaction_id IS NULL"))
        .fillna({"load_id": UNKNOWN_KEY})
        .groupBy("load_id")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
        .withColumn("last_error", col("last_error.message"))
        .join(loads, "load_id", "left")
        .select("load_id", "process_status", *measures)
    )


def _bucket_as_other(
    counts: DataFrame, top_k_df: DataFrame, label_column: str, rank_column: str, k: int
) -> DataFrame:
    """Join ranks from ``top_k_df``, assigning unmatched rows the label ``Other`` and rank ``k + 1``."""
    join_keys = [column for column in top_k_df.columns if column != rank_column]
    return counts.join(broadcast(top_k_df), join_keys, "left").withColumns(
        {
            label_column: expr(f"if({rank_column} IS NULL, '{OTHER}', {label_column})"),
            rank_column: expr(f"coalesce({rank_column}, {k + 1})"),
        }
    )

"""Message broker dashboard reports: CPU, garbage collection, throughput and partition health."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyhouse.functions.dates import to_microseconds
from tallyhouse.operators.counters import compute_counter_rates, get_latest_readings

# Job and metric names under which the brokers export their counters.
BROKER_JOB = "kafka"
CPU_SECONDS = "process_cpu_seconds_total"
GC_SECONDS = "jvm_gc_collection_seconds_sum"
TOPIC_METRICS = {
    "messages_in": "kafka_server_brokertopicmetrics_messagesin_total",
    "bytes_in": "kafka_server_brokertopicmetrics_bytesin_total",
    "bytes_out": "kafka_server_brokertopicmetrics_bytesout_total",
}

RATE_WINDOW = timedelta(minutes=5)


def cpu_rate(samples: DataFrame, window: timedelta = timedelta(minutes=1)) -> DataFrame:
    """Compute each broker's CPU usage in cores at one-minute intervals."""
    return _compute_rate_per_broker(samples, CPU_SECONDS, window, "cpu_rate")


def gc_time_rate(samples: DataFrame, window: timedelta = RATE_WINDOW) -> DataFrame:
    """Compute the fraction of time each broker spent in garbage collection, summed across collectors."""
    return _compute_rate_per_broker(samples, GC_SECONDS, window, "gc_rate")


def topic_throughput(samples: DataFrame, window: timedelta = RATE_WINDOW) -> DataFrame:
    """Compute messages and bytes per second for each topic, summed across brokers."""
    agg_exprs = (
        expr(f"sum(if(metric = '{metric}', rate, NULL)) AS {name}")
        for name, metric in TOPIC_METRICS.items()
    )
    return (
        compute_counter_rates(
            _filter_topic_metrics(samples, *TOPIC_METRICS.values()), window
        )
        .groupBy("topic", "eval_time")
        .agg(*agg_exprs)
    )


def messages_per_minute(
    samples: DataFrame, window: timedelta = RATE_WINDOW
) -> DataFrame:
    """Compute incoming messages per minute for each topic, averaged across brokers that have a rate."""
    rates = compute_counter_rates(
        _filter_topic_metrics(samples, TOPIC_METRICS["messages_in"]), window
    )
    agg_exprs = expr("count(*) AS series_count"), expr(
        "60 * avg(rate) AS messages_per_minute"
    )
    return rates.groupBy("topic", "eval_time").agg(*agg_exprs)


def latest_message_total(samples: DataFrame) -> DataFrame:
    """Sum the brokers' latest message counter readings per topic."""
    agg_exprs = (
        "sum(reading) AS total_messages",
        "count(*) AS series_count",
        "max(sampled_at) AS last_sampled_at",
    )
    latest_readings = get_latest_readings(
        _filter_topic_metrics(samples, TOPIC_METRICS["messages_in"])
    )
    return latest_readings.groupBy("topic").agg(*map(expr, agg_exprs))


def partition_health(
    decoded_messages: DataFrame, max_delay: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count missing offsets and total, invalid, late and early messages per topic partition.

    A message is late if it reached the broker more than ``max_delay`` after its transaction time, and early if it
    arrived before its transaction time. Both affect incremental refreshes: late messages fall below the high-water
    mark, and early messages advance it.
    """
    agg_exprs = (
        "count(*) AS messages",
        "max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets",
        "count_if(NOT is_valid) AS invalid_messages",
        f"count_if(unix_micros(broker_time) - unix_micros(tx_time) > {to_microseconds(max_delay)}) AS late_messages",
        "count_if(tx_time > broker_time) AS early_messages",
        "max(broker_time) AS last_arrival",
    )
    return decoded_messages.groupBy("topic", "partition_id").agg(*map(expr, agg_exprs))


def _filter_broker_metrics(samples: DataFrame, *metrics: str) -> DataFrame:
    return samples.filter(
        (col("job_name") == BROKER_JOB) & col("metric").isin(*metrics)
    )


def _filter_topic_metrics(samples: DataFrame, *metrics: str) -> DataFrame:
    return _filter_broker_metrics(samples, *metrics).filter("topic != ''")


def _compute_rate_per_broker(
    samples: DataFrame, metric: str, window: timedelta, output_column: str
) -> DataFrame:
    rates = compute_counter_rates(_filter_broker_metrics(samples, metric), window)
    return rates.groupBy("instance_name", "eval_time").agg(
        F.sum("rate").alias(output_column)
    )

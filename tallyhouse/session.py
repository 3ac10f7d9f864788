"""Spark session setup and the configuration that the jobs rely on."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Spark pushes down IN lists of up to this size as a chain of equality predicates, which Parquet evaluates recursively.
MAX_PUSHED_VALUES = 256

# Defaults, applied unless the session already sets them.
PREFERRED_SETTINGS = {
    # The default timestamp encoding has no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_PUSHED_VALUES),
    # One account may appear in a third of all transactions, so split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Listing a single daily partition is too cheap to justify its own task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Streaming state is never evicted, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Static settings that can only be set when the session is created.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression costs more than planning most reports.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams rerun the same plans on every flush. A cache that fits them all means each is compiled only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide a hot key from skew detection.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, the launcher's setting applies."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the default settings to an existing session and set its time zone to UTC, which all dates assume."""
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in PREFERRED_SETTINGS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return spark


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs concurrently to make use of idle cores, and return their results in order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

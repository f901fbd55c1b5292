"""SparkSession factory with the default configuration that the jobs expect."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Sums must fail on 64-bit overflow instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Lets a task write valid and rejected rows concurrently, without sorting by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Listing a month or two of daily files on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # Streams have no watermark, so state grows with the number of keys and must be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or micro-batch compiles more plans than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "forecourt", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master is set by ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=DEFAULT_SPARK_CONF | dict(settings or {}))
        .getOrCreate()
    )

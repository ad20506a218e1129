"""Spark session configuration."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Hourly series compress to a few bytes per row. A default 128 MB split would expand to gigabytes to sort,
    # and even a few megabytes of input or shuffle data are worth splitting across several tasks.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Without this, the optimizer would underestimate table sizes and broadcast millions of rows.
    "spark.sql.sources.fileCompressionFactor": "12",
    # The default INT96 has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let a task write to several partitions concurrently instead of first sorting its rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "128",
    # Let adaptive query execution resize the partitions of cached batches too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply the ``DEFAULT_SPARK_CONF`` settings that are not already set. None of them affects query results."""
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it comes from ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("skyledger")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(conf or {}))
    )
    if master:
        builder = builder.master(master)
    return apply_default_conf(builder.getOrCreate())

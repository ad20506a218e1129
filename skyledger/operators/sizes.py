"""DataFrame size estimation. Estimates only select between equivalent plans and never affect results."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 128 << 20
MAX_BROADCAST_ROWS = 1_000_000
# Expected sample size for a key with exactly ``limit`` rows. 100 gives a relative error of about 10%.
SAMPLED_AT_LIMIT = 100
# A task can sort this many hourly rows in under 200 MB, without spilling to disk.
ROWS_PER_RANGE = 1_000_000


def estimate_uncompressed_bytes(rows: DataFrame) -> int:
    """Return the optimizer's file-based estimate of the uncompressed size of ``rows``, without reading data."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_stored_bytes(table: DataFrame) -> int:
    """Estimate a table's size on disk."""
    return int(
        estimate_uncompressed_bytes(table)
        / float(table.sparkSession.conf.get("spark.sql.sources.fileCompressionFactor"))
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` may be broadcast. Nothing may if ``spark.sql.autoBroadcastJoinThreshold`` is -1.

    Whatever is within that threshold fits. Sparing the hourly rows a shuffle is worth a larger broadcast, up to
    ``MAX_BROADCAST_BYTES``, but then a count of its rows and of their bytes as text has to confirm the estimate.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if threshold < 0:
        return False
    estimated_bytes = estimate_uncompressed_bytes(rows)
    if not threshold < estimated_bytes <= MAX_BROADCAST_BYTES:
        return estimated_bytes <= threshold
    row_count, measured_bytes = rows.agg(
        F.count("*"), F.sum(F.octet_length(F.struct("*").cast("string")))
    ).first()
    return (
        row_count <= MAX_BROADCAST_ROWS and (measured_bytes or 0) <= MAX_BROADCAST_BYTES
    )


def estimate_key_counts(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the sampled keys with their estimated row counts in a ``rows`` column.

    Estimates, and sums of estimates, are reliable at ``limit`` rows or more.
    """
    fraction = min(1.0, SAMPLED_AT_LIMIT / limit)
    sample = rows.select(*keys).sample(fraction, seed=0)
    return sample.groupBy(*keys).agg((F.count("*") / fraction).alias("rows"))


def find_frequent_keys(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the keys estimated by sampling to exceed ``limit`` rows, with the estimate in a ``rows`` column."""
    return estimate_key_counts(rows, keys, limit).filter(F.col("rows") > limit)


def estimate_partition_count(spark: SparkSession, row_count: float) -> int | None:
    """Return the partition count needed to sort ``row_count`` rows in memory, or None if the session default suffices.

    Adaptive query execution coalesces small range partitions but never splits large ones, so the partition
    count must scale with the row count.
    """
    num_partitions = math.ceil(row_count / ROWS_PER_RANGE)
    return (
        num_partitions
        if num_partitions
        > spark._jsparkSession.sessionState().conf().numShufflePartitions()
        else None
    )


def repartition_by_range(
    rows: DataFrame, num_partitions: int | None, *order: Column | str
) -> DataFrame:
    """Range-partition ``rows`` by ``order``, using the session default if ``num_partitions`` is None."""
    return (
        rows.repartitionByRange(num_partitions, *order)
        if num_partitions
        else rows.repartitionByRange(*order)
    )

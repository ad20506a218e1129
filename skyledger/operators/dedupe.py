"""Skew-aware deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, month_start, time_bucket, utc_day
from skyledger.operators.joins import join_lookup
from skyledger.operators.reuse import materialise
from skyledger.operators.sizes import (
    estimate_uncompressed_bytes,
    repartition_by_range,
    estimate_partition_count,
    estimate_key_counts,
)
from skyledger.operators.skew import crowded_keys

# Below this uncompressed size, a second shuffle is cheaper than the sampling needed to avoid it.
LARGE_INPUT_BYTES = 8 << 30
TIME_BUCKET_LENGTH = 32 * DAY
# A series is hot if any of its time buckets exceeds this row count.
ROWS_PER_TASK = 1_000_000
MAX_HOT_SERIES = 1000


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in a new column ``place``.

    Spark applies the limit on both sides of the shuffle, so each task shuffles at most ``n`` rows per
    group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def deduplicate(
    rows: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by the ``precedence`` columns descending with nulls last."""
    return top_n_per_group(
        rows, keys, [F.desc_nulls_last(name) for name in precedence], 1
    ).drop("place")


def keep_greatest_per_instant(
    rows: DataFrame, series: str, time: str, precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by series and timestamp, choosing a strategy based on the estimated size of ``rows``."""
    if estimate_uncompressed_bytes(rows) < LARGE_INPUT_BYTES:
        return deduplicate(rows, [series, time], precedence)
    return deduplicate_by_time_bucket(rows, series, time, precedence)


def deduplicate_by_time_bucket(
    rows: DataFrame,
    series: str,
    time: str,
    precedence: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Deduplicate by series and timestamp, partitioning by series and roughly month-long time bucket.

    Shuffling by timestamp scatters a series across all partitions. With thousands of partitions, a downstream
    daily or monthly aggregation cannot combine rows map-side and shuffles them all again. With time buckets,
    it shuffles only partial aggregates.

    Hot series, reloaded so often that a bucket exceeds ``rows_per_task``, are first deduplicated in a shuffle by
    timestamp. If there are too many hot series, the whole input falls back to that shuffle.
    """
    bucketed = rows.withColumn("_stretch", time_bucket(time, TIME_BUCKET_LENGTH))
    skewed_series = (
        crowded_keys(bucketed, [series, "_stretch"], rows_per_task)
        .select(series)
        .distinct()
    )
    hot_keys = [row[series] for row in skewed_series.take(MAX_HOT_SERIES + 1)]
    if len(hot_keys) > MAX_HOT_SERIES or None in hot_keys:
        return deduplicate(rows, [series, time], precedence)
    if hot_keys:
        is_hot = F.col(series).isNotNull() & F.col(series).isin(hot_keys)
        deduplicated = deduplicate(bucketed.filter(is_hot), [series, time], precedence)
        bucketed = bucketed.filter(~is_hot).unionByName(deduplicated)
    partitioned = bucketed.repartition(series, "_stretch")
    return deduplicate(partitioned, [series, "_stretch", time], precedence).drop(
        "_stretch"
    )


def is_skewed(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key has more than ``ROWS_PER_TASK`` rows."""
    return not crowded_keys(rows, keys, ROWS_PER_TASK).isEmpty()


def plan_range_partitions(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[int | None, bool]:
    """Estimate the partition count for ``rows`` and whether any key is skewed, using a single sample."""
    total_rows, max_key_rows = (
        estimate_key_counts(rows, keys, ROWS_PER_TASK)
        .agg(F.sum("rows"), F.max("rows"))
        .first()
    )
    return (
        estimate_partition_count(rows.sparkSession, total_rows or 0),
        (max_key_rows or 0) > ROWS_PER_TASK,
    )


def deduplicate_by_range(
    rows: DataFrame,
    period: Column,
    keys: Sequence[str],
    precedence: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by ``keys`` and ``value_cols``, range-partitioning the result by ``period`` and ``keys``.

    ``period`` must be derived from the keys. Adjacent rows are co-located, so they compress well and can be written
    by period without another shuffle. The partition count scales with the row count. If a key is skewed,
    duplicates are dropped in a separate shuffle.
    """
    num_partitions, has_skew = plan_range_partitions(rows, keys)
    if has_skew:
        deduplicated = deduplicate(rows, [*keys, *value_cols], precedence)
        return repartition_by_range(
            deduplicated, num_partitions, period, *keys, *value_cols
        ).sortWithinPartitions(*keys)
    partitioned = repartition_by_range(
        rows.withColumn("_period", period), num_partitions, "_period", *keys
    )
    return deduplicate(partitioned, [*keys, *value_cols, "_period"], precedence).drop(
        "_period"
    )


def keep_greatest_by_month(
    rows: DataFrame, series: str, time: str, precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by series and timestamp, range-partitioning the result by UTC month and series."""
    return deduplicate_by_range(rows, month_start(time), [series, time], precedence)


def keep_greatest_by_day(
    rows: DataFrame, series: str, time: str, precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate by series and timestamp, with a partitioning that a group-by on series and UTC day can reuse.

    If any (series, day) key is skewed, duplicates are dropped in a separate shuffle.
    """
    day = utc_day(time)
    if is_skewed(rows.withColumn("_day", day), [series, "_day"]):
        return keep_greatest_per_instant(rows, series, time, precedence)
    partitioned = rows.repartition(series, day).withColumn("_day", day)
    return deduplicate(partitioned, [series, "_day", time], precedence).drop("_day")


def find_duplicates(rows: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """Return the rows that duplicate a lower-id row on ``keys``, with the group's minimum id as ``original_id``.

    The minimum ids are aggregated and joined back, so a large duplicate group is never shuffled to a single task.
    """
    groups = rows.groupBy(*keys).agg(
        F.min(id_col).alias("original_id"), F.count("*").alias("members")
    )
    originals = materialise(
        groups.filter(F.col("members") > 1).drop("members"), "originals"
    )
    return join_lookup(rows, originals, keys, spread_by=id_col).filter(
        F.col(id_col) != F.col("original_id")
    )

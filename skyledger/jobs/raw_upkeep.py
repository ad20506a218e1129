"""Raw table maintenance: outlier deletion, range reloads and compaction."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, SECOND, elapsed_micros, time_bucket, utc_year
from skyledger.functions.values import floor_div, nan_to_null
from skyledger.jobs.backfill import SERIES_REJECTS
from skyledger.operators.dedupe import deduplicate_by_range
from skyledger.operators.reuse import cached, materialised
from skyledger.operators.sizes import fits_broadcast, estimate_stored_bytes
from skyledger.plans.progress import invalidate_watermarks
from skyledger.plans.staging import DEFAULT_RULES, StagingRules, get_staging_rules
from skyledger.plans.tables import RAW
from skyledger.quality.profile import summarise_completeness, rank_temperatures
from skyledger.schemas import (
    ARCHIVE_SERIES,
    HOUR_KEY,
    MEASURES,
    WEATHER_DATA,
    Table,
    doubles,
)
from skyledger.sources.landed import read_input
from skyledger.sources.series import (
    explode_series,
    filter_valid_hourly_series,
    filter_invalid_series,
)
from skyledger.warehouse.layout import RowDistribution, PartitionLayout
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

log = logging.getLogger(__name__)

# Each bitmask is a long with one bit per day.
DAYS_PER_BITMASK = 64

QUALITY_CHECKS = Table(
    "raw_quality_checks",
    {
        "stage": "string",
        **dict.fromkeys(
            ["total_records", "valid_temperature", "valid_rain", "valid_snowfall"],
            "bigint",
        ),
        **doubles(["min_temperature", "max_temperature"]),
    },
    "The raw table's completeness and extremes before and after the latest cleaning.",
)


def delete_outliers(target: Target, rules: StagingRules = DEFAULT_RULES) -> None:
    """Delete rows whose temperature is out of bounds, keeping rows with a missing temperature.

    Only periods that contain an outlier are rewritten, and their rows are streamed from file to file.
    """
    periods = target.periods_of(RAW, target.read(RAW).filter(rules.outlier))
    if not periods:
        return
    if rules != get_staging_rules(target):
        invalidate_watermarks(target)
    target.replace_periods(
        RAW,
        periods,
        target.read(RAW, periods).filter(~F.expr(rules.outlier)),
        RowDistribution.PARTITION,
    )


def check_and_clean(target: Target, rules: StagingRules = DEFAULT_RULES) -> DataFrame:
    """Profile the raw table, log its highest temperatures, delete the outliers and profile it again.

    Returns the ``raw_quality_checks`` table with the stages ``'before'`` and ``'after'``.
    """
    target.replace(
        QUALITY_CHECKS,
        summarise_completeness(target.read(RAW)).withColumn("stage", F.lit("before")),
    )
    highest_readings = rank_temperatures(target.read(RAW), "highest").collect()
    log.info(
        "highest temperatures before cleaning: %s",
        [row.temperature_2m for row in highest_readings],
    )
    delete_outliers(target, rules)
    target.append(
        QUALITY_CHECKS,
        summarise_completeness(target.read(RAW)).withColumn("stage", F.lit("after")),
    )
    return target.read(QUALITY_CHECKS)


def reload_ranges(target: Target, series_df: DataFrame) -> None:
    """Overwrite the raw rows in the time ranges of the valid hourly series with the rows from those series.

    Invalid series are quarantined first and delete nothing. The delete and insert are applied together, and
    only periods that overlap a series are rewritten.
    """
    target.replace(SERIES_REJECTS, filter_invalid_series(series_df))
    valid_df = filter_valid_hourly_series(series_df)
    with cached(_split_ranges_by_day(valid_df)) as ranges_df, materialised(
        _build_day_bitmasks(ranges_df), "day_masks"
    ) as masks_df:
        periods = target.periods_of(
            RAW, ranges_df.withColumnRenamed("covered_from", "date")
        )
        if not periods:
            return
        retained_df = _exclude_covered_rows(
            target.read(RAW, periods), ranges_df, masks_df
        )
        reloaded_df = retained_df.unionByName(
            explode_series(valid_df), allowMissingColumns=True
        )
        invalidate_watermarks(target)
        target.replace_periods(RAW, periods, reloaded_df, RowDistribution.SERIES)


def _exclude_covered_rows(
    existing_df: DataFrame, ranges_df: DataFrame, masks_df: DataFrame
) -> DataFrame:
    """Return the rows outside the ranges produced by ``_split_ranges_by_day``.

    If ``masks_df`` can be broadcast, only partially covered days are anti-joined. All other rows are filtered
    without a shuffle.
    """

    def anti_join_ranges(df: DataFrame) -> DataFrame:
        is_covered = (
            (F.col("location_id") == F.col("covered_id"))
            & (time_bucket("date", DAY) == F.col("day_number"))
            & (F.col("date") >= F.col("covered_from"))
            & (F.col("date") < F.col("covered_until"))
        )
        return df.join(
            ranges_df.withColumnRenamed("location_id", "covered_id"), is_covered, "anti"
        )

    if not fits_broadcast(masks_df):
        return anti_join_ranges(existing_df)
    day = time_bucket("date", DAY)
    keyed_df = existing_df.withColumn("mask_number", floor_div(day, DAYS_PER_BITMASK))
    joined_df = keyed_df.join(
        F.broadcast(masks_df), ["location_id", "mask_number"], "left"
    )
    has_overlap, fully_covered = (
        F.getbit(mask, F.pmod(day, DAYS_PER_BITMASK).cast("int")).eqNullSafe(1)
        for mask in ("any", "whole")
    )
    return (
        joined_df.filter(~has_overlap)
        .unionByName(anti_join_ranges(joined_df.filter(has_overlap & ~fully_covered)))
        .select(*existing_df.columns)
    )


def _build_day_bitmasks(ranges_df: DataFrame) -> DataFrame:
    """Build bitmasks per location and bucket of days: ``any`` flags overlapped days, ``whole`` fully covered ones."""
    day_bit = F.expr(f"shiftleft(1L, int(pmod(day_number, {DAYS_PER_BITMASK})))")
    full_day_bit = F.when(
        elapsed_micros("covered_from", "covered_until") == DAY, day_bit
    )
    grouped = ranges_df.groupBy(
        "location_id",
        floor_div(F.col("day_number"), DAYS_PER_BITMASK).alias("mask_number"),
    )
    return grouped.agg(
        F.bit_or(day_bit).alias("any"), F.bit_or(full_day_bit).alias("whole")
    )


def _split_ranges_by_day(series_df: DataFrame) -> DataFrame:
    """Split the series' time ranges at midnight, so each row joins only against the distinct ranges for its day."""
    start = F.col("start_s")
    end = F.col("end_s")
    seconds_per_day = DAY // SECOND
    days = F.sequence(
        floor_div(start, seconds_per_day), floor_div(end - 1, seconds_per_day)
    )
    day_start = F.col("day_number") * seconds_per_day
    return (
        series_df.filter(end > start)
        .select("location_id", start, end, F.explode(days).alias("day_number"))
        .select(
            "location_id",
            "day_number",
            F.timestamp_seconds(F.greatest(start, day_start)).alias("covered_from"),
            F.timestamp_seconds(F.least(end, day_start + seconds_per_day)).alias(
                "covered_until"
            ),
        )
        .distinct()
    )


def reload_balance(
    before_df: DataFrame, inserted_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Reconcile a reload's row counts per location and report the mean plausible temperature after it."""
    temperature = F.when(
        F.expr(DEFAULT_RULES.plausible), F.col("temperature_2m")
    ).alias("temperature")
    tagged_dfs = [
        before_df.select("location_id", F.lit(0).alias("part")),
        inserted_df.select("location_id", F.lit(1).alias("part")),
        after_df.select("location_id", F.lit(2).alias("part"), temperature),
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    rows_before, rows_inserted, rows_after = (
        F.count_if(F.col("part") == part) for part in range(3)
    )
    return combined_df.groupBy("location_id").agg(
        rows_before.alias("rows_before"),
        (rows_before + rows_inserted - rows_after).alias("rows_deleted"),
        rows_inserted.alias("rows_inserted"),
        rows_after.alias("rows_after"),
        F.avg("temperature").alias("avg_temperature"),
    )


def compact_raw(target: Target, grain: str = "year") -> int:
    """Compact the raw table, converting NaN to null and dropping exact duplicates; return its row count.

    The table is written as large files, partitioned by ``grain``. The existing table is unchanged until the
    rewrite completes.
    """
    raw_df = target.read(RAW)
    cleaned_df = raw_df.withColumns({name: nan_to_null(name) for name in MEASURES})
    layout = PartitionLayout.by(grain, estimate_stored_bytes(raw_df))
    lineage_cols = [name for name in RAW.optional if name in raw_df.columns]
    deduplicated_df = deduplicate_by_range(
        cleaned_df,
        layout.period("date"),
        [*HOUR_KEY, "ingested_at"],
        lineage_cols,
        MEASURES,
    )
    return target.replace(
        RAW, deduplicated_df, layout, grouping=RowDistribution.PARTITION
    )


def compaction_balance(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count rows before and after compaction, and locations and loads after it, per UTC year (0 for null dates)."""
    year = F.coalesce(utc_year("date"), F.lit(0)).alias("year")
    load_counts_df = after_df.groupBy(year, "location_id", "ingested_at").count()
    after_counts_df = load_counts_df.groupBy("year").agg(
        F.sum("count").alias("rows_after"),
        F.count_distinct("location_id").alias("location_count"),
        F.count("*").alias("loads"),
    )
    return (
        before_df.groupBy(year)
        .agg(F.count("*").alias("rows_before"))
        .join(after_counts_df, "year", "left")
    )


def raw_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a sandbox copy of the raw table and return the quality checks from before and after."""
    return check_and_clean(create_sandbox(spark, data_dir, copy=(RAW,)))


def range_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the landed ranges into a sandbox copy of the raw table and return the ``reload_balance`` result."""
    target = create_sandbox(spark, data_dir, copy=(RAW,))
    series_df = read_input(spark, data_dir, ARCHIVE_SERIES)
    reload_ranges(target, series_df)
    inserted_df = explode_series(filter_valid_hourly_series(series_df), MEASURES[:1])
    return reload_balance(
        read_input(spark, data_dir, WEATHER_DATA), inserted_df, target.read(RAW)
    )


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a sandbox copy of the raw table and return the ``compaction_balance`` result."""
    target = create_sandbox(spark, data_dir, copy=(RAW,))
    compact_raw(target)
    return compaction_balance(
        read_input(spark, data_dir, WEATHER_DATA), target.read(RAW)
    )

"""Maintain frost periods incrementally, extending and merging them as late data arrives.

Deduplicated frost hours are stored in a table. Each batch recomputes only the periods that overlap the days
around its own rows, so its cost scales with its row count rather than the time range it spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, day_start, elapsed_micros, utc_day
from skyledger.operators.reuse import cached, materialised
from skyledger.operators.timeblocks import TimeBlocks
from skyledger.plans.staging import DEFAULT_RULES
from skyledger.schemas import HOUR_COLUMNS, HOUR_KEY, WEATHER_DATA, Table
from skyledger.streaming.landing import drain, read_stream, replay_history
from skyledger.warehouse.changes import upsert
from skyledger.warehouse.target import Target

MAX_GAP_HOURS = 3
# Table property holding an upper bound on period length in days. It limits the lookback for a period's start.
LONGEST_DAYS_KEY = "longest_days"

FROST_HOURS = Table(
    "frost_hours",
    HOUR_COLUMNS | {"temperature_2m": "double"},
    "The hours for which frost was ever reported, with the lowest temperature.",
    dated_by="date",
)
FROST_PERIODS = Table(
    "frost_periods",
    {
        "location_id": "bigint",
        "first_hour": "timestamp",
        "last_hour": "timestamp",
        "frost_hours": "bigint",
        "min_temperature": "double",
    },
    "The maximal periods of frost at each location.",
    dated_by="first_hour",
)


def min_temperature_per_hour(rows: DataFrame) -> DataFrame:
    """Return the minimum reported temperature for each location and hour."""
    return rows.groupBy(*HOUR_KEY).agg(F.min("temperature_2m").alias("temperature_2m"))


def frost_periods(hours: DataFrame) -> DataFrame:
    """Sessionize each location's distinct frost hours into periods, splitting on gaps over ``MAX_GAP_HOURS``."""
    blocks = TimeBlocks(hours_before=MAX_GAP_HOURS)
    within_gap = elapsed_micros(blocks.previous("date"), "date") <= MAX_GAP_HOURS * HOUR
    runs_df = blocks.runs(
        blocks.annotate(hours, continues=within_gap),
        min_temperature=(F.min, "temperature_2m"),
    )
    return runs_df.withColumnRenamed("hours", "frost_hours")


def upsert_frost(target: Target, frost_df: DataFrame) -> None:
    """Upsert new frost rows into ``frost_hours`` and recompute the affected ``frost_periods``."""
    upsert(target, FROST_HOURS, min_temperature_per_hour(frost_df), HOUR_KEY, F.least)
    if not target.exists(FROST_PERIODS):
        target.replace(FROST_PERIODS, frost_periods(target.read(FROST_HOURS)))
        target.set_property(
            FROST_PERIODS,
            LONGEST_DAYS_KEY,
            str(_max_period_days(target.read(FROST_PERIODS))),
        )
        return
    max_days = int(
        target.get_property(FROST_PERIODS, LONGEST_DAYS_KEY)
        or _max_period_days(target.read(FROST_PERIODS))
    )
    with (
        materialised(
            _find_nearby_periods(target, frost_df, max_days), "frost_replaced"
        ) as stale_df,
        materialised(
            frost_periods(_find_affected_hours(target, frost_df, stale_df)),
            "frost_periods",
        ) as recomputed_df,
    ):
        if partitions := target.periods_of(
            FROST_PERIODS, stale_df.unionByName(recomputed_df)
        ):
            target.set_property(
                FROST_PERIODS,
                LONGEST_DAYS_KEY,
                str(max(max_days, _max_period_days(recomputed_df))),
            )
            unchanged_df = target.read(FROST_PERIODS, partitions).join(
                stale_df, ["location_id", "first_hour"], "anti"
            )
            target.replace_periods(
                FROST_PERIODS, partitions, unchanged_df.unionByName(recomputed_df)
            )


def _explode_days(start: Column | str, end: Column | str) -> Column:
    return F.explode(F.sequence(utc_day(start), utc_day(end))).alias("day")


def _max_period_days(periods_df: DataFrame) -> int:
    return (
        periods_df.agg(
            F.max(F.datediff(utc_day("last_hour"), utc_day("first_hour")))
        ).first()[0]
        or 0
    )


def _find_nearby_periods(
    target: Target, frost_df: DataFrame, max_days: int
) -> DataFrame:
    """Return the stored periods that overlap any day within ``MAX_GAP_HOURS`` of a new row."""
    bounds = (
        F.timestamp_micros(F.unix_micros("date") + hours * HOUR)
        for hours in (-MAX_GAP_HOURS, MAX_GAP_HOURS)
    )
    days_df = frost_df.select("location_id", _explode_days(*bounds)).distinct()
    starts_df = days_df.select(
        "location_id",
        F.explode(F.sequence(F.date_sub("day", max_days), "day")).alias("day"),
    )
    partitions = target.periods_of(
        FROST_PERIODS, starts_df.withColumn("first_hour", day_start("day"))
    )
    period_days_df = target.read(FROST_PERIODS, partitions).select(
        "*", _explode_days("first_hour", "last_hour")
    )
    return (
        period_days_df.join(days_df, ["location_id", "day"], "semi")
        .drop("day")
        .distinct()
    )


def _find_affected_hours(
    target: Target, frost_df: DataFrame, periods_df: DataFrame
) -> DataFrame:
    """Return the stored frost hours that match a new row or fall within a period in ``periods_df``."""
    new_rows_by_day = frost_df.groupBy("location_id", utc_day("date").alias("day"))
    # Any stored hour between a day's new rows belongs to a period overlapping that day, so ``periods_df`` covers it.
    ranges_df = periods_df.select(
        "location_id",
        _explode_days("first_hour", "last_hour"),
        "first_hour",
        "last_hour",
    ).union(new_rows_by_day.agg(F.min("date"), F.max("date")))
    hours_df = target.read(
        FROST_HOURS,
        target.periods_of(FROST_HOURS, ranges_df.withColumn("date", day_start("day"))),
    )
    is_in_range = (
        (F.col("location_id") == F.col("span_location"))
        & (utc_day("date") == F.col("day"))
        & F.col("date").between(F.col("first_hour"), F.col("last_hour"))
    )
    return hours_df.join(
        ranges_df.withColumnRenamed("location_id", "span_location"), is_in_range, "semi"
    )


def follow_frost(target: Target, folder: str) -> None:
    """Update the frost periods from new raw rows. A later revision never removes a recorded frost hour."""
    frost_df = (
        read_stream(target.spark, folder, WEATHER_DATA)
        .filter(
            f"date IS NOT NULL AND {DEFAULT_RULES.plausible} AND temperature_2m < 0"
        )
        .select(*FROST_HOURS.columns)
    )

    def write_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            upsert_frost(target, batch_df)

    drain(frost_df, target, FROST_PERIODS, write_batch)


def stream_frost_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw rows in ``data_dir`` as a stream, with a restart, and return all frost periods."""
    return replay_history(spark, data_dir, follow_frost, [WEATHER_DATA]).read(
        FROST_PERIODS
    )

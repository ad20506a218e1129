"""Coverage metrics, refetch planning and interpolation for missing hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import (
    HOUR,
    elapsed_micros,
    month_start,
    time_bucket,
    utc_day,
    utc_hour,
)
from skyledger.operators.timeblocks import TimeBlocks
from skyledger.plans.staging import load_readings, get_staging_rules
from skyledger.plans.tables import STAGED_MEASURES
from skyledger.schemas import WEATHER_DATA
from skyledger.sources.landed import Inputs, read_input


def count_coverage(readings: DataFrame, *measures: str) -> DataFrame:
    """Return ``calendar_hours``, non-null measure counts and coverage per location and UTC month with readings."""
    calendar_hours = 24 * F.dayofmonth(F.last_day(utc_day("date_month")))
    monthly_groups = readings.withColumn("date_month", month_start("date")).groupBy(
        "location_id", "date_month"
    )
    return monthly_groups.agg(
        calendar_hours.alias("calendar_hours"),
        *(F.count(name).alias(f"valid_{name}") for name in measures),
        (F.count("*") / calendar_hours).alias("coverage"),
    )


def find_incomplete_ranges(hourly_rows: DataFrame) -> DataFrame:
    """Find the maximal runs of consecutive UTC days with missing hours, within each location's date range.

    ``hourly_rows`` may contain duplicate hours. It is aggregated to one row per day before any window function runs.
    """
    hour_bit = F.call_function("shiftleft", F.lit(1), utc_hour("date"))
    daily_counts = hourly_rows.groupBy("location_id", utc_day("date").alias("day")).agg(
        F.bit_count(F.bit_or(hour_bit)).alias("present")
    )
    # Gaps and islands: each day's interval includes the empty days before it, and a complete day ends the run.
    is_complete = F.col("present") == 24
    day_window = Window.partitionBy("location_id").orderBy("day")
    intervals = daily_counts.select(
        "location_id",
        F.count_if(is_complete)
        .over(day_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("run"),
        F.coalesce(F.date_add(F.lag("day").over(day_window), 1), "day").alias(
            "start_date"
        ),
        F.date_sub("day", is_complete.cast("int")).alias("end_date"),
        F.when(is_complete, 0).otherwise(F.col("present")).alias("present"),
    ).filter(F.col("start_date") <= F.col("end_date"))
    num_days = (F.datediff(F.max("end_date"), F.min("start_date")) + 1).cast("bigint")
    runs = intervals.groupBy("location_id", "run").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        num_days.alias("days"),
        (24 * num_days - F.sum("present")).alias("missing_hours"),
    )
    return runs.drop("run")


def fill_gaps(readings: DataFrame, *measures: str, max_gap_hours: int = 7) -> DataFrame:
    """Add a row for each whole hour between consecutive readings at most ``max_gap_hours`` apart.

    Added rows are flagged as ``filled``, and their measures are linearly interpolated between the two readings.
    """
    blocks = TimeBlocks(hours_after=max_gap_hours)
    with_next = blocks.annotate(
        readings,
        **{f"next_{name}": blocks.following(name) for name in ("date", *measures)},
    )
    gap_micros = elapsed_micros("date", "next_date")
    current_hour = time_bucket("date", HOUR)
    last_hour = time_bucket(F.col("next_date") - F.expr("INTERVAL 1 MICROSECOND"), HOUR)
    hours_to_fill = F.when(
        gap_micros <= max_gap_hours * HOUR, last_hour - current_hour
    ).otherwise(0)
    is_filled = F.col("step") > 0
    date = F.when(
        is_filled, F.timestamp_micros((current_hour + F.col("step")) * HOUR)
    ).otherwise(F.col("date"))

    def interpolate(name: str) -> Column:
        interpolated = F.col(name) + (F.col(f"next_{name}") - F.col(name)) * (
            elapsed_micros("date", date) / gap_micros
        )
        return F.when(is_filled, interpolated).otherwise(F.col(name)).alias(name)

    return with_next.withColumn(
        "step", F.explode(F.sequence(F.lit(0), hours_to_fill))
    ).select(
        "location_id",
        date.alias("date"),
        *map(interpolate, measures),
        is_filled.alias("filled"),
    )


def monthly_coverage(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report data completeness for the monthly summary, whose totals are understated when hours are missing."""
    return count_coverage(
        load_readings(spark, inputs, *STAGED_MEASURES), *STAGED_MEASURES
    )


def refetch_plan(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the date ranges to refetch. Any accepted raw row covers its hour, so no deduplication is needed."""
    return find_incomplete_ranges(
        read_input(spark, inputs, WEATHER_DATA).filter(
            get_staging_rules(inputs).accepted
        )
    )


def gap_interpolation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return temperature and humidity readings with short gaps interpolated."""
    return fill_gaps(
        load_readings(spark, inputs, "temperature", "humidity"),
        "temperature",
        "humidity",
    )

"""Frequency, duration and intensity of storms, snow, rain and fog per location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import (
    HOUR,
    elapsed_micros,
    month_start,
    utc_day,
    utc_year,
)
from skyledger.functions.weather import condition
from skyledger.operators.timeblocks import TimeBlocks, with_previous_time
from skyledger.plans.staging import load_readings
from skyledger.sources.landed import Inputs


def count_conditions(readings: DataFrame) -> DataFrame:
    """Return the hour count, distinct day count and share of readings per location, UTC month and condition."""
    condition_col = F.coalesce(
        condition(F.col("weather_code")), F.lit("unknown")
    ).alias("condition")
    day_bit = F.call_function("shiftleft", F.lit(1), F.dayofmonth(utc_day("date")) - 1)
    counts = readings.groupBy(
        "location_id", month_start("date").alias("date_month"), condition_col
    ).agg(
        F.count("*").alias("hours"),
        F.bit_count(F.bit_or(day_bit)).cast("bigint").alias("days"),
    )
    month_window = Window.partitionBy("location_id", "date_month")
    return counts.withColumn(
        "share", F.col("hours") / F.sum("hours").over(month_window)
    )


def find_episodes(readings: DataFrame) -> DataFrame:
    """Return runs of consecutive hours with the same non-dry condition, each with the end of the previous such run."""
    blocks = TimeBlocks(hours_before=1)
    labelled = readings.withColumn("condition", condition(F.col("weather_code")))
    is_consecutive = elapsed_micros(blocks.previous("date"), "date") == HOUR
    flagged = blocks.annotate(
        labelled,
        continues=is_consecutive & (blocks.previous("condition") == F.col("condition")),
    )
    event_readings = flagged.filter(F.col("condition") != "dry")
    runs = blocks.runs(
        event_readings, ["condition"], total_precipitation=(F.sum, "precipitation")
    )
    return with_previous_time(
        runs, ["location_id", "condition"], "last_hour", "previous_end"
    ).select(
        "location_id",
        "first_hour",
        "last_hour",
        "condition",
        "hours",
        "total_precipitation",
        "previous_end",
    )


def compute_yearly_peaks(
    readings: DataFrame, spans: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Return the peak rolling precipitation sum and its earliest end time per location, UTC year and span in hours."""
    blocks = TimeBlocks(hours_before=max(spans))
    rolling_sums = {
        f"sum_{span}": F.sum("precipitation").over(blocks.trailing(span).frame)
        for span in spans
    }

    def aggregate_peak(span: int) -> Column:
        # Round so that equal totals tie regardless of summation order. Most totals are 0 and skip rounding.
        total = F.when(F.col(f"sum_{span}") > 0, F.round(f"sum_{span}", 6)).otherwise(
            0.0
        )
        peak = F.max(
            F.struct(total.alias("total"), (-F.unix_micros("date")).alias("earliness"))
        )
        end_time = F.timestamp_micros(-peak["earliness"])
        return F.struct(
            F.lit(span).alias("span_hours"),
            peak["total"].alias("peak_total"),
            end_time.alias("peak_end"),
        )

    return (
        blocks.annotate(readings.filter(F.col("precipitation") >= 0), **rolling_sums)
        .groupBy("location_id", utc_year("date").alias("year"))
        .agg(F.array(*map(aggregate_peak, spans)).alias("peaks"))
        .select("location_id", "year", F.inline("peaks"))
    )


def condition_frequency(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the frequency of each weather condition per location and month."""
    return count_conditions(load_readings(spark, inputs, "weather_code"))


def weather_episodes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return storm, snow, rain and fog events with their duration and total precipitation."""
    return find_episodes(load_readings(spark, inputs, "weather_code", "precipitation"))


def peak_precipitation(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the annual maximum 1-, 6- and 24-hour precipitation totals, for drainage planning."""
    return compute_yearly_peaks(load_readings(spark, inputs, "precipitation"))

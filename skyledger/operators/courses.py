"""Aggregation of hourly readings into daily profile arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, time_bucket_start, utc_day, utc_hour


def build_daily_profiles(readings: DataFrame, measure: str) -> DataFrame:
    """Pivot the on-the-hour values of ``measure`` into a 24-element ``course`` array per location and UTC ``day``.

    Missing hours are null, and ``hours`` counts the non-null readings.
    """
    on_the_hour = readings.filter(F.col("date") == time_bucket_start("date", HOUR))
    hourly = on_the_hour.select(
        "location_id",
        utc_day("date").alias("day"),
        utc_hour("date").alias("hour"),
        measure,
    )
    pivot_sql = ", ".join(
        f"max(if(hour = {hour}, {measure}, NULL))" for hour in range(24)
    )
    # Repartition first: partial aggregates are larger than their input rows, so map-side aggregation would not help.
    by_day = hourly.repartition("location_id", "day").groupBy("location_id", "day")
    return by_day.agg(
        F.count(measure).alias("hours"), F.expr(f"array({pivot_sql})").alias("course")
    )

"""Summaries by local day, hour of day, month and season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import (
    HOUR,
    day_start,
    elapsed_micros,
    month_start,
    utc_day,
    utc_hour,
)
from skyledger.functions.weather import wet_fraction
from skyledger.operators.joins import join_lookup
from skyledger.operators.quantiles import quantile, with_ranks
from skyledger.plans.staging import load_readings
from skyledger.schemas import LOCATIONS
from skyledger.sources.landed import Inputs, read_input

SEASONS = ("winter", "spring", "summer", "autumn")
SEASON_PERCENTILES = (10, 50, 90)
BAND_PERCENTILES = (1, 10, 50, 90, 99)


def with_local_time(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``timezone`` and ``clock`` columns, keeping only readings with a match in ``locations``.

    ``clock`` is the timestamp shifted so that its UTC fields show local time.
    """
    with_timezone = join_lookup(
        readings, locations.select("location_id", "timezone"), ["location_id"]
    )
    return with_timezone.withColumn(
        "clock", F.from_utc_timestamp("date", F.col("timezone"))
    )


def summarise_local_days(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate readings per location and local calendar day. ``day_hours`` is 23 or 25 on DST transition days."""

    def local_day_start(day: Column) -> Column:
        return F.to_utc_timestamp(day_start(day), F.col("timezone"))

    day = F.col("local_day")
    with_local_day = with_local_time(readings, locations).withColumn(
        "local_day", utc_day("clock")
    )
    daily = with_local_day.groupBy("location_id", "local_day", "timezone").agg(
        F.count("*").alias("hours"),
        (
            elapsed_micros(local_day_start(day), local_day_start(F.date_add(day, 1)))
            / HOUR
        ).alias("day_hours"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
        F.sum("precipitation").alias("total_precipitation"),
    )
    return daily.drop("timezone")


def summarise_local_hours(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute means per location, local calendar month and local hour of day, across all years."""
    month = F.month(utc_day("clock")).alias("month")
    hour = utc_hour("clock").alias("local_hour")
    return (
        with_local_time(readings, locations)
        .groupBy("location_id", month, hour)
        .agg(
            F.count("*").alias("hours"),
            F.avg("temperature").alias("avg_temperature"),
            F.avg("humidity").alias("avg_humidity"),
            wet_fraction(F.col("precipitation")).alias("wet_share"),
        )
    )


def summarise_seasons(readings: DataFrame) -> DataFrame:
    """Compute exact percentiles, means, totals and year-over-year temperature change per location and season.

    Seasons are three UTC months each; December belongs to the winter of the next year.
    """
    shifted_date = F.add_months(utc_day("date"), 1)
    keys = ["location_id", "season_year", "quarter"]
    with_season = readings.withColumns(
        {"season_year": F.year(shifted_date), "quarter": F.quarter(shifted_date)}
    )
    metrics = {
        "hours": F.count("*"),
        "avg_temperature": F.avg("temperature"),
        **{
            f"p{percent}": quantile("temperature", percent / 100)
            for percent in SEASON_PERCENTILES
        },
        "total_precipitation": F.sum("precipitation"),
    }
    ranked = with_ranks(with_season, keys, "temperature")
    seasonal = ranked.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    prev_year_window = (
        Window.partitionBy("location_id", "quarter")
        .orderBy("season_year")
        .rangeBetween(-1, -1)
    )
    return seasonal.select(
        "location_id",
        "season_year",
        F.element_at(F.lit(list(SEASONS)), F.col("quarter")).alias("season"),
        *metrics,
        (
            F.col("avg_temperature") - F.max("avg_temperature").over(prev_year_window)
        ).alias("temperature_change"),
    )


def compute_temperature_percentiles(
    readings: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate temperature percentiles per UTC month across all locations.

    The relative rank error is at most ``1 / accuracy``.
    """
    percentiles = F.percentile_approx(
        "temperature", [percent / 100 for percent in BAND_PERCENTILES], accuracy
    )
    return readings.groupBy(month_start("date").alias("date_month")).agg(
        F.count("*").alias("hours"),
        *(
            percentiles[index].alias(f"p{percent:02}")
            for index, percent in enumerate(BAND_PERCENTILES)
        ),
    )


def local_day_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarise each location's weather by local calendar day."""
    readings = load_readings(spark, inputs, "temperature", "precipitation")
    return summarise_local_days(readings, read_input(spark, inputs, LOCATIONS))


def diurnal_profile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each location's average hour-of-day profile by month."""
    readings = load_readings(spark, inputs, "temperature", "humidity", "precipitation")
    return summarise_local_hours(readings, read_input(spark, inputs, LOCATIONS))


def seasonal_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarise each location's weather by season, with a year-over-year comparison."""
    return summarise_seasons(
        load_readings(spark, inputs, "temperature", "precipitation")
    )


def approx_temperature_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return monthly temperature percentile bands for dashboards."""
    return compute_temperature_percentiles(load_readings(spark, inputs, "temperature"))

"""Wind direction and wind chill statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import month_start
from skyledger.functions.weather import wind_chill, wind_sector
from skyledger.operators.timeblocks import TimeBlocks
from skyledger.plans.staging import load_extras, load_readings
from skyledger.schemas import HOUR_KEY
from skyledger.sources.landed import Inputs

SEVERE_CHILL_THRESHOLD = -20.0


def summarise_sectors(wind_df: DataFrame) -> DataFrame:
    """Aggregate hours, share and speeds by location and wind sector, excluding invalid speeds and directions."""
    speed = F.col("wind_speed_10m")
    direction = F.col("wind_direction_10m")
    sectors_df = (
        wind_df.filter((speed >= 0) & direction.between(0, 360))
        .groupBy("location_id", wind_sector(speed, direction).alias("sector"))
        .agg(
            F.count("*").alias("hours"),
            F.avg(speed).alias("avg_speed"),
            F.max(speed).alias("max_speed"),
        )
    )
    share = F.col("hours") / F.sum("hours").over(Window.partitionBy("location_id"))
    return sectors_df.select(
        "location_id", "sector", "hours", share.alias("share"), "avg_speed", "max_speed"
    )


def join_latest_wind(
    readings: DataFrame, wind_df: DataFrame, max_age_hours: int = 3
) -> DataFrame:
    """As-of join temperatures to the latest valid wind speed within ``max_age_hours``, dropping unmatched rows."""
    blocks = TimeBlocks(hours_before=max_age_hours)
    speeds_df = wind_df.filter(F.col("wind_speed_10m") >= 0).select(
        *HOUR_KEY, "wind_speed_10m"
    )
    union_df = readings.select(*HOUR_KEY, "temperature").unionByName(
        speeds_df, allowMissingColumns=True
    )
    latest_speed = F.last("wind_speed_10m", ignorenulls=True).over(
        blocks.between(max_age_hours, 0).frame
    )
    return (
        blocks.annotate(union_df, wind_speed_10m=latest_speed)
        .select(*union_df.columns)
        .dropna()
    )


def summarise_chill(readings: DataFrame, wind_df: DataFrame) -> DataFrame:
    """Aggregate mean and minimum wind chill and hours of severe chill by location and UTC month."""
    chill = wind_chill(F.col("temperature"), F.col("wind_speed_10m"))
    return (
        join_latest_wind(readings, wind_df)
        .withColumn("chill", chill)
        .groupBy("location_id", month_start("date").alias("date_month"))
        .agg(
            F.count("*").alias("hours"),
            F.avg("chill").alias("avg_chill"),
            F.min("chill").alias("min_chill"),
            F.count_if(F.col("chill") <= SEVERE_CHILL_THRESHOLD).alias("severe_hours"),
        )
    )


def wind_rose(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return wind frequency and speed by location and direction."""
    return summarise_sectors(
        load_extras(spark, inputs, "wind_speed_10m", "wind_direction_10m")
    )


def wind_chill_exposure(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return monthly wind chill exposure per location, using temperature and the latest known wind speed."""
    readings = load_readings(spark, inputs, "temperature")
    return summarise_chill(readings, load_extras(spark, inputs, "wind_speed_10m"))

"""Drifting snow alerts, built from snow and wind feeds that arrive independently.

Either feed can lag the other indefinitely, so a stream-stream join would need unbounded state. Instead, each
hour's maximum snowfall and wind speed are stored in a date-partitioned table. It holds two values per hour
however often that hour is reloaded, and a batch reads and rewrites only the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import (
    HOUR_COLUMNS,
    HOUR_KEY,
    WEATHER_DATA,
    WEATHER_EXTRAS,
    Table,
    doubles,
)
from skyledger.streaming.landing import drain, read_stream, replay_history
from skyledger.warehouse.changes import upsert
from skyledger.warehouse.target import Target

# Thresholds for drifting snow: snowfall in cm and wind speed in km/h.
MIN_SNOWFALL = 0.1
MIN_WIND_SPEED = 15.0
INTENSITY_COLUMNS = ("max_snowfall", "max_wind_speed")

SNOW_OR_WIND = Table(
    "snow_or_wind_hours",
    HOUR_COLUMNS | doubles(INTENSITY_COLUMNS),
    "The hours for which enough snow or enough wind was ever reported.",
    dated_by="date",
)
SNOWSTORM_ALERTS = Table(
    "snowstorm_alerts",
    SNOW_OR_WIND.columns,
    "The locations and hours with drifting snow.",
    dated_by="date",
)


def filter_snow_or_wind(raw_df: DataFrame, extras_df: DataFrame) -> DataFrame:
    """Return rows from both feeds that meet the snowfall or wind threshold. Supports batch and streaming input."""

    def filter_by_threshold(
        df: DataFrame, measure: str, threshold: float, output_col: str
    ) -> DataFrame:
        meets_threshold = (
            F.col("date").isNotNull()
            & (F.col(measure) >= threshold)
            & ~F.isnan(measure)
        )
        return df.filter(meets_threshold).select(
            *HOUR_KEY, F.col(measure).alias(output_col)
        )

    snow_df = filter_by_threshold(raw_df, "snowfall", MIN_SNOWFALL, "max_snowfall")
    wind_df = filter_by_threshold(
        extras_df, "wind_speed_10m", MIN_WIND_SPEED, "max_wind_speed"
    )
    return snow_df.unionByName(wind_df, allowMissingColumns=True)


def upsert_alerts(target: Target, readings_df: DataFrame) -> None:
    """Merge ``filter_snow_or_wind`` rows into the hourly maxima and upsert alerts where both thresholds are met."""

    def merge_max(existing: Column, incoming: Column) -> Column:
        return F.struct(
            *(
                F.greatest(existing[name], incoming[name]).alias(name)
                for name in INTENSITY_COLUMNS
            )
        )

    hourly_max_df = readings_df.groupBy(*HOUR_KEY).agg(
        *(F.max(name).alias(name) for name in INTENSITY_COLUMNS)
    )
    changed_df = upsert(target, SNOW_OR_WIND, hourly_max_df, HOUR_KEY, merge_max)
    upsert(
        target, SNOWSTORM_ALERTS, changed_df.dropna(subset=INTENSITY_COLUMNS), HOUR_KEY
    )


def follow_snowstorms(target: Target, raw_folder: str, extras_folder: str) -> None:
    """Process new rows from both feeds and upsert the resulting snowstorm alerts."""
    raw_df = read_stream(target.spark, raw_folder, WEATHER_DATA)
    extras_df = read_stream(target.spark, extras_folder, WEATHER_EXTRAS)
    drain(
        filter_snow_or_wind(raw_df, extras_df),
        target,
        SNOWSTORM_ALERTS,
        lambda batch_df: upsert_alerts(target, batch_df),
    )


def stream_snowstorm_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds in ``data_dir`` as streams, with a restart, and return all alerts."""
    return replay_history(
        spark, data_dir, follow_snowstorms, [WEATHER_DATA, WEATHER_EXTRAS]
    ).read(SNOWSTORM_ALERTS)

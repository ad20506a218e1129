"""Analog forecasting: find the historical days most similar to a given day across all locations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import utc_midnight
from skyledger.operators.courses import build_daily_profiles
from skyledger.operators.dedupe import keep_greatest_by_day
from skyledger.operators.similar import ProfileSearch
from skyledger.plans.staging import DEFAULT_RULES, load_readings
from skyledger.sources.landed import Inputs

DAY_SEARCH = ProfileSearch(length=24, limit=DEFAULT_RULES.max_temperature)


def find_analogs(
    readings: DataFrame,
    day: dt.date,
    top_k: int = 5,
    search: ProfileSearch = DAY_SEARCH,
) -> DataFrame:
    """Find the ``top_k`` nearest neighbours of each location's temperature profile on ``day``.

    Candidates are earlier profiles from any location. Results are accurate to within the tolerance of ``search``.
    """
    daily_df = build_daily_profiles(
        readings.filter(F.col("date") < utc_midnight(day + dt.timedelta(days=1))),
        "temperature",
    )
    profiles_df = daily_df.filter(F.col("hours") == 24).select(
        F.struct("location_id", "day").alias("id"),
        "course",
        (F.col("day") == day).alias("is_query"),
    )
    return search.nearest(profiles_df, top_k).select(
        "id.location_id",
        "place",
        F.col("match.location_id").alias("analog_location_id"),
        F.col("match.day").alias("analog_day"),
        "distance",
    )


def analog_days(
    spark: SparkSession, inputs: Inputs, day: dt.date = dt.date(2025, 4, 5)
) -> DataFrame:
    """Return the five closest analogs of ``day`` for each location."""
    return find_analogs(
        load_readings(spark, inputs, "temperature", choose=keep_greatest_by_day), day
    )

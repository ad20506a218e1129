"""A day-ahead temperature forecast and its backtest."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, utc_midnight
from skyledger.functions.values import clamp
from skyledger.operators.regression import fit_ridge
from skyledger.operators.timeblocks import TimeBlocks
from skyledger.plans.staging import load_readings
from skyledger.schemas import HOUR_KEY
from skyledger.sources.landed import Inputs

TRAIN_UNTIL = utc_midnight(dt.date(2024, 1, 1))
LEAD_HOURS = 24
LOOK_BACK_HOURS = 96
RIDGE_PENALTY = 50.0


def build_forecast_samples(readings: DataFrame) -> DataFrame:
    """Build ``actual``, ``baseline`` and features for each reading that has another exactly 24 hours earlier.

    Features are never null and use only the calendar or readings at least 24 hours old.
    """
    blocks = TimeBlocks(hours_before=LOOK_BACK_HOURS)
    lagged_df = blocks.annotate(
        readings,
        baseline=blocks.earlier("temperature", LEAD_HOURS),
        known_soil=blocks.earlier("soil_temperature", LEAD_HOURS),
        known_humidity=blocks.earlier("humidity", LEAD_HOURS),
        hour_before=blocks.earlier("temperature", LEAD_HOURS + 1),
        day_before=blocks.earlier("temperature", LEAD_HOURS + 24),
        last_day=blocks.between(LEAD_HOURS + 23, LEAD_HOURS).mean("temperature"),
        earlier_days=blocks.between(LOOK_BACK_HOURS - 1, LEAD_HOURS + 24).mean(
            "temperature"
        ),
    ).filter(F.col("baseline").isNotNull())
    features = (
        F.coalesce(value, F.lit(0.0)).alias(name)
        for name, value in _build_features().items()
    )
    return lagged_df.select(
        *HOUR_KEY, F.col("temperature").alias("actual"), "baseline", *features
    )


def _build_features() -> dict[str, Column]:
    baseline = F.col("baseline")
    last_day_mean = F.col("last_day")
    hourly_change = baseline - F.col("hour_before")
    year_angle = F.unix_micros("date") * (2 * math.pi / (365.25 * DAY))
    return {
        "constant": F.lit(1.0),
        "last_step": hourly_change,
        # An hourly change of more than a few degrees indicates a faulty reading.
        "spike": hourly_change - clamp(hourly_change, -3.0, 3.0),
        "daily_change": baseline - F.col("day_before"),
        "above_last_day": baseline - last_day_mean,
        "warming": last_day_mean - F.col("earlier_days"),
        "above_soil": clamp(last_day_mean - F.col("known_soil"), -30.0, 30.0),
        "dampness": clamp(F.col("known_humidity"), 0.0, 100.0) / 10 - 8,
        "level": last_day_mean,
        "season_sine": F.sin(year_angle),
        "season_cosine": F.cos(year_angle),
    }


def backtest_temperature(
    readings: DataFrame, train_until: dt.datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train on readings before ``train_until`` and forecast the rest.

    A ridge regression predicts the change from ``baseline``, the temperature 24 hours earlier. The model
    is shared across all locations, so it also covers locations not seen in training.
    """
    train_df = build_forecast_samples(readings.filter(F.col("date") < train_until))
    labelled_df = train_df.withColumn("change", F.col("actual") - F.col("baseline"))
    predicted_change = fit_ridge(
        labelled_df, list(_build_features()), "change", RIDGE_PENALTY
    )
    recent_df = readings.filter(
        F.col("date") >= train_until - dt.timedelta(hours=LOOK_BACK_HOURS)
    )
    test_df = build_forecast_samples(recent_df).filter(F.col("date") >= train_until)
    return test_df.select(
        *HOUR_KEY,
        "actual",
        "baseline",
        (F.col("baseline") + predicted_change).alias("predicted"),
    )


def temperature_forecast(
    spark: SparkSession, inputs: Inputs, train_until: dt.datetime = TRAIN_UNTIL
) -> DataFrame:
    """Backtest the day-ahead temperature forecast."""
    readings = load_readings(
        spark, inputs, "temperature", "soil_temperature", "humidity"
    )
    return backtest_temperature(readings, train_until)

"""A three-hour-ahead precipitation probability forecast and its backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.forecast.temperature import TRAIN_UNTIL
from skyledger.functions.weather import wet_fraction
from skyledger.operators.regression import BinnedFeature, fit_log_odds
from skyledger.operators.timeblocks import TimeBlocks
from skyledger.plans.staging import load_readings
from skyledger.schemas import HOUR_KEY
from skyledger.sources.landed import Inputs

LEAD_HOURS = 3
LOOK_BACK_HOURS = 9


def build_precipitation_samples(readings: DataFrame) -> DataFrame:
    """Build samples with the ``wet`` label and lag features available three hours earlier.

    Keeps only readings with non-null precipitation and another reading exactly three hours earlier.
    """
    blocks = TimeBlocks(hours_before=LOOK_BACK_HOURS)
    lagged_df = blocks.annotate(
        readings,
        known_temperature=blocks.earlier("temperature", LEAD_HOURS),
        known_amount=blocks.earlier("precipitation", LEAD_HOURS),
        known_humidity=blocks.earlier("humidity", LEAD_HOURS),
        amount_before=blocks.earlier("precipitation", LEAD_HOURS + 1),
        humidity_before=blocks.earlier("humidity", LEAD_HOURS + 1),
        wet_lately=wet_fraction(F.col("precipitation")).over(
            blocks.between(LOOK_BACK_HOURS, LEAD_HOURS + 1).frame
        ),
    )
    samples_df = lagged_df.filter(
        F.col("precipitation").isNotNull() & F.col("known_temperature").isNotNull()
    )
    return samples_df.withColumn("wet", F.col("precipitation") > 0)


def _build_features() -> list[BinnedFeature]:
    amount = F.col("known_amount")
    humidity = F.col("known_humidity")
    wet_indicator = BinnedFeature.of(amount, [0.0])
    return [
        BinnedFeature.of(amount, [0.0, 0.15, 0.35, 0.75, 1.5]),
        BinnedFeature.of(amount - F.col("amount_before"), [-0.25, -0.05, 0.05]),
        BinnedFeature.of(humidity, [65, 75, 80, 85, 90, 95]).by(wet_indicator),
        BinnedFeature.of(humidity - F.col("humidity_before"), [-3, 0, 3]),
        BinnedFeature.of("known_temperature", [-5, 5, 15]),
        BinnedFeature.of("wet_lately", [0.0, 0.99]).by(wet_indicator),
    ]


def backtest_precipitation(
    readings: DataFrame, train_until: dt.datetime = TRAIN_UNTIL
) -> DataFrame:
    """Fit a logistic model on samples before ``train_until`` and predict ``probability`` for the rest."""
    train_df = build_precipitation_samples(readings.filter(F.col("date") < train_until))
    [log_odds] = fit_log_odds(train_df, _build_features(), [F.col("wet")])
    recent_df = readings.filter(
        F.col("date") >= train_until - dt.timedelta(hours=LOOK_BACK_HOURS)
    )
    test_df = build_precipitation_samples(recent_df).filter(
        F.col("date") >= train_until
    )
    return test_df.select(
        *HOUR_KEY, "wet", (1 / (1 + F.exp(-log_odds))).alias("probability")
    )


def precipitation_forecast(
    spark: SparkSession, inputs: Inputs, train_until: dt.datetime = TRAIN_UNTIL
) -> DataFrame:
    """Backtest the three-hour-ahead precipitation forecast."""
    readings = load_readings(spark, inputs, "temperature", "humidity", "precipitation")
    return backtest_precipitation(readings, train_until)

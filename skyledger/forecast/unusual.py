"""Multivariate anomaly detection on each location's daily weather.

Days are scored by Mahalanobis distance from the location's calendar-month means, using its own covariance
matrix. This detects unusual combinations, such as heavy rain under high pressure, even when no single
measure is an outlier. Windows run over daily rows, so partition size is bounded by the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.climate.days import full_days
from skyledger.functions.times import utc_day
from skyledger.functions.values import sum_columns
from skyledger.operators.regression import solve
from skyledger.plans.staging import load_extras, load_readings
from skyledger.sources.landed import Inputs

# Prior daily standard deviation of each measure, with precipitation on the log(1 + mm) scale.
# The prior has the weight of ``PRIOR_DAYS`` days, so its influence shrinks as a location's history grows.
PRIOR_STDDEV = {
    "temperature": 3.0,
    "humidity": 8.0,
    "precipitation": 0.8,
    "wind_speed": 5.0,
    "pressure": 8.0,
}
PRIOR_DAYS = 5
MIN_EXTRA_HOURS = 12


def aggregate_daily_weather(readings: DataFrame, extras_df: DataFrame) -> DataFrame:
    """Aggregate the five measures per location and complete UTC day, summing precipitation and averaging the rest.

    Physically impossible values are excluded. Wind and pressure are null for days with fewer than
    ``MIN_EXTRA_HOURS`` valid values.
    """

    def null_if_out_of_range(name: str, low: float, high: float) -> Column:
        return F.when(F.col(name).between(low, high), F.col(name))

    def avg_with_min_count(value: Column) -> Column:
        return F.when(F.count(value) >= MIN_EXTRA_HOURS, F.avg(value))

    daily_df = full_days(
        readings,
        temperature=F.avg("temperature"),
        humidity=F.avg(null_if_out_of_range("humidity", 0, 100)),
        precipitation=F.sum(null_if_out_of_range("precipitation", 0, 500)),
    )
    daily_extras_df = extras_df.groupBy(
        "location_id", utc_day("date").alias("day")
    ).agg(
        avg_with_min_count(null_if_out_of_range("wind_speed_10m", 0, 500)).alias(
            "wind_speed"
        ),
        avg_with_min_count(null_if_out_of_range("pressure_msl", 850, 1100)).alias(
            "pressure"
        ),
    )
    return daily_df.join(daily_extras_df, ["location_id", "day"], "left").select(
        "location_id", "day", *PRIOR_STDDEV
    )


def rank_days_by_anomaly(daily_df: DataFrame) -> DataFrame:
    """Score and rank the output of ``aggregate_daily_weather`` within each location.

    ``distance`` uses the day's non-null measures. ``score`` maps it to the standard normal scale
    (Wilson and Hilferty, 1931), so days with and without wind data are comparable; scores above 3 are rare.
    ``main_cause`` is the largest contributor to the distance, and ``place`` is 1 for the most anomalous day.
    """
    measures = list(PRIOR_STDDEV)
    deviations_df = _with_deviations(daily_df).withColumn("covariance", _covariance())
    deviations_df = deviations_df.withColumn(
        "weights", solve("covariance", "departures", regular=True)
    )
    contributions = F.zip_with(
        "departures", "weights", lambda deviation, weight: deviation * weight
    )
    squared_distance = F.greatest(
        sum_columns(F.col("shares")[index] for index in range(len(measures))),
        F.lit(0.0),
    )
    measure_count = sum_columns(
        F.col(name).isNotNull().cast("int") for name in measures
    )
    variance = 2 / (9 * measure_count)
    max_position = F.array_position("shares", F.array_max("shares")).cast("int")
    scored_df = deviations_df.withColumn("shares", contributions).select(
        *daily_df.columns,
        F.sqrt(squared_distance).alias("distance"),
        (
            (F.cbrt(squared_distance / measure_count) - 1 + variance) / F.sqrt(variance)
        ).alias("score"),
        F.when(squared_distance > 0, F.element_at(F.lit(measures), max_position)).alias(
            "main_cause"
        ),
    )
    rank_window = Window.partitionBy("location_id").orderBy(
        F.round("score", 9).desc(), "day"
    )
    return scored_df.withColumn("place", F.row_number().over(rank_window))


def _with_deviations(daily_df: DataFrame) -> DataFrame:
    """Add deviations from calendar-month means (``departures``, 0 if missing) and their degrees of ``freedom``."""
    month_window = Window.partitionBy("location_id", F.month("day"))
    values = [
        F.log1p(name) if name == "precipitation" else F.col(name)
        for name in PRIOR_STDDEV
    ]
    deviations = (
        F.coalesce(value - F.avg(value).over(month_window), F.lit(0.0))
        for value in values
    )
    dof = (
        F.when(value.isNotNull(), 1 - 1 / F.count(value).over(month_window)).otherwise(
            0.0
        )
        for value in values
    )
    return daily_df.repartition("location_id").withColumns(
        {"departures": F.array(*deviations), "freedom": F.array(*dof)}
    )


def _covariance() -> Column:
    """Build the location's covariance matrix, zeroing off-diagonal entries for the day's missing measures."""
    over_clause = "OVER (PARTITION BY location_id)"

    def build_entry_sql(i: int, row_measure: str, j: int, col_measure: str) -> str:
        product_sum = (
            f"sum(departures[{min(i, j)}] * departures[{max(i, j)}]) {over_clause}"
        )
        denominator = " * ".join(
            f"sqrt(sum(freedom[{index}]) {over_clause} + {PRIOR_DAYS})"
            for index in (i, j)
        )
        if i == j:
            return f"({product_sum} + {PRIOR_DAYS * PRIOR_STDDEV[row_measure] ** 2}D) / ({denominator})"
        return f"if({row_measure} IS NULL OR {col_measure} IS NULL, 0D, {product_sum} / ({denominator}))"

    measures = list(enumerate(PRIOR_STDDEV))
    return F.expr(
        "array("
        + ", ".join(
            build_entry_sql(*row, *column) for row in measures for column in measures
        )
        + ")"
    )


def unusual_days(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank each location's complete days by anomaly score."""
    readings = load_readings(spark, inputs, "temperature", "humidity", "precipitation")
    return rank_days_by_anomaly(
        aggregate_daily_weather(
            readings, load_extras(spark, inputs, "wind_speed_10m", "pressure_msl")
        )
    )

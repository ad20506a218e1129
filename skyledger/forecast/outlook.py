"""Monthly temperature and precipitation forecasts.

Current weather has little predictive value months ahead, so forecasts use climatology. A month's estimate
is the seasonal cycle pooled across all locations, plus a location offset, plus a location-specific
calendar-month effect. The last two are shrunk towards zero, so locations with little history rely on the
pooled cycle. Prediction intervals are calibrated on the leave-one-out errors of observed months with a
similar amount of history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import day_start, utc_day
from skyledger.operators.reuse import materialise
from skyledger.plans.staging import load_readings
from skyledger.sources.landed import Inputs

# Months of data at which the location offset and the calendar-month effect are shrunk by half.
# Precipitation is shrunk more because its random variation far exceeds its variation between locations.
OFFSET_SHRINKAGE = {"temperature": 0.25, "precipitation": 12.0}
SEASONAL_SHRINKAGE = {"temperature": 2.0, "precipitation": 12.0}
# Months with fewer readings than this are down-weighted proportionally.
FULL_WEIGHT_HOURS = 72


def build_monthly_series(readings: DataFrame) -> DataFrame:
    """Compute the mean hourly ``value`` and its ``weight`` per location, UTC ``month`` and ``measure``."""
    by_month = readings.groupBy(
        "location_id", F.trunc(utc_day("date"), "month").alias("month")
    )
    measure_stats = (
        F.struct(
            F.lit(name).alias("measure"),
            F.avg(value).alias("value"),
            F.least(F.count(value) / FULL_WEIGHT_HOURS, F.lit(1.0)).alias("weight"),
        )
        for name, value in (
            ("temperature", F.col("temperature")),
            (
                "precipitation",
                F.when(F.col("precipitation") >= 0, F.col("precipitation")),
            ),
        )
    )
    return by_month.agg(F.array(*measure_stats).alias("figures")).select(
        "location_id", "month", F.inline("figures")
    )


def forecast_series(
    series_df: DataFrame,
    months_ahead: int = 12,
    coverage: float = 0.8,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Forecast the months after ``as_of`` from ``build_monthly_series`` output up to and including that month.

    ``as_of`` defaults to the latest month across all locations, so those with stale data get the same months.

    Returns one row per location, ``date_month`` and ``measure``. ``forecast`` and its ``lower`` and ``upper``
    bounds are monthly means in degrees Celsius or monthly totals in mm. ``years`` counts the years in which that
    calendar month was observed at the location. About ``coverage`` of the actual values fall within the bounds.
    """
    filtered_df = series_df.filter(F.col("month") <= as_of) if as_of else series_df
    history_df = materialise(filtered_df, "monthly_series").withColumn(
        "months_ahead", F.lit(0)
    )
    last_month = F.trunc(
        F.lit(as_of or history_df.agg(F.max("month")).first()[0]).cast("date"), "month"
    )
    future_df = (
        history_df.select("location_id", "measure")
        .distinct()
        .withColumn(
            "months_ahead", F.explode(F.sequence(F.lit(1), F.lit(months_ahead)))
        )
        .withColumn("month", F.add_months(last_month, "months_ahead"))
    )
    observed_df = history_df.dropna(subset="value")
    estimates_df = _with_estimates(
        observed_df.unionByName(future_df, allowMissingColumns=True),
        _compute_pooled_seasonality(observed_df),
    )
    bands_df = _compute_error_bands(
        estimates_df.filter(F.col("months_ahead") == 0), coverage
    )
    # Safe to broadcast: like the pooled cycle, the bands have two rows (one per measure) regardless of input size.
    forecast_df = estimates_df.filter(F.col("months_ahead") > 0).join(
        F.broadcast(bands_df), "measure"
    )

    band = F.coalesce(
        F.try_element_at("bands", "support"), F.try_element_at("bands", F.lit(-1))
    )
    estimate = F.col("estimate")
    month_hours = 24 * F.dayofmonth(F.last_day("month"))
    hourly_cols = {
        "forecast": estimate,
        "lower": F.least(estimate, estimate + band[0]),
        "upper": F.greatest(estimate, estimate + band[1]),
    }
    is_total = F.col("measure") == "precipitation"
    monthly_cols = (
        F.when(is_total, F.greatest(value, F.lit(0.0)) * month_hours)
        .otherwise(value)
        .alias(name)
        for name, value in hourly_cols.items()
    )
    return forecast_df.select(
        "location_id",
        day_start("month").alias("date_month"),
        "measure",
        "months_ahead",
        *monthly_cols,
        "years",
    )


def _compute_pooled_seasonality(observed_df: DataFrame) -> DataFrame:
    """Return one row per measure with a ``cycle`` map of calendar-month means and their ``all_year`` average."""
    weighted_mean = F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
    monthly_df = observed_df.groupBy(
        "measure", F.month("month").alias("calendar_month")
    ).agg(weighted_mean.alias("mean"))
    cycle = F.map_from_entries(F.collect_list(F.struct("calendar_month", "mean")))
    return monthly_df.groupBy("measure").agg(
        cycle.alias("cycle"), F.avg("mean").alias("all_year")
    )


def _with_estimates(monthly_df: DataFrame, pooled_df: DataFrame) -> DataFrame:
    """Add each month's leave-one-out ``estimate``, its ``years`` of history and its ``support`` level."""
    series_window = Window.partitionBy("location_id", "measure")
    month_window = Window.partitionBy("location_id", "measure", "calendar_month")
    weight = F.col("weight")
    weighted_anomaly = F.col("excess")

    def get_shrinkage(by_measure: dict[str, float]) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("measure") == name, value)
                for name, value in by_measure.items()
            )
        )

    offset = (F.sum(weighted_anomaly).over(series_window) - weighted_anomaly) / (
        F.sum(weight).over(series_window) - weight + get_shrinkage(OFFSET_SHRINKAGE)
    )
    month_weight = F.sum(weight).over(month_window) - weight
    month_effect = (
        F.sum(weighted_anomaly).over(month_window)
        - weighted_anomaly
        - month_weight * offset
    ) / (month_weight + get_shrinkage(SEASONAL_SHRINKAGE))
    has_value = F.col("value").isNotNull().cast("int")
    other_months = F.count("value").over(series_window) - has_value
    years = F.count("value").over(month_window) - has_value
    support = (
        F.when(years >= 3, 3)
        .when(years >= 1, 2)
        .when(other_months >= 1, 1)
        .otherwise(0)
    )
    return (
        monthly_df.join(F.broadcast(pooled_df), "measure")
        .withColumn("calendar_month", F.month("month"))
        .withColumn(
            "usual", F.coalesce(F.try_element_at("cycle", "calendar_month"), "all_year")
        )
        .withColumn("excess", (F.col("value") - F.col("usual")) * weight)
        .fillna(0.0, ["weight", "excess"])
        .withColumns(
            {
                "estimate": F.col("usual") + offset + month_effect,
                "years": years,
                "support": support,
            }
        )
    )


def _compute_error_bands(estimates_df: DataFrame, coverage: float) -> DataFrame:
    """Return one row per measure with a ``bands`` map from support level (-1 for all) to error quantiles."""
    quantiles = [(1 - coverage) / 2, (1 + coverage) / 2]
    exploded_df = estimates_df.withColumn(
        "support", F.explode(F.array("support", F.lit(-1)))
    )
    errors_df = exploded_df.groupBy("measure", "support").agg(
        F.percentile_approx(F.col("value") - F.col("estimate"), quantiles).alias(
            "band"
        ),
        F.count("*").alias("cases"),
    )
    reliable_df = errors_df.filter((F.col("cases") >= 20) | (F.col("support") == -1))
    bands = F.map_from_entries(F.collect_list(F.struct("support", "band")))
    return reliable_df.groupBy("measure").agg(bands.alias("bands"))


def monthly_outlook(
    spark: SparkSession, inputs: Inputs, day: dt.date | None = None
) -> DataFrame:
    """Forecast each location's mean temperature and total precipitation for the twelve months after ``day``.

    Includes 80% prediction intervals.
    """
    return forecast_series(
        build_monthly_series(
            load_readings(spark, inputs, "temperature", "precipitation")
        ),
        as_of=day,
    )

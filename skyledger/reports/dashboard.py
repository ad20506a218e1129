"""Time series, min/max indicators and scorecards for the dashboard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, time_bucket, utc_day, within_days
from skyledger.operators.ranges import aggregate_over_ranges
from skyledger.operators.totals import AggregateSpec, merge_aggregates, build_aggregates
from skyledger.plans.staging import load_readings
from skyledger.schemas import REPORT_REQUESTS
from skyledger.sources.landed import Inputs, read_input

AVERAGED_MEASURES = ("rain", "snowfall", "humidity")


def dashboard_figures(readings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Compute min, max and mean metrics per location at ``'month'``, ``'year'`` and full ``'range'`` grain.

    Readings are aggregated once, by month; the coarser grains are rolled up from the monthly sums and counts.
    """
    monthly = (
        readings.filter(within_days("date", start, end))
        .groupBy("location_id", F.trunc(utc_day("date"), "month").alias("month"))
        .agg(*build_aggregates(_aggregate_specs()))
    )
    period_starts = {
        "month": F.col("month"),
        "year": F.trunc("month", "year"),
        "range": F.lit(start),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), day.alias("period_start"))
        for grain, day in period_starts.items()
    )
    keys = ["location_id", "grain", "period_start"]
    totals = (
        monthly.select("*", F.inline(F.array(*periods)))
        .groupBy(*keys)
        .agg(*merge_aggregates(_aggregate_specs()))
    )
    return totals.select(*keys, *_metric_columns("rain", "snowfall", "humidity"))


def compute_scorecards(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute min, max and mean metrics for each request's location and UTC date range.

    Bounds are inclusive, and a null bound is open-ended.
    """
    ranges = requests.select(
        "request_id",
        "location_id",
        F.unix_date("start_date").alias("first"),
        F.unix_date("end_date").alias("last"),
    )
    totals = aggregate_over_ranges(
        readings, time_bucket("date", DAY), ranges, "location_id", _aggregate_specs()
    )
    return totals.select(
        "request_id", "location_id", *_metric_columns("humidity", "rain", "snowfall")
    )


def _aggregate_specs() -> dict[str, AggregateSpec]:
    return {
        "hours": (F.sum, F.lit(1)),
        "min_temperature": (F.min, "temperature"),
        "max_temperature": (F.max, "temperature"),
        **{f"{name}_sum": (F.sum, name) for name in AVERAGED_MEASURES},
        **{
            f"{name}_count": (F.sum, F.col(name).isNotNull().cast("int"))
            for name in AVERAGED_MEASURES
        },
    }


def _metric_columns(*measures: str) -> list[Column]:
    means = (
        F.try_divide(f"{name}_sum", f"{name}_count").alias(f"avg_{name}")
        for name in measures
    )
    return [
        F.coalesce("hours", F.lit(0)).alias("hours"),
        F.col("min_temperature"),
        F.col("max_temperature"),
        *means,
    ]


def dashboard_refresh(
    spark: SparkSession,
    inputs: Inputs,
    start: dt.date = dt.date(2016, 1, 1),
    end: dt.date = dt.date(2025, 3, 31),
) -> DataFrame:
    """Return the dashboard metrics for an inclusive UTC date range."""
    return dashboard_figures(
        load_readings(
            spark, inputs, "temperature", *AVERAGED_MEASURES, days=(start, end)
        ),
        start,
        end,
    )


def range_scorecards(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return a scorecard for each date range requested on the dashboard."""
    readings = load_readings(spark, inputs, "temperature", *AVERAGED_MEASURES)
    return compute_scorecards(readings, read_input(spark, inputs, REPORT_REQUESTS))

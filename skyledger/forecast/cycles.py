"""Per-location harmonic regression with level, trend, yearly cycle and daily cycle terms."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import (
    DAY,
    elapsed_micros,
    utc_midnight,
    utc_day,
    utc_hour,
    utc_year,
)
from skyledger.functions.values import sum_columns
from skyledger.operators.joins import join_lookup
from skyledger.operators.regression import sum_cross_products, solve
from skyledger.operators.reuse import materialise
from skyledger.plans.staging import load_readings
from skyledger.sources.landed import Inputs

ORIGIN = utc_midnight(dt.date(2020, 1, 1))
TERMS = ("constant", "years", "year_sine", "year_cosine", "day_sine", "day_cosine")
# Minimum readings and distinct UTC years, calendar months and hours of day for the terms to be identifiable.
MIN_READINGS = 500
MIN_YEARS = 3
MIN_MONTHS = 3
MIN_HOURS = 12


def fit_cycles(readings: DataFrame) -> DataFrame:
    """Fit temperature by ordinary least squares for each location with sufficient data coverage.

    Only sums of cross products are shuffled, so no task holds all of a location's readings. These sums lose
    precision when the data covers little of the year, so a second pass fits the residuals to refine the weights.
    """
    design_df = materialise(readings, "cycle_readings").withColumns(_regression_terms())
    fits_df = materialise(_solve_normal_equations(design_df), "cycle_fits")
    prediction = sum_columns(
        F.col(term) * F.col("weights")[index] for index, term in enumerate(TERMS)
    )
    residuals_df = (
        join_lookup(
            design_df, fits_df.select("location_id", "weights"), ["location_id"]
        )
        .withColumn("residual", F.col("temperature") - prediction)
        .groupBy("location_id")
        .agg(
            sum_cross_products(TERMS, ["residual"]).alias("leftover"),
            F.sum(F.col("residual") ** 2).alias("squares"),
        )
    )
    refined_df = fits_df.join(residuals_df, "location_id").withColumn(
        "correction", solve("gram", "leftover")
    )
    weights = {
        term: F.col("weights")[index] + F.col("correction")[index]
        for index, term in enumerate(TERMS)
    }
    rss_reduction = sum_columns(
        F.col("correction")[index] * F.col("leftover")[index]
        for index in range(len(TERMS))
    )
    return refined_df.select(
        "location_id",
        "hours",
        weights["constant"].alias("level"),
        (10 * weights["years"]).alias("degrees_per_decade"),
        F.hypot(weights["year_sine"], weights["year_cosine"]).alias("yearly_amplitude"),
        F.hypot(weights["day_sine"], weights["day_cosine"]).alias("daily_amplitude"),
        F.sqrt(
            F.greatest(F.col("squares") - rss_reduction, F.lit(0.0)) / F.col("hours")
        ).alias("rmse"),
    )


def _regression_terms() -> dict[str, Column]:
    micros = elapsed_micros(F.lit(ORIGIN), "date")
    years = micros / (365.25 * DAY)
    year_angle = 2 * math.pi * years
    day_angle = 2 * math.pi * F.pmod(micros, F.lit(DAY)) / DAY
    fourier_terms = [
        F.sin(year_angle),
        F.cos(year_angle),
        F.sin(day_angle),
        F.cos(day_angle),
    ]
    return dict(zip(TERMS, [F.lit(1.0), years, *fourier_terms]))


def _solve_normal_equations(design_df: DataFrame) -> DataFrame:
    """Return ``hours``, the ``gram`` matrix and fitted ``weights`` for each location with sufficient coverage."""

    def bitmask_agg(bit_position: Column) -> Column:
        return F.bit_or(F.call_function("shiftleft", F.lit(1), bit_position))

    def sum_elementwise(column: str, length: int) -> Column:
        return F.expr(
            "array("
            + ", ".join(f"sum({column}[{index}])" for index in range(length))
            + ")"
        )

    yearly_df = design_df.groupBy("location_id", utc_year("date")).agg(
        F.count("*").alias("hours"),
        bitmask_agg(F.month(utc_day("date"))).alias("month_bits"),
        bitmask_agg(utc_hour("date")).alias("hour_bits"),
        sum_cross_products(TERMS, TERMS).alias("gram"),
        sum_cross_products(TERMS, ["temperature"]).alias("moments"),
    )
    has_coverage = (
        (F.sum("hours") >= MIN_READINGS)
        & (F.count("*") >= MIN_YEARS)
        & (F.bit_count(F.bit_or("month_bits")) >= MIN_MONTHS)
        & (F.bit_count(F.bit_or("hour_bits")) >= MIN_HOURS)
    )
    totals_df = yearly_df.groupBy("location_id").agg(
        has_coverage.alias("qualifies"),
        F.sum("hours").alias("hours"),
        sum_elementwise("gram", len(TERMS) ** 2).alias("gram"),
        sum_elementwise("moments", len(TERMS)).alias("moments"),
    )
    return totals_df.filter("qualifies").select(
        "location_id", "hours", "gram", solve("gram", "moments").alias("weights")
    )


def seasonal_cycle_fit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Decompose each location's temperature into level, trend, yearly cycle and daily cycle."""
    return fit_cycles(load_readings(spark, inputs, "temperature"))

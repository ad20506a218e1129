"""Temperature anomalies and long-term trends per location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import month_start, utc_day, utc_hour, utc_year
from skyledger.functions.values import exceeds
from skyledger.operators.quantiles import quantile, with_ranks
from skyledger.plans.staging import load_readings
from skyledger.schemas import HOUR_KEY
from skyledger.sources.landed import Inputs

FLAT_SLOPE_TOLERANCE = 1e-9


def compute_monthly_means(readings: DataFrame) -> DataFrame:
    """Return the reading count and mean temperature per location and UTC month."""
    return readings.groupBy("location_id", month_start("date").alias("date_month")).agg(
        F.count("*").alias("hours"), F.avg("temperature").alias("avg_temperature")
    )


def compare_with_normals(monthly_means: DataFrame, min_years: int = 3) -> DataFrame:
    """Add the calendar month's normal (weighting years equally) and the anomaly to ``compute_monthly_means`` output."""
    month_window = Window.partitionBy("location_id", F.month(utc_day("date_month")))
    year_count = F.count("*").over(month_window)
    normal = F.when(
        year_count >= min_years, F.avg("avg_temperature").over(month_window)
    )
    return monthly_means.withColumns(
        {
            "years": year_count,
            "normal_temperature": normal,
            "anomaly": F.col("avg_temperature") - normal,
        }
    )


def detect_hourly_anomalies(
    readings: DataFrame, min_samples: int = 15, max_z_score: float = 3.0
) -> DataFrame:
    """Return z-score outliers against a baseline of readings with the same location, calendar month and UTC hour.

    Each location is split into 288 small window partitions, each growing by about 30 readings a year.
    """
    baseline_window = Window.partitionBy(
        "location_id", F.month(utc_day("date")), utc_hour("date")
    )
    temperature = F.col("temperature")
    has_variance = F.min(temperature).over(baseline_window) < F.max(temperature).over(
        baseline_window
    )
    with_baseline = readings.select(
        *HOUR_KEY,
        temperature,
        F.avg(temperature).over(baseline_window).alias("baseline_mean"),
        F.stddev_samp(temperature).over(baseline_window).alias("baseline_stddev"),
        ((F.count("*").over(baseline_window) >= min_samples) & has_variance).alias(
            "usable"
        ),
    )
    scored = with_baseline.withColumn(
        "z_score", F.try_divide(temperature - F.col("baseline_mean"), "baseline_stddev")
    )
    return scored.filter(F.col("usable") & exceeds(F.abs("z_score"), max_z_score)).drop(
        "usable"
    )


def compute_seasonal_trend(
    monthly_means: DataFrame, min_hours: int = 48, min_pairs: int = 6
) -> DataFrame:
    """Compute each location's seasonal Theil-Sen slope from ``compute_monthly_means`` output.

    This is the median of the pairwise slopes between the same calendar month in different years. The number
    of pairs is bounded by the time span (540 for a decade), regardless of how many readings a location has.
    """
    mean = F.struct(
        utc_year("date_month").alias("year"), F.col("avg_temperature").alias("degrees")
    )
    month_window = Window.partitionBy(
        "location_id", F.month(utc_day("date_month"))
    ).orderBy("date_month")
    prior_means = F.collect_list("mean").over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    slope = (F.col("mean.degrees") - F.col("earlier.degrees")) / (
        F.col("mean.year") - F.col("earlier.year")
    )
    slopes = (
        monthly_means.filter(F.col("hours") >= min_hours)
        .withColumn("mean", mean)
        .withColumn("history", prior_means)
        .withColumn("earlier", F.explode("history"))
        .select("location_id", slope.alias("slope"))
    )
    ranked = with_ranks(slopes, ["location_id"], "slope").filter(
        F.col("group_size") >= min_pairs
    )
    return ranked.groupBy("location_id").agg(
        F.count("*").alias("pairs"),
        (10 * quantile("slope", 0.5)).alias("degrees_per_decade"),
        F.count_if(F.col("slope") > FLAT_SLOPE_TOLERANCE).alias("rising"),
        F.count_if(F.col("slope") < -FLAT_SLOPE_TOLERANCE).alias("falling"),
    )


def monthly_anomalies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each month's mean temperature with the location's normal for that calendar month."""
    return compare_with_normals(
        compute_monthly_means(load_readings(spark, inputs, "temperature"))
    )


def hourly_anomalies(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return readings that are unusually warm or cold for their location, month and hour of day."""
    return detect_hourly_anomalies(load_readings(spark, inputs, "temperature"))


def warming_trend(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate each location's temperature trend, robust to seasonality, missing data and outlier months."""
    return compute_seasonal_trend(
        compute_monthly_means(load_readings(spark, inputs, "temperature"))
    )

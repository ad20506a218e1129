"""Climate indicators from daily aggregates: temperature records, weather spells and winter statistics.

Readings are first aggregated to one row per location and day, so the number of days bounds every window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import utc_day
from skyledger.plans.staging import load_readings
from skyledger.sources.landed import Inputs

MIN_READINGS_PER_DAY = 20
# Temperature thresholds are in degrees Celsius; the dry-day threshold is in mm.
HEAT_THRESHOLD = 25.0
COLD_THRESHOLD = -10.0
HEATING_BASE = 17.0
DRY_THRESHOLD = 1.0


def full_days(readings: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return ``lowest`` and ``highest`` temperature and ``extra_aggs`` per location and UTC day with enough readings."""
    daily_stats = readings.groupBy("location_id", utc_day("date").alias("day")).agg(
        F.count("*").alias("hours"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("highest"),
        *(agg_expr.alias(name) for name, agg_expr in extra_aggs.items()),
    )
    return daily_stats.filter(F.col("hours") >= MIN_READINGS_PER_DAY).drop("hours")


def find_record_breaking_days(readings: DataFrame, min_years: int = 3) -> DataFrame:
    """Return days that were hotter (``'high'``) or colder (``'low'``) than the same date in all prior years."""
    calendar_day_window = Window.partitionBy(
        "location_id", F.month("day"), F.dayofmonth("day")
    ).orderBy("day")
    prior_years_window = calendar_day_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_stats = full_days(readings).withColumns(
        {
            "earlier_years": F.count("*").over(prior_years_window),
            "record_high": F.max("highest").over(prior_years_window),
            "record_low": F.min("lowest").over(prior_years_window),
        }
    )
    record_checks = F.expr(
        "stack(2, 'high', highest, record_high, highest > record_high, 'low', lowest, record_low, lowest < record_low)"
    ).alias("kind", "temperature", "previous_record", "broken")
    eligible_days = daily_stats.filter(F.col("earlier_years") >= min_years)
    return (
        eligible_days.select("location_id", "day", record_checks, "earlier_years")
        .filter("broken")
        .drop("broken")
    )


def find_spells(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Return maximal runs of at least ``min_days`` consecutive ``'heat'``, ``'cold'`` or ``'dry'`` days."""
    daily_stats = full_days(
        readings,
        gauged=F.count("precipitation"),
        amount=F.round(F.sum("precipitation"), 6),
    )
    spell_types = F.array(
        F.when(F.col("highest") >= HEAT_THRESHOLD, "heat"),
        F.when(F.col("lowest") <= COLD_THRESHOLD, "cold"),
        F.when(
            (F.col("gauged") >= MIN_READINGS_PER_DAY)
            & (F.col("amount") < DRY_THRESHOLD),
            "dry",
        ),
    )
    # Gaps and islands: the date minus its row number is constant within a run of consecutive days.
    run_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("location_id", "kind").orderBy("day")
    )
    spell_days = (
        daily_stats.withColumn("kind", F.explode(spell_types))
        .dropna(subset="kind")
        .withColumn("run", run_id)
    )
    runs = spell_days.groupBy("location_id", "kind", "run").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("*").alias("days"),
        F.min("lowest").alias("min_temperature"),
        F.max("highest").alias("max_temperature"),
    )
    return runs.filter(F.col("days") >= min_days).drop("run")


def summarise_winters(readings: DataFrame) -> DataFrame:
    """Aggregate frost, heating and snow metrics per location and winter year (July to June)."""
    daily_stats = full_days(
        readings, mean=F.avg("temperature"), snowed=F.max("snowfall") > 0
    )
    is_frost_day = F.col("lowest") < 0
    snow_day = F.when(F.col("snowed"), F.col("day"))
    return daily_stats.groupBy(
        "location_id", F.year(F.add_months("day", 6)).alias("winter_year")
    ).agg(
        F.count("*").alias("days"),
        F.count_if(is_frost_day).alias("frost_days"),
        F.count_if(F.col("highest") < 0).alias("ice_days"),
        F.count_if(is_frost_day & (F.col("highest") > 0)).alias("freeze_thaw_days"),
        F.sum(F.greatest(HEATING_BASE - F.col("mean"), F.lit(0.0))).alias(
            "heating_degree_days"
        ),
        F.count(snow_day).alias("snow_days"),
        F.min(snow_day).alias("first_snow_day"),
        F.max(snow_day).alias("last_snow_day"),
    )


def record_days(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return days that broke a location's record high or low for that calendar day."""
    return find_record_breaking_days(load_readings(spark, inputs, "temperature"))


def weather_spells(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return heat waves, cold snaps and dry spells."""
    return find_spells(load_readings(spark, inputs, "temperature", "precipitation"))


def winter_indicators(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return cold-climate planning metrics per location and winter."""
    return summarise_winters(load_readings(spark, inputs, "temperature", "snowfall"))

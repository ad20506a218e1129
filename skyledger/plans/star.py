"""Star schema with a daily fact table and date, location and code dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import day_start, utc_day
from skyledger.operators.joins import join_lookup
from skyledger.plans.models import build_code_dimension, join_code_descriptions
from skyledger.plans.staging import clean_readings, get_staging_rules
from skyledger.plans.tables import CODE_DIMENSION, RAW
from skyledger.schemas import CODE_LOOKUP, LOCATIONS, Table
from skyledger.sources.landed import read_input
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

CALENDAR_PARTS = ("iso_year", "iso_week", "weekday", "quarter")
DATE_DIMENSION = Table(
    "dim_date",
    {"date_key": "int", "day": "date"} | dict.fromkeys(CALENDAR_PARTS, "int"),
    "Every day of the record with its ISO 8601 week and its quarter.",
)
LOCATION_DIMENSION = Table(
    "dim_location", LOCATIONS.columns, "One row per listed location."
)
DAILY_FACT = Table(
    "fact_daily_weather",
    {
        "location_id": "bigint",
        "date_key": "int",
        "day_start": "timestamp",
        "hours": "bigint",
        "avg_temperature": "double",
        "main_code": "int",
    },
    "One row per location and UTC day with readings.",
    dated_by="day_start",
)


def date_key(date_column: str) -> Column:
    """Convert a date column to an integer key in yyyyMMdd format."""
    return (
        F.year(date_column) * 10_000
        + F.month(date_column) * 100
        + F.dayofmonth(date_column)
    )


def daily_facts(readings: DataFrame, codes: DataFrame) -> DataFrame:
    """Aggregate readings to one row per location and UTC day.

    ``main_code`` is the day's most frequent code among those in ``codes``, with ties broken by the highest code.
    """
    per_code = (
        join_code_descriptions(readings, codes)
        .groupBy("location_id", utc_day("date").alias("day"), "code")
        .agg(F.count("*").alias("hours"), F.sum("temperature").alias("degrees"))
    )
    code_sort_key = F.when(F.col("code").isNotNull(), F.struct("hours", "code"))
    daily_facts = per_code.groupBy("location_id", "day").agg(
        F.max(code_sort_key)["code"].alias("main_code"),
        (F.sum("degrees") / F.sum("hours")).alias("avg_temperature"),
        F.sum("hours").alias("hours"),
    )
    return daily_facts.withColumns(
        {"date_key": date_key("day"), "day_start": day_start("day")}
    )


def generate_date_dimension(facts: DataFrame) -> DataFrame:
    """Generate one row per day in the date range of the daily facts, with its ISO 8601 week and its quarter."""
    date_range = facts.agg(
        F.sequence(utc_day(F.min("day_start")), utc_day(F.max("day_start"))).alias(
            "days"
        )
    )
    return date_range.select(F.explode("days").alias("day")).select(
        date_key("day").alias("date_key"),
        "day",
        F.extract(F.lit("YEAROFWEEK"), "day").alias("iso_year"),
        F.weekofyear("day").alias("iso_week"),
        (F.weekday("day") + 1).alias("weekday"),
        F.quarter("day").alias("quarter"),
    )


def build_star(target: Target, locations: DataFrame) -> None:
    """Rebuild the three dimensions and the daily fact table from the target's raw table and code lookup."""
    build_code_dimension(target)
    target.replace(LOCATION_DIMENSION, locations)
    readings = clean_readings(
        target.read(RAW), "temperature", "weather_code", rules=get_staging_rules(target)
    )
    target.replace(DAILY_FACT, daily_facts(readings, target.read(CODE_DIMENSION)))
    target.replace(DATE_DIMENSION, generate_date_dimension(target.read(DAILY_FACT)))


def read_star(target: Target) -> DataFrame:
    """Left join the daily facts to their dimensions, keeping rows with an unknown location or no code."""
    dimensions = {
        "date_key": target.read(DATE_DIMENSION).drop("day"),
        "location_id": target.read(LOCATION_DIMENSION).select("location_id", "area"),
        "main_code": target.read(CODE_DIMENSION).withColumnRenamed("code", "main_code"),
    }
    daily_facts = target.read(DAILY_FACT).withColumn(
        "row_hash", F.hash("location_id", "date_key")
    )
    for join_key, dimension in dimensions.items():
        daily_facts = join_lookup(
            daily_facts, dimension, [join_key], "left", spread_by="row_hash"
        )
    return daily_facts.select(
        "location_id",
        "date_key",
        *CALENDAR_PARTS,
        "area",
        "hours",
        "avg_temperature",
        "main_code",
        "description",
    )


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema in a sandbox and return the daily facts joined to their dimensions."""
    target = create_sandbox(spark, data_dir, mount=(RAW, CODE_LOOKUP))
    build_star(target, read_input(spark, data_dir, LOCATIONS))
    return read_star(target)

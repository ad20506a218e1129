"""Temperature reconciliation between the two ingestion paths: backfill and daily load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs.backfill import BACKFILL_END, BACKFILL_START, backfill_rows
from skyledger.schemas import API_RESPONSES, ARCHIVE_SERIES, HOUR_KEY
from skyledger.sources.landed import Inputs, read_input
from skyledger.sources.responses import parse_daily_responses, hourly_rows


def reconcile(backfill: DataFrame, daily: DataFrame) -> DataFrame:
    """Count the hours present in both sources or only one, per location, and compare temperatures in shared hours.

    Each source uses its most recently ingested non-null temperature for an hour, including outliers.
    """

    def select_temperatures(df: DataFrame, source: str) -> DataFrame:
        reading = F.struct("ingested_at", "temperature_2m").alias(source)
        return df.filter(F.col("temperature_2m").isNotNull()).select(*HOUR_KEY, reading)

    combined = select_temperatures(backfill, "backfill").unionByName(
        select_temperatures(daily, "daily"), allowMissingColumns=True
    )
    latest = (
        F.max(source)["temperature_2m"].alias(source)
        for source in ("backfill", "daily")
    )
    difference = F.abs(F.col("backfill") - F.col("daily"))
    hourly = combined.groupBy(*HOUR_KEY).agg(*latest)
    return hourly.groupBy("location_id").agg(
        F.count(difference).alias("shared_hours"),
        F.count_if(F.col("daily").isNull()).alias("backfill_only"),
        F.count_if(F.col("backfill").isNull()).alias("daily_only"),
        F.count_if(difference > 0).alias("differing_hours"),
        F.max(difference).alias("max_difference"),
    )


def backfill_daily_reconcile(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reconcile the landed date-range API responses with the landed daily responses."""
    backfill = backfill_rows(
        read_input(spark, inputs, ARCHIVE_SERIES), BACKFILL_START, BACKFILL_END
    )
    return reconcile(
        backfill,
        hourly_rows(parse_daily_responses(read_input(spark, inputs, API_RESPONSES))),
    )

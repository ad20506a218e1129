"""Streaming updates to the cleaned hourly table and the monthly summary.

Backfills arrive years late and may update any hour, so no watermark is used. Readings are stored in a
time-partitioned table instead of streaming state, and each micro-batch rewrites only the affected partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs.daily import store_responses
from skyledger.jobs.incremental import read_months, affected_months
from skyledger.operators.dedupe import keep_greatest_by_month
from skyledger.operators.reuse import cached
from skyledger.plans.models import summarise_months
from skyledger.plans.staging import PRECEDENCE, clean_readings, get_staging_rules
from skyledger.plans.tables import MONTH_KEY, MONTHLY, RAW_NAMES
from skyledger.schemas import (
    API_RESPONSES,
    HOUR_COLUMNS,
    HOUR_KEY,
    WEATHER_DATA,
    Table,
    doubles,
)
from skyledger.sources.responses import parse_daily_responses, hourly_rows
from skyledger.streaming.landing import drain, read_stream, replay_history
from skyledger.warehouse.changes import upsert
from skyledger.warehouse.layout import RowDistribution
from skyledger.warehouse.target import Target

# Store all deduplication precedence columns so that a late-arriving row can be compared with the existing one.
CURRENT_READINGS = Table(
    "current_readings",
    HOUR_COLUMNS | doubles(RAW_NAMES) | {"ingested_at": "timestamp"},
    "The readings among the daily answers that have streamed in so far.",
    dated_by="date",
)
STREAMED_READINGS = Table(
    "streamed_readings",
    CURRENT_READINGS.columns,
    "The readings among the raw rows that have streamed in so far.",
    dated_by="date",
)
STREAMED_MONTHLY = Table(
    "streamed_monthly_weather",
    MONTHLY.columns,
    "The monthly summary of streamed_readings.",
    dated_by="date_month",
)


def upsert_readings(target: Target, table: Table, raw_df: DataFrame) -> None:
    """Clean raw rows and upsert them into ``table``, resolving conflicts by precedence, not arrival order."""

    def merge_by_precedence(existing: Column, incoming: Column) -> Column:
        candidates = (
            F.struct(*(row[name].alias(name) for name in PRECEDENCE))
            for row in (existing, incoming)
        )
        return F.greatest(*candidates)

    readings_df = clean_readings(
        raw_df, rules=get_staging_rules(target), choose=keep_greatest_by_month
    )
    upsert(
        target, table, readings_df, HOUR_KEY, merge_by_precedence, RowDistribution.MONTH
    )


def follow_responses(target: Target, folder: str) -> None:
    """Ingest landed daily API responses into the quarantine table, the raw table and ``current_readings``."""

    def process_batch(batch_df: DataFrame) -> None:
        with cached(parse_daily_responses(batch_df)) as parsed_df:
            store_responses(target, parsed_df)
            upsert_readings(target, CURRENT_READINGS, hourly_rows(parsed_df))

    drain(
        read_stream(target.spark, folder, API_RESPONSES),
        target,
        CURRENT_READINGS,
        process_batch,
    )


def follow_months(target: Target, folder: str) -> None:
    """Upsert landed raw rows into ``streamed_readings`` and recompute the summary for the affected months."""

    def process_batch(batch_df: DataFrame) -> None:
        upsert_readings(target, STREAMED_READINGS, batch_df)
        with affected_months(batch_df) as months:
            summary_df = summarise_months(
                read_months(target, STREAMED_READINGS, months)
            )
            upsert(target, STREAMED_MONTHLY, summary_df, MONTH_KEY)

    accepted_df = read_stream(target.spark, folder, WEATHER_DATA).filter(
        get_staging_rules(target).accepted
    )
    drain(accepted_df, target, STREAMED_MONTHLY, process_batch)


def stream_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily API responses in ``data_dir`` as a stream, with a restart, and return the hourly table."""
    target = replay_history(
        spark, data_dir, follow_responses, [API_RESPONSES], arrival="fetched_at"
    )
    return target.read(CURRENT_READINGS).drop("soil_temperature")


def stream_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw rows in ``data_dir`` as a stream, with a restart, and return the monthly summary."""
    return (
        replay_history(spark, data_dir, follow_months, [WEATHER_DATA])
        .read(STREAMED_MONTHLY)
        .drop("hours")
    )

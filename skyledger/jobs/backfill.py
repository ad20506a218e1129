"""Initial backfill: overwrite the raw table with hourly rows from landed archive series."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.daily import FINISHED_DAYS
from skyledger.jobs.report import LoadReport
from skyledger.plans.progress import invalidate_watermarks
from skyledger.plans.tables import RAW
from skyledger.schemas import ARCHIVE_SERIES, WEATHER_DATA, Table
from skyledger.sources.landed import read_input
from skyledger.sources.series import (
    explode_series_in_range,
    filter_valid_hourly_series,
    filter_invalid_series,
)
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

BACKFILL_START = dt.date(2015, 1, 1)
BACKFILL_END = dt.date(2025, 4, 6)

SERIES_REJECTS = Table(
    "rejected_series",
    {
        "series_id": "bigint",
        "location_id": "bigint",
        "fetched_at": "timestamp",
        "reason": "string",
    },
    "The range answers that can't be turned into rows, and why.",
)


def backfill_rows(series_df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Explode valid hourly series into raw rows for an inclusive UTC date range. No cleaning is applied."""
    return explode_series_in_range(filter_valid_hourly_series(series_df), start, end)


def run_backfill(
    target: Target,
    series_df: DataFrame,
    start: dt.date,
    end: dt.date,
    table_name: str = RAW.name,
) -> LoadReport:
    """Quarantine invalid series, then create or replace the raw table with the output of ``backfill_rows``.

    A failed load raises and leaves the existing table in place.
    """
    rejected_count = target.replace(SERIES_REJECTS, filter_invalid_series(series_df))
    if table_name == RAW.name:
        invalidate_watermarks(target)
        if target.exists(FINISHED_DAYS):
            # Replacing the raw table discards the daily loads, so the next catch-up run must reload them.
            target.create_empty(FINISHED_DAYS)
    loaded_count = target.replace(
        dataclasses.replace(RAW, name=table_name), backfill_rows(series_df, start, end)
    )
    return LoadReport(loaded_count, rejected_count)


def backfill_load(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = BACKFILL_START,
    end: dt.date = BACKFILL_END,
) -> DataFrame:
    """Backfill a sandbox from the archive series in ``data_dir`` and return its raw table."""
    target = create_sandbox(spark, data_dir)
    run_backfill(target, read_input(spark, data_dir, ARCHIVE_SERIES), start, end)
    return target.read(RAW).select(*WEATHER_DATA.columns)

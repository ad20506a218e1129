"""Migrate an existing hourly table by adding the cloud, wind and pressure columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.plans.progress import append_for_merge
from skyledger.plans.staging import deduplicate_extras, load_readings
from skyledger.plans.tables import EXTRAS, FACT, STAGED_MEASURES, STAGING
from skyledger.schemas import (
    ARCHIVE_SERIES,
    EXTRA_MEASURES,
    HOUR_KEY,
    WEATHER_EXTRAS,
    Table,
    doubles,
)
from skyledger.sources.landed import append_input, read_or_create_input, read_input
from skyledger.sources.series import explode_series, filter_valid_hourly_series
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

HOURLY = Table(
    "hourly_weather", STAGING.columns, "The readings, stored.", dated_by="date"
)


def land_extras(spark: SparkSession, data_dir: str) -> None:
    """Append new hourly rows to ``weather_extras`` from the landed archive series with all four extra measures."""
    series = filter_valid_hourly_series(read_input(spark, data_dir, ARCHIVE_SERIES))
    missing_measures = F.array_except(F.lit(list(EXTRA_MEASURES)), "variables")
    hourly = explode_series(
        series.filter(F.array_size(missing_measures) == 0), EXTRA_MEASURES
    )
    existing = read_or_create_input(spark, data_dir, WEATHER_EXTRAS)
    append_input(
        hourly.join(existing, [*HOUR_KEY, "ingested_at"], "anti"),
        data_dir,
        WEATHER_EXTRAS,
    )


def add_extra_fields(target: Target, table: Table, extras: DataFrame) -> None:
    """Add the four extra columns to ``table`` and populate them with ``fill_extra_fields``.

    The fact table is rebuilt from the target's own tables, so migrating it also appends ``extras`` to the target's
    extras table, unless that table is mounted. Later builds and merges then keep and populate the columns.
    """
    if table.name == FACT.name and not target.is_mounted(EXTRAS):
        valid_extras = extras.filter(F.col("date").isNotNull())
        append_for_merge(target, EXTRAS, valid_extras, [*HOUR_KEY, "ingested_at"])
        extras = target.read(EXTRAS, target.periods_of(EXTRAS, valid_extras))
    target.add_columns(table, doubles(EXTRA_MEASURES))
    fill_extra_fields(target, table, extras)


def fill_extra_fields(target: Target, table: Table, extras: DataFrame) -> None:
    """Populate the four extra columns of ``table`` from the latest ``extras`` row for each hour.

    Periods without extras are not rewritten; the new columns read as null from their existing files. Rows
    with no match in ``extras`` keep their current values.
    """
    periods = target.periods_of(table, extras.filter(F.col("date").isNotNull()))
    if not periods:
        return
    latest_extras = deduplicate_extras(extras).select(
        *HOUR_KEY, F.struct(*EXTRA_MEASURES).alias("latest")
    )
    values = F.coalesce("latest", F.struct(*EXTRA_MEASURES))
    joined = target.read(table, periods).join(latest_extras, HOUR_KEY, "left")
    target.replace_periods(
        table,
        periods,
        joined.withColumns({name: values[name] for name in EXTRA_MEASURES}),
    )


def new_fields_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings to a sandbox with the old schema, migrate the table, and return it."""
    target = create_sandbox(spark, data_dir)
    target.replace(HOURLY, load_readings(spark, data_dir, *STAGED_MEASURES))
    add_extra_fields(target, HOURLY, read_input(spark, data_dir, WEATHER_EXTRAS))
    return target.read(HOURLY)

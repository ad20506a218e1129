"""CLI subcommands. Each passes its options to a job, and the CLI prints the return value."""

from __future__ import annotations

import datetime as dt
import inspect
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.cli.reports import REPORTS
from skyledger.jobs import daily, exports, fetch, raw_upkeep
from skyledger.jobs.backfill import run_backfill
from skyledger.jobs.clock_repair import repair_clocks
from skyledger.jobs.direct import append_direct_to_raw, load_direct
from skyledger.jobs.extract_load import load_extracts
from skyledger.jobs.first_setup import set_up
from skyledger.jobs.history import build_history
from skyledger.jobs.incremental import update_models
from skyledger.jobs.migration import add_extra_fields, land_extras
from skyledger.jobs.promotion import compare_monthly
from skyledger.jobs.report import LoadReport
from skyledger.jobs.seed import add_locations, load_code_list
from skyledger.operators.reuse import materialised
from skyledger.plans.models import MODELS, build_models
from skyledger.plans.progress import append_for_merge
from skyledger.plans.staging import StagingRules, load_readings
from skyledger.plans.star import build_star
from skyledger.plans.tables import FACT, RAW
from skyledger.quality.gaps import refetch_plan
from skyledger.quality.integrity import run_model_tests
from skyledger.quality.metadata import store_response_metadata
from skyledger.schemas import (
    API_RESPONSES,
    ARCHIVE_SERIES,
    DIRECT_RESPONSES,
    HOUR_KEY,
    INPUT_TABLES,
    LOCATIONS,
    MEASURES,
    WEATHER_EXTRAS,
)
from skyledger.sources.code_list import read_code_list, standard_code_list
from skyledger.sources.database import Database
from skyledger.sources.extracts import read_extract_files
from skyledger.sources.landed import Inputs, input_path, read_input
from skyledger.sources.responses import read_response_files
from skyledger.sources.service import Service
from skyledger.streaming.alerts import follow_snowstorms
from skyledger.streaming.frost import follow_frost
from skyledger.streaming.monitor import follow_loads
from skyledger.streaming.readings import follow_months, follow_responses
from skyledger.warehouse.target import Target

COMMANDS: dict[str, Callable] = {}
MOUNTABLE_TABLES = {table.name: table for table in INPUT_TABLES}


def _command(run: Callable) -> Callable:
    COMMANDS[run.__name__.strip("_").replace("_", "-")] = run
    return run


# Fetching


@_command
def _add_locations(spark: SparkSession, data: str, files: str) -> None:
    """Register new locations from a CSV file so that their weather is fetched."""
    add_locations(spark, files, data)


@_command
def _fetch_daily(
    spark: SparkSession,
    data: str,
    url: str,
    run_date: dt.date | None = None,
    lag_days: int = daily.LAG_DAYS,
    look_back_days: int = fetch.LOOK_BACK_DAYS,
    connections: int = Service.connections,
) -> None:
    """Fetch the scheduled day and recent missing days, and retry every day whose requests all failed."""
    fetch.fetch_daily(
        spark,
        Service(url, connections),
        data,
        run_date or _utc_today(),
        lag_days,
        look_back_days,
    )


@_command
def _fetch_range(
    spark: SparkSession,
    data: str,
    url: str,
    start: dt.date,
    end: dt.date,
    variables: Sequence[str] = MEASURES,
    connections: int = Service.connections,
) -> None:
    """Fetch a date range for every location, for a backfill or a CSV export."""
    ranges = read_input(spark, data, LOCATIONS).withColumns(
        {"start_date": F.lit(start), "end_date": F.lit(end)}
    )
    fetch.fetch_ranges(Service(url, connections), ranges, data, variables)


@_command
def _fetch_gaps(
    target: Target, data: str, url: str, connections: int = Service.connections
) -> None:
    """Refetch days with missing hours so that they can be reloaded."""
    fetch.fetch_ranges(
        Service(url, connections), refetch_plan(target.spark, target), data
    )


# Loading


@_command
def _setup(target: Target, data: str, start: dt.date, end: dt.date) -> LoadReport:
    """Set up a new target: code list, backfill, daily loads and models."""
    return set_up(target, data, start, end)


@_command
def _seed(target: Target, files: str | None = None) -> None:
    """Load the weather code list from CSV, or the standard list if no file is given."""
    load_code_list(
        target,
        (
            read_code_list(target.spark, files)
            if files
            else standard_code_list(target.spark)
        ),
    )


@_command
def _backfill(
    target: Target, data: str, start: dt.date, end: dt.date, table: str = RAW.name
) -> LoadReport:
    """Overwrite the raw table with the landed date-range responses."""
    return run_backfill(
        target, read_input(target.spark, data, ARCHIVE_SERIES), start, end, table
    )


@_command
def _daily(
    target: Target,
    data: str,
    run_date: dt.date | None = None,
    lag_days: int = daily.LAG_DAYS,
    incremental: bool = False,
) -> LoadReport:
    """Load the scheduled day and rebuild the models."""
    responses = read_input(target.spark, data, API_RESPONSES)
    return daily.run_daily(
        target, responses, run_date or _utc_today(), lag_days, incremental
    )


@_command
def _catch_up(target: Target, data: str) -> LoadReport:
    """Load all pending days."""
    return daily.catch_up(target, read_input(target.spark, data, API_RESPONSES))


@_command
def _load_direct(target: Target, data: str) -> LoadReport:
    """Load the landed direct API responses."""
    return load_direct(target, read_input(target.spark, data, DIRECT_RESPONSES))


@_command
def _feed_direct(target: Target, data: str) -> LoadReport:
    """Append the landed direct API responses to the raw and extras tables, for the next build or merge."""
    return append_direct_to_raw(
        target, read_input(target.spark, data, DIRECT_RESPONSES)
    )


@_command
def _load_json(
    target: Target, files: str, location_id: int, timezone: str
) -> LoadReport:
    """Append one location's API responses from JSON files to the raw and extras tables."""
    return append_direct_to_raw(
        target, read_response_files(target.spark, files, location_id, timezone)
    )


@_command
def _load_csv(target: Target, files: str, location_id: int | None = None) -> LoadReport:
    """Load exported CSV files, or the given location's extracts, into a new table."""
    return load_extracts(target, read_extract_files(target.spark, files, location_id))


@_command
def _load_database(
    target: Target,
    url: str,
    table: str,
    location_id: int,
    start: dt.date,
    end: dt.date,
    ingested_at: dt.datetime | None = None,
) -> LoadReport:
    """Idempotently append a date range from one location's hourly database table to the raw table."""
    source_df = _database_from_env(url).read_hours(
        target.spark, table, location_id, start, end, ingested_at
    )
    with materialised(source_df, "database_rows") as materialised_df:
        return LoadReport(
            append_for_merge(target, RAW, materialised_df, [*HOUR_KEY, "ingested_at"])
        )


@_command
def _audit_answers(target: Target, data: str) -> DataFrame:
    """Store each JSON response's grid point and time zone, and count responses by source and verdict."""
    return store_response_metadata(target, data).groupBy("source", "verdict").count()


@_command
def _mount(target: Target, data: str, tables: Sequence[str]) -> None:
    """Register input tables in the target without copying them, so that reports can read them."""
    for name in tables:
        target.mount(MOUNTABLE_TABLES[name], input_path(data, MOUNTABLE_TABLES[name]))


# Modelling


@_command
def _build(
    target: Target,
    select: Sequence[str] = MODELS,
    bounds: Sequence[float] | None = None,
) -> None:
    """Build the models."""
    build_models(target, select, StagingRules(*bounds) if bounds else None)


@_command
def _merge(target: Target, since: dt.datetime | None = None) -> None:
    """Incrementally update the fact and monthly tables."""
    update_models(target, since)


@_command
def _star(target: Target, data: str) -> None:
    """Build the dimensional model."""
    build_star(target, read_input(target.spark, data, LOCATIONS))


@_command
def _history(target: Target) -> None:
    """Build the change history of each hour's values."""
    build_history(target)


@_command
def _test(target: Target, data: str) -> None:
    """Run the key, relationship and range tests; exit with status 1 if any fails."""
    results = run_model_tests(target, read_input(target.spark, data, LOCATIONS))
    results.show(truncate=False)
    if not results.filter("NOT passed").isEmpty():
        raise SystemExit(1)


@_command
def _diff(target: Target, root: str, prod: str = "prod") -> DataFrame:
    """List the months that promoting this target would change."""
    return compare_monthly(Target(target.spark, root, prod), target)


# Maintenance


@_command
def _clean(target: Target) -> DataFrame:
    """Validate the raw table, delete temperature outliers and validate it again."""
    return raw_upkeep.check_and_clean(target)


@_command
def _reload(target: Target, data: str) -> None:
    """Replace the raw rows covered by the landed date-range responses."""
    raw_upkeep.reload_ranges(target, read_input(target.spark, data, ARCHIVE_SERIES))


@_command
def _repair_clocks(target: Target, data: str) -> DataFrame:
    """Correct the timestamps of loads that stored local time as UTC."""
    return repair_clocks(target, read_input(target.spark, data, LOCATIONS))


@_command
def _compact(target: Target, grain: str = "year") -> None:
    """Compact the raw table into large files and drop exact duplicates."""
    raw_upkeep.compact_raw(target, grain)


@_command
def _land_extras(spark: SparkSession, data: str) -> None:
    """Extract cloud, wind and pressure from the date-range responses that include them."""
    land_extras(spark, data)


@_command
def _migrate(target: Target, data: str, table: str = FACT.name) -> None:
    """Add cloud, wind and pressure columns to an hourly table."""
    add_extra_fields(
        target, target.table(table), read_input(target.spark, data, WEATHER_EXTRAS)
    )


@_command
def _superseded(target: Target) -> str:
    """List directories no longer referenced by any table; they can be deleted while no job is running."""
    return "\n".join(
        folder
        for table in target.tables()
        for folder in target.superseded_folders(table)
    )


# Streaming


@_command
def _follow_responses(target: Target, landing: str) -> None:
    """Stream landed daily API responses into the raw and hourly tables."""
    follow_responses(target, landing)


@_command
def _follow_months(target: Target, landing: str) -> None:
    """Stream landed raw rows into a separate monthly summary."""
    follow_months(target, landing)


@_command
def _follow_loads(target: Target, landing: str) -> None:
    """Stream landed raw rows into the load monitor."""
    follow_loads(target, landing)


@_command
def _follow_frost(target: Target, landing: str) -> None:
    """Detect frost periods in the stream of landed raw rows."""
    follow_frost(target, landing)


@_command
def _follow_snowstorms(target: Target, landing: str, extras_landing: str) -> None:
    """Generate snowstorm alerts from the snow and wind streams."""
    follow_snowstorms(target, landing, extras_landing)


# Reading and publishing


@_command
def _describe(target: Target) -> str:
    """List the target's tables and views with their descriptions and schemas."""
    return "\n".join(
        f"{table.name}: {table.description}\n    {table.ddl}"
        for table in target.tables()
    )


@_command
def _show(target: Target, table: str) -> DataFrame:
    """Print a table's schema and a preview of its rows."""
    df = target.read(target.table(table))
    print(df.schema.toDDL())
    return df


@_command
def _report(
    target: Target,
    name: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    day: dt.date | None = None,
    run_date: dt.date | None = None,
    out: str | None = None,
) -> DataFrame | None:
    """Run a report against a target; show the first rows, or write all rows to a new Parquet directory."""
    return _run_report(
        target.spark,
        target,
        name,
        out,
        start=start,
        end=end,
        day=day,
        run_date=run_date,
    )


@_command
def _explore(
    spark: SparkSession,
    data: str,
    name: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    day: dt.date | None = None,
    run_date: dt.date | None = None,
    out: str | None = None,
) -> DataFrame | None:
    """Run a report directly against a directory of input tables."""
    return _run_report(
        spark, data, name, out, start=start, end=end, day=day, run_date=run_date
    )


@_command
def _export_json(target: Target, out: str) -> str:
    """Export the readings as one JSON document per location and day."""
    return exports.export_documents(load_readings(target.spark, target), out)


@_command
def _export_csv(
    spark: SparkSession, data: str, start: dt.date, end: dt.date, out: str
) -> str:
    """Export the eight-variable date-range responses as CSV."""
    return exports.export_csv(read_input(spark, data, ARCHIVE_SERIES), start, end, out)


@_command
def _publish(target: Target, table: str, url: str, mode: str = "replace") -> None:
    """Copy a table to a relational database."""
    _database_from_env(url).write(target.read(target.table(table)), table, mode)


def _utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _database_from_env(url: str) -> Database:
    """Create a ``Database`` with credentials from the environment, keeping them out of process listings."""
    credentials = {
        "user": os.environ.get("SKYLEDGER_DB_USER"),
        "password": os.environ.get("SKYLEDGER_DB_PASSWORD"),
    }
    return Database(url, {key: value for key, value in credentials.items() if value})


def _run_report(
    spark: SparkSession,
    inputs: Inputs,
    name: str,
    out: str | None,
    **dates: dt.date | None,
) -> DataFrame | None:
    report_params = inspect.signature(REPORTS[name]).parameters
    report_kwargs = {key: day for key, day in dates.items() if day}
    if unsupported_args := sorted(report_kwargs.keys() - report_params.keys()):
        raise SystemExit(f"{name} takes no {' or '.join(unsupported_args)}")
    if "run_date" in report_params:
        report_kwargs.setdefault("run_date", _utc_today())
    report_df = REPORTS[name](spark, inputs, **report_kwargs)
    return report_df.write.parquet(out) if out else report_df

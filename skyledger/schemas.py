"""Explicit schemas for the input tables. The library never uses schema inference."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

# Hourly variables as named by the archive API, in stored column order.
MEASURES = (
    "temperature_2m",
    "rain",
    "snowfall",
    "weather_code",
    "soil_temperature_0_to_7cm",
    "relative_humidity_2m",
    "precipitation",
)
EXTRA_MEASURES = ("cloudcover", "wind_speed_10m", "wind_direction_10m", "pressure_msl")
# Variables in a CSV extract, in header order.
EXTRACT_MEASURES = (
    "temperature_2m",
    "rain",
    "snowfall",
    "sunshine_duration",
    "soil_temperature_0_to_7cm",
    "weather_code",
    "relative_humidity_2m",
    "precipitation",
)

HOUR_COLUMNS = {"location_id": "bigint", "date": "timestamp"}
HOUR_KEY = list(HOUR_COLUMNS)


@dataclass(frozen=True)
class Table:
    """A table definition: its name, a mapping from column name to SQL type, and a description.

    ``dated_by`` is the timestamp column used to partition the table in a target.
    ``optional`` lists the columns that a writer may omit; they default to null.
    """

    name: str
    columns: dict[str, str]
    description: str = ""
    dated_by: str | None = None
    optional: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string, for readers and ``CREATE TABLE``."""
        return to_ddl(self.columns)


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping from column name to SQL type into a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def doubles(names: Iterable[str]) -> dict[str, str]:
    """Declare each of ``names`` as a double column."""
    return dict.fromkeys(names, "double")


WEATHER_DATA = Table(
    "weather_data",
    {**HOUR_COLUMNS, **doubles(MEASURES), "ingested_at": "timestamp"},
    "The raw table: one row per location, hour and load, uncleaned.",
)
WEATHER_EXTRAS = Table(
    "weather_extras",
    {**HOUR_COLUMNS, **doubles(EXTRA_MEASURES), "ingested_at": "timestamp"},
    "Cloud, wind and pressure: one row per location, hour and load, uncleaned.",
)
CODE_LOOKUP = Table(
    "weather_codes_lookup",
    {"code": "int", "description": "string"},
    "The hand-kept code list.",
)
LOCATIONS = Table(
    "locations",
    {
        "location_id": "bigint",
        "location_name": "string",
        "area": "string",
        "latitude": "double",
        "longitude": "double",
        "elevation": "double",
        "timezone": "string",
    },
    "The places whose weather is fetched.",
)
API_RESPONSES = Table(
    "api_responses",
    {
        "response_id": "bigint",
        "location_id": "bigint",
        "search_day": "date",
        "timezone": "string",
        "fetched_at": "timestamp",
        "content": "string",
    },
    "The daily answers: one JSON envelope per request for a location's day.",
)
DIRECT_RESPONSES = Table(
    "direct_responses",
    {
        "response_id": "bigint",
        "location_id": "bigint",
        "timezone": "string",
        "fetched_at": "timestamp",
        "status_code": "int",
        "body": "string",
    },
    "The direct answers: one bare JSON document per request for some days.",
)
ARCHIVE_SERIES = Table(
    "archive_series",
    {
        "series_id": "bigint",
        "location_id": "bigint",
        "fetched_at": "timestamp",
        "latitude": "double",
        "longitude": "double",
        "utc_offset_seconds": "int",
        "start_s": "bigint",
        "end_s": "bigint",
        "step_s": "int",
        "variables": "array<string>",
        "series_values": "array<array<double>>",
    },
    "The range answers: one array per variable on a regular time axis.",
)
EXTRACT_LINES = Table(
    "extract_lines",
    {
        "file_id": "bigint",
        "line_no": "bigint",
        "location_id": "bigint",
        "line": "string",
    },
    "The lines of CSV extract files.",
)
REPORT_REQUESTS = Table(
    "report_requests",
    {
        "request_id": "bigint",
        "location_id": "bigint",
        "start_date": "date",
        "end_date": "date",
    },
    "The inclusive date ranges chosen on the dashboard; a null bound is open.",
)

INPUT_TABLES = (
    WEATHER_DATA,
    WEATHER_EXTRAS,
    CODE_LOOKUP,
    LOCATIONS,
    API_RESPONSES,
    DIRECT_RESPONSES,
    ARCHIVE_SERIES,
    EXTRACT_LINES,
    REPORT_REQUESTS,
)

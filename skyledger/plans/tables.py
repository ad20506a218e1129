"""Table definitions for the model pipeline, from the raw table to the monthly summary."""

from __future__ import annotations

from skyledger.schemas import (
    CODE_LOOKUP,
    HOUR_COLUMNS,
    WEATHER_DATA,
    WEATHER_EXTRAS,
    Table,
    doubles,
)

# Maps each measure's column name in the cleaned readings to its name in the raw table.
RAW_NAMES = {
    "temperature": "temperature_2m",
    "rain": "rain",
    "snowfall": "snowfall",
    "weather_code": "weather_code",
    "soil_temperature": "soil_temperature_0_to_7cm",
    "humidity": "relative_humidity_2m",
    "precipitation": "precipitation",
}
STAGED_MEASURES = tuple(name for name in RAW_NAMES if name != "soil_temperature")
# Lineage columns link each row to its daily or direct response, so reruns can skip rows that are already loaded.
RAW_LINEAGE = {"response_id": "bigint", "hour_index": "int"}
DIRECT_LINEAGE = {"direct_response_id": "bigint", "hour_index": "int"}
MONTH_KEY = ["location_id", "date_month"]

RAW = Table(
    WEATHER_DATA.name,
    WEATHER_DATA.columns | RAW_LINEAGE | DIRECT_LINEAGE,
    WEATHER_DATA.description,
    dated_by="date",
    optional=tuple(RAW_LINEAGE | DIRECT_LINEAGE),
)
EXTRAS = Table(
    WEATHER_EXTRAS.name,
    WEATHER_EXTRAS.columns | DIRECT_LINEAGE,
    WEATHER_EXTRAS.description,
    dated_by="date",
    optional=tuple(DIRECT_LINEAGE),
)
STAGING = Table(
    "stg_weather_data",
    HOUR_COLUMNS | doubles(STAGED_MEASURES),
    "The readings: one plausible raw row per location and hour.",
)
CODE_DIMENSION = Table(
    "dim_weather_codes", CODE_LOOKUP.columns, "One description per weather code."
)
FACT = Table(
    "fact_weather_data",
    STAGING.columns | CODE_DIMENSION.columns,
    "One reading per location and hour, with the description of its weather code.",
    dated_by="date",
)
MONTHLY = Table(
    "dm_monthly_weather",
    {
        "location_id": "bigint",
        "date_month": "timestamp",
        **doubles(
            [
                "total_rain",
                "totalsnowfall",
                "max_weather_code",
                "avg_temperature",
                "avg_humidity",
            ]
        ),
        "hours": "bigint",
    },
    "Totals, means and the most severe code per location and UTC month.",
    dated_by="date_month",
)

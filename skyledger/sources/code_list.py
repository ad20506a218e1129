"""The manually maintained weather code lookup table, stored as quoted CSV with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import CODE_LOOKUP

# Seed data for the lookup table: the archive API's weather codes and their descriptions.
STANDARD_CODES = {
    0: "Clear sky",
    1: "Slightly cloudy",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Light fog",
    48: "Dense fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Heavy drizzle",
    61: "Light rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Light snowfall",
    73: "Moderate snowfall",
    75: "Heavy snowfall",
    80: "Light rain showers",
    81: "Moderate rain showers",
    82: "Heavy rain showers",
    95: "Light or moderate thunderstorm",
    99: "Severe thunderstorm",
}

# Embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def standard_code_list(spark: SparkSession) -> DataFrame:
    """Return ``STANDARD_CODES`` as a lookup DataFrame."""
    return spark.createDataFrame(list(STANDARD_CODES.items()), CODE_LOOKUP.ddl)


def write_code_list(lookup_df: DataFrame, path: str) -> None:
    """Write the code lookup table as CSV to the new directory ``path``."""
    lookup_df.select(*CODE_LOOKUP.columns).write.options(**_CSV_OPTIONS).csv(
        path, quoteAll=True
    )


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the code lookup with its declared schema. Empty strings become null; a non-integer code is an error."""
    reader = spark.read.schema(CODE_LOOKUP.ddl).options(**_CSV_OPTIONS)
    lookup_df = reader.csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)
    return lookup_df.withColumn("description", F.nullif("description", F.lit("")))

"""Audits of archive API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import great_circle_km, to_cartesian
from skyledger.functions.strict_json import parse_object
from skyledger.functions.values import let, nan_to_null
from skyledger.operators.joins import join_lookup
from skyledger.schemas import (
    ARCHIVE_SERIES,
    DIRECT_RESPONSES,
    EXTRA_MEASURES,
    LOCATIONS,
    MEASURES,
)
from skyledger.sources.landed import Inputs, read_input
from skyledger.sources.responses import HTTP_OK
from skyledger.sources.series import validate_series

KNOWN_FIELDS = ("time", *MEASURES, *EXTRA_MEASURES)


def profile_hourly_fields(responses: DataFrame) -> DataFrame:
    """Profile each key in the ``hourly`` object of direct responses with HTTP status OK, loadable or not."""
    hourly = parse_object("body", "struct<hourly: map<string, variant>>")["hourly"]
    fields = responses.filter(F.col("status_code") == HTTP_OK).select(
        "fetched_at", F.inline(let(F.map_entries(hourly), _deduplicate_entries))
    )
    arrays = fields.withColumn("items", F.col("value").try_cast("array<variant>"))
    null_items = F.filter("items", lambda item: item.isNull() | F.is_variant_null(item))
    return arrays.groupBy(
        F.col("key").alias("field"), F.col("key").isin(*KNOWN_FIELDS).alias("known")
    ).agg(
        F.count("*").alias("responses"),
        F.coalesce(F.sum(F.array_size("items")), F.lit(0)).alias("entries"),
        F.coalesce(F.sum(F.array_size(null_items)), F.lit(0)).alias("null_entries"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def _deduplicate_entries(entries: Column) -> Column:
    """Keep the last entry for each key of a JSON object, consistent with how responses are loaded."""

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(entries["key"], index + 2, F.array_size(entries)), entry["key"]
        )

    return F.filter(entries, is_last_occurrence)


def audit_series(series: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each range response's verdict, point count and grid point distance from the requested location."""
    response_point = to_cartesian(
        nan_to_null("latitude"), nan_to_null("longitude")
    ).alias("answered")
    validated = validate_series(series).select(
        "series_id", "location_id", "verdict", "points", response_point
    )
    requested_points = locations.select("location_id", to_cartesian().alias("asked"))
    joined = join_lookup(
        validated, requested_points, ["location_id"], "left", spread_by="series_id"
    )
    offset_km = great_circle_km(F.col("answered"), F.col("asked")).alias(
        "grid_offset_km"
    )
    return joined.select("series_id", "location_id", "verdict", "points", offset_km)


def response_field_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report schema drift: the hourly variables the API returns, their completeness and when they were seen."""
    return profile_hourly_fields(read_input(spark, inputs, DIRECT_RESPONSES))


def series_audit(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Audit every landed range response."""
    return audit_series(
        read_input(spark, inputs, ARCHIVE_SERIES), read_input(spark, inputs, LOCATIONS)
    )

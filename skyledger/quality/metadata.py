"""Validation of each JSON response's location and time zone metadata against its request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import great_circle_km, to_cartesian
from skyledger.functions.strict_json import number_value, parse_object, string_value
from skyledger.functions.times import SECOND, elapsed_micros, parse_clock
from skyledger.operators.joins import join_lookup
from skyledger.operators.reuse import with_column_evaluated_once
from skyledger.schemas import API_RESPONSES, DIRECT_RESPONSES, LOCATIONS, Table, doubles
from skyledger.sources.landed import read_input
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

MAX_OFFSET_KM = 25.0
NUMERIC_FIELDS = ("latitude", "longitude", "elevation", "utc_offset_seconds")

RESPONSE_METADATA = Table(
    "answer_metadata",
    {
        "source": "string",
        "response_id": "bigint",
        "location_id": "bigint",
        **doubles(NUMERIC_FIELDS),
        "timezone": "string",
        "grid_offset_km": "double",
        "verdict": "string",
    },
    "The grid point, elevation and time zone of every JSON answer, and whether they are those asked for.",
)


def audit_metadata(
    daily_responses: DataFrame,
    direct_responses: DataFrame,
    locations: DataFrame,
    max_offset_km: float = MAX_OFFSET_KM,
) -> DataFrame:
    """Return one ``answer_metadata`` row per response, loadable or not.

    Values of the wrong JSON type are treated as missing. The verdict is the first match among ``no_document``,
    ``no_metadata``, ``unlisted_location``, ``wrong_place``, ``wrong_zone``, ``wrong_offset`` and ``ok``.
    The UTC offset is validated at the response's first hour.
    """
    with_envelope = with_column_evaluated_once(
        daily_responses, "envelope", parse_object("content", "struct<body: variant>")
    )
    metadata = _parse_metadata(
        with_envelope, "daily", string_value(F.col("envelope.body"))
    ).union(_parse_metadata(direct_responses, "direct", "body"))
    requested_points = locations.select("location_id", to_cartesian().alias("asked"))
    local_time = F.col("first_clock")
    distance_km = great_circle_km(to_cartesian(), F.col("asked"))
    expected_offset = (
        elapsed_micros(F.to_utc_timestamp(local_time, F.col("asked_zone")), local_time)
        / SECOND
    )
    missing_field_flags = F.array(
        *map(F.isnull, ("latitude", "longitude", "timezone", "utc_offset_seconds"))
    )
    verdict = (
        F.when(~F.col("has_document"), "no_document")
        .when(F.array_contains(missing_field_flags, True), "no_metadata")
        .when(F.col("asked").isNull(), "unlisted_location")
        .when(distance_km > max_offset_km, "wrong_place")
        .when(F.col("timezone") != F.col("asked_zone"), "wrong_zone")
        .when(F.col("utc_offset_seconds") != expected_offset, "wrong_offset")
        .otherwise("ok")
    )
    joined = join_lookup(
        metadata, requested_points, ["location_id"], "left", spread_by="response_id"
    )
    return joined.withColumns(
        {"grid_offset_km": distance_km, "verdict": verdict}
    ).select(*RESPONSE_METADATA.columns)


def _parse_metadata(responses: DataFrame, source: str, body: Column | str) -> DataFrame:
    """Extract the metadata fields from each response's JSON ``body``."""
    fields = ", ".join(f"{name}: variant" for name in (*NUMERIC_FIELDS, "timezone"))
    bodies = with_column_evaluated_once(responses, "text", body)
    return with_column_evaluated_once(
        bodies, "document", parse_object("text", f"struct<{fields}>")
    ).select(
        F.lit(source).alias("source"),
        "response_id",
        "location_id",
        F.col("timezone").alias("asked_zone"),
        F.col("document").isNotNull().alias("has_document"),
        *(number_value(F.col("document")[name]).alias(name) for name in NUMERIC_FIELDS),
        string_value(F.col("document.timezone")).alias("timezone"),
        parse_clock(F.get_json_object("text", "$.hourly.time[0]")).alias("first_clock"),
    )


def store_response_metadata(
    target: Target, data_dir: str, max_offset_km: float = MAX_OFFSET_KM
) -> DataFrame:
    """Overwrite ``answer_metadata`` with the audit of all responses landed in ``data_dir`` and return the table."""
    inputs = (
        read_input(target.spark, data_dir, table)
        for table in (API_RESPONSES, DIRECT_RESPONSES, LOCATIONS)
    )
    target.replace(RESPONSE_METADATA, audit_metadata(*inputs, max_offset_km))
    return target.read(RESPONSE_METADATA)


def response_metadata_audit(
    spark: SparkSession, data_dir: str, max_offset_km: float = MAX_OFFSET_KM
) -> DataFrame:
    """Write the metadata of every response in ``data_dir`` to a sandbox and return it."""
    return store_response_metadata(
        create_sandbox(spark, data_dir), data_dir, max_offset_km
    )

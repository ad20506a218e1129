"""Parse and validate JSON responses from the archive API.

A response's ``hourly`` object holds parallel arrays: ``time``, in local time, and one array per
variable. Daily responses are wrapped in an envelope ``{"code": 200, "body": "<the response as a string>"}``;
direct responses have no envelope. A response is either loaded in full or rejected.

The ``parse_*`` functions add two validation result columns. ``reason`` is null for a valid response, otherwise
the first match among ``bad_envelope``, ``bad_status``, ``bad_body``, ``no_hourly``, ``missing_variable``,
``unequal_lengths`` and ``bad_value``. ``hours`` holds the zipped arrays of a valid response.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.strict_json import (
    is_present,
    number_value,
    parse_object,
    string_value,
)
from skyledger.functions.times import parse_clock
from skyledger.operators.reuse import with_column_evaluated_once
from skyledger.schemas import EXTRA_MEASURES, MEASURES

HTTP_OK = 200
PREVIEW_LENGTH = 200


def read_response_files(
    spark: SparkSession, path: str, location_id: int, timezone: str
) -> DataFrame:
    """Read one location's saved responses, one unwrapped JSON document per file, as ``direct_responses`` rows."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "response_id"
        ),
        F.lit(location_id).cast("bigint").alias("location_id"),
        F.lit(timezone).alias("timezone"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(HTTP_OK).alias("status_code"),
        F.col("value").alias("body"),
    )


def parse_daily_responses(
    df: DataFrame, variables: Sequence[str] = MEASURES
) -> DataFrame:
    """Parse and validate enveloped responses, replacing ``content`` with ``reason``, ``hours`` and ``preview``."""
    unwrapped_df = df.withColumn(
        "_envelope", parse_object("content", "struct<code: variant, body: variant>")
    )
    envelope = F.col("_envelope")
    unwrapped_df = unwrapped_df.withColumn("_body", string_value(envelope["body"]))
    response_error = (
        F.when(envelope.isNull(), "bad_envelope")
        .when(
            is_present(envelope["code"])
            & ~number_value(envelope["code"]).eqNullSafe(HTTP_OK),
            "bad_status",
        )
        .when(is_present(envelope["body"]) & F.col("_body").isNull(), "bad_body")
    )
    parsed_df = _parse_bodies(
        unwrapped_df, F.col("_body"), response_error, variables, optional=()
    )
    return parsed_df.withColumn("preview", _rejected_preview("content")).drop(
        "content", "_envelope", "_body"
    )


def parse_direct_responses(
    df: DataFrame,
    variables: Sequence[str] = MEASURES,
    optional: Sequence[str] = EXTRA_MEASURES,
) -> DataFrame:
    """Parse and validate direct responses, replacing ``body`` with ``reason``, ``hours`` and ``preview``.

    An ``optional`` variable may be missing or null; if present, it must pass the same validation as the others.
    """
    response_error = F.when(~F.col("status_code").eqNullSafe(HTTP_OK), "bad_status")
    parsed_df = _parse_bodies(df, F.col("body"), response_error, variables, optional)
    return parsed_df.withColumn("preview", _rejected_preview("body")).drop("body")


def hourly_rows(checked: DataFrame) -> DataFrame:
    """Explode valid responses into one row per array position (``hour_index``), with ``date`` converted to UTC.

    A local time in a gap or overlap, such as at a DST transition, uses the offset from before the transition.
    """
    response_cols = ["response_id", "location_id", "timezone", "fetched_at"]
    exploded_df = checked.select(
        *response_cols, F.posexplode("hours").alias("hour_index", "hour")
    )
    return exploded_df.select(
        "response_id",
        "hour_index",
        "location_id",
        F.to_utc_timestamp("hour.clock", F.col("timezone")).alias("date"),
        "hour.*",
        F.col("fetched_at").alias("ingested_at"),
    ).drop("clock")


def rejected(checked: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their ``reason`` and ``preview``."""
    return checked.filter(F.col("reason").isNotNull()).drop("hours")


def _rejected_preview(col_name: str) -> Column:
    truncated = F.concat(F.substring(col_name, 1, PREVIEW_LENGTH), F.lit("..."))
    preview = F.when(F.length(col_name) > PREVIEW_LENGTH, truncated).otherwise(
        F.col(col_name)
    )
    return F.when(F.col("reason").isNotNull(), preview)


def _parse_bodies(
    df: DataFrame,
    body: Column,
    response_error: Column,
    required: Sequence[str],
    optional: Sequence[str],
) -> DataFrame:
    """Add ``reason`` and ``hours``. A non-null ``response_error`` takes precedence over body validation errors."""
    variables = [*required, *optional]
    hourly_ddl = ", ".join(
        ["time: array<string>", *(f"`{name}`: array<double>" for name in variables)]
    )
    typed = F.col("_typed")
    untyped = F.col("_untyped")
    local_times = F.col("_clocks")

    # Only bodies that do not match the declared schema are reparsed as variants, to determine the rejection reason.
    parsed_df = df.withColumn(
        "_typed", parse_object(body, f"struct<hourly: struct<{hourly_ddl}>>")
    ).withColumns(
        {
            "_untyped": F.when(
                typed.isNull(), parse_object(body, "struct<hourly: variant>")
            ),
            "_clocks": F.transform(typed["hourly"]["time"], parse_clock),
        }
    )

    lengths = {name: _array_length_sql(name) for name in ["time", *variables]}
    missing_array_sql = " OR ".join(
        f"{lengths[name]} IS NULL" for name in ["time", *required]
    )
    has_hourly = (
        typed["hourly"].isNotNull()
        | untyped["hourly"].try_cast("map<string, variant>").isNotNull()
    )
    reason = F.coalesce(
        response_error,
        F.when(body.isNotNull() & typed.isNull() & untyped.isNull(), "bad_body")
        .when(~has_hourly, "no_hourly")
        .when(F.expr(missing_array_sql), "missing_variable")
        .when(
            F.expr("least({0}) < greatest({0})".format(", ".join(lengths.values()))),
            "unequal_lengths",
        )
        .when(typed.isNull() | F.exists(local_times, F.isnull), "bad_value"),
    )
    value_arrays = (
        F.expr(f"coalesce(_typed.hourly.`{name}`, array()) AS `{name}`")
        for name in variables
    )
    hours = F.when(
        F.col("_reason").isNull(),
        F.arrays_zip(local_times.alias("clock"), *value_arrays),
    )
    result = F.struct(F.col("_reason").alias("reason"), hours.alias("hours"))
    validated_df = with_column_evaluated_once(
        parsed_df.withColumn("_reason", reason), "_verdict", result
    )
    return validated_df.select(*df.drop("reason", "hours").columns, "_verdict.*")


def _array_length_sql(name: str) -> str:
    """Return SQL for the length of an ``hourly`` array of any element type, or null if the field is not an array."""
    variant_array_sql = (
        f"try_variant_get(_untyped.hourly, '$[\"{name}\"]', 'array<variant>')"
    )
    return (
        f"coalesce(array_size(_typed.hourly.`{name}`), array_size({variant_array_sql}))"
    )

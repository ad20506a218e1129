"""Range responses: value arrays in request order, on a time axis defined by its start, end and step."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_midnight, within_days
from skyledger.functions.values import nan_to_null
from skyledger.schemas import MEASURES

VALID_VERDICTS = ("ok", "empty")
HOURLY_STEP_SECONDS = 3600


def validate_series(series_df: DataFrame) -> DataFrame:
    """Add the length of the time axis as ``points`` and the validation status as ``verdict``.

    The status is the first match among ``bad_axis`` (no positive step, or a reversed range),
    ``bad_variables`` (a missing measure or a duplicate name), ``bad_arrays`` (not exactly one array of
    ``points`` values per variable), ``empty`` and ``ok``.
    """
    names = F.col("variables")
    arrays = F.col("series_values")
    num_points = F.col("points")
    has_valid_axis = (F.col("step_s") > 0) & (F.col("end_s") >= F.col("start_s"))
    # Use decimal arithmetic so that extreme bounds cannot overflow.
    num_steps = F.expr("(CAST(end_s AS DECIMAL(20)) - start_s + step_s - 1) DIV step_s")
    has_missing_measure = F.array_size(F.array_except(F.lit(list(MEASURES)), names)) > 0
    has_duplicate_name = F.array_size(F.array_distinct(names)) < F.array_size(names)
    has_valid_shape = F.array_size(arrays).eqNullSafe(F.array_size(names)) & F.forall(
        arrays, lambda values: F.array_size(values).eqNullSafe(num_points)
    )
    status = (
        F.when(num_points.isNull(), "bad_axis")
        .when(has_missing_measure | has_duplicate_name, "bad_variables")
        .when(~has_valid_shape, "bad_arrays")
        .when(num_points == 0, "empty")
        .otherwise("ok")
    )
    return series_df.withColumn("points", F.when(has_valid_axis, num_steps)).withColumn(
        "verdict", status
    )


def filter_valid_series(series_df: DataFrame) -> DataFrame:
    """Return the series that pass validation and can be exploded into rows."""
    return (
        validate_series(series_df)
        .filter(F.col("verdict").isin(*VALID_VERDICTS))
        .select(*series_df.columns)
    )


def filter_valid_hourly_series(series_df: DataFrame) -> DataFrame:
    """Return the valid series with an hourly step. Only these belong in the raw table."""
    return filter_valid_series(series_df.filter(F.col("step_s") == HOURLY_STEP_SECONDS))


def filter_invalid_series(series_df: DataFrame) -> DataFrame:
    """Return the series that fail validation, with their validation status as ``reason``."""
    invalid_df = validate_series(series_df).filter(
        ~F.col("verdict").isin(*VALID_VERDICTS)
    )
    return invalid_df.select(
        "series_id", "location_id", "fetched_at", F.col("verdict").alias("reason")
    )


def explode_series(
    valid_df: DataFrame, variables: Sequence[str] = MEASURES
) -> DataFrame:
    """Explode each valid series into one row per timestamp. Variables are looked up by name; NaN becomes null."""
    arrays = (
        F.get(
            "series_values", F.array_position("variables", name).cast("int") - 1
        ).alias(name)
        for name in variables
    )
    points = F.posexplode(F.arrays_zip(*arrays)).alias("position", "point")
    return valid_df.select(
        "location_id", "fetched_at", "start_s", "step_s", points
    ).select(
        "location_id",
        F.timestamp_seconds(
            F.col("start_s") + F.col("position").cast("bigint") * F.col("step_s")
        ).alias("date"),
        *(nan_to_null(F.col("point")[name]).alias(name) for name in variables),
        F.col("fetched_at").alias("ingested_at"),
    )


def explode_series_in_range(
    valid_df: DataFrame,
    start: dt.date,
    end: dt.date,
    variables: Sequence[str] = MEASURES,
) -> DataFrame:
    """Apply ``explode_series`` to an inclusive UTC date range. Series outside it are filtered out at scan time."""
    first_second = int(utc_midnight(start).timestamp())
    last_second = int(utc_midnight(end).timestamp()) + 86_399
    overlapping_df = valid_df.filter(
        (F.col("end_s") > first_second) & (F.col("start_s") <= last_second)
    )
    return explode_series(overlapping_df, variables).filter(
        within_days("date", start, end)
    )

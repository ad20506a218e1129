"""Monthly summary of the CSV extracts, which have a longer history than the hourly data and include sunshine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, elapsed_micros, month_start
from skyledger.jobs.extract_load import EXTRACT_ROWS
from skyledger.operators.dedupe import deduplicate
from skyledger.operators.joins import join_lookup
from skyledger.operators.reuse import materialise
from skyledger.operators.timeblocks import TimeBlocks
from skyledger.plans.staging import DEFAULT_RULES
from skyledger.schemas import EXTRACT_LINES, EXTRACT_MEASURES, HOUR_KEY
from skyledger.sources.extracts import validate_lines
from skyledger.sources.landed import Inputs, read_input
from skyledger.warehouse.target import Target

# Each extract line aggregates the period ending at its timestamp: six hours, unless the file has a shorter interval.
PERIOD_HOURS = 6
FILE_KEY = ["file_id", "location_id"]


def parse_valid_rows(lines: DataFrame) -> DataFrame:
    """Return typed rows for the extract lines that pass load validation."""
    return (
        validate_lines(lines)
        .filter(F.col("verdict") == "ok")
        .select("file_id", *HOUR_KEY, *EXTRACT_MEASURES)
    )


def infer_file_intervals(df: DataFrame) -> DataFrame:
    """Return the files whose most common sampling interval (``step``, in hours) is less than ``PERIOD_HOURS``."""
    blocks = TimeBlocks(hours_before=PERIOD_HOURS, keys=tuple(FILE_KEY))
    intervals = blocks.annotate(
        df.select(*FILE_KEY, "date"), step=_hours_since_previous(blocks)
    ).filter("step > 0")
    modal_intervals = deduplicate(
        intervals.groupBy(*FILE_KEY, "step").count(), FILE_KEY, ["count", "step"]
    )
    return modal_intervals.filter(F.col("step") < PERIOD_HOURS).drop("count")


def summarise_extracts(df: DataFrame) -> DataFrame:
    """Compute totals and means per location and UTC month over extract rows with a plausible temperature.

    Overlapping periods are counted once, and ``hours`` is the total time covered. Rows with the same location and
    timestamp are deduplicated by highest file id, then highest values. Where overlapping files are misaligned, each
    row is prorated to the part of its period not covered by the previous row.
    """
    deduplicated = deduplicate(
        df.filter(DEFAULT_RULES.plausible), HOUR_KEY, ["file_id", *EXTRACT_MEASURES]
    )
    with_intervals = join_lookup(
        deduplicated,
        materialise(infer_file_intervals(df), "file_steps"),
        FILE_KEY,
        "left",
    )
    blocks = TimeBlocks(hours_before=PERIOD_HOURS)
    hours = F.col("hours")
    with_durations = blocks.annotate(
        with_intervals, hours=F.least("step", _hours_since_previous(blocks))
    )

    def prorated_sum(name: str) -> Column:
        return F.sum(F.col(name) * (hours / F.coalesce("step", F.lit(PERIOD_HOURS))))

    def weighted_mean(name: str) -> Column:
        return F.sum(F.col(name) * hours) / F.sum(
            F.when(F.col(name).isNotNull(), hours)
        )

    return with_durations.groupBy(
        "location_id", month_start("date").alias("date_month")
    ).agg(
        F.sum(hours).alias("hours"),
        prorated_sum("rain").alias("total_rain"),
        prorated_sum("snowfall").alias("total_snowfall"),
        (prorated_sum("sunshine_duration") / 3600).alias("sunshine_hours"),
        F.max("weather_code").alias("max_weather_code"),
        weighted_mean("temperature_2m").alias("avg_temperature"),
        weighted_mean("relative_humidity_2m").alias("avg_humidity"),
    )


def _hours_since_previous(blocks: TimeBlocks) -> Column:
    """Return the hours since the previous row, capped at ``PERIOD_HOURS``."""
    return F.least(
        elapsed_micros(blocks.previous("date"), "date") / HOUR, F.lit(PERIOD_HOURS)
    )


def extract_monthly_weather(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the monthly summary of a target's loaded extracts, or of the valid landed extract lines."""
    if isinstance(inputs, Target):
        return summarise_extracts(inputs.read(EXTRACT_ROWS))
    return summarise_extracts(
        materialise(
            parse_valid_rows(read_input(spark, inputs, EXTRACT_LINES)), "extract_rows"
        )
    )

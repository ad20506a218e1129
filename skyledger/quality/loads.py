"""Load freshness checks and clock shift detection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, elapsed_micros, utc_midnight, time_bucket
from skyledger.functions.values import floor_div
from skyledger.jobs.daily import LAG_DAYS, get_due_day
from skyledger.operators.quantiles import quantile_of_large_groups
from skyledger.operators.skew import apply_with_skew_handling
from skyledger.plans.staging import DEFAULT_RULES
from skyledger.schemas import HOUR_KEY, LOCATIONS, WEATHER_DATA
from skyledger.sources.landed import Inputs, read_input

LOAD_KEY = ["location_id", "ingested_at"]
LATE_AFTER_HOURS = 72
MAX_SHIFT_HOURS = 12
MIN_MATCHES = 12
MAX_SHIFT_MICROS = MAX_SHIFT_HOURS * HOUR
BLOCK_KEY = ["location_id", "block"]
BLOCK_LENGTH = 16 * MAX_SHIFT_MICROS


def check_freshness(
    raw: DataFrame, locations: DataFrame, due_day: dt.date
) -> DataFrame:
    """Report per location whether data for ``due_day`` has arrived, with statistics on first-ingestion delay."""
    dated_rows = raw.filter(F.col("date").isNotNull())
    latest = dated_rows.groupBy("location_id").agg(
        F.max("date").alias("last_date"), F.max("ingested_at").alias("last_ingested_at")
    )
    hourly_delays = dated_rows.groupBy(*HOUR_KEY).agg(
        (elapsed_micros("date", F.min("ingested_at")) / HOUR).alias("delay")
    )
    counts = hourly_delays.groupBy("location_id").agg(
        F.count("*").alias("hours"),
        F.count_if(F.col("delay") > LATE_AFTER_HOURS).alias("late_hours"),
    )
    medians = quantile_of_large_groups(hourly_delays, ["location_id"], "delay", 0.5)
    status = F.when(F.col("last_date").isNull(), "never").when(
        F.col("last_date") >= utc_midnight(due_day), "fresh"
    )
    return (
        locations.select("location_id")
        .join(latest, "location_id", "left")
        .select(
            "location_id",
            status.otherwise("stale").alias("status"),
            "last_date",
            "last_ingested_at",
        )
        .join(counts, "location_id", "left")
        .join(
            medians.withColumnRenamed("quantile", "median_delay"), "location_id", "left"
        )
        .fillna(0, ["hours", "late_hours"])
    )


def filter_comparable_rows(raw: DataFrame) -> DataFrame:
    """Select the load key, timestamp and temperature of raw rows with a non-null key and a plausible temperature."""
    valid_rows = raw.filter(
        f"location_id IS NOT NULL AND date IS NOT NULL AND {DEFAULT_RULES.plausible}"
    )
    return valid_rows.select(*HOUR_KEY, "temperature_2m", "ingested_at")


def get_distinct_load_points(raw: DataFrame) -> DataFrame:
    """Return each load's distinct (timestamp, plausible temperature) points, which are used to compare loads."""
    return filter_comparable_rows(raw).distinct()


def find_shifted_loads(raw: DataFrame, min_matches: int = MIN_MATCHES) -> DataFrame:
    """Find loads whose temperatures match those of earlier loads at a whole-hour offset.

    A load is reported if its best shift is non-zero and matches at least ``min_matches`` and more than half
    of its distinct points. Ties are broken by the smallest absolute shift.
    """
    shift = F.col("shift")
    micros = F.unix_micros("date")
    seen_before = F.col("first_seen") < F.col("ingested_at")
    blocks = F.sequence(
        floor_div(micros - MAX_SHIFT_MICROS, BLOCK_LENGTH),
        floor_div(micros + MAX_SHIFT_MICROS, BLOCK_LENGTH),
    )
    block_rows = filter_comparable_rows(raw).withColumn("block", F.explode(blocks))
    per_shift = (
        apply_with_skew_handling(
            block_rows,
            BLOCK_KEY,
            _with_shift_matches_in_block,
            _with_shift_matches,
            spread_by="ingested_at",
        )
        .filter((shift == 0) | seen_before)
        .groupBy(*LOAD_KEY, "shift")
        .agg(F.count_if(seen_before).alias("matches"), F.count("*").alias("met"))
    )
    # At shift 0 each point matches only its own observation, so that row count equals the load's point count.
    loads = per_shift.groupBy(*LOAD_KEY).agg(
        F.min_by(shift, F.struct(-F.col("matches"), F.abs(shift), shift)).alias(
            "shift_hours"
        ),
        F.max("matches").alias("matched_points"),
        F.max(F.when(shift == 0, F.col("met"))).alias("points"),
    )
    match_count = F.col("matched_points")
    return loads.filter(
        (F.col("shift_hours") != 0)
        & (match_count >= min_matches)
        & (2 * match_count > F.col("points"))
    )


def _with_shift_matches_in_block(rows: DataFrame) -> DataFrame:
    """Compute ``_with_shift_matches`` in one shuffle by co-locating each ``block`` with the rows in its shift range."""
    micros = F.unix_micros("date")
    observations = (
        rows.repartition(*BLOCK_KEY)
        .groupBy(*BLOCK_KEY, "temperature_2m", micros.alias("micros"))
        .agg(F.collect_set("ingested_at").alias("loads"))
    )
    match_window = Window.partitionBy(
        *BLOCK_KEY, "temperature_2m", F.pmod("micros", F.lit(HOUR))
    ).orderBy("micros")
    observation = F.struct(
        F.col("micros").alias("seen_at"), F.array_min("loads").alias("first_seen")
    )
    shift = floor_div(F.col("micros") - F.col("seen_at"), HOUR).cast("int")
    return (
        observations.withColumn(
            "near",
            F.collect_list(observation).over(
                match_window.rangeBetween(-MAX_SHIFT_MICROS, MAX_SHIFT_MICROS)
            ),
        )
        .filter(F.col("block") == floor_div(F.col("micros"), BLOCK_LENGTH))
        .select(
            "location_id", "micros", "near", F.explode("loads").alias("ingested_at")
        )
        .select(*LOAD_KEY, "micros", F.inline("near"))
        .select(*LOAD_KEY, shift.alias("shift"), "first_seen")
    )


def _with_shift_matches(rows: DataFrame) -> DataFrame:
    """Return each whole-hour ``shift`` at which a point's temperature occurs, and when that match was first ingested.

    All loads are first deduplicated to one observation per hour and temperature, which is assigned to the one or
    two time buckets in its shift range. This limits join fan-out to a few dozen rows per point, regardless of
    the number of loads.
    """
    bucket_width = 4 * MAX_SHIFT_MICROS
    micros = F.unix_micros("date")
    points = (
        rows.filter(F.col("block") == time_bucket("date", BLOCK_LENGTH))
        .drop("block")
        .distinct()
    )
    phase = F.pmod(micros, F.lit(HOUR)).alias("phase")
    buckets = F.sequence(
        floor_div(micros - MAX_SHIFT_MICROS, bucket_width),
        floor_div(micros + MAX_SHIFT_MICROS, bucket_width),
    )
    observations = (
        rows.groupBy(*HOUR_KEY, "temperature_2m")
        .agg(F.min("ingested_at").alias("first_seen"))
        .select("*", phase, F.explode(buckets).alias("stretch"))
        .withColumnRenamed("date", "seen_at")
    )
    bucketed_points = points.select(
        "*", phase, time_bucket("date", bucket_width).alias("stretch")
    )
    return (
        bucketed_points.join(
            observations, ["location_id", "stretch", "temperature_2m", "phase"]
        )
        .withColumn(
            "shift", floor_div(elapsed_micros("seen_at", "date"), HOUR).cast("int")
        )
        .filter(F.abs("shift") <= MAX_SHIFT_HOURS)
        .select(*LOAD_KEY, "shift", "first_seen")
    )


def load_freshness(
    spark: SparkSession,
    inputs: Inputs,
    run_date: dt.date = dt.date(2025, 4, 8),
    lag_days: int = LAG_DAYS,
) -> DataFrame:
    """Report whether the daily job has kept each location up to date as of ``run_date``."""
    raw = read_input(spark, inputs, WEATHER_DATA)
    locations = read_input(spark, inputs, LOCATIONS)
    return check_freshness(raw, locations, get_due_day(run_date, lag_days))


def clock_shifted_loads(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report loads that appear to have stored local time as UTC."""
    return find_shifted_loads(read_input(spark, inputs, WEATHER_DATA))

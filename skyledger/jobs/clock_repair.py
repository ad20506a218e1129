"""Repair the timestamps of loads that stored local time as UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, day_start, elapsed_micros, utc_day, utc_year
from skyledger.operators.joins import join_lookup
from skyledger.operators.reuse import materialise
from skyledger.operators.sizes import fits_broadcast
from skyledger.plans.progress import invalidate_watermarks
from skyledger.plans.tables import RAW
from skyledger.quality.loads import (
    LOAD_KEY,
    MIN_MATCHES,
    filter_comparable_rows,
    get_distinct_load_points,
    find_shifted_loads,
)
from skyledger.schemas import HOUR_KEY, LOCATIONS
from skyledger.sources.landed import read_input
from skyledger.warehouse.layout import RowDistribution
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target


def find_local_time_loads(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the loads shifted by their location's winter or summer UTC offset, with its ``timezone``.

    ``find_shifted_loads`` also flags a valid load that follows a faulty one. Its shift has the opposite sign,
    so it is excluded.
    """

    def utc_offset_hours(month: int) -> Column:
        timestamp = day_start(
            F.make_date(utc_year("ingested_at"), F.lit(month), F.lit(1))
        )
        return (
            elapsed_micros(
                timestamp, F.from_utc_timestamp(timestamp, F.col("timezone"))
            )
            / HOUR
        )

    timezones = locations.select("location_id", "timezone")
    candidates = join_lookup(
        find_shifted_loads(raw), timezones, ["location_id"], spread_by="ingested_at"
    )
    confirmed = candidates.filter(
        F.col("shift_hours").isin(utc_offset_hours(1), utc_offset_hours(7))
    )
    return confirmed.select(*LOAD_KEY, "timezone", "shift_hours")


def find_repeated_loads(raw: DataFrame, faulty_loads: DataFrame) -> DataFrame:
    """Return later loads that duplicate ``faulty_loads`` and therefore share their ``timezone`` and ``shift_hours``.

    More than half of a load's data points must match, and more must match the faulty timestamps than the corrected ones.
    Only rows from the faulty loads' days are compared, and only the loads that match on those days are counted.
    """
    join_keys = [*HOUR_KEY, "temperature_2m"]
    timestamps = F.posexplode(F.array("date", _corrected_timestamp())).alias(
        "repaired", "date"
    )
    reference_points = (
        join_lookup(filter_comparable_rows(raw), faulty_loads, LOAD_KEY)
        .select(*faulty_loads.columns, "temperature_2m", timestamps)
        .groupBy(*join_keys)
        .agg(
            F.min(
                F.when(
                    F.col("repaired") == 0,
                    F.struct("ingested_at", "timezone", "shift_hours"),
                )
            ).alias("model"),
            F.max("repaired").alias("is_true"),
        )
    )
    reference_points = materialise(reference_points, "sightings")
    day = utc_day("date").alias("day")
    days = materialise(
        reference_points.select("location_id", day).distinct(), "faulty_days"
    )
    candidates = get_distinct_load_points(
        join_lookup(
            filter_comparable_rows(raw).select("*", day), days, days.columns, "semi"
        )
    )
    is_repeat = F.col("model.ingested_at") < F.col("ingested_at")
    loads = (
        candidates.join(reference_points, join_keys)
        .groupBy(*LOAD_KEY)
        .agg(
            F.count_if(is_repeat).alias("matches"),
            F.count_if(F.col("is_true") == 1).alias("true_matches"),
            F.min(F.when(is_repeat, F.col("model"))).alias("model"),
        )
    )
    loads = materialise(
        loads.filter(f"matches >= {MIN_MATCHES} AND matches > true_matches"),
        "matching_loads",
    )
    point_counts = (
        get_distinct_load_points(
            join_lookup(raw, loads.select(*LOAD_KEY), LOAD_KEY, "semi")
        )
        .groupBy(*LOAD_KEY)
        .count()
    )
    repeated_loads = loads.join(point_counts, LOAD_KEY).filter(
        2 * F.col("matches") > F.col("count")
    )
    return repeated_loads.select(*LOAD_KEY, "model.timezone", "model.shift_hours").join(
        faulty_loads, LOAD_KEY, "anti"
    )


def find_faulty_loads(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Return all loads stored in local time, including repeated loads and those only detectable after a repair.

    A faulty load masks later loads that match it. The search therefore iterates over the affected locations,
    correcting the loads found so far, until it finds no new ones.
    """
    faulty_loads = new_loads = materialise(
        find_local_time_loads(raw, locations), "faulty_loads"
    )
    while not new_loads.isEmpty():
        raw = join_lookup(
            raw, new_loads.select("location_id").distinct(), ["location_id"], "semi"
        )
        raw = materialise(filter_comparable_rows(raw), "suspect_points")
        faulty_loads = materialise(
            faulty_loads.unionByName(find_repeated_loads(raw, faulty_loads)),
            "faulty_loads",
        )
        detected = find_local_time_loads(
            _correct_timestamps(raw, faulty_loads), locations
        ).join(faulty_loads, LOAD_KEY, "anti")
        new_loads = materialise(detected, "faulty_loads")
        faulty_loads = faulty_loads.unionByName(new_loads)
    return faulty_loads


def repair_clocks(target: Target, locations: DataFrame) -> DataFrame:
    """Convert the timestamps of the raw table's faulty loads from local time to UTC and return those loads.

    Only the periods that rows move out of or into are rewritten, in a single write. The repair is idempotent,
    because a repaired load is no longer detected as shifted.
    """
    loads = find_faulty_loads(target.read(RAW), locations)
    affected_rows = join_lookup(target.read(RAW), loads, LOAD_KEY)
    periods = target.periods_of(
        RAW,
        affected_rows.withColumn(
            "date", F.explode(F.array("date", _corrected_timestamp()))
        ),
    )
    if periods:
        invalidate_watermarks(target)
        distribution = (
            RowDistribution.PARTITION if fits_broadcast(loads) else RowDistribution.NONE
        )
        target.replace_periods(
            RAW,
            periods,
            _correct_timestamps(target.read(RAW, periods), loads),
            distribution,
        )
    return loads


def _corrected_timestamp() -> Column:
    return F.to_utc_timestamp("date", F.col("timezone"))


def _correct_timestamps(raw: DataFrame, loads: DataFrame) -> DataFrame:
    with_timezone = join_lookup(raw, loads, LOAD_KEY, "left")
    return with_timezone.withColumn(
        "date", F.coalesce(_corrected_timestamp(), "date")
    ).select(*raw.columns)


def clock_shift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a sandbox copy of the raw table and return each repaired load's row count and corrected time range."""
    target = create_sandbox(spark, data_dir, copy=(RAW,))
    loads = repair_clocks(target, read_input(spark, data_dir, LOCATIONS))
    repaired = join_lookup(target.read(RAW), loads, LOAD_KEY).groupBy(*loads.columns)
    return repaired.agg(
        F.count("date").alias("moved_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )

"""Imputation of missing hours from neighbouring locations, which also handles gaps too long to interpolate.

A missing hour is an on-the-hour timestamp with no reading, between a location's first and last day inclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.times import (
    DAY,
    HOUR,
    elapsed_micros,
    time_bucket_start,
    utc_day,
)
from skyledger.functions.values import floor_div
from skyledger.operators.courses import build_daily_profiles
from skyledger.operators.dedupe import top_n_per_group
from skyledger.operators.joins import join_lookup
from skyledger.operators.reuse import materialise
from skyledger.operators.timeblocks import with_previous_time
from skyledger.plans.staging import DEFAULT_RULES, load_readings
from skyledger.quality.suspects import flag_spikes_and_stuck_values
from skyledger.reports.places import nearest_locations
from skyledger.schemas import HOUR_KEY
from skyledger.sources.landed import Inputs

# Time windows used to compute the offset between two locations, in priority order.
OFFSET_BASES = ("same_day", "adjacent_days", "whole_record")
UNFILLED = "unfilled"
ADJACENT_DAYS = 3


def impute_missing_hours(
    readings: DataFrame, neighbours: DataFrame, min_shared_hours: int = 6
) -> DataFrame:
    """Return one row per imputed ``temperature`` and one per unfilled gap, with its length in ``hours``.

    An imputed value is a neighbour's temperature plus ``offset``, the mean difference between the two locations over
    the highest-priority ``basis`` with at least ``min_shared_hours`` in common. Candidates are ranked by basis, then
    by distance. Spikes and stuck values are excluded from both source values and offsets, and estimates outside the
    valid temperature range are dropped.
    """
    readings = materialise(readings.select(*HOUR_KEY, "temperature"), "temperatures")
    anomalies = materialise(
        flag_spikes_and_stuck_values(readings).select(*HOUR_KEY), "suspect_hours"
    )
    observed = readings.filter(F.col("date") == time_bucket_start("date", HOUR))
    day_bounds = (
        agg_fn(utc_day("date")).alias(name)
        for agg_fn, name in ((F.min, "first_day"), (F.max, "last_day"))
    )
    date_ranges = materialise(
        observed.groupBy("location_id").agg(*day_bounds), "records"
    )
    pairs = materialise(neighbours.join(date_ranges, "location_id"), "lending_pairs")
    imputed = materialise(
        _estimate_from_neighbours(observed, anomalies, pairs, min_shared_hours),
        "estimates",
    )

    sentinels = date_ranges.select(
        "location_id",
        F.explode(
            F.array(_hour_timestamp("first_day", -1), _hour_timestamp("last_day", 24))
        ),
    )
    covered = (
        observed.select(*HOUR_KEY).union(imputed.select(*HOUR_KEY)).union(sentinels)
    )
    gaps = with_previous_time(covered, ["location_id"], "date", "before").filter(
        elapsed_micros("before", "date") > HOUR
    )
    unfilled = gaps.select(
        "location_id",
        F.timestamp_micros(F.unix_micros("before") + HOUR).alias("date"),
        (floor_div(elapsed_micros("before", "date"), HOUR) - 1).alias("hours"),
        F.lit(UNFILLED).alias("basis"),
    )
    return unfilled.unionByName(imputed, allowMissingColumns=True)


def _hour_timestamp(day: str, hour: Column | int) -> Column:
    return F.timestamp_micros(F.unix_date(day) * DAY + hour * HOUR)


def _estimate_from_neighbours(
    observed: DataFrame, anomalies: DataFrame, pairs: DataFrame, min_shared_hours: int
) -> DataFrame:
    """Return the best estimate for each missing hour that a neighbour covers, joining whole days as arrays."""
    profiles = materialise(
        build_daily_profiles(observed.join(anomalies, HOUR_KEY, "anti"), "temperature"),
        "day_courses",
    )
    neighbour_profiles = profiles.select(
        F.col("location_id").alias("neighbour_id"),
        "day",
        F.col("course").alias("other"),
    )
    differences = F.array_compact(
        F.zip_with("course", "other", lambda target, neighbour: target - neighbour)
    )
    difference_sum = F.aggregate(
        differences, F.lit(0.0), lambda acc, difference: acc + difference
    )
    daily_differences = (
        join_lookup(neighbour_profiles, pairs, ["neighbour_id"], spread_by="day")
        .filter("day BETWEEN first_day AND last_day")
        .join(profiles, ["location_id", "day"], "left")
        .withColumns({"shared": F.array_size(differences), "total": difference_sum})
    )

    # Each location pair has one row per day, so window partition size is bounded by the number of days.
    pair_window = Window.partitionBy("location_id", "neighbour_id").orderBy(
        F.unix_date("day")
    )
    frames = [
        (0, 0),
        (-ADJACENT_DAYS, ADJACENT_DAYS),
        (Window.unboundedPreceding, Window.unboundedFollowing),
    ]

    def compute_offset(priority: int, window: WindowSpec) -> Column:
        shared_hours = F.sum("shared").over(window)
        mean = F.try_divide(F.sum("total").over(window), shared_hours)
        return F.when(
            shared_hours >= min_shared_hours,
            F.struct(F.lit(priority).alias("grade"), mean.alias("offset")),
        )

    best_offset = F.coalesce(
        *(
            compute_offset(i, pair_window.rangeBetween(*frame))
            for i, frame in enumerate(frames)
        )
    )
    candidates = (
        daily_differences.withColumn("best", best_offset)
        .filter(F.col("best").isNotNull() & ~F.col("hours").eqNullSafe(24))
        .select("*", "best.*", F.posexplode("other").alias("hour", "lent"))
        .withColumns(
            {
                "date": _hour_timestamp("day", F.col("hour")),
                "temperature": F.col("lent") + F.col("offset"),
            }
        )
        .filter(F.col("course")[F.col("hour")].isNull())
        .filter(
            F.round("temperature", 6).between(
                DEFAULT_RULES.min_temperature, DEFAULT_RULES.max_temperature
            )
        )
        .join(anomalies, HOUR_KEY, "anti")
    )
    return top_n_per_group(
        candidates, HOUR_KEY, ["grade", "distance_km", "neighbour_id"], 1
    ).select(
        *HOUR_KEY,
        F.lit(1).cast("bigint").alias("hours"),
        F.lit(list(OFFSET_BASES))[F.col("grade")].alias("basis"),
        *("temperature", "neighbour_id", "distance_km", "offset"),
    )


def neighbour_gap_fill(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Impute missing temperatures from the three nearest locations within 50 km and report the remaining gaps."""
    return impute_missing_hours(
        load_readings(spark, inputs, "temperature"),
        nearest_locations(spark, inputs).drop("place"),
    )

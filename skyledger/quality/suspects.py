"""Anomaly detection for temperatures that pass the range check but are probably wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, elapsed_micros
from skyledger.functions.values import exceeds
from skyledger.operators.joins import join_lookup
from skyledger.operators.quantiles import quantile, with_ranks
from skyledger.operators.skew import apply_with_skew_handling
from skyledger.operators.timeblocks import TimeBlocks
from skyledger.plans.staging import load_readings
from skyledger.schemas import HOUR_KEY, LOCATIONS
from skyledger.sources.landed import Inputs, read_input


def flag_spikes_and_stuck_values(
    readings: DataFrame, spike_degrees: float = 6.0, stuck_hours: int = 6
) -> DataFrame:
    """Flag readings as ``'spike'`` or ``'stuck'``, with the length of their run of equal temperatures.

    A spike is more than ``spike_degrees`` above, or below, both the previous and the next hour. A
    stuck value stays the same for at least ``stuck_hours`` consecutive hours.
    """
    blocks = TimeBlocks(hours_before=1, hours_after=1)
    temperature = F.col("temperature")
    prev_temperature = F.when(
        elapsed_micros(blocks.previous("date"), "date") == HOUR,
        blocks.previous(temperature),
    )
    next_temperature = F.when(
        elapsed_micros("date", blocks.following("date")) == HOUR,
        blocks.following(temperature),
    )
    prev_diff = temperature - F.col("before")
    next_diff = temperature - F.col("after")
    is_spike = (prev_diff * next_diff > 0) & exceeds(
        F.least(F.abs(prev_diff), F.abs(next_diff)), spike_degrees
    )
    candidates = (
        blocks.annotate(readings, before=prev_temperature, after=next_temperature)
        .filter(is_spike | (prev_diff == 0) | (next_diff == 0))
        .withColumn("continues", prev_diff == 0)
    )
    # A reading equal to an adjacent one belongs to a longer run, so runs of length 1 are the spikes.
    hours = F.col("hours")
    flagged = blocks.runs(candidates, temperature=(F.min, temperature)).filter(
        (hours == 1) | (hours >= stuck_hours)
    )
    return flagged.withColumn(
        "step", F.explode(F.sequence(F.lit(0), hours - 1))
    ).select(
        "location_id",
        F.timestamp_micros(F.unix_micros("first_hour") + F.col("step") * HOUR).alias(
            "date"
        ),
        "temperature",
        F.when(hours == 1, "spike").otherwise("stuck").alias("flag"),
        hours.alias("run_hours"),
    )


def find_area_outliers(
    readings: DataFrame,
    locations: DataFrame,
    max_degrees: float = 5.0,
    min_peers: int = 3,
) -> DataFrame:
    """Find readings that deviate by more than ``max_degrees`` from their area's median for the same hour.

    Readings are ranked per area and hour. For skewed areas with many locations, they are pre-aggregated to counts
    per temperature before ranking, and the outlier temperatures are then joined back to the readings.
    """
    keys = ["area", "date"]

    def select_outliers(ranked: DataFrame) -> DataFrame:
        return (
            ranked.filter(F.col("group_size") >= min_peers)
            .withColumn(
                "area_median",
                quantile("temperature", 0.5, over=Window.partitionBy(*keys)),
            )
            .withColumn("deviation", F.col("temperature") - F.col("area_median"))
            .filter(exceeds(F.abs("deviation"), max_degrees))
        )

    def detect_unskewed(areas: DataFrame) -> DataFrame:
        return select_outliers(
            with_ranks(
                join_lookup(readings, areas, ["location_id"]), keys, "temperature"
            )
        )

    def detect_skewed(areas: DataFrame) -> DataFrame:
        joined = join_lookup(readings, areas, ["location_id"])
        outliers = select_outliers(
            with_ranks(
                joined.groupBy(*keys, "temperature").count(),
                keys,
                "temperature",
                "count",
            )
        )
        return joined.join(outliers.drop("count"), [*keys, "temperature"])

    area_lookup = locations.filter(F.col("area").isNotNull()).select(
        "location_id", "area"
    )
    return apply_with_skew_handling(
        area_lookup, ["area"], detect_unskewed, detect_skewed, spread_by="location_id"
    ).select(
        *HOUR_KEY,
        "area",
        "temperature",
        "area_median",
        "deviation",
        F.col("group_size").alias("peers"),
    )


def suspect_temperatures(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the readings flagged as spikes or stuck values."""
    return flag_spikes_and_stuck_values(load_readings(spark, inputs, "temperature"))


def area_outliers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the readings that are outliers relative to other locations in the same area."""
    readings = load_readings(spark, inputs, "temperature")
    return find_area_outliers(readings, read_input(spark, inputs, LOCATIONS))

"""Geographic reports: bounding box extracts, area rollups and nearest neighbours."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import utc_year
from skyledger.operators.joins import join_lookup
from skyledger.operators.neighbours import nearest_neighbours
from skyledger.operators.sizes import fits_broadcast
from skyledger.plans.staging import (
    DEFAULT_RULES,
    StagingRules,
    clean_readings,
    load_readings,
    get_staging_rules,
)
from skyledger.plans.tables import RAW_NAMES
from skyledger.schemas import LOCATIONS, WEATHER_DATA
from skyledger.sources.landed import Inputs, read_input

# Indexed by ``grouping_id`` over area and year.
ROLLUP_LEVELS = ("area_year", "area", "year", "total")


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds. If ``west > east``, the box crosses the antimeridian."""

    south: float
    north: float
    west: float
    east: float

    def holds_location(self) -> Column:
        """Return a predicate that checks whether a row's ``latitude`` and ``longitude`` are inside the box."""
        within_west = F.col("longitude") >= self.west
        within_east = F.col("longitude") <= self.east
        in_longitude_range = (
            (within_west & within_east)
            if self.west <= self.east
            else (within_west | within_east)
        )
        return F.col("latitude").between(self.south, self.north) & in_longitude_range


NORTHERN_EUROPE = BoundingBox(south=50, north=66, west=0, east=40)


def extract_box(
    raw: DataFrame,
    locations: DataFrame,
    box: BoundingBox,
    variables: Sequence[str],
    rules: StagingRules = DEFAULT_RULES,
) -> DataFrame:
    """Unpivot the cleaned readings inside ``box`` to one row per reading and selected raw variable, dropping nulls."""
    box_locations = locations.filter(box.holds_location()).select(
        "location_id", "latitude", "longitude"
    )
    if fits_broadcast(box_locations):
        # A broadcast semi join drops rows for other locations before the shuffle.
        raw = join_lookup(raw, box_locations, ["location_id"], "semi")
    staged_names = {raw_name: name for name, raw_name in RAW_NAMES.items()}
    readings = clean_readings(
        raw, *(staged_names[name] for name in variables), rules=rules
    )
    return (
        join_lookup(
            readings.withColumnsRenamed(RAW_NAMES), box_locations, ["location_id"]
        )
        .unpivot(
            [*box_locations.columns, "date"],
            list(variables),
            "variable_name",
            "reading_value",
        )
        .filter(F.col("reading_value").isNotNull())
    )


def roll_up_areas(readings: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate readings per area and UTC year, with subtotals and a grand total.

    Readings are pre-aggregated to one row per location and year before the area join and the four-level cube.
    """
    yearly = readings.groupBy("location_id", utc_year("date").alias("year")).agg(
        F.count("*").alias("hours"),
        F.min("temperature").alias("lowest"),
        F.max("temperature").alias("highest"),
        F.sum("temperature").alias("degrees"),
        F.sum("precipitation").alias("amount"),
        F.count("precipitation").alias("gauged"),
    )
    with_area = yearly.join(
        locations.select("location_id", "area"), "location_id", "left"
    ).fillna({"area": "(unknown)"})
    metrics = {
        "hours": F.sum("hours"),
        "location_count": F.count_distinct("location_id"),
        "min_temperature": F.min("lowest"),
        "max_temperature": F.max("highest"),
        "avg_temperature": F.sum("degrees") / F.sum("hours"),
        "avg_precipitation": F.try_divide(F.sum("amount"), F.sum("gauged")),
    }
    cubed = with_area.cube("area", "year").agg(
        F.lit(list(ROLLUP_LEVELS))[F.grouping_id().cast("int")].alias("level"),
        *(expr.alias(name) for name, expr in metrics.items()),
    )
    return cubed.fillna({"area": "(all)", "year": 0}).select(
        "level", "area", "year", *metrics
    )


def box_range_extract(
    spark: SparkSession,
    inputs: Inputs,
    box: BoundingBox = NORTHERN_EUROPE,
    start: dt.date = dt.date(2023, 1, 1),
    end: dt.date = dt.date(2024, 12, 31),
    variables: Sequence[str] = (
        "temperature_2m",
        "soil_temperature_0_to_7cm",
        "precipitation",
    ),
) -> DataFrame:
    """Extract the selected variables for a bounding box and date range, in long format."""
    raw = read_input(spark, inputs, WEATHER_DATA, days=(start, end))
    return extract_box(
        raw,
        read_input(spark, inputs, LOCATIONS),
        box,
        variables,
        get_staging_rules(inputs),
    )


def area_rollup(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Roll up weather metrics by area and year for drill-down."""
    readings = load_readings(spark, inputs, "temperature", "precipitation")
    return roll_up_areas(readings, read_input(spark, inputs, LOCATIONS))


def nearest_locations(
    spark: SparkSession, inputs: Inputs, count: int = 3, max_km: float = 50.0
) -> DataFrame:
    """Find each location's nearest neighbours, which can be used for imputation or may be duplicates of it."""
    return nearest_neighbours(
        read_input(spark, inputs, LOCATIONS), "location_id", count, max_km
    )

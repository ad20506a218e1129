"""Duplicate detection for extract files and locations ingested under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import great_circle_km, to_cartesian
from skyledger.operators.dedupe import find_duplicates
from skyledger.operators.grid import grid_cell, explode_nearby_cells
from skyledger.schemas import EXTRACT_LINES, LOCATIONS
from skyledger.sources.landed import Inputs, read_input


def compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute the number of ``lines`` and a 128-bit content ``fingerprint`` per extract file and location.

    Each line is hashed with its line number and the hashes are XORed in any order, so no task needs a whole file.
    """
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line")) for seed in (0, 1))
    by_file = lines.groupBy("file_id", "location_id")
    return by_file.agg(
        F.count("*").alias("lines"), F.array(*hashes).alias("fingerprint")
    )


def repeated_extract_files(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find extract files identical to another file for the same location. Loading both would duplicate the rows."""
    fingerprints = compute_file_fingerprints(read_input(spark, inputs, EXTRACT_LINES))
    duplicates = find_duplicates(
        fingerprints, "file_id", ["location_id", "lines", "fingerprint"]
    )
    return duplicates.select("file_id", "location_id", "lines", "original_id")


def find_duplicate_locations(locations: DataFrame, near_km: float) -> DataFrame:
    """Find locations that share a name (``value``) with a lower-id location within ``near_km``.

    ``original_id`` is the lowest matching id. Names are compared ignoring case and surrounding spaces.
    Candidate pairs are limited to distinct coordinates joined on grid cell.
    """
    name = F.lower(F.trim("location_name")).alias("value")
    point = F.col("place")
    normalised = locations.select(
        "location_id", name, to_cartesian().alias("place")
    ).filter(F.col("value") != "")
    points = normalised.groupBy("value", "place").agg(
        F.min("location_id").alias("original_id")
    )
    grid_index = points.select(
        "value",
        grid_cell(point, 2 * near_km).alias("cell"),
        point.alias("other"),
        "original_id",
    )
    originals = (
        explode_nearby_cells(points.drop("original_id"), point, 2 * near_km, near_km)
        .join(grid_index, ["value", "cell"])
        .filter(great_circle_km(point, F.col("other")) <= near_km)
        .groupBy("value", "place")
        .agg(F.min("original_id").alias("original_id"))
    )
    return (
        normalised.join(originals, ["value", "place"])
        .filter("original_id < location_id")
        .drop("place")
    )


def repeated_locations(
    spark: SparkSession, inputs: Inputs, near_km: float = 5.0
) -> DataFrame:
    """Find duplicates of a lower-id location by coordinates (``'spot'``) or by ``'name'`` within ``near_km``.

    Duplicates are fetched twice and double-counted in every metric for their area. Locations that share a name
    but are further apart are treated as distinct.
    """
    locations = read_input(spark, inputs, LOCATIONS)
    coords = F.concat_ws(
        ",", *(F.col(name).cast("decimal(7, 4)") for name in ("latitude", "longitude"))
    )
    same_coords = find_duplicates(
        locations.select("location_id", coords.alias("value")), "location_id", ["value"]
    )
    by_coords, by_name = (
        duplicates.select(
            "location_id", F.lit(match_type).alias("shares"), "value", "original_id"
        )
        for match_type, duplicates in (
            ("spot", same_coords),
            ("name", find_duplicate_locations(locations, near_km)),
        )
    )
    return by_coords.union(by_name)

"""Exact k-nearest-neighbour search on the sphere, robust to densely clustered locations.

Locations are counted in a multi-level 3D grid whose cell size halves at each level, down to one metre.
The smallest cell that holds a location and enough others bounds the distance to its neighbours, so only
nearby cells at that level are searched. Locations with identical coordinates share one search, and only
the first few of them by id are kept as candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import great_circle_km, to_cartesian
from skyledger.operators.dedupe import top_n_per_group
from skyledger.operators.grid import grid_cell, explode_nearby_surface_cells

# Distances are rounded to the metre, so a location up to a metre further away may still tie.
RESOLUTION_KM = 0.001
COORDINATE_COLUMNS = ["latitude", "longitude"]


def nearest_neighbours(
    locations: DataFrame, id_column: str, k: int, max_km: float
) -> DataFrame:
    """Return each location's ``k`` nearest neighbours within ``max_km``, breaking ties by lowest id.

    ``locations`` must have a unique ``id_column``, plus ``latitude`` and ``longitude``. The result has
    ``id_column``, ``place`` (the neighbour's rank), ``neighbour_id`` and ``distance_km``.
    """
    k_with_self = k + 1
    coarsest_km = max(max_km, RESOLUTION_KM) / math.sqrt(3)
    finest_level = max(0, math.ceil(math.log2(coarsest_km / RESOLUTION_KM)))
    cell_size = coarsest_km / F.pow(F.lit(2.0), "level")

    points = locations.select(
        F.col(id_column).alias("neighbour_id"), *COORDINATE_COLUMNS
    )
    candidates = top_n_per_group(
        points, COORDINATE_COLUMNS, ["neighbour_id"], k_with_self
    ).drop("place")
    levels = F.explode(F.sequence(F.lit(0), F.lit(finest_level)))
    grid_index = (
        candidates.withColumn("there", to_cartesian())
        .withColumn("level", levels)
        .withColumn("cell", grid_cell(F.col("there"), cell_size))
    )

    queries = _choose_grid_levels(grid_index, k_with_self, finest_level).withColumns(
        {"here": to_cartesian(), "side": cell_size}
    )
    search_radius = F.col("side") * math.sqrt(3) + 1.01 * RESOLUTION_KM
    probes = explode_nearby_surface_cells(
        queries, F.col("here"), F.col("side"), search_radius
    )
    pairs = probes.join(grid_index.drop(*COORDINATE_COLUMNS), ["level", "cell"]).select(
        *COORDINATE_COLUMNS, "neighbour_id", _distance()
    )
    order_by = ["distance_km", "neighbour_id"]
    nearest = (
        top_n_per_group(pairs, COORDINATE_COLUMNS, order_by, k_with_self)
        .filter(F.col("distance_km") <= max_km)
        .drop("place")
    )

    # The rebalance hint gives the join its own shuffle on both sides, so skewed coordinates can be split.
    matches = locations.select(id_column, *COORDINATE_COLUMNS).join(
        nearest.hint("rebalance"), COORDINATE_COLUMNS
    )
    neighbours = top_n_per_group(
        matches.filter(F.col(id_column) != F.col("neighbour_id")),
        [id_column],
        order_by,
        k,
    )
    return neighbours.select(id_column, "place", "neighbour_id", "distance_km")


def _choose_grid_levels(
    grid_index: DataFrame, min_points: int, finest_level: int
) -> DataFrame:
    """Return the finest ``level`` at which each coordinate's cell has at least ``min_points`` points, or 0."""
    capped = top_n_per_group(
        grid_index.drop("there"), ["level", "cell"], ["neighbour_id"], min_points
    )
    sparse = capped.withColumn(
        "held", F.count("*").over(Window.partitionBy("level", "cell"))
    )
    sparse = sparse.filter(F.col("held") < min_points).select(
        *COORDINATE_COLUMNS, (F.col("level") - 1).alias("level")
    )
    finest = grid_index.filter(F.col("level") == finest_level).select(
        *COORDINATE_COLUMNS, "level"
    )
    return (
        sparse.union(finest)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.greatest(F.min("level"), F.lit(0)).alias("level"))
    )


def _distance() -> Column:
    return F.round(great_circle_km(F.col("here"), F.col("there")), 3).alias(
        "distance_km"
    )

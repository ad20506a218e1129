"""Spatial grid indexing that turns a distance search into an equi-join on cubic cells.

A point is a struct with one field per axis; by default it is a position on the Earth.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.geo import AXES, EARTH_RADIUS_KM
from skyledger.functions.values import sum_columns

# Maximum distance from the centre of a unit cube to any point in it: sqrt(3) / 2, rounded up.
HALF_DIAGONAL = 0.87


def grid_cell(
    point: Column, cell_size: Column | float, axes: Sequence[str] = AXES
) -> Column:
    """Return the grid cell containing ``point``, for cells with side length ``cell_size``."""
    return F.struct(*(F.floor(point[axis] / cell_size).alias(axis) for axis in axes))


def explode_nearby_cells(
    rows: DataFrame,
    point: Column,
    cell_size: Column | float,
    radius: Column | float,
    axes: Sequence[str] = AXES,
) -> DataFrame:
    """Explode each row into one row per grid ``cell`` within ``radius`` of its ``point``."""
    exploded = rows.withColumns(
        {"_point": point, "_side": F.lit(cell_size), "_reach": F.lit(radius)}
    )
    for axis in axes:
        cell_indices = f"sequence(floor((_point.{axis} - _reach) / _side), floor((_point.{axis} + _reach) / _side))"
        exploded = exploded.selectExpr("*", f"explode({cell_indices}) AS {axis}")
    sq_dists = (
        f"pow(greatest(abs(({axis} + 0.5D) * _side - _point.{axis}) - _side / 2, 0), 2)"
        for axis in axes
    )
    return exploded.filter(f"{' + '.join(sq_dists)} <= pow(_reach, 2)").select(
        *rows.columns, F.struct(*axes).alias("cell")
    )


def explode_nearby_surface_cells(
    rows: DataFrame,
    point: Column,
    cell_size_km: Column | float,
    radius_km: Column | float,
) -> DataFrame:
    """Apply ``explode_nearby_cells`` to positions on the Earth, pruning cells entirely above or below the surface."""
    centre_distance_km = (
        F.sqrt(sum_columns((F.col("cell")[axis] + 0.5) ** 2 for axis in AXES))
        * cell_size_km
    )
    touches_surface = (
        F.abs(centre_distance_km - EARTH_RADIUS_KM) <= HALF_DIAGONAL * cell_size_km
    )
    return explode_nearby_cells(rows, point, cell_size_km, radius_km).filter(
        touches_surface
    )

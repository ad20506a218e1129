"""Geometry on a spherical Earth.

Locations use 3D Cartesian coordinates, so the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.values import sum_columns

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def to_cartesian(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Convert coordinates to a struct of ``x``, ``y`` and ``z``, in kilometres from the Earth's centre."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat_rad)).alias("z"),
    )


def great_circle_km(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two Cartesian points, or null if any coordinate is null."""
    chord = F.sqrt(sum_columns((point_a[axis] - point_b[axis]) ** 2 for axis in AXES))
    antipodal_chord = F.sqrt(
        sum_columns((point_a[axis] + point_b[axis]) ** 2 for axis in AXES)
    )
    return 2 * EARTH_RADIUS_KM * F.atan2(chord, antipodal_chord)


def chord_km(surface_km: float) -> float:
    """Convert the great-circle distance ``surface_km`` to a straight-line chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(surface_km / EARTH_RADIUS_KM, math.pi) / 2)
    )

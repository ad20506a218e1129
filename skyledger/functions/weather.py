"""Meteorological classifications and formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive ranges of integer weather codes and the condition each maps to.
CODE_RANGES = (
    (0, 39, "dry"),
    (40, 49, "fog"),
    (50, 69, "rain"),
    (70, 79, "snow"),
    (80, 89, "rain"),
    (90, 99, "storm"),
)
CONDITIONS = tuple(dict.fromkeys(name for _, _, name in CODE_RANGES))

# Compass sectors clockwise from north, and the speed in km/h below which wind is classified as calm.
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
CALM_THRESHOLD = 2.0


def condition(code: Column) -> Column:
    """Map a weather code to its condition, returning null for null, fractional and out-of-range codes."""
    condition_name = F.coalesce(
        *(F.when(code.between(low, high), name) for low, high, name in CODE_RANGES)
    )
    return F.when(code == F.rint(code), condition_name)


def wind_sector(speed: Column, direction: Column) -> Column:
    """Return ``'calm'`` or the 45-degree sector the wind blows from (lower bound inclusive)."""
    sector = F.when(speed < CALM_THRESHOLD, "calm")
    for index, name in enumerate(SECTORS):
        sector = sector.when(direction < 22.5 + 45 * index, name)
    return sector.otherwise(SECTORS[0])


def wind_chill(temperature: Column, speed: Column) -> Column:
    """Compute the wind chill index from degrees Celsius and km/h, falling back to ``temperature`` where undefined."""
    chill = 13.12 + 0.6215 * temperature + (0.3965 * temperature - 11.37) * speed**0.16
    return F.when((temperature <= 10) & (speed > 4.8), chill).otherwise(temperature)


def wet_fraction(precipitation: Column) -> Column:
    """Return an aggregate expression for the fraction of non-null precipitation values above zero."""
    return F.avg((precipitation > 0).cast("double"))

"""Small numeric helpers."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. In Spark, NaN is greater than every number and propagates through sums and means."""
    return F.nanvl(value, F.lit(None).cast("double"))


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer floor division by a positive ``divisor``."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def exceeds(value: Column, threshold: float) -> Column:
    """Check whether ``value`` exceeds ``threshold`` at six decimal places, to ignore floating-point noise."""
    # The plain comparison short-circuits the much slower decimal rounding for most rows.
    return (value > threshold) & (F.round(value, 6) > threshold)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(operator.add, columns)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]

"""Mergeable aggregates: compute partial results first, then combine them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input column or expression.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def build_aggregates(aggregates: Mapping[str, AggregateSpec]) -> list[Column]:
    """Return named aggregate expressions over the input rows."""
    return [agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items()]


def merge_aggregates(aggregates: Mapping[str, AggregateSpec]) -> list[Column]:
    """Return named expressions that merge partial results from ``build_aggregates`` or ``merge_aggregates``."""
    return [agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()]

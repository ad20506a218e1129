"""Exact sort-based quantiles.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. These operators rank
values with sorts that can spill to disk, and pre-aggregate large groups to value counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BINS_PER_LOG_UNIT = 64


def with_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_column: str | None = None,
) -> DataFrame:
    """Add ``group_size`` and the 0-based rank range ``[rank_from, rank_until)``, ordered by ``value_column``.

    Each row spans one rank, or the number of ranks in ``count_column`` if given.
    """
    weight = F.col(count_column) if count_column else F.lit(1)
    window = Window.partitionBy(*keys).orderBy(value_column)
    rank_until = F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
    group_size = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return df.withColumns(
        {
            "rank_from": rank_until - weight,
            "rank_until": rank_until,
            "group_size": group_size,
        }
    )


def quantile(
    value_column: str, fraction: float, over: WindowSpec | None = None
) -> Column:
    """Aggregate ``with_ranks`` output to the linearly interpolated value at rank ``fraction * (group_size - 1)``."""
    position = _quantile_position(fraction)

    def group_max(column: Column) -> Column:
        return F.max(column) if over is None else F.max(column).over(over)

    lower = group_max(F.when(_contains_rank(F.floor(position)), F.col(value_column)))
    upper = group_max(F.when(_contains_rank(F.ceil(position)), F.col(value_column)))
    return lower + (upper - lower) * group_max(position - F.floor(position))


def quantile_of_large_groups(
    df: DataFrame, keys: Sequence[str], value_column: str, fraction: float
) -> DataFrame:
    """Compute an exact ``quantile`` column per group without shuffling a whole group to one task.

    Values are counted in histogram bins about 1.6 percent wide. Only the one or two bins that contain
    the target position are then ranked.
    """
    bin_keys = [*keys, "band"]
    binned = df.select(
        *keys,
        value_column,
        F.floor(F.asinh(value_column) * BINS_PER_LOG_UNIT).alias("band"),
    )
    position = _quantile_position(fraction)
    target_bins = (
        with_ranks(binned.groupBy(*bin_keys).count(), keys, "band", "count")
        .filter(_contains_rank(F.floor(position)) | _contains_rank(F.ceil(position)))
        .select(
            *bin_keys,
            F.col("rank_from").alias("skipped"),
            F.col("group_size").alias("whole_size"),
        )
    )
    counts = (
        binned.join(target_bins, bin_keys)
        .groupBy(*bin_keys, "skipped", "whole_size", value_column)
        .count()
    )
    group_ranks = {
        name: F.col(name) + F.col("skipped") for name in ("rank_from", "rank_until")
    }
    ranked = with_ranks(counts, bin_keys, value_column, "count").withColumns(
        group_ranks | {"group_size": F.col("whole_size")}
    )
    return ranked.groupBy(*keys).agg(quantile(value_column, fraction).alias("quantile"))


def _quantile_position(fraction: float) -> Column:
    return (F.col("group_size") - 1) * float(fraction)


def _contains_rank(rank: Column) -> Column:
    return (F.col("rank_from") <= rank) & (rank < F.col("rank_until"))

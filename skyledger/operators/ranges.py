"""Aggregation over many overlapping ranges, without joining each range to every row it covers.

Rows are pre-aggregated into a segment tree whose nodes span 1, 32 or 1,024 positions. A range decomposes
into top-level nodes plus, at each end, fewer than 32 nodes from each lower level. Ten years of daily data
therefore need about 65 nodes instead of 3,650.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.totals import AggregateSpec, merge_aggregates, build_aggregates

FAN_OUT_BITS = 5
TOP_LEVEL = 2
UNBOUNDED = 1 << 60


def aggregate_over_ranges(
    df: DataFrame,
    position: Column,
    ranges: DataFrame,
    key: str,
    aggregates: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Compute ``aggregates`` over ``df`` for each distinct row of ``ranges``; null if it covers no rows.

    A range covers the rows with the same ``key`` whose integer ``position`` lies between its ``first``
    and ``last`` columns, inclusive. A null bound means unbounded.
    """
    segments = _pieces(
        F.coalesce("first", F.lit(-UNBOUNDED)), F.coalesce("last", F.lit(UNBOUNDED)) + 1
    )
    range_segments = ranges.withColumn("piece", F.explode_outer(segments))
    tree = _build_segment_tree(df, position, key, aggregates).withColumnRenamed(
        key, "tree_key"
    )
    join_condition = (
        (F.col(key) == F.col("tree_key"))
        & (F.col("piece.level") == F.col("level"))
        & (F.col("piece.parent") == F.col("parent"))
        & (F.col("piece.start") <= F.col("node"))
        & (F.col("node") < F.col("piece.end"))
    )
    return (
        range_segments.join(tree, join_condition, "left")
        .groupBy(*ranges.columns)
        .agg(*merge_aggregates(aggregates))
    )


def _build_segment_tree(
    df: DataFrame, position: Column, key: str, aggregates: Mapping[str, AggregateSpec]
) -> DataFrame:
    leaves = df.groupBy(key, position.cast("bigint").alias("leaf")).agg(
        *build_aggregates(aggregates)
    )
    ancestors = F.array(
        *(F.shiftright("leaf", FAN_OUT_BITS * level) for level in range(TOP_LEVEL + 1))
    )
    nodes = leaves.select("*", F.posexplode(ancestors).alias("level", "node"))
    parent = F.when(
        F.col("level") < TOP_LEVEL, F.shiftright("node", FAN_OUT_BITS)
    ).otherwise(0)
    return (
        nodes.groupBy(key, "level", "node")
        .agg(*merge_aggregates(aggregates))
        .withColumn("parent", parent)
    )


def _pieces(start: Column, end: Column) -> Column:
    """Split ``[start, end)`` into at most five segments, each of consecutive nodes with the same parent."""

    def make_segment(level: int, parent: Column, low: Column, high: Column) -> Column:
        return F.struct(
            F.lit(level).alias("level"),
            parent.alias("parent"),
            low.alias("start"),
            high.alias("end"),
        )

    segments = []
    for level in range(TOP_LEVEL):
        parent_start = F.shiftright(start - 1, FAN_OUT_BITS) + 1
        parent_end = F.shiftright(end, FAN_OUT_BITS)
        left_end = F.least(end, F.shiftleft(parent_start, FAN_OUT_BITS))
        right_start = F.greatest(left_end, F.shiftleft(parent_end, FAN_OUT_BITS))
        segments += [
            make_segment(level, parent_start - 1, start, left_end),
            make_segment(level, parent_end, right_start, end),
        ]
        start, end = parent_start, parent_end
    segments.append(make_segment(TOP_LEVEL, F.lit(0).cast("bigint"), start, end))
    return F.filter(
        F.array(*segments), lambda segment: segment["start"] < segment["end"]
    )

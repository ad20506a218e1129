"""Joins between large, skewed tables and lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import month_start
from skyledger.operators.names import unique_column_name
from skyledger.operators.sizes import (
    fits_broadcast,
    find_frequent_keys,
    repartition_by_range,
)

SALT_BUCKETS = 32
HOT_ABOVE = 500_000
MAX_SALTED_KEYS = 1000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: str = "date",
) -> DataFrame:
    """Join ``rows`` to a lookup table that has few rows per key; ``how`` is inner, left, semi or anti.

    A small enough lookup is broadcast to avoid shuffling ``rows``. Otherwise both sides are shuffled, and ``rows``
    is sampled to detect hot keys. Only those keys are salted: their lookup rows are replicated ``SALT_BUCKETS``
    times, and their input rows are assigned a salt by hashing the ``spread_by`` column. Adaptive query execution
    handles any remaining skew. Sampling affects only the plan, never the result.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in on)
    )
    frequent_keys = find_frequent_keys(
        rows.select(key_hash.alias("key_hash")), ["key_hash"], HOT_ABOVE
    )
    hot_key_hashes = [
        row.key_hash
        for row in frequent_keys.orderBy(F.desc("rows")).take(MAX_SALTED_KEYS)
    ]
    if not hot_key_hashes:
        return rows.join(lookup, list(on), how)
    salt_col = unique_column_name(rows.columns + lookup.columns, "_salt")
    num_buckets = F.when(key_hash.isin(hot_key_hashes), SALT_BUCKETS).otherwise(1)
    salted_rows = rows.withColumn(salt_col, F.pmod(F.hash(spread_by), num_buckets))
    salted_lookup = lookup.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_rows.join(salted_lookup, [*on, salt_col], how).drop(salt_col)


def full_join_by_month(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Full outer join on ``key``, returning the key columns and the structs ``left`` and ``right``.

    ``right`` must have at most one row per key. Null keys never match.

    A regular join would scatter each series across all partitions. This range-partitions by the UTC month of the
    key's timestamp and then by the key, so the result can be written by period without another shuffle.
    ``num_partitions`` is passed to ``repartition_by_range``.
    """

    def pack_values(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*key, F.struct(*rows.drop(*key).columns).alias(name))

    months = {
        f"_month_{name}": month_start(name)
        for name, dtype in left.select(*key).dtypes
        if dtype == "timestamp"
    }
    unioned = (
        pack_values(left, "left")
        .unionByName(pack_values(right, "right"), allowMissingColumns=True)
        .withColumns(months)
    )
    is_left = F.col("left").isNotNull()
    has_key = F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in key))
    right_first_window = Window.partitionBy(*key, *months).orderBy("_is_left")
    windowed = (
        repartition_by_range(unioned, num_partitions, *months, *key)
        .withColumn("_is_left", is_left)
        .select(
            "*",
            F.first("right")
            .over(right_first_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("_partner"),
            F.lead("_is_left", default=False)
            .over(right_first_window)
            .alias("_is_taken"),
        )
    )
    joined = windowed.filter(is_left | ~(has_key & F.col("_is_taken")))
    return joined.select(
        *key,
        "left",
        F.when(has_key, F.col("_partner")).otherwise(F.col("right")).alias("right"),
    )

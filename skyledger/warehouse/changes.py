"""Idempotent appends and upserts, so that failed jobs can safely be rerun."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import month_start
from skyledger.operators.joins import full_join_by_month
from skyledger.operators.reuse import materialised
from skyledger.operators.sizes import fits_broadcast
from skyledger.schemas import Table
from skyledger.warehouse.layout import RowDistribution
from skyledger.warehouse.target import Target

MergeFunction = Callable[[Column, Column], Column]


def find_new_rows(
    target: Target, table: Table, rows: DataFrame, key: Sequence[str]
) -> DataFrame | None:
    """Return the rows whose ``key`` is not yet in the table, or None if the table exists and ``rows`` is empty.

    Only the key columns of the affected partitions are read. If they have no overlap with ``rows`` on the first
    key column, as when all responses are new, ``rows`` is returned unchanged to avoid a shuffle.
    """
    if not target.exists(table):
        return rows
    target.refresh(table)
    partitions = target.periods_of(table, rows)
    if not partitions:
        return None
    stored_keys_df = target.read(table, partitions).select(*key)
    overlap_df = (
        rows.select(key[0])
        .distinct()
        .join(stored_keys_df.select(key[0]).distinct(), key[0])
    )
    return (
        rows if overlap_df.isEmpty() else rows.join(stored_keys_df, list(key), "anti")
    )


def append_new_rows(
    target: Target, table: Table, rows: DataFrame, key: Sequence[str]
) -> int:
    """Append the rows from ``find_new_rows``, creating the table if needed, and return the number appended."""
    new_rows_df = find_new_rows(target, table, rows, key)
    return 0 if new_rows_df is None else target.append(table, new_rows_df)


def upsert(
    target: Target,
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    merge: MergeFunction | None = None,
    grouping: RowDistribution = RowDistribution.NONE,
) -> DataFrame:
    """Insert ``rows``, which must be unique by ``key``, replacing stored rows with the same key.

    ``merge(stored, arrived)`` overrides conflict resolution. It receives the non-key columns of both rows as
    structs (``stored`` is null for a new key) and returns a struct of the columns to set. ``grouping``
    describes how ``rows`` is distributed across tasks.

    Only the affected partitions are read and rewritten. Returns their updated contents.
    """
    if not target.exists(table):
        target.replace(table, rows, grouping=grouping)
        return target.read(table)
    # Materialise the input because it is used several times, and writing it out makes its size known.
    with materialised(rows, "upsert") as incoming_df:
        partitions = target.periods_of(table, incoming_df)
        if partitions:
            with _split_by_key_conflict(
                target.read(table, partitions), incoming_df, list(key), table
            ) as (candidates_df, unchanged_df):
                merged_df = unchanged_df.unionByName(
                    _merged(candidates_df, incoming_df, list(key), merge)
                )
                by_month = merge is not None and table.dated_by in key
                target.replace_periods(
                    table,
                    partitions,
                    merged_df,
                    RowDistribution.MONTH if by_month else RowDistribution.NONE,
                )
    return target.read(table, partitions)


@contextmanager
def _split_by_key_conflict(
    stored: DataFrame, arrived: DataFrame, key: list[str], table: Table
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the stored rows that may conflict with incoming rows, and the rest, which are copied without a shuffle.

    Split by key if the incoming keys can be broadcast, otherwise by location and month. If neither is
    possible, treat every stored row as a potential conflict.
    """

    def split_by_match(
        df: DataFrame, keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        splits = (
            df.join(F.broadcast(keys_df), keys_df.columns, join_type)
            for join_type in ("semi", "anti")
        )
        return tuple(split_df.select(*stored.columns) for split_df in splits)

    if fits_broadcast(arrived.select(*key)):
        yield split_by_match(stored, arrived.select(*key))
    elif {"location_id", table.dated_by} <= set(key):
        month = month_start(table.dated_by).alias("_month")
        with materialised(
            arrived.select("location_id", month).distinct(), "upsert_months"
        ) as months_df:
            yield (
                split_by_match(stored.select("*", month), months_df)
                if fits_broadcast(months_df)
                else (stored, stored.limit(0))
            )
    else:
        yield stored, stored.limit(0)


def _merged(
    stored: DataFrame, arrived: DataFrame, key: list[str], merge: MergeFunction | None
) -> DataFrame:
    if merge is None:
        unmatched_df = stored.join(arrived.select(*key), key, "anti")
        return unmatched_df.unionByName(arrived, allowMissingColumns=True).select(
            *stored.columns
        )

    existing, incoming = F.col("left"), F.col("right")
    joined_df = full_join_by_month(stored, arrived, key).withColumn(
        "merged", merge(existing, incoming)
    )
    updates = {
        name: F.when(incoming.isNull(), existing[name]).otherwise(F.col("merged")[name])
        for name in joined_df.select("merged.*").columns
    }
    return joined_df.select("*", "left.*").withColumns(updates).select(*stored.columns)

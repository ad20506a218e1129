"""Watermarks that track where incremental updates of the fact and monthly tables resume.

Each table stores its watermark in the ``merged_until`` property and reflects all raw and extras rows ingested
before that timestamp. Jobs advance it only after writing the rows, and rewind it before modifying the source
tables, so it never runs ahead of the processed data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import collect_timestamp
from skyledger.plans.tables import FACT, MONTHLY, RAW
from skyledger.schemas import Table
from skyledger.warehouse.changes import find_new_rows
from skyledger.warehouse.layout import RowDistribution
from skyledger.warehouse.target import Target

WATERMARK_PROPERTY = "merged_until"


def compute_watermark(raw: DataFrame) -> dt.datetime | None:
    """Return the latest ``ingested_at`` plus one microsecond, or None if there are no rows."""
    latest = collect_timestamp(raw, F.max("ingested_at"))
    return latest + dt.timedelta(microseconds=1) if latest else None


def get_watermark(target: Target, table: Table) -> dt.datetime | None:
    """Return the exclusive ingestion watermark of ``table``, or None if it needs a full rebuild."""
    stored_value = (
        target.get_property(table, WATERMARK_PROPERTY) if target.exists(table) else None
    )
    return dt.datetime.fromisoformat(stored_value) if stored_value else None


def watermark_properties(watermark: dt.datetime | None) -> dict[str, str]:
    """Serialise ``watermark`` as the table property read by ``get_watermark``."""
    return {WATERMARK_PROPERTY: watermark.isoformat() if watermark else ""}


def set_watermark(target: Target, table: Table, watermark: dt.datetime | None) -> None:
    """Store the watermark of ``table``; None clears it."""
    target.set_property(
        table, WATERMARK_PROPERTY, watermark_properties(watermark)[WATERMARK_PROPERTY]
    )


def append_for_merge(
    target: Target, table: Table, df: DataFrame, key_columns: Sequence[str]
) -> int:
    """Append new rows to the raw or extras table, like ``append_new_rows``.

    Downstream watermarks are rewound as needed, so the next update picks up the rows regardless of their age.
    """
    new_rows = find_new_rows(target, table, df, key_columns)
    if new_rows is None:
        return 0
    downstream_tables = (FACT, MONTHLY) if table.name == RAW.name else (FACT,)
    watermarks = [
        (downstream, watermark)
        for downstream in downstream_tables
        if (watermark := get_watermark(target, downstream))
    ]
    earliest = collect_timestamp(new_rows, F.min("ingested_at")) if watermarks else None
    if watermarks and not earliest:
        return 0
    for downstream, watermark in watermarks:
        if earliest < watermark:
            set_watermark(target, downstream, earliest)
    return target.append(
        table,
        new_rows,
        RowDistribution.SERIES if new_rows is df else RowDistribution.NONE,
    )


def invalidate_watermarks(target: Target) -> None:
    """Clear the watermarks to force a full rebuild on the next update. Call before deleting or moving raw rows."""
    for table in (FACT, MONTHLY):
        if get_watermark(target, table):
            set_watermark(target, table, None)

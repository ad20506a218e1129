"""Partition and file layout for time-partitioned tables."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_day

PERIODS_PER_DECADE = {"year": 10, "month": 120, "day": 3653}
SMALL_TABLE_BYTES = 1 << 30
TARGET_PARTITION_BYTES = 8 << 30
FILE_BYTES = 128 << 20
# More shards would barely reduce write amplification for small updates, and each partition adds a catalog entry.
MAX_SHARES = 16
SHARD_MULTIPLIER = 100
# A task writing to more partitions than this would produce too many small files.
MAX_PARTITIONS_PER_TASK = 100


class RowDistribution(Enum):
    """How rows are distributed across tasks before a write. Affects whether to shuffle, never the result."""

    NONE = "in no particular way"
    SERIES = "in runs of a location's hours, as in landed files"
    MONTH = "in ranges of UTC month and location"
    PARTITION = "by the table's own partitions"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by UTC ``grain``, such as ``month=202504``, with locations hashed across each partition's files.

    Updates rewrite whole partitions, so larger tables use a finer grain and hash locations into ``shares``
    shards, each with its own partition: ``month_share=20250403`` is shard 3 of that month. Without a grain
    the table is unpartitioned, which avoids a shuffle and many tiny files for small tables.
    """

    grain: str | None = "month"
    files_per_period: int = 1
    shares: int = 1

    def __post_init__(self) -> None:
        if self.grain is not None and self.grain not in PERIODS_PER_DECADE:
            raise ValueError(
                f"grain must be one of {', '.join(PERIODS_PER_DECADE)}, not {self.grain!r}"
            )
        if not 1 <= self.shares <= SHARD_MULTIPLIER:
            raise ValueError(f"shares must be from 1 to {SHARD_MULTIPLIER}")

    @classmethod
    def for_size(cls, size: int) -> PartitionLayout:
        """Choose the coarsest layout that keeps partitions small for ``size`` bytes spread over a decade."""
        if size <= SMALL_TABLE_BYTES:
            return UNPARTITIONED
        candidates = (
            grain
            for grain, periods in PERIODS_PER_DECADE.items()
            if size / periods <= TARGET_PARTITION_BYTES
        )
        return cls.by(next(candidates, "day"), size)

    @classmethod
    def by(cls, grain: str, size: int) -> PartitionLayout:
        """Build a layout for ``grain`` targeting ``FILE_BYTES`` per file, given ``size`` bytes spread over a decade."""
        num_files = max(1, math.ceil(size / PERIODS_PER_DECADE[grain] / FILE_BYTES))
        return cls(grain, num_files, min(num_files, MAX_SHARES))

    @property
    def column(self) -> str | None:
        """The partition column name, or None if the table is unpartitioned."""
        return f"{self.grain}_share" if self.grain and self.shares > 1 else self.grain

    def period(self, timestamp_col: str) -> Column:
        """Return a row's partition value: yyyy, yyyyMM or yyyyMMdd (0 for a null timestamp), plus any shard suffix."""
        day = utc_day(timestamp_col)
        date_key = F.year(day)
        if self.grain != "year":
            date_key = date_key * 100 + F.month(day)
        if self.grain == "day":
            date_key = date_key * 100 + F.dayofmonth(day)
        date_key = F.coalesce(date_key, F.lit(0))
        if self.shares == 1:
            return date_key
        shard = F.pmod(
            F.xxhash64(F.col("location_id").cast("bigint")), F.lit(self.shares)
        )
        return date_key.cast("bigint") * SHARD_MULTIPLIER + shard

    def periods_between(self, start: dt.date, end: dt.date) -> tuple[int, int]:
        """Return the first and last partition values for an inclusive UTC date range."""
        date_format = {"year": "%Y", "month": "%Y%m", "day": "%Y%m%d"}[self.grain]
        first = int(start.strftime(date_format))
        last = int(end.strftime(date_format))
        return (
            (first, last)
            if self.shares == 1
            else (first * SHARD_MULTIPLIER, last * SHARD_MULTIPLIER + self.shares - 1)
        )

    def needs_shuffle(self, grouping: RowDistribution) -> bool:
        """Return whether rows with this distribution must be shuffled before writing."""
        periods = PERIODS_PER_DECADE[self.grain]
        partitions_per_task = {
            RowDistribution.NONE: math.inf,
            RowDistribution.SERIES: periods * self.shares,
            RowDistribution.MONTH: math.ceil(periods / PERIODS_PER_DECADE["month"])
            * self.shares,
            RowDistribution.PARTITION: 1,
        }
        return partitions_per_task[grouping] > MAX_PARTITIONS_PER_TASK

    def distribute(self, rows: DataFrame, timestamp_col: str) -> DataFrame:
        """Add the partition column and rebalance rows by output file.

        Adaptive query execution splits files that would be oversized because of a skewed location.
        """
        file_bucket = F.pmod(
            F.hash("location_id"), F.lit(math.ceil(self.files_per_period / self.shares))
        )
        keyed_df = rows.withColumns(
            {self.column: self.period(timestamp_col), "_file": file_bucket}
        )
        return keyed_df.hint("rebalance", self.column, "_file").drop("_file")


UNPARTITIONED = PartitionLayout(grain=None)

"""Read and write relational database tables over JDBC. The JDBC driver must be on Spark's classpath."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import within_days
from skyledger.schemas import MEASURES

ROWS_PER_BATCH = 10_000
# Spark save mode and extra writer options for each load mode.
LOAD_MODES = {
    "replace": ("overwrite", {}),
    "truncate": ("overwrite", {"truncate": "true"}),
    "append": ("append", {}),
}


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``connections`` limits concurrent connections; ``login`` holds ``user`` and ``password``."""

    url: str
    login: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read_hours(
        self,
        spark: SparkSession,
        table_name: str,
        location_id: int,
        start: dt.date,
        end: dt.date,
        ingested_at: dt.datetime | None = None,
    ) -> DataFrame:
        """Read an inclusive UTC date range from one location's hourly table, in parallel, as raw rows.

        The source table has no ingestion timestamp. If ``ingested_at`` is omitted, it defaults to each row's
        ``date``, so the row can fill a gap but never overrides a revision.
        """
        partitioning = {
            "partitionColumn": "date",
            "lowerBound": f"{start} 00:00:00",
            "upperBound": f"{end} 23:59:59",
        }
        df = spark.read.jdbc(
            self.url, table_name, properties=self._options() | partitioning
        )
        return df.filter(within_days("date", start, end)).select(
            F.lit(location_id).cast("bigint").alias("location_id"),
            F.col("date").cast("timestamp"),
            *(F.col(name).cast("double") for name in MEASURES),
            F.coalesce(F.lit(ingested_at), F.col("date").cast("timestamp")).alias(
                "ingested_at"
            ),
        )

    def write(self, df: DataFrame, table_name: str, mode: str = "replace") -> None:
        """Write ``df`` to a table in replace (drop and recreate), truncate or append mode; see ``LOAD_MODES``.

        Each task commits independently, so retrying a task that was lost just after its commit duplicates its rows.
        """
        save_mode, options = LOAD_MODES[mode]
        df.write.jdbc(self.url, table_name, save_mode, self._options() | options)

    def _options(self) -> dict[str, str]:
        batch_options = dict.fromkeys(["batchsize", "fetchsize"], str(ROWS_PER_BATCH))
        return {"numPartitions": str(self.connections)} | batch_options | self.login

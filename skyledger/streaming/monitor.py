"""Monitor the volume, completeness and lateness of incoming raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, elapsed_micros, utc_day
from skyledger.plans.staging import DEFAULT_RULES
from skyledger.quality.loads import LATE_AFTER_HOURS
from skyledger.quality.profile import COMPLETENESS_COLUMNS, completeness_counts
from skyledger.schemas import WEATHER_DATA, Table
from skyledger.streaming.landing import drain, read_stream, replay_history
from skyledger.warehouse.target import Target

LOAD_MONITOR = Table(
    "load_monitor",
    {
        "load_day": "date",
        **COMPLETENESS_COLUMNS,
        "outliers": "bigint",
        "late_rows": "bigint",
        "newest_date": "timestamp",
    },
    "Volume, missing values, outliers and lateness per UTC day of ingestion.",
)


def daily_load_figures(raw_df: DataFrame) -> DataFrame:
    """Compute load metrics per UTC ingestion day, including duplicates. Supports batch and streaming input."""
    return raw_df.groupBy(utc_day("ingested_at").alias("load_day")).agg(
        *completeness_counts(),
        F.count_if(F.expr(DEFAULT_RULES.outlier)).alias("outliers"),
        F.count_if(
            elapsed_micros("date", "ingested_at") > LATE_AFTER_HOURS * HOUR
        ).alias("late_rows"),
        F.max("date").alias("newest_date"),
    )


def follow_loads(target: Target, folder: str) -> None:
    """Update ``load_monitor`` from new raw rows.

    The metrics are kept in Spark's streaming state, one row per calendar day. Each batch overwrites the whole
    table, so a retried batch does not double-count.
    """
    metrics_df = daily_load_figures(read_stream(target.spark, folder, WEATHER_DATA))
    drain(
        metrics_df,
        target,
        LOAD_MONITOR,
        lambda batch_df: target.replace(LOAD_MONITOR, batch_df),
        "complete",
    )


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw rows in ``data_dir`` as a stream, with a restart, and return the daily load metrics."""
    return replay_history(spark, data_dir, follow_loads, [WEATHER_DATA]).read(
        LOAD_MONITOR
    )

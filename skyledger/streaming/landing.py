"""Stream files from a landing directory and replay stored tables through a streaming job.

Every job processes the available data and then stops. Its checkpoint is stored in the target, so the next
run, whether scheduled or after a failure, resumes with the files that were not fully processed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import utc_midnight
from skyledger.operators.reuse import releasing_intermediates, new_scratch_path
from skyledger.schemas import Table
from skyledger.sources.landed import read_input
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

MAX_BYTES_PER_BATCH = 256 << 30
RESTART_AT = utc_midnight(dt.date(2025, 4, 1))


def read_stream(spark: SparkSession, landing_dir: str, table: Table) -> DataFrame:
    """Read the Parquet files in ``landing_dir`` as a stream with the table's declared schema."""
    return (
        spark.readStream.schema(table.ddl)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(landing_dir)
    )


def drain(
    stream_df: DataFrame,
    target: Target,
    table: Table,
    write_batch: Callable[[DataFrame], None],
    mode: str = "append",
) -> None:
    """Update ``table`` by calling ``write_batch`` on each available micro-batch of ``stream_df``, then stop.

    A failed batch is reprocessed after a restart, so ``write_batch`` must be idempotent. Its intermediate
    results are deleted after each batch.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with releasing_intermediates():
            write_batch(batch_df)

    query = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", target.catalog.path(table.name, "stream"))
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    query.awaitTermination()
    if not target.exists(table):
        target.create_empty(table)


def replay_history(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., None],
    source_tables: Sequence[Table],
    arrival: str = "ingested_at",
    restart_at: dt.datetime = RESTART_AT,
) -> Target:
    """Run ``job(target, *landing_dirs)`` in a sandbox over the historical data in ``source_tables``.

    Rows that arrived before ``restart_at`` are written and processed first. The remaining rows are then written
    and the job resumes from its checkpoint. Returns the sandbox.
    """
    target = create_sandbox(spark, data_dir)
    landing_dirs = [
        new_scratch_path(spark, f"landing_{table.name}") for table in source_tables
    ]
    for arrival_filter in (F.col(arrival) < restart_at, F.col(arrival) >= restart_at):
        for table, landing_dir in zip(source_tables, landing_dirs):
            read_input(spark, data_dir, table).filter(arrival_filter).write.parquet(
                landing_dir, "append"
            )
        job(target, *landing_dirs)
    return target

"""Helpers for reading corpus tables and configuring a session for operators that run NumPy code on executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.sizes import estimate_stored_bytes

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Processing a text batch allocates roughly 20 times its size in temporary arrays.
BATCH_BYTES = "4m"
SMALL_TABLE_BYTES = 24 << 20


def configure_workers(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    In local mode, also add this package to the workers' PYTHONPATH. On a cluster, it must be installed or shipped
    with ``--py-files``.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext.master.startswith("local"):
        environment = spark.sparkContext.environment
        paths = [
            *filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)),
            str(Path(__file__).parents[2]),
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(paths))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it is too small to be read in parallel. Use before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_stored_bytes(df) <= SMALL_TABLE_BYTES
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(num_cores)
    return df


def in_fold(id_col: str, num_folds: int, fold_index: int) -> Column:
    """Test whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold_index``; false for a null id."""
    return F.coalesce(
        F.crc32(F.col(id_col).cast("string").cast("binary")) % num_folds == fold_index,
        F.lit(False),
    )

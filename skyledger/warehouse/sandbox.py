"""Temporary targets for running a job end to end on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from skyledger.operators.reuse import new_scratch_path
from skyledger.schemas import INPUT_TABLES, Table
from skyledger.sources.landed import input_path, read_input
from skyledger.warehouse.files import FileSystemClient
from skyledger.warehouse.layout import RowDistribution, PartitionLayout
from skyledger.warehouse.target import Target


def create_sandbox(
    spark: SparkSession,
    data_dir: str,
    name: str = "dev",
    mount: tuple[Table, ...] = (),
    copy: tuple[Table, ...] = (),
) -> Target:
    """Create a target in shared scratch storage, with a partition layout sized for the data in ``data_dir``.

    Pass read-only input tables in ``mount`` and tables that the job modifies in ``copy``.
    """
    root = new_scratch_path(spark, "sandbox")
    fs = FileSystemClient(spark)
    layout = PartitionLayout.for_size(
        sum(fs.size(input_path(data_dir, table)) for table in INPUT_TABLES)
    )
    target = Target(
        spark, root, name, layout, database=f"{root.rpartition('/')[2]}_{name}"
    )
    for table in mount:
        target.mount(table, input_path(data_dir, table))
    for table in copy:
        target.replace(
            table, read_input(spark, data_dir, table), grouping=RowDistribution.SERIES
        )
    return target

"""Access input tables in a landing directory or a target."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import within_days
from skyledger.schemas import Table
from skyledger.session import apply_default_conf
from skyledger.warehouse.target import Target, create_empty_df

# The source of a query's input tables: a directory with one ``<name>.parquet`` per table, or a target.
Inputs = str | Target


def input_path(data_dir: str, table: Table) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{table.name}.parquet"


def read_input(
    spark: SparkSession,
    inputs: Inputs,
    table: Table,
    days: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Read a table with its declared schema. For hourly tables, ``days`` filters to an inclusive UTC date range."""
    if isinstance(inputs, Target):
        return (inputs.read_days(table, *days) if days else inputs.read(table)).select(
            *table.columns
        )
    df = (
        apply_default_conf(spark)
        .read.schema(table.ddl)
        .parquet(input_path(inputs, table))
    )
    return df.filter(within_days("date", *days)) if days else df


def read_or_create_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table, first creating it empty if it does not exist. For jobs that append to the table."""
    create_empty_df(spark, table.columns).write.parquet(
        input_path(data_dir, table), "ignore"
    )
    return read_input(spark, data_dir, table)


def append_input(df: DataFrame, data_dir: str, table: Table) -> None:
    """Cast ``df`` to an input table's declared schema and append it to the table's directory."""
    typed_df = df.select(
        *(F.col(name).cast(data_type) for name, data_type in table.columns.items())
    )
    typed_df.write.parquet(input_path(data_dir, table), "append")

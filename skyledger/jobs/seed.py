"""Load the manually maintained seed data: weather codes and locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.dedupe import deduplicate
from skyledger.operators.reuse import new_scratch_path
from skyledger.plans.models import build_code_dimension
from skyledger.plans.tables import CODE_DIMENSION
from skyledger.schemas import CODE_LOOKUP, LOCATIONS
from skyledger.sources.code_list import read_code_list, write_code_list
from skyledger.sources.landed import append_input, read_or_create_input, read_input
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target


def load_code_list(target: Target, lookup_df: DataFrame) -> None:
    """Overwrite the lookup table and rebuild the code dimension, warning about null and duplicate codes."""
    target.replace(CODE_LOOKUP, lookup_df)
    build_code_dimension(target)


def add_locations(spark: SparkSession, path: str, data_dir: str) -> None:
    """Append locations from a CSV file with a header row, skipping ids that already exist in ``data_dir``."""
    source_df = spark.read.csv(
        path,
        LOCATIONS.ddl,
        header=True,
        escape='"',
        mode="FAILFAST",
        enforceSchema=False,
    )
    new_locations_df = source_df.join(
        read_or_create_input(spark, data_dir, LOCATIONS), "location_id", "anti"
    )
    append_input(
        deduplicate(new_locations_df, ["location_id"], list(LOCATIONS.columns)),
        data_dir,
        LOCATIONS,
    )


def code_seed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the code list in ``data_dir`` as CSV, seed a sandbox from it, and return the code dimension."""
    target = create_sandbox(spark, data_dir)
    path = new_scratch_path(spark, "code_list")
    write_code_list(read_input(spark, data_dir, CODE_LOOKUP), path)
    load_code_list(target, read_code_list(spark, path))
    return target.read(CODE_DIMENSION)

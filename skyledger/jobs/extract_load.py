"""Load CSV extracts into a typed table."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs.exports import export_csv
from skyledger.jobs.report import LoadReport
from skyledger.operators.reuse import cached, new_scratch_path
from skyledger.schemas import ARCHIVE_SERIES, EXTRACT_LINES, Table
from skyledger.sources.extracts import (
    EXPORT_COLUMNS,
    validate_lines,
    land_lines,
    read_extract_files,
    read_landed_lines,
)
from skyledger.sources.landed import read_input
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

log = logging.getLogger(__name__)

EXTRACT_ROWS = Table(
    "extract_weather_data",
    {"origin": "string", "file_id": "bigint"} | EXPORT_COLUMNS,
    "The good lines of the CSV extracts, typed.",
    dated_by="date",
)
LINE_REJECTS = Table(
    "rejected_lines",
    EXTRACT_LINES.columns | {"file_path": "string", "reason": "string"},
    "The extract lines that can't be loaded, and why.",
)


def load_extracts(target: Target, lines: DataFrame) -> LoadReport:
    """Recreate the extract table, append valid lines, and quarantine lines that are invalid or have no location.

    ``lines`` may come from exported or landed files. The loaded, quarantined and skipped counts sum to the line count.
    """
    status = F.col("verdict")
    final_status = F.when(
        (status == "ok") & F.col("location_id").isNull(), "no_location"
    ).otherwise(status)
    with cached(validate_lines(lines).withColumn("verdict", final_status)) as validated:
        invalid_lines = validated.filter(~status.isin("ok", "skipped")).withColumn(
            "reason", status
        )
        quarantined = target.replace(LINE_REJECTS, invalid_lines)
        target.create_empty(EXTRACT_ROWS)
        loaded = target.append(EXTRACT_ROWS, validated.filter(status == "ok"))
        report = LoadReport(
            loaded, quarantined, validated.filter(status == "skipped").count()
        )
    log.info("loaded extracts: %s", report)
    return report


def csv_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extract lines in ``data_dir`` as files, load them into a sandbox and return the table."""
    target = create_sandbox(spark, data_dir)
    landing_dir = new_scratch_path(spark, "extract_lines")
    land_lines(read_input(spark, data_dir, EXTRACT_LINES), landing_dir)
    load_extracts(target, read_landed_lines(spark, landing_dir))
    return target.read(EXTRACT_ROWS).drop("origin")


def csv_export_reload(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2010, 1, 1),
    end: dt.date = dt.date(2019, 12, 31),
) -> DataFrame:
    """Export the archive series as CSV, load the exported and landed files into a sandbox, and return the table."""
    target = create_sandbox(spark, data_dir)
    landing_dir = new_scratch_path(spark, "extract_lines")
    export_dir = export_csv(
        read_input(spark, data_dir, ARCHIVE_SERIES),
        start,
        end,
        new_scratch_path(spark, "export"),
    )
    land_lines(read_input(spark, data_dir, EXTRACT_LINES), landing_dir)
    load_extracts(
        target,
        read_extract_files(spark, export_dir).unionByName(
            read_landed_lines(spark, landing_dir)
        ),
    )
    return target.read(EXTRACT_ROWS).drop("file_id")

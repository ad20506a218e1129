"""Export data as CSV and JSON files.

Each export is written to a new version subfolder of the given folder and published by updating the ``LATEST``
pointer file. A failed export therefore leaves the previous version intact, and nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import utc_day
from skyledger.operators.dedupe import keep_greatest_by_day
from skyledger.operators.reuse import new_scratch_path
from skyledger.plans.staging import load_readings
from skyledger.plans.tables import RAW_NAMES
from skyledger.schemas import ARCHIVE_SERIES, EXTRACT_MEASURES, MEASURES
from skyledger.sources.extracts import read_export, write_export
from skyledger.sources.landed import read_input
from skyledger.sources.series import (
    explode_series_in_range,
    filter_valid_series,
    filter_invalid_series,
)
from skyledger.warehouse.files import FileSystemClient, new_version_name

log = logging.getLogger(__name__)

LATEST_FILE = "LATEST"
# Subfolders of an export version.
CSV_FOLDER = "csv"
REJECTS_FOLDER = "rejected_series"
DOCUMENTS_FOLDER = "documents"


def get_latest_export(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published export version in ``folder``."""
    version = FileSystemClient(spark).read_text(f"{folder}/{LATEST_FILE}")
    if version is None:
        raise FileNotFoundError(f"{folder} holds no finished export")
    return f"{folder}/{version}"


@contextmanager
def _new_export_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path of a new export version, and publish it if the ``with`` block succeeds."""
    version = new_version_name()
    yield f"{folder}/{version}"
    FileSystemClient(spark).write_text(f"{folder}/{LATEST_FILE}", version)


def export_csv(series: DataFrame, start: dt.date, end: dt.date, folder: str) -> str:
    """Export the eight-variable series for an inclusive range of UTC days; return the output folder.

    Invalid series are written to a sibling folder with their rejection reasons.
    """
    valid_series = filter_valid_series(
        series.filter(F.array_contains("variables", "sunshine_duration"))
    )
    with _new_export_version(series.sparkSession, folder) as version_dir:
        filter_invalid_series(series).write.parquet(f"{version_dir}/{REJECTS_FOLDER}")
        row_count = write_export(
            explode_series_in_range(valid_series, start, end, EXTRACT_MEASURES),
            f"{version_dir}/{CSV_FOLDER}",
        )
    log.info("exported %d rows to %s", row_count, version_dir)
    return f"{version_dir}/{CSV_FOLDER}"


def hourly_documents(readings: DataFrame) -> DataFrame:
    """Build one JSON document per location and UTC day, in the archive API's response format."""
    measures = (F.col(name).alias(raw_name) for name, raw_name in RAW_NAMES.items())
    reading = F.struct(F.col("date").alias("time"), *measures)
    # Repartition first: collect_list does not shrink the data, so map-side aggregation would gain nothing.
    partitioned = readings.withColumn("day", utc_day("date")).repartition(
        "location_id", "day"
    )
    daily = partitioned.groupBy("location_id", "day").agg(
        F.sort_array(F.collect_list(reading)).alias("course")
    )
    hourly = F.struct(
        *(F.col("course")[name].alias(name) for name in ("time", *MEASURES))
    )
    document = F.to_json(
        F.struct(F.lit("UTC").alias("timezone"), hourly.alias("hourly")),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm", "timeZone": "UTC"},
    )
    return daily.select(
        "location_id",
        "day",
        F.array_size("course").cast("bigint").alias("hours"),
        document.alias("document"),
    )


def export_documents(readings: DataFrame, folder: str) -> str:
    """Write ``hourly_documents`` as JSON Lines, each with its location and day; return the output folder."""
    with _new_export_version(readings.sparkSession, folder) as version_dir:
        hourly_documents(readings).write.json(f"{version_dir}/{DOCUMENTS_FOLDER}")
    return f"{version_dir}/{DOCUMENTS_FOLDER}"


def csv_extract_export(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2010, 1, 1),
    end: dt.date = dt.date(2019, 12, 31),
) -> DataFrame:
    """Export the archive series in ``data_dir`` as CSV to scratch storage and read the files back."""
    series = read_input(spark, data_dir, ARCHIVE_SERIES)
    return read_export(
        spark, export_csv(series, start, end, new_scratch_path(spark, "export"))
    )


def hourly_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the readings in ``data_dir`` as JSON documents to scratch storage and read the files back."""
    readings = load_readings(spark, data_dir, *RAW_NAMES, choose=keep_greatest_by_day)
    path = export_documents(readings, new_scratch_path(spark, "export"))
    return spark.read.schema(
        "location_id bigint, day date, hours bigint, document string"
    ).json(path)

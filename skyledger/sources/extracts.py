"""CSV extracts: a header, then a timestamp with its UTC offset and eight variables per line.

An external file covers a single location. The library's own exports cover multiple locations, so their header
and data lines start with ``location_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import join_lookup
from skyledger.operators.reuse import materialise, with_column_evaluated_once
from skyledger.schemas import (
    EXTRACT_LINES,
    EXTRACT_MEASURES,
    HOUR_COLUMNS,
    doubles,
    to_ddl,
)

HEADER = ",".join(["date", *EXTRACT_MEASURES])
EXPORT_COLUMNS = HOUR_COLUMNS | doubles(EXTRACT_MEASURES)
EXPORT_HEADER = ",".join(EXPORT_COLUMNS)
EXPORT, LANDED = "export", "landed"

_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d\z"
_NUMBERS_PATTERN = (
    r"\A[^,]*+(?:,(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)?)*+\z"
)
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssxxx",
    "timeZone": "UTC",
}


def write_export(df: DataFrame, path: str) -> int:
    """Write ``df`` as CSV to the new directory ``path`` and return the row count. Nulls become empty fields."""
    metrics = Observation()
    df.select(*EXPORT_COLUMNS).observe(
        metrics, F.count("*").alias("rows")
    ).write.options(**_CSV_OPTIONS).csv(path)
    return metrics.get["rows"]


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read files written by ``write_export``. A malformed line or a header mismatch is an error."""
    reader = spark.read.schema(to_ddl(EXPORT_COLUMNS)).options(**_CSV_OPTIONS)
    return reader.csv(path, mode="FAILFAST", enforceSchema=False)


def read_extract_files(
    spark: SparkSession, path: str, location_id: int | None = None
) -> DataFrame:
    """Read CSV files as text lines tagged with their ``origin``. Large files are split, so ``line_no`` is null.

    Files with the export header supply their own location IDs; all other files are assigned ``location_id``.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
    )
    headers_df = lines_df.filter(
        F.col("line").isin(EXPORT_HEADER, f"{EXPORT_HEADER}\r")
    )
    exports_df = materialise(
        headers_df.select("file_id", F.lit(EXPORT).alias("origin")).distinct(),
        "exported_files",
    )
    parsed_location_id = F.substring_index("line", ",", 1).try_cast("bigint")
    return join_lookup(
        lines_df, exports_df, ["file_id"], "left", spread_by="line"
    ).withColumns(
        {
            "location_id": F.when(
                F.col("origin") == EXPORT, parsed_location_id
            ).otherwise(F.lit(location_id)),
            "origin": F.coalesce("origin", F.lit(LANDED)),
        }
    )


def land_lines(lines_df: DataFrame, landing_dir: str) -> None:
    """Compact the lines of many extracts into a few large JSON Lines files in ``landing_dir``, one record per line.

    This avoids the small files problem: most extracts are tiny and would cost more to list and open than to read.
    """
    lines_df.select(*EXTRACT_LINES.columns).write.json(landing_dir, "append")


def read_landed_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read files written by ``land_lines``."""
    lines_df = spark.read.schema(EXTRACT_LINES.ddl).json(landing_dir, mode="FAILFAST")
    return lines_df.withColumns(
        {"file_path": F.col("_metadata.file_path"), "origin": F.lit(LANDED)}
    )


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's validation status as ``verdict`` and parse the ``date`` and variables of valid lines.

    The status is ``skipped`` for blank lines and headers anywhere in a file, otherwise the first match among
    ``bad_field_count``, ``bad_date``, ``bad_number`` and ``ok``. Spark's CSV reader would accept padded
    numbers, ``NaN`` and timestamps without an offset, so the fields are validated with regexes first.
    """
    is_export = (
        F.col("origin") == EXPORT if "origin" in lines_df.columns else F.lit(False)
    )
    line_without_location = F.when(
        is_export, F.regexp_replace("line", r"\A[^,]*,", "")
    ).otherwise(F.col("line"))
    text, fields = F.col("_text"), F.col("_fields")
    date_text = F.get(fields, 0)
    status = (
        F.when(text.isin("", HEADER), "skipped")
        .when(F.array_size(fields) != 1 + len(EXTRACT_MEASURES), "bad_field_count")
        .when(F.col("date").isNull(), "bad_date")
        .when(~text.rlike(_NUMBERS_PATTERN), "bad_number")
        .otherwise("ok")
    )
    measure_cols = (
        F.expr(f"try_cast(nullif(get(_fields, {index}), '') AS DOUBLE) AS {name}")
        for index, name in enumerate(EXTRACT_MEASURES, start=1)
    )
    validated_df = (
        lines_df.withColumn(
            "_text", F.regexp_replace(line_without_location, r"\r\z", "")
        )
        .withColumn("_fields", F.split(text, ",", -1))
        .withColumn(
            "date",
            F.when(date_text.rlike(_DATE_PATTERN), date_text.try_cast("timestamp")),
        )
        .withColumn("verdict", status)
    )
    parsed = F.struct(
        "verdict",
        "date",
        F.when(F.col("verdict") == "ok", F.struct(*measure_cols)).alias("numbers"),
    )
    parsed_df = with_column_evaluated_once(validated_df, "_parsed", parsed)
    return parsed_df.select(
        *lines_df.columns, "_parsed.verdict", "_parsed.date", "_parsed.numbers.*"
    )

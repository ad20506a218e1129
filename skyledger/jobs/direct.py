"""Load direct responses (multi-day, no envelope) with their optional cloud, wind and pressure variables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.report import LoadReport
from skyledger.operators.reuse import cached
from skyledger.plans.models import build_models
from skyledger.plans.progress import append_for_merge
from skyledger.plans.tables import DIRECT_LINEAGE, EXTRAS, FACT, RAW, RAW_LINEAGE
from skyledger.schemas import (
    CODE_LOOKUP,
    DIRECT_RESPONSES,
    EXTRA_MEASURES,
    HOUR_COLUMNS,
    MEASURES,
    Table,
    doubles,
)
from skyledger.sources.landed import read_input
from skyledger.sources.responses import parse_direct_responses, hourly_rows, rejected
from skyledger.warehouse.changes import append_new_rows
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

DIRECT_HOURS = Table(
    "direct_weather_data",
    RAW_LINEAGE | HOUR_COLUMNS | doubles(MEASURES + EXTRA_MEASURES),
    "The hours of the good direct answers, uncleaned.",
    dated_by="date",
)
DIRECT_REJECTS = Table(
    "rejected_direct_responses",
    {
        "response_id": "bigint",
        "location_id": "bigint",
        "status_code": "int",
        "reason": "string",
        "preview": "string",
    },
    "The direct answers that can't be loaded, and why.",
)


def load_direct(target: Target, responses: DataFrame) -> LoadReport:
    """Idempotently load valid responses into an hourly table separate from the models, and quarantine the rest."""
    with cached(parse_direct_responses(responses)) as parsed:
        quarantined = append_new_rows(
            target, DIRECT_REJECTS, rejected(parsed), ["response_id"]
        )
        loaded = append_new_rows(
            target, DIRECT_HOURS, hourly_rows(parsed), list(RAW_LINEAGE)
        )
    return LoadReport(loaded, quarantined)


def append_direct_to_raw(target: Target, responses: DataFrame) -> LoadReport:
    """Append valid responses' hourly rows to the raw table, and rows with cloud, wind or pressure to the extras table.

    Invalid responses are quarantined. Each append skips existing rows, so rerunning after an interruption neither
    loses nor duplicates data. The report counts raw rows, which reach the models in the next build or merge.
    """
    with cached(parse_direct_responses(responses)) as parsed:
        quarantined = append_new_rows(
            target, DIRECT_REJECTS, rejected(parsed), ["response_id"]
        )
        hourly = hourly_rows(parsed).withColumnRenamed(
            "response_id", "direct_response_id"
        )
        for table in filter(target.exists, (RAW, EXTRAS)):
            target.add_columns(table, DIRECT_LINEAGE)
        loaded = append_for_merge(target, RAW, hourly, list(DIRECT_LINEAGE))
        append_for_merge(
            target,
            EXTRAS,
            hourly.dropna("all", subset=EXTRA_MEASURES),
            list(DIRECT_LINEAGE),
        )
    return LoadReport(loaded, quarantined)


def direct_feed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load direct responses into sandbox copies of the raw and extras tables, and return the rebuilt fact table."""
    target = create_sandbox(spark, data_dir, mount=(CODE_LOOKUP,), copy=(RAW, EXTRAS))
    append_direct_to_raw(target, read_input(spark, data_dir, DIRECT_RESPONSES))
    build_models(target)
    return target.read(FACT)


def direct_response_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the direct responses in ``data_dir`` into a sandbox and return the stored hourly rows."""
    target = create_sandbox(spark, data_dir)
    load_direct(target, read_input(spark, data_dir, DIRECT_RESPONSES))
    return target.read(DIRECT_HOURS)

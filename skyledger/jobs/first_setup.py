"""Bootstrap a new target from all landed data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs.backfill import BACKFILL_END, BACKFILL_START, run_backfill
from skyledger.jobs.daily import catch_up
from skyledger.jobs.report import LoadReport
from skyledger.plans.models import build_models
from skyledger.plans.tables import FACT
from skyledger.schemas import API_RESPONSES, ARCHIVE_SERIES, CODE_LOOKUP
from skyledger.sources.landed import read_input
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target


def set_up(target: Target, data_dir: str, start: dt.date, end: dt.date) -> LoadReport:
    """Load the code lookup, backfill ``start`` to ``end``, load all daily responses and build the models.

    Every step is idempotent, so an interrupted job can simply be rerun.
    """
    target.replace(CODE_LOOKUP, read_input(target.spark, data_dir, CODE_LOOKUP))
    report = run_backfill(
        target, read_input(target.spark, data_dir, ARCHIVE_SERIES), start, end
    )
    report += catch_up(target, read_input(target.spark, data_dir, API_RESPONSES))
    build_models(target)
    return report


def first_setup_run(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = BACKFILL_START,
    end: dt.date = BACKFILL_END,
) -> DataFrame:
    """Set up a sandbox from the inputs in ``data_dir`` and return its fact table."""
    target = create_sandbox(spark, data_dir)
    set_up(target, data_dir, start, end)
    return target.read(FACT)

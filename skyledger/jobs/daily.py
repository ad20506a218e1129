"""Load daily API responses, either for the scheduled day or for all pending days."""

from __future__ import annotations

import datetime as dt
import logging
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs.incremental import update_models
from skyledger.jobs.report import LoadReport
from skyledger.operators.reuse import cached
from skyledger.plans.models import build_models
from skyledger.plans.progress import append_for_merge
from skyledger.plans.tables import MONTHLY, RAW, RAW_LINEAGE
from skyledger.schemas import API_RESPONSES, CODE_LOOKUP, WEATHER_DATA, Table
from skyledger.sources.landed import read_input
from skyledger.sources.responses import parse_daily_responses, hourly_rows, rejected
from skyledger.warehouse.changes import append_new_rows
from skyledger.warehouse.sandbox import create_sandbox
from skyledger.warehouse.target import Target

log = logging.getLogger(__name__)

# A day's data is complete in the archive two days later.
LAG_DAYS = 2
# About 400 GB of parsed responses. Limits how much a catch-up caches at once and reprocesses after an interruption.
RESPONSES_PER_BATCH = 200_000_000

RESPONSE_REJECTS = Table(
    "rejected_responses",
    {
        "response_id": "bigint",
        "location_id": "bigint",
        "search_day": "date",
        "reason": "string",
        "preview": "string",
    },
    "The daily answers that can't be loaded, and why.",
)
FINISHED_DAYS = Table(
    "finished_days",
    {"search_day": "date", "responses": "bigint"},
    "The days that a catch-up has finished, with the number of answers that each had by then.",
)


def get_due_day(run_date: dt.date, lag_days: int = LAG_DAYS) -> dt.date:
    """Return the day to load for a run on ``run_date``."""
    return run_date - dt.timedelta(days=lag_days)


def store_responses(target: Target, parsed: DataFrame) -> LoadReport:
    """Quarantine invalid parsed responses and append the hourly rows of valid ones to the raw table.

    Idempotent: rows from an earlier attempt, even a partially written response, are not written or counted again.
    """
    quarantined = append_new_rows(
        target, RESPONSE_REJECTS, rejected(parsed), ["response_id"]
    )
    loaded = append_for_merge(target, RAW, hourly_rows(parsed), list(RAW_LINEAGE))
    return LoadReport(loaded, quarantined)


def load_responses(target: Target, responses: DataFrame) -> LoadReport:
    """Parse and store daily responses, caching them so that they are parsed only once."""
    with cached(parse_daily_responses(responses)) as parsed:
        return store_responses(target, parsed)


def run_daily(
    target: Target,
    responses: DataFrame,
    run_date: dt.date,
    lag_days: int = LAG_DAYS,
    incremental: bool = False,
) -> LoadReport:
    """Run the scheduled job: load the due day, then rebuild all models. A failed load aborts the job.

    With ``incremental``, existing models are updated instead of rebuilt. This produces the same rows and is
    recommended for large targets.
    """
    day = get_due_day(run_date, lag_days)
    report = load_responses(target, responses.filter(F.col("search_day") == day))
    log.info(
        "%s: appended %d rows, quarantined %d answers",
        day,
        report.loaded,
        report.quarantined,
    )
    if incremental and target.exists(MONTHLY):
        update_models(target)
    else:
        build_models(target)
    return report


def get_pending_days(target: Target, responses: DataFrame) -> dict[dt.date, int]:
    """Return the response count of each day that is unfinished or has late-arriving responses, oldest first.

    There is at most one row per calendar day, so the result is safe to collect.
    """
    daily_counts = _count_responses_per_day(responses)
    if target.exists(FINISHED_DAYS):
        daily_counts = daily_counts.join(
            target.read(FINISHED_DAYS), list(FINISHED_DAYS.columns), "anti"
        )
    return dict(sorted(daily_counts.collect()))


def catch_up(
    target: Target,
    responses: DataFrame,
    through: dt.date = dt.date.max,
    answers_per_step: int = RESPONSES_PER_BATCH,
) -> LoadReport:
    """Load the pending days up to and including ``through``, oldest first.

    Each batch loads whole days in one pass and then records them as finished. After an interruption, the
    next call retries only the unfinished batch and writes only its missing rows.
    """
    pending_days = {
        day: count
        for day, count in get_pending_days(target, responses).items()
        if day <= through
    }
    report = LoadReport()
    for batch_days in _batch_days(pending_days, answers_per_step):
        batch = responses.filter(F.col("search_day").isin(batch_days))
        report += load_responses(target, batch)
        target.append(FINISHED_DAYS, _count_responses_per_day(batch))
    if not target.exists(RAW):
        target.create_empty(RAW)
    log.info("caught up %d days: %s", len(pending_days), report)
    return report


def _batch_days(
    daily_counts: dict[dt.date, int], answers_per_step: int
) -> list[list[dt.date]]:
    """Group consecutive days into batches of about ``answers_per_step`` responses."""
    batches, running_total = defaultdict(list), 0
    for day, count in daily_counts.items():
        batches[running_total // answers_per_step].append(day)
        running_total += count
    return list(batches.values())


def _count_responses_per_day(responses: DataFrame) -> DataFrame:
    return responses.groupBy("search_day").agg(F.count("*").alias("responses"))


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = dt.date(2025, 4, 9),
    lag_days: int = LAG_DAYS,
) -> DataFrame:
    """Run the daily job on a sandbox copy of the raw table and return the rebuilt monthly summary."""
    target = create_sandbox(spark, data_dir, "prod", mount=(CODE_LOOKUP,), copy=(RAW,))
    run_daily(target, read_input(spark, data_dir, API_RESPONSES), run_date, lag_days)
    return target.read(MONTHLY).drop("hours")


def daily_incremental_run(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = dt.date(2025, 4, 9),
    lag_days: int = LAG_DAYS,
) -> DataFrame:
    """Build a sandbox's models, merge the due day into them, and return the monthly summary, as ``daily_run`` does."""
    target = create_sandbox(spark, data_dir, "prod", mount=(CODE_LOOKUP,), copy=(RAW,))
    build_models(target)
    run_daily(
        target,
        read_input(spark, data_dir, API_RESPONSES),
        run_date,
        lag_days,
        incremental=True,
    )
    return target.read(MONTHLY).drop("hours", "refreshed")


def daily_catch_up(
    spark: SparkSession, data_dir: str, stop_after: dt.date = dt.date(2025, 3, 31)
) -> DataFrame:
    """Catch up an empty sandbox, stopping after ``stop_after`` and then resuming; return its raw table."""
    target = create_sandbox(spark, data_dir)
    responses = read_input(spark, data_dir, API_RESPONSES)
    catch_up(target, responses, through=stop_after)
    catch_up(target, responses)
    return target.read(RAW).select("response_id", *WEATHER_DATA.columns)


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invalid daily responses to a sandbox's quarantine table and return it."""
    target = create_sandbox(spark, data_dir)
    target.replace(
        RESPONSE_REJECTS,
        rejected(parse_daily_responses(read_input(spark, data_dir, API_RESPONSES))),
    )
    return target.read(RESPONSE_REJECTS)

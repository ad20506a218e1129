"""Plan archive API requests and write the responses to the landing area for the load jobs.

Landed responses also act as a cache: a day that has a valid response is never requested again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import day_start
from skyledger.jobs.daily import LAG_DAYS, get_due_day
from skyledger.operators.joins import join_lookup
from skyledger.schemas import API_RESPONSES, ARCHIVE_SERIES, LOCATIONS, MEASURES
from skyledger.sources.landed import (
    Inputs,
    append_input,
    read_or_create_input,
    read_input,
)
from skyledger.sources.responses import parse_daily_responses, parse_direct_responses
from skyledger.sources.series import HOURLY_STEP_SECONDS
from skyledger.sources.service import Service, build_request_query

# Lookback window, ending on the due day, for days that were never requested. Failed days are retried regardless of age.
LOOK_BACK_DAYS = 7


def plan_missing_requests(
    locations: DataFrame, responses: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Return one request per location and day up to ``end`` that has no valid response yet.

    Covers every day from ``start`` onwards, plus earlier days that were already requested. ``failed_attempts``
    counts the invalid responses so far. ``query`` is the query to send, or null for an unknown location.
    """
    day = F.col("search_day")
    keys = ["location_id", "search_day"]
    outcomes = parse_daily_responses(responses.filter(day <= end)).select(
        *keys, F.col("reason").isNull().alias("is_good")
    )
    expected_days = locations.select(
        "location_id",
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("search_day"),
    )
    attempts = (
        outcomes.unionByName(expected_days, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.count_if(~F.col("is_good")).alias("failed_attempts"),
            F.count_if("is_good").alias("good_answers"),
        )
    )
    missing_days = join_lookup(
        attempts.filter(F.col("good_answers") == 0),
        locations,
        ["location_id"],
        "left",
        "search_day",
    )
    query = F.when(
        F.col("timezone").isNotNull(), build_request_query(day, day, F.col("timezone"))
    )
    return missing_days.select(
        *keys, "timezone", "failed_attempts", query.alias("query")
    )


def fetch_daily_responses(client: Service, requests: DataFrame) -> DataFrame:
    """Send requests from ``plan_missing_requests``; return all responses, valid or not, as ``api_responses`` rows."""
    envelope = F.struct(F.col("status_code").alias("code"), "body")
    return client.fetch(requests).withColumns(
        {
            "response_id": F.xxhash64("location_id", "search_day", "fetched_at"),
            "content": F.to_json(envelope),
        }
    )


def fetch_range_responses(
    client: Service,
    ranges: DataFrame,
    locations: DataFrame,
    variables: Sequence[str] = MEASURES,
) -> DataFrame:
    """Fetch each location's UTC days from ``start_date`` to ``end_date`` as ``archive_series`` rows.

    Ranges are split into one request per calendar year. An invalid response produces a series without values,
    which the backfill quarantines.
    """
    year, one = F.col("year"), F.lit(1)
    yearly_ranges = ranges.withColumn(
        "year", F.explode(F.sequence(F.year("start_date"), F.year("end_date")))
    ).select(
        "location_id",
        F.greatest("start_date", F.make_date(year, one, one)).alias("first_day"),
        F.least("end_date", F.date_sub(F.make_date(year + 1, one, one), 1)).alias(
            "last_day"
        ),
    )
    coordinates = locations.select("location_id", "latitude", "longitude")
    query = build_request_query(
        F.col("first_day"), F.col("last_day"), F.lit("UTC"), variables
    )
    requests = join_lookup(
        yearly_ranges, coordinates, ["location_id"], spread_by="first_day"
    ).withColumn("query", query)
    grid_point = {
        name: F.get_json_object("body", f"$.{name}").try_cast("double")
        for name in ("latitude", "longitude")
    }
    parsed = parse_direct_responses(
        client.fetch(requests).withColumns(grid_point), variables, optional=()
    )

    start = day_start("first_day")
    end = day_start(F.date_add("last_day", 1))
    hours = F.col("hours")
    has_expected_start = F.get(hours, 0)["clock"] == start
    return parsed.withColumns(
        {
            "series_id": F.xxhash64("location_id", "first_day", "fetched_at"),
            "utc_offset_seconds": F.lit(0),
            "start_s": F.unix_seconds(start),
            "end_s": F.unix_seconds(end),
            "step_s": F.lit(HOURLY_STEP_SECONDS),
            "variables": F.lit(list(variables)),
            "series_values": F.when(
                has_expected_start, F.array(*(hours[name] for name in variables))
            ),
        }
    )


def fetch_daily(
    spark: SparkSession,
    client: Service,
    data_dir: str,
    run_date: dt.date,
    lag_days: int = LAG_DAYS,
    look_back_days: int = LOOK_BACK_DAYS,
) -> None:
    """Execute the ``request_plan`` for known locations and append the responses to those landed in ``data_dir``."""
    read_or_create_input(spark, data_dir, API_RESPONSES)
    requests = request_plan(spark, data_dir, run_date, lag_days, look_back_days).dropna(
        subset="query"
    )
    append_input(fetch_daily_responses(client, requests), data_dir, API_RESPONSES)


def fetch_ranges(
    client: Service,
    ranges: DataFrame,
    data_dir: str,
    variables: Sequence[str] = MEASURES,
) -> None:
    """Fetch ``ranges``, such as a ``refetch_plan``, and append the responses to those landed in ``data_dir``."""
    locations = read_input(ranges.sparkSession, data_dir, LOCATIONS)
    append_input(
        fetch_range_responses(client, ranges, locations, variables),
        data_dir,
        ARCHIVE_SERIES,
    )


def request_plan(
    spark: SparkSession,
    inputs: Inputs,
    run_date: dt.date = dt.date(2025, 4, 9),
    lag_days: int = LAG_DAYS,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Return the requests for ``run_date``: days with only failed attempts, and missing days in the lookback window."""
    if look_back_days < 1:
        raise ValueError("look_back_days must include the day that is due")
    due_day = get_due_day(run_date, lag_days)
    locations = read_input(spark, inputs, LOCATIONS)
    responses = read_input(spark, inputs, API_RESPONSES)
    return plan_missing_requests(
        locations, responses, due_day - dt.timedelta(days=look_back_days - 1), due_day
    )

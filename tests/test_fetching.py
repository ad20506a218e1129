"""Test fetching against a stubbed archive API. The URL and all responses are synthetic."""

import datetime as dt
import json
import urllib.error
import urllib.request
from urllib.parse import parse_qsl, urlparse

import pytest

from skyledger.jobs.backfill import SERIES_REJECTS, run_backfill
from skyledger.jobs.daily import catch_up
from skyledger.jobs.fetch import fetch_daily, fetch_ranges, request_plan
from skyledger.jobs.migration import land_extras
from skyledger.jobs.report import LoadReport
from skyledger.jobs.seed import add_locations
from skyledger.plans.tables import RAW
from skyledger.schemas import (
    API_RESPONSES,
    ARCHIVE_SERIES,
    EXTRA_MEASURES,
    LOCATIONS,
    MEASURES,
    WEATHER_EXTRAS,
)
from skyledger.sources.landed import read_input
from skyledger.sources.service import Service, http_get
from tests.support import utc_timestamp, sorted_rows

RUN_DATE = dt.date(2025, 1, 9)


@pytest.fixture
def service() -> Service:
    """A stubbed client that returns the latitude for every measure, or HTTP 400 for negative latitudes."""

    def fake_get(url: str) -> tuple[int, str]:
        params = dict(parse_qsl(urlparse(url).query))
        latitude = float(params["latitude"])
        start, end = (
            dt.datetime.fromisoformat(params[name])
            for name in ("start_date", "end_date")
        )
        times = [
            f"{start + dt.timedelta(hours=hour):%Y-%m-%dT%H:%M}"
            for hour in range(24 * (end - start).days + 24)
        ]
        hourly = {"time": times} | dict.fromkeys(
            params["hourly"].split(","), [latitude] * len(times)
        )
        return (
            (200, json.dumps({"latitude": latitude, "hourly": hourly}))
            if latitude >= 0
            else (400, "Bad Request")
        )

    return Service("http://archive.invalid", connections=2, get=fake_get)


@pytest.fixture
def landing(spark, tmp_path) -> str:
    """A landing directory containing only the locations table, with one northern and one southern location."""
    lines = [
        ",".join(LOCATIONS.columns),
        '1,"Quay, north",,60.5,25,,Etc/GMT+3',
        "2,,,-10,25,,UTC",
        "2,,,-10,25,,UTC",
    ]
    (tmp_path / "places.csv").write_text("\n".join(lines))
    add_locations(spark, f"{tmp_path}/places.csv", f"{tmp_path}/data")
    return f"{tmp_path}/data"


def test_add_locations_skips_duplicates(spark, landing, tmp_path):
    add_locations(spark, f"{tmp_path}/places.csv", landing)
    locations = read_input(spark, landing, LOCATIONS)
    assert sorted_rows(locations, "location_id", "location_name") == [
        (1, "Quay, north"),
        (2, None),
    ]


def test_only_days_without_valid_response_are_refetched(
    spark, target, service, landing
):
    for _ in range(2):
        fetch_daily(spark, service, landing, RUN_DATE)
    responses = read_input(spark, landing, API_RESPONSES)
    assert sorted_rows(responses.groupBy("location_id").count()) == [(1, 7), (2, 14)]
    assert (
        sorted_rows(
            request_plan(spark, landing, RUN_DATE), "location_id", "failed_attempts"
        )
        == [(2, 2)] * 7
    )
    assert catch_up(target, responses) == LoadReport(7 * 24, 14)
    assert sorted_rows(target.read(RAW), "date", "rain") == [
        (utc_timestamp("2025-01-01 03:00", hour), 60.5) for hour in range(7 * 24)
    ]


def test_ranges_are_fetched_by_year_and_can_be_backfilled(
    spark, target, service, landing
):
    start = dt.date(2023, 12, 30)
    end = dt.date(2024, 1, 1)
    ranges = spark.createDataFrame(
        [(1, start, end), (2, start, end)], ["location_id", "start_date", "end_date"]
    )
    fetch_ranges(service, ranges, landing)
    assert run_backfill(
        target, read_input(spark, landing, ARCHIVE_SERIES), start, end
    ) == LoadReport(72, 2)
    assert sorted_rows(target.read(RAW), "date", "rain") == [
        (utc_timestamp("2023-12-30", hour), 60.5) for hour in range(72)
    ]
    assert (
        sorted_rows(target.read(SERIES_REJECTS), "location_id", "reason")
        == [(2, "bad_arrays")] * 2
    )


def test_extras_are_landed_once_from_ranges_with_extra_measures(
    spark, service, landing
):
    ranges = spark.createDataFrame(
        [(1, RUN_DATE, RUN_DATE)], ["location_id", "start_date", "end_date"]
    )
    for variables in (MEASURES + EXTRA_MEASURES, MEASURES):
        fetch_ranges(service, ranges, landing, variables)
        land_extras(spark, landing)
    extras = read_input(spark, landing, WEATHER_EXTRAS)
    assert sorted_rows(extras, "date", "cloudcover") == [
        (utc_timestamp("2025-01-09", hour), 60.5) for hour in range(24)
    ]


@pytest.mark.parametrize(
    "statuses, pauses",
    [
        ([200], []),
        ([404], []),
        ([None, 503, 200], [0.2, 0.4]),
        ([429] * 6, [0.2, 0.4, 0.8, 1.6, 3.2]),
    ],
)
def test_transient_failures_are_retried_with_exponential_backoff(
    monkeypatch, statuses, pauses
):
    sleep_calls, status_iter = [], iter(statuses)
    monkeypatch.setattr("time.sleep", sleep_calls.append)
    assert Service(
        "http://archive.invalid", get=lambda url: (next(status_iter), url)
    ).ask("a=1") == (
        statuses[-1],
        "http://archive.invalid?a=1",
    )
    assert sleep_calls == pauses


@pytest.mark.parametrize(
    "failure, answer",
    [
        (
            urllib.error.HTTPError("", 503, "Unavailable", {}, None),
            (503, "Unavailable"),
        ),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_failure_response_instead_of_raising(
    monkeypatch, failure, answer
):
    def failing_urlopen(*_, **__):
        raise failure

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert http_get("http://archive.invalid") == answer

"""Test queries on small inputs against hand-computed expected results."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.jobs.clock_repair import repair_clocks
from skyledger.jobs.extract_load import EXTRACT_ROWS, LINE_REJECTS, load_extracts
from skyledger.jobs.fetch import request_plan
from skyledger.plans.staging import load_readings
from skyledger.plans.tables import RAW
from skyledger.quality.metadata import audit_metadata
from skyledger.quality.repeats import repeated_locations
from skyledger.quality.stand_ins import impute_missing_hours, neighbour_gap_fill
from skyledger.reports.extracts import extract_monthly_weather
from skyledger.reports.places import nearest_locations
from skyledger.schemas import (
    API_RESPONSES,
    DIRECT_RESPONSES,
    HOUR_KEY,
    LOCATIONS,
    WEATHER_DATA,
)
from skyledger.sources.extracts import EXPORT_HEADER, HEADER, read_extract_files
from skyledger.sources.responses import parse_daily_responses
from tests.support import (
    make_response_body,
    assert_same_rows,
    utc_timestamp,
    make_envelope,
    frame,
    location_row,
    raw_row,
    response_row,
    sorted_rows,
    to_arrow,
    write_inputs,
)


def test_request_plan_retries_failed_days_outside_lookback_window(spark, tmp_path):
    failed = [
        response_row(n, day, content=None)
        for n, day in enumerate(["2025-03-01", "2025-03-02", "2025-04-08"])
    ]
    other_responses = [
        response_row(7, "2025-03-02"),
        response_row(8, "2025-03-03", content=None, location_id=9),
    ]
    data_dir = write_inputs(
        tmp_path, locations=[location_row(1)], api_responses=failed + other_responses
    )
    plan = request_plan(spark, data_dir, look_back_days=2).withColumn(
        "can_be_sent", F.isnotnull("query")
    )
    assert sorted_rows(
        plan, "location_id", "search_day", "failed_attempts", "can_be_sent"
    ) == [
        (1, dt.date(2025, 3, 1), 1, True),
        (1, dt.date(2025, 4, 6), 0, True),
        (1, dt.date(2025, 4, 7), 0, True),
        (9, dt.date(2025, 3, 3), 1, False),
    ]


def test_misaligned_overlapping_extracts_are_not_double_counted(spark, tmp_path):
    def make_extract_lines(file_id: int, location_id: int, hours: range) -> list[dict]:
        lines = (
            f"{utc_timestamp('2014-01-02', hour)}+00:00,{file_id},{hours.step},,,,,,"
            for hour in hours
        )
        file_fields = {"file_id": file_id, "location_id": location_id}
        return [
            file_fields | {"line_no": line_no, "line": line}
            for line_no, line in enumerate(lines)
        ]

    # Rainfall is 1 mm per hour. The first two files cover 25 hours: 21 from the first and 4 more from the second.
    lines = (
        make_extract_lines(1, 1, range(3, 24, 6))
        + make_extract_lines(2, 1, range(4, 24, 6))
        + make_extract_lines(3, 2, range(10))
    )
    monthly_df = extract_monthly_weather(
        spark, write_inputs(tmp_path, extract_lines=lines)
    )
    actual = sorted_rows(
        monthly_df, "location_id", "hours", "total_rain", "avg_temperature"
    )
    assert_same_rows(actual, [(1, 25.0, 25.0, (21 + 2 * 4) / 25), (2, 10.0, 10.0, 3.0)])


@pytest.mark.parametrize(
    "tail", [",null]}", ",null]} <html>", ',{}],"other":[0', '],"items":[{},{}', "{}"]
)
def test_json_with_trailing_text_is_rejected(spark, tail):
    # These suffixes are crafted to escape any wrapper a parser may add around the JSON.
    contents = [
        make_envelope(make_response_body()) + tail,
        make_envelope(make_response_body() + tail),
        f"{make_envelope(make_response_body() + ' ')}\n",
    ]
    responses = frame(
        spark,
        API_RESPONSES,
        [response_row(n, content=content) for n, content in enumerate(contents)],
    )
    assert sorted_rows(parse_daily_responses(responses), "reason") == [
        (None,),
        ("bad_body",),
        ("bad_envelope",),
    ]


def test_clock_repair_fixes_duplicate_and_chained_loads_and_is_idempotent(
    spark, target
):
    def make_load_rows(
        load_index: int, first_hour: int, shift_hours: int
    ) -> list[dict]:
        hours = range(first_hour, first_hour + 24)
        ingested_at = utc_timestamp("2025-02-01", load_index)
        return [
            raw_row(
                utc_timestamp("2025-01-01", hour + shift_hours),
                hour / 2,
                ingested_at=ingested_at,
            )
            for hour in hours
        ]

    first_hours = dict(enumerate([0, 0, 0, 10, 20, 30], start=1))
    shifted_rows = [
        row
        for load_index, first_hour in first_hours.items()
        for row in make_load_rows(load_index, first_hour, 2)
    ]
    target.append(
        RAW,
        frame(
            spark,
            WEATHER_DATA,
            make_load_rows(0, 0, 0) + shifted_rows + make_load_rows(9, 0, 0),
        ),
    )
    locations = frame(spark, LOCATIONS, [location_row(1, timezone="Europe/Helsinki")])
    assert sorted_rows(repair_clocks(target, locations), "ingested_at") == [
        (utc_timestamp("2025-02-01", n),) for n in first_hours
    ]
    assert sorted_rows(repair_clocks(target, locations)) == []
    actual = sorted_rows(target.read(RAW).select("date", "temperature_2m").distinct())
    assert actual == [
        (utc_timestamp("2025-01-01", hour), hour / 2) for hour in range(54)
    ]


def test_same_name_locations_are_duplicates_only_when_nearby(spark, tmp_path):
    location_specs = [
        ("Mill", 60, 25),
        ("Mill", 45, 179.99),
        (" MILL", 45, -179.99),
        ("Quay", 60, 25),
        ("Mill", 60.1, 25),
    ]
    locations = [
        location_row(n, *coords, location_name=name)
        for n, (name, *coords) in enumerate(location_specs)
    ]
    duplicates = repeated_locations(spark, write_inputs(tmp_path, locations=locations))
    assert sorted_rows(duplicates, "location_id", "shares", "original_id") == [
        (2, "name", 1),
        (3, "spot", 0),
    ]


def test_gap_fill_imputes_missing_day_except_unreliable_hours(spark, tmp_path):
    # The neighbour is 2 degrees colder. On the missing day it has a spike at hour 30 and lacks hours 40 to 42.
    target_rows = [
        raw_row(utc_timestamp("2024-01-01", hour), hour / 4 + 2)
        for hour in [*range(24), *range(48, 71)]
    ]
    neighbour_temperatures = {
        hour: hour / 4 for hour in range(72) if not 40 <= hour <= 42
    } | {30: 45.0}
    neighbour_rows = [
        raw_row(utc_timestamp("2024-01-01", hour), value, 2)
        for hour, value in neighbour_temperatures.items()
    ]
    data_dir = write_inputs(
        tmp_path,
        weather_data=target_rows + neighbour_rows,
        locations=[location_row(1), location_row(2, 60.1)],
    )
    expected = {
        hour: (1, "adjacent_days", hour / 4 + 2)
        for hour in range(24, 48)
        if hour not in (41, 42)
    }
    expected |= {
        30: (1, "unfilled", None),
        40: (3, "unfilled", None),
        71: (1, "same_day", 19.75),
    }
    filled_df = neighbour_gap_fill(spark, data_dir).where("location_id = 1")
    actual = sorted_rows(filled_df, "date", "hours", "basis", "temperature")
    assert actual == [
        (utc_timestamp("2024-01-01", hour), *row) for hour, row in expected.items()
    ]


def test_imputed_hours_are_plausible_and_beat_daily_mean_baseline(spark, sample_dir):
    readings = load_readings(spark, sample_dir, "temperature")
    is_held_out = F.pmod(F.hash(*HOUR_KEY), F.lit(10)) == 0
    estimates = to_arrow(
        impute_missing_hours(
            readings.where(~is_held_out), nearest_locations(spark, sample_dir)
        )
    ).to_pandas()
    observed = to_arrow(readings).to_pandas()
    observed["day_mean"] = observed.groupby(
        ["location_id", observed.date.dt.date]
    ).temperature.transform("mean")
    joined = estimates.dropna().merge(observed, on=HOUR_KEY, suffixes=("", "_true"))
    assert len(joined) > 1000 and estimates.temperature.dropna().between(-50, 50).all()
    imputed_mae, baseline_mae = (
        np.abs(joined[name] - joined.temperature_true).mean()
        for name in ("temperature", "day_mean")
    )
    assert imputed_mae < 0.5 * baseline_mae


def test_extract_origin_is_detected_from_header(spark, target, tmp_path):
    line = "2012-05-01 00:00:00+00:00,1.0E-4,,,,,,,"
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "export.csv").write_text(f"{EXPORT_HEADER}\n7,{line}\nx,{line}\n")
    (input_dir / "landed.csv").write_text(f"{HEADER}\n{line}\n7,{line}\n")
    load_extracts(target, read_extract_files(spark, str(input_dir), 3))
    actual = sorted_rows(
        target.read(EXTRACT_ROWS), "origin", "location_id", "temperature_2m"
    )
    assert actual == [("export", 7, 0.0001), ("landed", 3, 0.0001)]
    assert sorted_rows(target.read(LINE_REJECTS), "line", "reason") == [
        (f"7,{line}", "bad_field_count"),
        (f"x,{line}", "no_location"),
    ]


def test_metadata_audit_assigns_first_matching_verdict(spark):
    def make_body(time: str = "2025-01-01T00:00", **overrides) -> str:
        valid_metadata = {
            "latitude": 60.0,
            "longitude": 25,
            "utc_offset_seconds": 7200,
            "timezone": "Europe/Helsinki",
        }
        return json.dumps(valid_metadata | overrides | {"hourly": {"time": [time]}})

    cases = [
        ("[]", "no_document"),
        (make_body(latitude="60.0"), "no_metadata"),
        (make_body(latitude=60.3, timezone="UTC"), "wrong_place"),
        (make_body(timezone="EET"), "wrong_zone"),
        (make_body("2024-07-01T00:00"), "wrong_offset"),
        (make_body("2024-10-27T03:00"), "wrong_offset"),
        (make_body("2024-03-31T03:00"), "ok"),
        (make_body("July", utc_offset_seconds=0), "ok"),
    ]
    request_params = {"timezone": "Europe/Helsinki"}
    rows = [
        response_row(n, body=text, content=make_envelope(text, 500), **request_params)
        for n, (text, _) in enumerate(cases)
    ]
    rows.append(
        response_row(
            8,
            location_id=2,
            body=make_body(),
            content=make_envelope(json.loads(make_body())),
            **request_params,
        )
    )
    response_dfs = (
        frame(spark, table, rows) for table in (API_RESPONSES, DIRECT_RESPONSES)
    )
    audit = audit_metadata(*response_dfs, frame(spark, LOCATIONS, [location_row(1)]))
    expected = [
        (n, source, verdict)
        for n, (_, verdict) in enumerate(cases)
        for source in ("daily", "direct")
    ]
    expected += [(8, "daily", "no_document"), (8, "direct", "unlisted_location")]
    assert sorted_rows(audit, "response_id", "source", "verdict") == expected

"""Tests for source readers and parsers. All API responses, CSV lines and credentials are synthetic."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from skyledger.quality.answers import profile_hourly_fields
from skyledger.schemas import (
    API_RESPONSES,
    ARCHIVE_SERIES,
    CODE_LOOKUP,
    DIRECT_RESPONSES,
    EXTRACT_LINES,
    WEATHER_DATA,
)
from skyledger.sources.code_list import read_code_list, write_code_list
from skyledger.sources.database import Database
from skyledger.sources.extracts import HEADER, validate_lines, read_extract_files
from skyledger.sources.responses import (
    parse_daily_responses,
    parse_direct_responses,
    hourly_rows,
    read_response_files,
)
from skyledger.sources.series import explode_series, filter_valid_series
from tests.awkward import CODE_DESCRIPTIONS, ENVELOPE_CASES, CSV_LINE_CASES
from tests.support import (
    make_response_body,
    utc_timestamp,
    make_envelope,
    frame,
    in_order,
    raw_row,
    response_row,
    sorted_rows,
    series_row,
)


def test_invalid_responses_get_first_matching_rejection_reason(spark):
    nan_envelope = make_envelope(make_response_body(rain=[1, float("nan")]))
    cases = [
        *ENVELOPE_CASES,
        (nan_envelope, "bad_body"),
        ('{"code": 200,}', "bad_envelope"),
    ]
    responses_df = frame(
        spark,
        API_RESPONSES,
        [
            response_row(response_id, content=content)
            for response_id, (content, _) in enumerate(cases)
        ],
    )
    actual = sorted_rows(parse_daily_responses(responses_df), "response_id", "reason")
    assert actual == [
        (response_id, reason) for response_id, (_, reason) in enumerate(cases)
    ]


@pytest.mark.parametrize(
    "clock, instant",
    [
        ("2024-07-01T12:00", "2024-07-01 09:00"),
        ("2024-10-27T03:30", "2024-10-27 00:30"),
        ("2024-10-27T04:00", "2024-10-27 02:00"),
        ("2024-03-31T03:30", "2024-03-31 01:30"),
    ],
)
def test_dst_overlaps_and_gaps_use_previous_utc_offset(spark, clock, instant):
    response = response_row(
        1,
        content=make_envelope(make_response_body([clock])),
        timezone="Europe/Helsinki",
    )
    hourly_df = hourly_rows(
        parse_daily_responses(frame(spark, API_RESPONSES, [response]))
    )
    assert sorted_rows(hourly_df, "date") == [(utc_timestamp(instant),)]


def test_only_selected_variables_are_validated_and_returned(spark):
    response = response_row(
        1,
        content=make_envelope(make_response_body(rain=..., sunshine_duration=[0, 60])),
    )
    hourly_df = hourly_rows(
        parse_daily_responses(
            frame(spark, API_RESPONSES, [response]), ["sunshine_duration"]
        )
    )
    assert "rain" not in hourly_df.columns
    assert sorted_rows(hourly_df, "hour_index", "sunshine_duration") == [
        (0, 0.0),
        (1, 60.0),
    ]


def test_reads_one_response_per_file(spark, tmp_path):
    (tmp_path / "good.json").write_text(
        make_response_body(cloudcover=[10, 20]).replace(", ", ",\n")
    )
    (tmp_path / "bad.json").write_text("<html>")
    parsed_df = parse_direct_responses(
        read_response_files(spark, str(tmp_path), 7, "UTC")
    )
    assert sorted_rows(parsed_df, "reason", "preview") == [
        (None, None),
        ("bad_body", "<html>"),
    ]
    assert sorted_rows(
        hourly_rows(parsed_df), "location_id", "cloudcover", "pressure_msl"
    ) == [(7, 10, None), (7, 20, None)]


def test_duplicate_json_key_is_counted_once(spark):
    response = {
        "status_code": 200,
        "body": '{"hourly": {"rain": [1], "Rain ": "[1]", "rain": [null, 2]}}',
    }
    profile_df = profile_hourly_fields(frame(spark, DIRECT_RESPONSES, [response]))
    assert sorted_rows(profile_df.drop("first_seen", "last_seen")) == [
        ("Rain ", False, 1, 0, 0),
        ("rain", True, 1, 2, 1),
    ]


def test_series_time_range_includes_start_and_excludes_end(spark):
    series_df = frame(
        spark,
        ARCHIVE_SERIES,
        [series_row(1, "2020-01-01", [1.0, 2.0, 3.0, 4.0], step_s=21_600)],
    )
    exploded_df = explode_series(filter_valid_series(series_df), ["rain"])
    assert sorted_rows(exploded_df, "date", "rain") == [
        (utc_timestamp("2020-01-01", 6 * step), step + 1.0) for step in range(4)
    ]


def test_csv_lines_get_first_matching_validation_status(spark):
    lines_df = frame(
        spark,
        EXTRACT_LINES,
        [
            {"line_no": line_no, "line": line}
            for line_no, (line, _) in enumerate(CSV_LINE_CASES)
        ],
    )
    assert sorted_rows(validate_lines(lines_df), "line_no", "verdict") == [
        (line_no, status) for line_no, (_, status) in enumerate(CSV_LINE_CASES)
    ]


def test_reads_extracts_from_csv_files(spark, tmp_path):
    (tmp_path / "extract.csv").write_bytes(
        f"{HEADER}\r\n2012-05-01 00:00:00+02:00,1.5,,,,,,,0.2\r\nshort\r\n".encode()
    )
    validated_df = validate_lines(
        read_extract_files(spark, str(tmp_path), location_id=3)
    )
    assert sorted_rows(validated_df, "verdict", "date", "rain", "precipitation") == [
        ("bad_field_count", None, None, None),
        ("ok", utc_timestamp("2012-04-30 22:00"), None, 0.2),
        ("skipped", None, None, None),
    ]


def test_code_list_round_trips_through_csv(spark, tmp_path):
    codes = [
        *CODE_DESCRIPTIONS,
        (1, "two\r\nlines\rand a return"),
        (2, '"'),
        (3, " "),
        (4, "#"),
        (5, "ends in \\"),
    ]
    lookup_df = frame(
        spark,
        CODE_LOOKUP,
        [{"code": code, "description": description} for code, description in codes],
    )
    write_code_list(lookup_df, str(tmp_path / "codes"))
    assert (
        next(Path(tmp_path, "codes").glob("*.csv"))
        .read_text()
        .startswith('"code","description"')
    )
    expected = in_order((code, description or None) for code, description in codes)
    assert sorted_rows(read_code_list(spark, str(tmp_path / "codes"))) == expected


def test_non_integer_code_fails_load(spark, tmp_path):
    (tmp_path / "codes.csv").write_text('"code","description"\n"one","Clear"\n')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_code_list(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "mode, save_mode, truncate",
    [
        ("replace", "overwrite", None),
        ("truncate", "overwrite", "true"),
        ("append", "append", None),
    ],
)
def test_jdbc_write_uses_expected_save_mode(
    spark, monkeypatch, mode, save_mode, truncate
):
    calls = []
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda _, *args: calls.append(args))
    Database("jdbc:example:weather", {"user": "someone"}, connections=4).write(
        spark.range(1), "hours", mode
    )
    [(*jdbc_args, options)] = calls
    assert jdbc_args == ["jdbc:example:weather", "hours", save_mode]
    assert (options.get("truncate"), options["user"], options["numPartitions"]) == (
        truncate,
        "someone",
        "4",
    )


def test_jdbc_read_partitions_by_date_and_returns_raw_schema(spark, monkeypatch):
    def fake_jdbc_read(_, url, table, properties):
        assert (table, properties["partitionColumn"]) == ("hours", "date")
        df = frame(
            spark,
            WEATHER_DATA,
            [raw_row(utc_timestamp("2025-01-01", hour)) for hour in (23, 24)],
        )
        return df.selectExpr(
            "* EXCEPT (location_id, rain, ingested_at)", "float(rain)", "0 AS index"
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc_read)
    df = Database("jdbc:example:weather").read_hours(
        spark, "hours", 7, dt.date(2015, 1, 1), dt.date(2025, 1, 1)
    )
    assert df.dtypes == list(WEATHER_DATA.columns.items())
    assert sorted_rows(df, "location_id", "date", "ingested_at") == [
        (7, utc_timestamp("2025-01-01 23:00"), utc_timestamp("2025-01-01 23:00"))
    ]

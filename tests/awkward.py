"""Small synthetic input tables covering edge cases and deliberately malformed text."""

from __future__ import annotations

import datetime as dt
import json
import random

from skyledger.schemas import EXTRACT_MEASURES, MEASURES
from skyledger.sources.extracts import HEADER
from tests.support import (
    NAN,
    make_response_body,
    utc_timestamp,
    make_envelope,
    location_row,
    raw_row,
    response_row,
    series_row,
)

LOAD_TIMES = [
    utc_timestamp("2024-06-01"),
    utc_timestamp("2025-03-31 23:59:59.999999"),
    utc_timestamp("2025-04-01"),
    utc_timestamp("2025-04-08 12:00"),
]

# Response bodies paired with their expected rejection reason, or None if valid.
BODY_CASES = [
    (make_response_body(), None),
    (make_response_body([]), None),
    (
        make_response_body(
            rain=[None, 2], snowfall=[-0.0, 1e-7], Rain=["x"], dew_point=[None, [1]]
        ),
        None,
    ),
    (
        make_response_body(
            [
                "2024-10-27T02:00",
                "2024-10-27T03:00",
                "2024-10-27T03:00",
                "2024-10-27T04:00",
            ]
        ),
        None,
    ),
    (
        make_response_body(
            ["2024-03-31T02:30", "2024-03-31T03:30", "2024-03-31T04:30"]
        ),
        None,
    ),
    (
        json.dumps(json.loads(make_response_body()), indent=2, sort_keys=True) + "\n",
        None,
    ),
    (make_response_body(cloudcover=None, pressure_msl=[1000, None]), None),
    ("", "bad_body"),
    ("null", "bad_body"),
    ("<html>" + "❄🌨" * 120, "bad_body"),
    (f"[{make_response_body()}]", "bad_body"),
    (make_response_body()[:-1], "bad_body"),
    (make_response_body() + " trailing", "bad_body"),
    (make_response_body() * 2, "bad_body"),
    (make_response_body().replace('"', "'"), "bad_body"),
    ("{}", "no_hourly"),
    ('{"hourly": null}', "no_hourly"),
    ('{"hourly": []}', "no_hourly"),
    ('{"hourly": "{}"}', "no_hourly"),
    (make_response_body().replace("hourly", "Hourly"), "no_hourly"),
    ('{"hourly": {}}', "missing_variable"),
    (make_response_body(rain=...), "missing_variable"),
    (make_response_body(time=None), "missing_variable"),
    (make_response_body(rain="[1, 2]"), "missing_variable"),
    (make_response_body(rain=3, snowfall=["x"]), "missing_variable"),
    (make_response_body(rain={"a": 1}), "missing_variable"),
    (make_response_body(rain=[]), "unequal_lengths"),
    (make_response_body(rain=[1, 2, "x"]), "unequal_lengths"),
    (make_response_body(rain=[1, "2"]), "bad_value"),
    (make_response_body(rain=[1, "NaN"]), "bad_value"),
    (make_response_body(rain=[1, ""]), "bad_value"),
    (make_response_body(rain=[True, 1]), "bad_value"),
    (make_response_body(rain=[[1], 1]), "bad_value"),
    (make_response_body([None]), "bad_value"),
    (make_response_body([20250407]), "bad_value"),
    (make_response_body(["2025-02-30T00:00"]), "bad_value"),
    (make_response_body(["2025-04-07T24:00"]), "bad_value"),
    (make_response_body(["2025-04-07T00:00:00"]), "bad_value"),
    (make_response_body(["2025-04-07 00:00"]), "bad_value"),
    (make_response_body(["2025-4-7T00:00"]), "bad_value"),
    (make_response_body(["2025-04-07T00:00\n"]), "bad_value"),
]
# These are rejected only in direct responses; daily responses ignore extra keys.
BAD_OPTIONAL_BODIES = [
    make_response_body(cloudcover=[1]),
    make_response_body(cloudcover=[1, "x"]),
    make_response_body(cloudcover=5),
]

ENVELOPE_CASES = [
    *((make_envelope(body), reason) for body, reason in BODY_CASES),
    *((make_envelope(body), None) for body in BAD_OPTIONAL_BODIES),
    (json.dumps({"body": make_response_body(), "Code": 500}), None),
    (make_envelope(make_response_body(), None), None),
    (make_envelope(make_response_body(), 200.0), None),
    (None, "bad_envelope"),
    ("", "bad_envelope"),
    ("x" * 200, "bad_envelope"),
    ("🌨" * 201, "bad_envelope"),
    ("200", "bad_envelope"),
    (f"[{make_envelope(make_response_body())}]", "bad_envelope"),
    (make_envelope(make_response_body())[:-1], "bad_envelope"),
    (make_envelope(make_response_body()) + "}", "bad_envelope"),
    (make_envelope(make_response_body(), 503), "bad_status"),
    (make_envelope("<html>", "200"), "bad_status"),
    (make_envelope(make_response_body(), True), "bad_status"),
    (make_envelope(json.loads(make_response_body())), "bad_body"),
    (make_envelope(7), "bad_body"),
    (make_envelope(None), "no_hourly"),
    ("{}", "no_hourly"),
]

_CSV_MEASURES = ",1.5,0,0.0,3600,-2.5,3,80,0.1"
# CSV extract lines paired with their expected parse status.
CSV_LINE_CASES = [
    (HEADER, "skipped"),
    (HEADER + "\r", "skipped"),
    ("", "skipped"),
    ("\r", "skipped"),
    ("2012-05-01 22:00:00+00:00" + _CSV_MEASURES, "ok"),
    ("2012-05-01 22:00:00+00:00" + _CSV_MEASURES + "\r", "ok"),
    ("2012-12-31 23:30:00-03:30,,,,,,,,", "ok"),
    ("2012-05-01 22:00:00+02:00,+1e2,-1.5E-3,007,1,1,1,1,999", "ok"),
    ("2012-05-01 22:00:00+00:00" + _CSV_MEASURES + ",", "bad_field_count"),
    ("2012-05-01 22:00:00+00:00" + _CSV_MEASURES.replace(",", ";"), "bad_field_count"),
    (" ", "bad_field_count"),
    (" " + HEADER, "bad_date"),
    (_CSV_MEASURES, "bad_date"),
    ("2013-02-29 00:00:00+00:00" + _CSV_MEASURES, "bad_date"),
    ("2012-05-01 24:00:00+00:00" + _CSV_MEASURES, "bad_date"),
    ("2012-05-01 23:59:60+00:00" + _CSV_MEASURES, "bad_date"),
    ("2012-05-01 22:00:00+25:00" + _CSV_MEASURES, "bad_date"),
    ("2012-05-01 22:00:00" + _CSV_MEASURES, "bad_date"),
    ("2012-05-01T22:00:00Z" + _CSV_MEASURES, "bad_date"),
    ("2012-05-01 22:00:00+00:00" + _CSV_MEASURES + "\r\r", "bad_number"),
    ("2012-05-01 22:00:00+00:00" + _CSV_MEASURES + "\n", "bad_number"),
    *(
        (f"2012-05-01 22:00:00+00:00,{text},0,0,0,0,0,0,0", "bad_number")
        for text in ("NaN", "Infinity", " 1", "1 ", '"1"', "1d", "0x10", "-", "1e", "١")
    ),
]

CODE_DESCRIPTIONS = [
    (0, ' padded, "quoted" '),
    (45, "Föhn ❄"),
    (45, "Zephyr"),
    (61, None),
    (61, "rain"),
    (61, "Rain"),
    (71, None),
    (80, ""),
    (81, "back\\slash\nand a second line"),
    (95, "null"),
    (None, "unassigned"),
    (None, None),
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "weather_data": _make_weather_rows(rng),
        "weather_extras": _make_extras_rows(rng),
        "weather_codes_lookup": [
            {"code": code, "description": text} for code, text in CODE_DESCRIPTIONS
        ],
        "locations": _make_location_rows(rng),
        "api_responses": _make_daily_response_rows(),
        "direct_responses": _make_direct_response_rows(),
        "archive_series": _make_series_rows(),
        "extract_lines": [
            {"file_id": file_id, "line_no": line_no, "location_id": 1, "line": line}
            for file_id in (1, 2, 3)
            for line_no, (line, _) in enumerate(
                CSV_LINE_CASES if file_id < 3 else reversed(CSV_LINE_CASES), start=1
            )
        ],
        "report_requests": _make_request_rows(rng),
    }


def _make_timestamps(rng: random.Random, location_id: int) -> list[dt.datetime]:
    """Generate hourly timestamps, with gaps, around year ends, leap days and DST transitions.

    Location 2 also gets timestamps that are not aligned to the hour.
    """
    starts = [f"{year}-12-30" for year in range(2014, 2025)] + [
        f"{year}-02-27" for year in range(2016, 2025, 2)
    ]
    starts += [
        "2018-11-03",
        "2024-03-30",
        "2024-04-05",
        "2024-06-29",
        "2024-10-26",
        "2025-04-04",
    ]
    timestamps = [
        utc_timestamp(start, hour)
        for start in starts
        for hour in range(72)
        if rng.random() > 0.03
    ]
    if location_id == 2:
        timestamps += [
            ts + dt.timedelta(minutes=30) for ts in timestamps if ts.hour < 4
        ]
        timestamps += [
            ts + dt.timedelta(microseconds=1) for ts in rng.sample(timestamps, 30)
        ]
    return [ts for ts in timestamps if location_id != 4 or rng.random() < 0.3]


def _make_weather_rows(rng: random.Random) -> list[dict]:
    def sample(*choices: float) -> float | None:
        return rng.choice([None, NAN]) if rng.random() < 0.04 else rng.choice(choices)

    def make_row(location_id: int, date: dt.datetime | None) -> dict:
        is_extreme = rng.random() < 0.03
        temperature = (
            sample(-50.1, -50, -36, 25, 36, 50, 50.1)
            if is_extreme
            else sample(-0.0, 0.0, -3.3, 2.7, 2.8, 3.4)
        )
        return raw_row(
            date,
            temperature,
            location_id,
            rain=sample(0.0, 0.0, 0.1, -0.1),
            snowfall=sample(0.0, 0.09, 0.1),
            weather_code=sample(-0.0, 2.5, 39, 45, 61, 61, 61, 71, 80, 99, 100, -1),
            soil_temperature_0_to_7cm=sample(0.1, 0.1 if location_id == 3 else 4.0),
            relative_humidity_2m=sample(0, 55, 100, 101),
            precipitation=(
                sample(0.0, 0.0, 0.1, 0.2, 0.3, 1.0, -0.5)
                if location_id != 3
                else sample(0.0, 0.1, 0.0)
            ),
            ingested_at=rng.choice(LOAD_TIMES),
        )

    rows = [
        make_row(location_id, date)
        for location_id in (1, 2, 3, 4, 5, -9)
        for date in [None, *_make_timestamps(rng, location_id)]
        for _ in range(rng.choice([1, 1, 2, 5]))
    ]
    rows += rng.sample(rows, 200) + [make_row(1, utc_timestamp("1969-12-31 23:30"))]
    # Six months of constant frost and snow; four out of every 500 hours arrive in the latest load.
    rows += [
        raw_row(
            utc_timestamp("2022-10-01", hour),
            -12.0,
            6,
            weather_code=71.0,
            precipitation=1.0,
            ingested_at=LOAD_TIMES[load_index],
        )
        for hour in range(4500)
        for load_index in [3 * (hour % 500 < 4)]
    ]
    for shift, ingested_at in zip((0, 3, -12, 13), LOAD_TIMES):
        rows += [
            raw_row(
                utc_timestamp("2023-05-01", hour + shift),
                hour / 2,
                7,
                ingested_at=ingested_at,
            )
            for hour in range(60)
        ]
    return rows + [
        raw_row(utc_timestamp("2020-01-01"), None, 8),
        raw_row(utc_timestamp("2020-01-01"), 40.0, 9),
    ]


def _make_extras_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "location_id": location_id,
            "date": date,
            "cloudcover": rng.choice([None, NAN, 0.0, 100.0]),
            "wind_speed_10m": rng.choice(
                [None, NAN, -1.0, 0.0, 1.9, 2.0, 4.8, 15.0, 60.0]
            ),
            "wind_direction_10m": rng.choice(
                [None, NAN, 0.0, 22.4, 22.5, 180.0, 337.4, 337.5, 360.0, 999.0]
            ),
            "pressure_msl": rng.choice([NAN, 0.0, 990.0, 1020.0, 1005.0]),
            "ingested_at": rng.choice(LOAD_TIMES),
        }
        for location_id in (1, 2, 4, 77)
        for date in [
            None,
            *(date for date in _make_timestamps(rng, location_id) if date.year >= 2022),
        ]
        for _ in range(rng.choice([1, 1, 3]))
    ]


def _make_location_rows(rng: random.Random) -> list[dict]:
    rows = [
        location_row(1, 60.0, 25.0, area="Coast", timezone="Europe/Helsinki"),
        location_row(2, 60.2, 25.0, area="Coast", timezone="Asia/Kathmandu"),
        location_row(3, 66.0, 40.0, area="Coast", timezone="America/Sao_Paulo"),
        location_row(4, 65.0, 179.9, area="Coast", timezone="Australia/Lord_Howe"),
        location_row(5, 65.0, -179.9, area="coast", timezone="America/Anchorage"),
        location_row(6, 60.4, 25.0, area="(all)"),
        location_row(
            7, 50.0, 0.0, timezone="Europe/Helsinki", location_name="Öre Quay"
        ),
        location_row(10, 90.0, 0.0, location_name=" ÖRE QUAY "),
        location_row(11, 90.0, 120.0, location_name=""),
        location_row(12, 89.8, -60.0, location_name=" "),
        location_row(13, 65.0, 180.0),
        location_row(14, 65.0, -180.0),
        location_row(15, 0.0, 0.0),
        location_row(16, 0.0, 0.449664),
        location_row(17, 0.0, -0.44967),
    ]
    rows += [location_row(100 + i, 10.0, 10.0) for i in range(20)]
    for i in range(200):
        stddev = 10 ** rng.uniform(-5.5, 0)
        rows.append(
            location_row(200 + i, 10 + rng.gauss(0, stddev), 10 + rng.gauss(0, stddev))
        )
    return rows


def _make_daily_response_rows() -> list[dict]:
    rows = [
        response_row(
            response_id,
            content=content,
            timezone="Europe/Helsinki",
            location_id=response_id % 3,
        )
        for response_id, (content, _) in enumerate(ENVELOPE_CASES)
    ]
    return rows + [
        response_row(1000, "2024-12-31", 3.0),
        response_row(1001, "2024-12-31", 3.0),
        response_row(1002, "2024-12-31", 2.0, fetched_at=utc_timestamp("2025-04-05")),
        response_row(1003, "2024-12-31", 70.0, fetched_at=utc_timestamp("2025-04-06")),
        response_row(1004, "2015-01-01", timezone="Europe/Oslo"),
    ]


def _make_direct_response_rows() -> list[dict]:
    responses = [(body, 200) for body, _ in BODY_CASES] + [
        (body, 200) for body in BAD_OPTIONAL_BODIES
    ]
    responses += [
        (None, 200),
        (make_response_body(), None),
        (make_response_body(unseen=[1]), 503),
    ]
    return [
        {
            "response_id": response_id,
            "location_id": 1,
            "timezone": "Europe/Helsinki",
            "fetched_at": utc_timestamp("2025-04-01", response_id),
            "status_code": status,
            "body": body,
        }
        for response_id, (body, status) in enumerate(responses)
    ]


def _make_series_rows() -> list[dict]:
    reordered = series_row(
        1,
        "2014-12-31 22:00",
        [0.0] * 4,
        variables=MEASURES[::-1],
        latitude=60.1,
        longitude=25.1,
    )
    reordered["series_values"] = [[i, NAN, None, 1e-7] for i in range(7)]
    unaligned = series_row(
        2, "2024-12-30 23:30", [1.0, 2.0, 99.0], latitude=NAN, longitude=25.0
    )
    return [
        reordered,
        unaligned | {"end_s": unaligned["end_s"] - 3599},
        series_row(
            3,
            "2025-04-06 22:00",
            [1.5, 2.0, 3.0],
            location_id=2,
            latitude=-40.0,
            longitude=-155.0,
        ),
        series_row(4, "2024-12-31", [4.0] * 30),
        series_row(5, "2024-12-31", [5.0] * 30),
        series_row(
            6,
            "2019-12-31 12:00",
            [1e-7, NAN, -0.0],
            21_600,
            variables=EXTRACT_MEASURES,
            location_id=50,
        ),
        series_row(
            7,
            "2009-12-31 23:00",
            [0.1, 1e21],
            variables=EXTRACT_MEASURES,
            location_id=50,
        ),
        series_row(8, "2020-01-01", []),
        series_row(9, "2020-01-01", [1.0], step_s=0),
        series_row(10, "2020-01-01", [1.0], step_s=-3600),
        series_row(11, "2020-01-01", [1.0], end_s=0),
        series_row(12, "2020-01-01", [1.0], variables=MEASURES[1:]),
        series_row(13, "2020-01-01", [1.0], variables=[*MEASURES, "rain"]),
        series_row(
            14, "2020-01-01", [1.0], variables=[name.upper() for name in MEASURES]
        ),
        series_row(15, "2020-01-01", [1.0], series_values=None),
        series_row(16, "2020-01-01", [1.0], series_values=[[1.0]] * 6),
        series_row(17, "2020-01-01", [1.0], series_values=[[1.0]] * 6 + [None]),
        series_row(18, "2020-01-01", [1.0], series_values=[[1.0]] * 6 + [[1.0, 2.0]]),
        series_row(19, "2020-01-01", [1.0], start_s=-(2**63), end_s=2**63 - 1),
        series_row(20, "2020-01-01", [1.0], variables=[None, *MEASURES]),
    ]


def _make_request_rows(rng: random.Random) -> list[dict]:
    dates = [None, dt.date(1900, 1, 1), dt.date(9999, 12, 31)] * 5 + sorted(
        {ts.date() for ts in _make_timestamps(rng, 1)}
    )
    return [
        {
            "request_id": request_id,
            "location_id": rng.choice([1, 1, 2, 6, 404]),
            "start_date": rng.choice(dates),
            "end_date": rng.choice(dates),
        }
        for request_id in range(400)
    ]

"""Test that watermarks, code descriptions and migrated columns persist across jobs under each partition layout."""

import datetime as dt
import os

import pytest

from skyledger.jobs.clock_repair import repair_clocks
from skyledger.jobs.daily import run_daily
from skyledger.jobs.direct import DIRECT_REJECTS, append_direct_to_raw
from skyledger.jobs.incremental import update_models
from skyledger.jobs.migration import add_extra_fields
from skyledger.jobs.raw_upkeep import delete_outliers, reload_ranges
from skyledger.jobs.report import LoadReport
from skyledger.jobs.seed import load_code_list
from skyledger.plans.models import build_models
from skyledger.plans.progress import append_for_merge, get_watermark
from skyledger.plans.staging import StagingRules
from skyledger.plans.tables import EXTRAS, FACT, MONTHLY, RAW
from skyledger.schemas import (
    API_RESPONSES,
    ARCHIVE_SERIES,
    CODE_LOOKUP,
    DIRECT_RESPONSES,
    HOUR_KEY,
    LOCATIONS,
    WEATHER_DATA,
    WEATHER_EXTRAS,
)
from skyledger.warehouse import changes
from skyledger.warehouse.changes import upsert
from skyledger.warehouse.layout import UNPARTITIONED, PartitionLayout
from skyledger.warehouse.target import Target
from tests.support import (
    make_response_body,
    utc_timestamp,
    list_data_files,
    frame,
    location_row,
    raw_row,
    response_row,
    sorted_rows,
    stopped_at,
)

RUN_DATE = dt.date(2025, 4, 9)
JANUARY = utc_timestamp("2024-01-01")
JUNE = utc_timestamp("2024-06-01")
SHARDED_LAYOUT = PartitionLayout("month", 4, shares=4)


@pytest.fixture(params=[UNPARTITIONED, SHARDED_LAYOUT], ids=["small", "large"])
def built(request, spark, target) -> Target:
    """A target with models built from two readings: rain in January and fog in June."""
    target.layout = request.param
    load_code_list(target, make_code_lookup(spark, {61: "Rain", 45: "Fog"}))
    rows = [raw_row(JANUARY, weather_code=61.0), raw_row(JUNE, weather_code=45.0)]
    target.append(RAW, frame(spark, WEATHER_DATA, rows))
    build_models(target)
    return target


def make_code_lookup(spark, descriptions: dict[int, str]):
    return frame(
        spark,
        CODE_LOOKUP,
        [{"code": code, "description": text} for code, text in descriptions.items()],
    )


def test_noop_jobs_leave_files_and_watermarks_unchanged(spark, built):
    def snapshot_state() -> list:
        return [
            (list_data_files(built.read(table)), get_watermark(built, table))
            for table in (RAW, FACT, MONTHLY)
        ]

    before = snapshot_state()
    repair_clocks(built, frame(spark, LOCATIONS, [location_row(1)]))
    delete_outliers(built, StagingRules(max_temperature=40))
    reload_ranges(built, frame(spark, ARCHIVE_SERIES, []))
    upsert(built, FACT, built.read(FACT).limit(0), HOUR_KEY)
    run_daily(
        built,
        frame(spark, API_RESPONSES, [response_row(1, content=None)]),
        RUN_DATE,
        incremental=True,
    )
    assert snapshot_state() == before
    assert get_watermark(built, FACT).isoformat() == "2025-01-01T00:00:00.000001+00:00"


def test_incremental_run_applies_code_lookup_changes_to_existing_rows(spark, built):
    june_files = list_data_files(built.read_days(FACT, JUNE.date(), JUNE.date()))
    built.replace(CODE_LOOKUP, make_code_lookup(spark, {61: "Drizzle", 45: "Fog"}))
    run_daily(
        built,
        frame(spark, API_RESPONSES, [response_row(1)]),
        RUN_DATE,
        incremental=True,
    )
    actual = sorted_rows(built.read(FACT), "description", "change")
    assert actual == [(None, "inserted")] * 3 + [("Drizzle", None), ("Fog", None)]
    assert built.layout == UNPARTITIONED or june_files < list_data_files(
        built.read(FACT)
    )


def test_migrated_columns_survive_rebuilds_and_are_populated_by_merges(spark, built):
    add_extra_fields(
        built, FACT, frame(spark, WEATHER_EXTRAS, [raw_row(JANUARY, cloudcover=10.0)])
    )
    run_daily(built, frame(spark, API_RESPONSES, []), RUN_DATE)
    assert sorted_rows(built.read(FACT), "date", "cloudcover") == [
        (JANUARY, 10),
        (JUNE, None),
    ]

    late_rows = [
        raw_row(JUNE, cloudcover=20.0, ingested_at=JUNE),
        raw_row(utc_timestamp("2025-04-07"), cloudcover=30.0),
    ]
    append_for_merge(built, EXTRAS, frame(spark, WEATHER_EXTRAS, late_rows), HOUR_KEY)
    run_daily(
        built,
        frame(spark, API_RESPONSES, [response_row(1)]),
        RUN_DATE,
        incremental=True,
    )
    actual = sorted_rows(built.read(FACT), "cloudcover", "change")
    assert actual == [(None, "inserted")] * 2 + [
        (10, None),
        (20, None),
        (30, "inserted"),
    ]


def test_direct_responses_load_once_despite_interruption_and_daily_id_collision(
    spark, built
):
    bodies = {
        1: make_response_body(cloudcover=[40.0, None], rain=[7.0, 8.0]),
        2: "<html>",
    }
    fetch_metadata = {
        "location_id": 1,
        "timezone": "UTC",
        "fetched_at": utc_timestamp("2025-05-01"),
        "status_code": 200,
    }
    responses = frame(
        spark,
        DIRECT_RESPONSES,
        [
            fetch_metadata | {"response_id": n, "body": body}
            for n, body in bodies.items()
        ],
    )
    built.append(
        RAW,
        frame(
            spark,
            RAW,
            [raw_row(utc_timestamp("2025-04-07"), response_id=1, hour_index=0)],
        ),
    )
    with stopped_at(Target, "append", 3):
        append_direct_to_raw(built, responses)
    assert [
        append_direct_to_raw(built, responses),
        append_direct_to_raw(built, responses),
    ] == [LoadReport()] * 2
    assert [built.read(table).count() for table in (RAW, EXTRAS, DIRECT_REJECTS)] == [
        5,
        1,
        1,
    ]
    update_models(built)
    assert sorted_rows(built.read(FACT), "rain", "cloudcover") == [(None, None)] * 2 + [
        (7, 40),
        (8, None),
    ]


def test_late_load_rewrites_only_affected_shard_and_cleans_up_checkpoints(
    spark, target
):
    target.layout = SHARDED_LAYOUT
    load_code_list(target, make_code_lookup(spark, {}))
    target.append(
        RAW,
        frame(
            spark,
            WEATHER_DATA,
            [raw_row(JANUARY, 1.0, location_id) for location_id in range(40)],
        ),
    )
    build_models(target)
    checkpoint_dir = f"{spark.conf.get('spark.checkpoint.dir')}/skyledger"
    os.makedirs(checkpoint_dir, exist_ok=True)
    files_before = list_data_files(target.read(FACT))
    checkpoints_before = set(os.listdir(checkpoint_dir))
    target.append(
        RAW,
        frame(
            spark,
            WEATHER_DATA,
            [raw_row(JANUARY, 2.0, 7, ingested_at=utc_timestamp("2025-02-01"))],
        ),
    )
    update_models(target)
    assert (
        len(files_before) == 4
        and len(files_before & list_data_files(target.read(FACT))) == 3
    )
    assert sorted_rows(target.read(MONTHLY), "avg_temperature") == [(1,)] * 39 + [(2,)]
    assert set(os.listdir(checkpoint_dir)) == checkpoints_before


def test_upsert_too_large_to_broadcast_joins_only_affected_location_months(
    spark, target, monkeypatch
):
    def merge_spy(existing_df, *args):
        joined_keys.extend(sorted_rows(existing_df, "location_id", "date"))
        return original_merge(existing_df, *args)

    joined_keys, original_merge = [], changes._merged
    monkeypatch.setattr(changes, "fits_broadcast", lambda df: "date" not in df.columns)
    monkeypatch.setattr(changes, "_merged", merge_spy)
    hours = [JANUARY, utc_timestamp("2024-01-20")]
    target.replace(
        RAW,
        frame(
            spark,
            WEATHER_DATA,
            [
                raw_row(hour, 1.0, location_id)
                for location_id in (1, 2)
                for hour in hours
            ],
        ),
    )
    upsert(
        target,
        RAW,
        frame(spark, WEATHER_DATA, [raw_row(JANUARY, 9.0)]),
        HOUR_KEY,
        lambda _, new: new,
    )
    assert joined_keys == [(1, hour) for hour in hours]
    assert sorted_rows(target.read(RAW), "location_id", "temperature_2m") == [
        (1, 1),
        (1, 9),
        (2, 1),
        (2, 1),
    ]

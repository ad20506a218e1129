"""Tests for the table build, merge and maintenance jobs: write isolation and idempotency."""

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from skyledger.functions.times import utc_midnight
from skyledger.jobs.backfill import SERIES_REJECTS
from skyledger.jobs.clock_repair import repair_clocks
from skyledger.jobs.history import snapshot_as_of, compute_revisions
from skyledger.jobs.incremental import merge_fact, refresh_monthly, update_models
from skyledger.jobs.migration import add_extra_fields
from skyledger.jobs.promotion import TIGHTER_BOUNDS, compare_monthly
from skyledger.jobs.raw_upkeep import (
    check_and_clean,
    compact_raw,
    delete_outliers,
    reload_ranges,
)
from skyledger.jobs.seed import load_code_list
from skyledger.plans import models
from skyledger.plans.models import build_models
from skyledger.plans.progress import WATERMARK_PROPERTY
from skyledger.plans.staging import clean_readings, load_readings
from skyledger.plans.star import DATE_DIMENSION, build_star
from skyledger.plans.tables import (
    CODE_DIMENSION,
    FACT,
    MONTHLY,
    RAW,
    RAW_NAMES,
    STAGING,
)
from skyledger.schemas import (
    ARCHIVE_SERIES,
    HOUR_KEY,
    LOCATIONS,
    WEATHER_DATA,
    WEATHER_EXTRAS,
)
from skyledger.sources.code_list import standard_code_list
from skyledger.sources.landed import read_input
from skyledger.warehouse.catalog import Catalog
from skyledger.warehouse.target import Target
from tests.support import (
    NAN,
    assert_same_result,
    utc_timestamp,
    list_data_files,
    frame,
    location_row,
    raw_row,
    sorted_rows,
    series_row,
    stopped_at,
)

MONTH_STARTS = [utc_timestamp(f"2024-{month:02}-01") for month in range(1, 10)]
LATER_TIMESTAMP = utc_timestamp("2025-02-01")


def append_raw_rows(target: Target, *rows: dict) -> None:
    target.append(RAW, frame(target.spark, WEATHER_DATA, rows))


@pytest.fixture
def stocked(spark, open_target):
    """Factory for targets seeded with the standard codes and a rainy 1-degree reading on each of ``MONTH_STARTS``."""

    def open_seeded_target(name: str = "dev") -> Target:
        target = open_target(name)
        load_code_list(target, standard_code_list(spark))
        append_raw_rows(
            target,
            *(raw_row(date, rain=1.0, weather_code=61.0) for date in MONTH_STARTS),
        )
        return target

    return open_seeded_target


@pytest.mark.parametrize(
    "rows, expected",
    [
        (
            [
                raw_row(LATER_TIMESTAMP, value, location_id)
                for location_id, value in enumerate([-50.1, -50, 50, 50.1, None, NAN])
            ],
            [-50, 50],
        ),
        (
            [
                raw_row(None, 1.0),
                raw_row(utc_timestamp("2014-12-31 23:00"), 2.0),
                raw_row(utc_timestamp("2015-01-01"), 3.0),
            ],
            [3],
        ),
        (
            [
                raw_row(LATER_TIMESTAMP, 9.0),
                raw_row(LATER_TIMESTAMP, 3.0, ingested_at=LATER_TIMESTAMP),
            ],
            [3],
        ),
        (
            [
                raw_row(LATER_TIMESTAMP, 3.0),
                raw_row(LATER_TIMESTAMP, 99.0, ingested_at=LATER_TIMESTAMP),
            ],
            [3],
        ),
        (
            [
                raw_row(LATER_TIMESTAMP, 3.0),
                raw_row(LATER_TIMESTAMP, 4.0),
                raw_row(LATER_TIMESTAMP, 1.0, location_id=2),
            ],
            [1, 4],
        ),
    ],
    ids=["bounds", "first day", "latest load", "bad reload", "tie within a load"],
)
def test_staging_rules(spark, rows, expected):
    assert sorted_rows(
        clean_readings(frame(spark, WEATHER_DATA, rows)), "temperature"
    ) == [(value,) for value in expected]


@pytest.mark.parametrize("column", [*RAW_NAMES, "ingested_at"])
def test_column_pruning_preserves_values(spark, awkward_dir, column):
    expected_df = load_readings(spark, awkward_dir).select(*HOUR_KEY, column)
    assert_same_result(load_readings(spark, awkward_dir, column), expected_df)


def test_staging_view_reflects_new_raw_rows(stocked):
    target = stocked()
    build_models(target, [STAGING.name])
    assert target.read(STAGING).count() == 9
    append_raw_rows(target, raw_row(LATER_TIMESTAMP))
    assert target.read(STAGING).count() == 10


def test_building_one_model_does_not_modify_other_models_or_prod(stocked):
    dev, prod = stocked("dev"), stocked("prod")
    for target in (dev, prod):
        build_models(target)
        append_raw_rows(target, raw_row(LATER_TIMESTAMP))
    other_tables = [(dev, CODE_DIMENSION), (dev, MONTHLY), (prod, FACT)]
    files_before = [
        list_data_files(target.read(table)) for target, table in other_tables
    ]
    build_models(dev, [FACT.name])
    assert (
        sorted_rows(dev.read(FACT), "description") == [(None,)] + [("Light rain",)] * 9
    )
    assert [
        list_data_files(target.read(table)) for target, table in other_tables
    ] == files_before


def test_target_persists_staging_rules_for_later_builds_and_reports(spark, stocked):
    target = stocked()
    append_raw_rows(target, raw_row(LATER_TIMESTAMP, 40.0))
    build_models(target, [STAGING.name], TIGHTER_BOUNDS)
    assert load_readings(spark, target, "temperature").count() == 9
    build_models(target)
    readings_df = load_readings(spark, target, "temperature")
    assert readings_df.count() == 9 and list_data_files(readings_df) == list_data_files(
        target.read(FACT)
    )


def test_model_failure_skips_downstream_models(stocked):
    target = stocked()
    with stopped_at(models, "build_fact"):
        build_models(target)
    assert target.exists(STAGING) and not target.exists(MONTHLY)


def test_build_rejects_unknown_models(target):
    with pytest.raises(ValueError, match="unknown models facts"):
        build_models(target, ["facts"])


def test_compare_monthly_includes_months_added_in_dev(stocked):
    dev, prod = stocked("dev"), stocked("prod")
    for target in (dev, prod):
        append_raw_rows(target, raw_row(LATER_TIMESTAMP, 40.0))
    build_models(dev)
    build_models(prod, rules=TIGHTER_BOUNDS)
    assert sorted_rows(compare_monthly(prod, dev)) == [
        (1, LATER_TIMESTAMP, "added", None, 1, None, 40.0)
    ]


def test_date_dimension_covers_full_date_range(spark, stocked):
    target = stocked()
    build_star(target, frame(spark, LOCATIONS, []))
    assert sorted_rows(target.read(DATE_DIMENSION), "day") == [
        (utc_timestamp("2024-01-01", 24 * n).date(),) for n in range(245)
    ]


def test_retrying_interrupted_merge_is_idempotent(stocked):
    target = stocked()
    merge_fact(target)
    unaffected_files = list_data_files(target.read(FACT, range(202403, 202410)))
    append_raw_rows(
        target,
        raw_row(MONTH_STARTS[0], 2.0, ingested_at=LATER_TIMESTAMP),
        raw_row(
            MONTH_STARTS[1],
            rain=1.0,
            weather_code=61.0,
            soil_temperature_0_to_7cm=5.0,
            ingested_at=LATER_TIMESTAMP,
        ),
        raw_row(LATER_TIMESTAMP, 3.0, ingested_at=LATER_TIMESTAMP),
    )
    with stopped_at(Target, "set_property"):
        merge_fact(target)
    for _ in range(2):
        merge_fact(target)
        changes = sorted_rows(target.read(FACT), "temperature", "change")
        assert changes == [(1, None)] * 8 + [(2, "updated"), (3, "inserted")]
    assert unaffected_files < list_data_files(target.read(FACT))
    assert (
        target.get_property(FACT, WATERMARK_PROPERTY)
        == "2025-02-01T00:00:00.000001+00:00"
    )


def test_merge_starts_from_watermark_unless_overridden(stocked):
    target = stocked()
    merge_fact(target)
    before_watermark = MONTH_STARTS[5]
    append_raw_rows(
        target,
        raw_row(MONTH_STARTS[0], 5.0, ingested_at=before_watermark),
        raw_row(LATER_TIMESTAMP, 6.0, ingested_at=before_watermark),
    )
    merge_fact(target)
    assert sorted_rows(target.read(FACT), "temperature") == [(1,)] * 9
    merge_fact(target, since=utc_midnight(dt.date(2024, 6, 1)))
    assert sorted_rows(target.read(FACT), "temperature") == [(1,)] * 9 + [(6,)]
    with pytest.raises(ValueError, match="already holds"):
        merge_fact(target, until=utc_midnight(dt.date(2024, 7, 1)))


def test_merge_skips_no_rows_when_since_is_after_watermark(stocked):
    target = stocked()
    merge_fact(target)
    append_raw_rows(
        target,
        raw_row(LATER_TIMESTAMP, 6.0, ingested_at=LATER_TIMESTAMP),
        raw_row(LATER_TIMESTAMP, 7.0, 2, ingested_at=utc_timestamp("2025-04-01")),
    )
    merge_fact(target, since=utc_midnight(dt.date(2025, 3, 1)))
    assert sorted_rows(target.read(FACT), "temperature") == [(1,)] * 9 + [(6,), (7,)]


def test_merge_after_full_build_matches_full_rebuild(stocked):
    target = stocked()
    build_models(target)
    for day in (1, 2):
        append_raw_rows(
            target,
            raw_row(
                MONTH_STARTS[day],
                4.0,
                rain=0.5,
                ingested_at=utc_timestamp("2025-02-01", 24 * day),
            ),
            raw_row(None),
        )
        merge_fact(target)
        refresh_monthly(target)
    refresh_monthly(target)
    merged_rows = [
        sorted_rows(target.read(table), *table.columns) for table in (FACT, MONTHLY)
    ]
    build_models(target)
    assert merged_rows == [sorted_rows(target.read(table)) for table in (FACT, MONTHLY)]


def test_update_after_reload_propagates_deletes(spark, stocked):
    target = stocked()
    build_models(target)
    reload_ranges(
        target, frame(spark, ARCHIVE_SERIES, [series_row(1, "2024-01-01", [NAN])])
    )
    update_models(target)
    assert [target.read(table).count() for table in (FACT, MONTHLY)] == [8, 8]


def test_cleaning_deletes_only_outliers_and_rewrites_only_affected_partitions(
    stocked, caplog
):
    target = stocked()
    append_raw_rows(
        target,
        *(
            raw_row(date, value)
            for date in (None, LATER_TIMESTAMP)
            for value in (-50.1, -50.0, NAN, None, 99.0)
        ),
    )
    unaffected_files = list_data_files(target.read(RAW, range(202401, 202410)))
    with caplog.at_level(logging.INFO, "skyledger"):
        checks_df = check_and_clean(target)
    assert sorted_rows(checks_df) == [
        ("after", 15, 11, 9, 0, -50, 1),
        ("before", 19, 15, 9, 0, -50.1, 99),
    ]
    assert "highest temperatures before cleaning: [99.0, 99.0, 1.0" in caplog.text
    assert target.read(RAW).filter(F.isnan("temperature_2m")).count() == 2
    cleaned_files = list_data_files(target.read(RAW))
    delete_outliers(target)
    assert unaffected_files < cleaned_files == list_data_files(target.read(RAW))


def test_reload_replaces_only_rows_in_range(spark, stocked):
    target = stocked()
    append_raw_rows(
        target,
        raw_row(utc_timestamp("2024-01-01", 2)),
        raw_row(MONTH_STARTS[0], location_id=2),
    )
    unaffected_files = list_data_files(target.read(RAW, range(202402, 202410)))
    invalid_row = series_row(2, "2024-02-01", [9.0], series_values=None)
    for _ in range(2):
        reload_ranges(
            target,
            frame(
                spark,
                ARCHIVE_SERIES,
                [series_row(1, "2024-01-01", [7.0, 8.0]), invalid_row],
            ),
        )
        assert sorted_rows(target.read(RAW), "temperature_2m") == [(1,)] * 10 + [
            (7,),
            (8,),
        ]
        assert sorted_rows(target.read(SERIES_REJECTS), "series_id", "reason") == [
            (2, "bad_arrays")
        ]
    assert unaffected_files < list_data_files(target.read(RAW))


def test_compaction_is_crash_safe_and_preserves_readings(stocked, open_target):
    target = stocked()
    append_raw_rows(
        target,
        raw_row(LATER_TIMESTAMP, rain=NAN),
        raw_row(LATER_TIMESTAMP),
        raw_row(LATER_TIMESTAMP, ingested_at=LATER_TIMESTAMP),
        raw_row(None),
    )
    readings_before = sorted_rows(clean_readings(target.read(RAW)))
    with stopped_at(Catalog, "put"):
        compact_raw(target)
    target = open_target()
    assert target.read(RAW).count() == 13
    assert [compact_raw(target), compact_raw(target)] == [12, 12]
    assert sorted(
        path.split("/")[-2] for path in list_data_files(target.read(RAW))
    ) == ["year=0", "year=2024", "year=2025"]
    assert sorted_rows(clean_readings(target.read(RAW))) == readings_before


def test_migration_backfills_matching_hours_and_keeps_other_files(spark, stocked):
    target = stocked()
    build_models(target)
    unaffected_files = list_data_files(target.read(FACT, range(202403, 202410)))
    for date, cloudcover in [
        (MONTH_STARTS[0], 10.0),
        (MONTH_STARTS[1], 20.0),
        (MONTH_STARTS[1], 20.0),
    ]:
        add_extra_fields(
            target,
            FACT,
            frame(spark, WEATHER_EXTRAS, [raw_row(date, cloudcover=cloudcover)]),
        )
    assert sorted_rows(target.read(FACT), "cloudcover", "rain") == [(None, 1)] * 7 + [
        (10, 1),
        (20, 1),
    ]
    assert unaffected_files < list_data_files(target.read(FACT))


def test_clock_repair_shifts_only_local_time_loads_and_is_idempotent(spark, stocked):
    def make_batch(
        location_id: int, offset_hours: int, ingested_at: dt.datetime
    ) -> list[dict]:
        dates = [
            utc_timestamp("2024-10-31", hour + offset_hours) for hour in range(24)
        ] + [None]
        return [
            raw_row(date, 2.0 + i, location_id, ingested_at=ingested_at)
            for i, date in enumerate(dates)
        ]

    target = stocked()
    unaffected_files = list_data_files(target.read(RAW))
    earlier_timestamp = utc_timestamp("2024-12-01")
    unaffected_rows = [
        *make_batch(2, 0, earlier_timestamp),
        *make_batch(3, 2, earlier_timestamp),
        *make_batch(3, 0, LATER_TIMESTAMP),
    ]
    append_raw_rows(target, *unaffected_rows, *make_batch(2, 2, LATER_TIMESTAMP))
    locations_df = frame(
        spark,
        LOCATIONS,
        [
            location_row(location_id, timezone="Europe/Helsinki")
            for location_id in (2, 3)
        ],
    )
    assert sorted_rows(repair_clocks(target, locations_df)) == [
        (2, LATER_TIMESTAMP, "Europe/Helsinki", 2)
    ]
    assert sorted_rows(repair_clocks(target, locations_df)) == []
    actual_df = read_input(spark, target, WEATHER_DATA).filter("location_id > 1")
    assert_same_result(
        actual_df,
        frame(
            spark, WEATHER_DATA, [*unaffected_rows, *make_batch(2, 0, LATER_TIMESTAMP)]
        ),
    )
    assert unaffected_files < list_data_files(target.read(RAW))


def test_as_of_snapshot_matches_readings_ingested_up_to_cutoff(spark, awkward_dir):
    raw_df = read_input(spark, awkward_dir, WEATHER_DATA)
    cutoff = utc_midnight(dt.date(2025, 4, 1))
    expected_df = clean_readings(
        raw_df.filter(F.col("ingested_at") <= cutoff), "temperature", "precipitation"
    )
    assert_same_result(
        snapshot_as_of(compute_revisions(raw_df), cutoff).select(*expected_df.columns),
        expected_df,
    )

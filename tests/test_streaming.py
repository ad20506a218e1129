"""Tests that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from skyledger.jobs.daily import RESPONSE_REJECTS
from skyledger.plans.tables import RAW
from skyledger.schemas import API_RESPONSES, WEATHER_DATA, WEATHER_EXTRAS
from skyledger.streaming import alerts, frost, landing, monitor, readings
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_same_result,
    utc_timestamp,
    list_data_files,
    frame,
    raw_row,
    sorted_rows,
    run_spec,
)

JOBS = [
    (
        readings,
        "follow_responses",
        [API_RESPONSES],
        readings.CURRENT_READINGS,
        "readings_from_daily_answers",
    ),
    (
        readings,
        "follow_months",
        [WEATHER_DATA],
        readings.STREAMED_MONTHLY,
        "monthly_weather",
    ),
    (
        monitor,
        "follow_loads",
        [WEATHER_DATA],
        monitor.LOAD_MONITOR,
        "daily_load_figures",
    ),
    (frost, "follow_frost", [WEATHER_DATA], frost.FROST_PERIODS, "frost_periods"),
    (
        alerts,
        "follow_snowstorms",
        [WEATHER_DATA, WEATHER_EXTRAS],
        alerts.SNOWSTORM_ALERTS,
        "snowstorm_alerts",
    ),
]


def write_landing_file(landing_dir, arrow_table) -> None:
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table, landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
    )


def drain_and_stop_before_the_commit(stream, target, table, store, *mode) -> None:
    def write_batch_and_crash(batch_df) -> None:
        store(batch_df)
        raise SimulatedCrash("stopped by the test")

    landing.drain(stream, target, table, write_batch_and_crash, *mode)


@pytest.mark.parametrize(
    "module, name, feeds, table, statement", JOBS, ids=[job[1] for job in JOBS]
)
def test_matches_batch_result_with_out_of_order_data_and_replayed_micro_batch(
    open_target, awkward_dir, tmp_path, module, name, feeds, table, statement
):
    def write_input_chunk(chunk_index: int) -> None:
        for feed in feeds:
            arrow_table = pq.read_table(f"{awkward_dir}/{feed.name}.parquet")
            shuffled_indices = random.Random(feed.name).sample(
                range(arrow_table.num_rows), arrow_table.num_rows
            )
            write_landing_file(
                tmp_path / feed.name, arrow_table.take(shuffled_indices[chunk_index::3])
            )

    def run_job() -> None:
        getattr(module, name)(
            open_target(), *(str(tmp_path / feed.name) for feed in feeds)
        )

    write_input_chunk(0)
    run_job()
    write_input_chunk(1)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(module, "drain", drain_and_stop_before_the_commit)
        run_job()
    write_input_chunk(2)
    run_job()

    target = open_target()
    checks = [(table, statement)]
    if name == "follow_responses":
        checks += [(RAW, "daily_rows"), (RESPONSE_REJECTS, "response_rejects")]
    for output_table, spec_name in checks:
        expected = run_spec(spec_name, awkward_dir)
        assert_same_result(
            target.read(output_table).select(*expected.column_names), expected
        )


def test_revision_lowers_monthly_aggregates_and_stale_row_is_ignored(target, tmp_path):
    for ingestion_hour, rain, code, expected in [
        (1, 5.0, 95.0, (5, 95)),
        (3, 1.0, 61.0, (1, 61)),
        (2, 9.0, 99.0, (1, 61)),
    ]:
        row = raw_row(
            utc_timestamp("2020-01-01"),
            rain=rain,
            weather_code=code,
            ingested_at=utc_timestamp("2025-01-01", ingestion_hour),
        )
        write_landing_file(tmp_path / "raw", make_arrow_table(WEATHER_DATA, [row]))
        readings.follow_months(target, str(tmp_path / "raw"))
        assert sorted_rows(
            target.read(readings.STREAMED_MONTHLY), "total_rain", "max_weather_code"
        ) == [expected]


def test_late_reading_merges_frost_periods_across_month_partitions(target, tmp_path):
    def ingest_and_read_periods(*hours: int) -> list[tuple]:
        write_landing_file(
            tmp_path / "raw",
            make_arrow_table(
                WEATHER_DATA,
                [raw_row(utc_timestamp("2020-01-01", hour), -1.0) for hour in hours],
            ),
        )
        frost.follow_frost(target, str(tmp_path / "raw"))
        return sorted_rows(
            target.read(frost.FROST_PERIODS), "first_hour", "frost_hours"
        )

    distant_periods = [
        (utc_timestamp("2020-01-01", hour), 1) for hour in (1000, 2000, 3000)
    ]
    unmerged_periods = [
        (utc_timestamp("2019-12-31 20:00"), 2),
        (utc_timestamp("2020-01-01 03:00"), 1),
    ]
    assert ingest_and_read_periods(-4, -3, 3, 1000, 2000, 3000) == [
        *unmerged_periods,
        *distant_periods,
    ]
    assert ingest_and_read_periods(0, 3) == [
        (utc_timestamp("2019-12-31 20:00"), 4),
        *distant_periods,
    ]


def test_upserting_rows_years_apart_rewrites_only_affected_partitions(spark, target):
    def upsert_and_list_files(*dates) -> set[str]:
        frost.upsert_frost(
            target, frame(spark, WEATHER_DATA, [raw_row(date, -1.0) for date in dates])
        )
        return list_data_files(target.read(frost.FROST_PERIODS))

    long_frost_dates = [
        utc_timestamp("2024-11-30", hour) for hour in range(0, 24 * 33, 3)
    ]
    files_before = upsert_and_list_files(
        *(utc_timestamp(f"{year}-01-10") for year in range(2015, 2025)),
        *long_frost_dates,
    )
    files_after = upsert_and_list_files(
        utc_timestamp("2015-01-10", 2), utc_timestamp("2025-01-02")
    )
    assert sorted(path.split("/")[-2] for path in files_before - files_after) == [
        "month=201501",
        "month=202411",
    ]
    assert sorted_rows(target.read(frost.FROST_PERIODS), "frost_hours") == [
        (1,)
    ] * 9 + [(2,), (8 * 33 + 1,)]

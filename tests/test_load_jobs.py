"""Tests for the load jobs: load reports, quarantining, idempotency and crash recovery."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skyledger.jobs import exports
from skyledger.jobs.backfill import (
    BACKFILL_END,
    BACKFILL_START,
    SERIES_REJECTS,
    run_backfill,
)
from skyledger.jobs.daily import (
    FINISHED_DAYS,
    RESPONSE_REJECTS,
    catch_up,
    get_due_day,
    get_pending_days,
    run_daily,
)
from skyledger.jobs.direct import DIRECT_HOURS, DIRECT_REJECTS, load_direct
from skyledger.jobs.exports import export_csv, get_latest_export
from skyledger.jobs.extract_load import EXTRACT_ROWS, LINE_REJECTS, load_extracts
from skyledger.jobs.first_setup import set_up
from skyledger.jobs.report import LoadReport
from skyledger.jobs.seed import load_code_list
from skyledger.plans.models import build_models
from skyledger.plans.tables import FACT, MONTHLY, RAW
from skyledger.schemas import (
    API_RESPONSES,
    ARCHIVE_SERIES,
    CODE_LOOKUP,
    DIRECT_RESPONSES,
    EXTRACT_LINES,
    EXTRACT_MEASURES,
)
from skyledger.sources.code_list import standard_code_list
from skyledger.sources.extracts import HEADER, land_lines, read_landed_lines
from skyledger.sources.landed import read_input
from skyledger.sources.responses import parse_daily_responses, hourly_rows
from skyledger.warehouse.catalog import Catalog
from skyledger.warehouse.target import Target
from tests.awkward import CSV_LINE_CASES
from tests.support import (
    NAN,
    assert_same_result,
    frame,
    response_row,
    sorted_rows,
    series_row,
    run_spec,
    stopped_at,
)

RUN_DATE = dt.date(2025, 4, 9)


@pytest.fixture
def responses(spark):
    """One valid three-hour response for each of three days, plus an invalid one on the first and last day."""
    days = ["2025-03-31", "2025-04-06", "2025-04-07"]
    invalid_rows = [
        response_row(10, days[0], content=None),
        response_row(12, days[2], content="{}"),
    ]
    return frame(
        spark,
        API_RESPONSES,
        [response_row(response_id, day) for response_id, day in enumerate(days)]
        + invalid_rows,
    )


@pytest.fixture
def series(spark):
    valid_row = series_row(1, "2020-01-01 22:00", [1.0, 2.0, 3.0])
    invalid_row = series_row(2, "2020-01-01", [1.0], step_s=0)
    return frame(spark, ARCHIVE_SERIES, [valid_row, invalid_row])


def assert_caught_up(target: Target) -> None:
    assert sorted_rows(target.read(RAW), "response_id", "hour_index") == [
        (a, b) for a in range(3) for b in range(3)
    ]
    assert sorted_rows(target.read(RESPONSE_REJECTS), "response_id", "reason") == [
        (10, "bad_envelope"),
        (12, "no_hourly"),
    ]


def test_backfill_overwrites_given_table_and_quarantines_invalid_series(target, series):
    assert run_backfill(target, series, BACKFILL_START, BACKFILL_END) == LoadReport(
        3, 1
    )
    assert run_backfill(
        target, series, dt.date(2020, 1, 1), dt.date(2020, 1, 1)
    ) == LoadReport(2, 1)
    assert run_backfill(
        target, series, dt.date(2020, 1, 2), BACKFILL_END, "other"
    ) == LoadReport(1, 1)
    assert sorted_rows(target.read(RAW), "temperature_2m") == [(1.0,), (2.0,)]
    assert sorted_rows(target.read(SERIES_REJECTS), "series_id", "reason") == [
        (2, "bad_axis")
    ]


def test_due_day_lags_run_date_by_two_days_by_default():
    assert get_due_day(RUN_DATE) == dt.date(2025, 4, 7)
    assert get_due_day(dt.date(2024, 3, 1), lag_days=1) == dt.date(2024, 2, 29)


def test_daily_run_is_idempotent(spark, target, responses):
    load_code_list(target, standard_code_list(spark))
    assert run_daily(target, responses, RUN_DATE) == LoadReport(3, 1)
    assert run_daily(target, responses, RUN_DATE) == LoadReport(0, 0)
    assert sorted_rows(target.read(MONTHLY), "hours", "total_rain") == [(3, 4.5)]
    assert run_daily(target, responses, RUN_DATE, lag_days=3) == LoadReport(3, 0)
    assert sorted_rows(target.read(MONTHLY), "hours", "total_rain") == [(6, 9.0)]


def test_out_of_order_incremental_runs_match_full_build(spark, target, responses):
    load_code_list(target, standard_code_list(spark))
    for lag_days in (2, 9):
        assert run_daily(
            target, responses, RUN_DATE, lag_days, incremental=True
        ) == LoadReport(3, 1)
    incremental_rows = [
        sorted_rows(target.read(table), *table.columns) for table in (FACT, MONTHLY)
    ]
    assert "change" in target.table(FACT.name).columns
    build_models(target)
    assert incremental_rows == [
        sorted_rows(target.read(table)) for table in (FACT, MONTHLY)
    ]


def test_failed_append_aborts_daily_run_before_model_build(spark, target, responses):
    load_code_list(target, standard_code_list(spark))
    target.create_empty(RAW)
    with stopped_at(Target, "append"):
        run_daily(target, responses, RUN_DATE)
    assert not target.exists(FACT)


@pytest.mark.parametrize("append", range(1, 7))
def test_catch_up_recovers_from_crash_before_any_append(open_target, responses, append):
    with stopped_at(Target, "append", append):
        catch_up(open_target(), responses, answers_per_step=1)
    target = open_target()
    catch_up(target, responses)
    assert_caught_up(target)
    assert get_pending_days(target, responses) == {}


def test_catch_up_completes_partial_day_without_duplicates(target, responses):
    target.append(
        RAW, hourly_rows(parse_daily_responses(responses)).filter("hour_index = 1")
    )
    assert catch_up(target, responses) == LoadReport(6, 2)
    assert catch_up(target, responses) == LoadReport()
    assert_caught_up(target)


def test_late_arriving_response_makes_finished_day_pending(target, responses):
    catch_up(target, responses.filter("response_id <> 0"))
    assert target.read(FINISHED_DAYS).count() == 3
    assert get_pending_days(target, responses) == {dt.date(2025, 3, 31): 2}
    assert catch_up(target, responses) == LoadReport(3, 0)
    assert_caught_up(target)


def test_setup_recovers_from_crashes_and_is_idempotent(open_target, awkward_dir):
    for step in (2, 4, 6, 8):
        with stopped_at(Catalog, "put", step):
            set_up(open_target(), awkward_dir, BACKFILL_START, BACKFILL_END)
    target = open_target()
    for _ in range(2):
        set_up(target, awkward_dir, BACKFILL_START, BACKFILL_END)
        assert_same_result(
            target.read(FACT), run_spec("facts_from_answers", awkward_dir)
        )
        assert_same_result(
            target.read(RESPONSE_REJECTS), run_spec("response_rejects", awkward_dir)
        )
        assert (
            target.read(RAW).count()
            == run_spec("rows_from_answers", awkward_dir).num_rows
        )


def test_direct_responses_are_loaded_or_quarantined_exactly_once(
    spark, target, awkward_dir
):
    responses = read_input(spark, awkward_dir, DIRECT_RESPONSES)
    report = load_direct(target, responses)
    assert load_direct(target, responses) == LoadReport()
    assert report == LoadReport(
        target.read(DIRECT_HOURS).count(), target.read(DIRECT_REJECTS).count()
    )
    assert sorted_rows(
        target.read(DIRECT_REJECTS).filter("reason = 'bad_status'"), "status_code"
    ) == [(None,), (503,)]


def test_every_extract_line_is_loaded_quarantined_or_skipped(
    spark, target, awkward_dir, tmp_path
):
    land_lines(
        read_input(spark, awkward_dir, EXTRACT_LINES).filter("file_id = 1"),
        f"{tmp_path}/lines",
    )
    lines_df = read_landed_lines(spark, f"{tmp_path}/lines")
    statuses = [status for _, status in CSV_LINE_CASES]
    expected_rejects = [
        (1, line_no, status)
        for line_no, status in enumerate(statuses, start=1)
        if status.startswith("bad")
    ]
    for _ in range(2):
        assert load_extracts(target, lines_df) == LoadReport(
            statuses.count("ok"), len(expected_rejects), statuses.count("skipped")
        )
        assert target.read(EXTRACT_ROWS).count() == statuses.count("ok")
        assert (
            sorted_rows(target.read(LINE_REJECTS), "file_id", "line_no", "reason")
            == expected_rejects
        )


def test_csv_export_replaces_previous_export_only_on_success_and_keeps_other_files(
    spark, tmp_path
):
    def run_export(df) -> str:
        return export_csv(df, dt.date(2010, 1, 1), dt.date(2019, 12, 31), str(tmp_path))

    (tmp_path / "notes.txt").write_text("keep me")
    valid_row = series_row(
        1, "2012-05-01 18:00", [1.5, NAN], 21_600, variables=EXTRACT_MEASURES
    )
    series = frame(
        spark, ARCHIVE_SERIES, [valid_row, series_row(2, "2012-01-01", [], 0)]
    ).coalesce(1)
    run_export(series.withColumn("location_id", F.lit(9)))
    csv_dir = run_export(series)
    with stopped_at(exports, "write_export"):
        run_export(series.limit(0))

    latest_export = get_latest_export(spark, str(tmp_path))
    assert csv_dir == f"{latest_export}/{exports.CSV_FOLDER}"
    assert [path.read_text().splitlines() for path in Path(csv_dir).glob("*.csv")] == [
        [
            f"location_id,{HEADER}",
            "1,2012-05-01 18:00:00+00:00" + ",1.5" * 8,
            "1,2012-05-02 00:00:00+00:00" + "," * 8,
        ]
    ]
    rejects_df = spark.read.parquet(f"{latest_export}/{exports.REJECTS_FOLDER}")
    assert sorted_rows(rejects_df, "series_id", "reason") == [(2, "bad_axis")]
    assert (tmp_path / "notes.txt").exists()


def test_seeding_warns_on_null_and_duplicate_codes(spark, target, awkward_dir, caplog):
    load_code_list(target, read_input(spark, awkward_dir, CODE_LOOKUP))
    assert sorted(
        record.message for record in caplog.records if record.levelname == "WARNING"
    ) == [
        "code list: code 45 repeated, entries: 2",
        "code list: code 61 repeated, entries: 3",
        "code list: null code, entries: 2",
    ]

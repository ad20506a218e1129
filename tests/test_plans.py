"""Tests for the physical plan properties that keep queries fast on large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame

from skyledger.cli.reports import REPORTS
from skyledger.climate.anomalies import monthly_anomalies
from skyledger.operators import joins
from skyledger.plans.models import (
    deduplicate_codes,
    join_code_descriptions,
    monthly_weather,
)
from skyledger.plans.staging import load_readings
from skyledger.quality.profile import duplicate_hours, top_temperatures
from skyledger.reports.dashboard import dashboard_refresh
from skyledger.reports.extracts import parse_valid_rows
from skyledger.reports.series import rolling_weather
from skyledger.schemas import API_RESPONSES, CODE_LOOKUP, EXTRACT_LINES
from skyledger.sources.landed import read_input
from skyledger.sources.responses import parse_daily_responses, hourly_rows, rejected


def get_physical_plan(df: DataFrame) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle, in reverse execution order."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(
            r"Exchange hashpartitioning\((.*)\)", get_physical_plan(df)
        )
    ]


def test_monthly_summary_pushes_down_filters_and_reduces_before_both_shuffles(
    spark, sample_dir
):
    plan = get_physical_plan(monthly_weather(spark, sample_dir))
    assert re.findall(
        r"Exchange|partial_sum\(rain|row_number\(\), 1, Partial", plan
    ) == [
        "Exchange",
        "partial_sum(rain",
        "Exchange",
        "row_number(), 1, Partial",
    ]
    for pushed_filter in (
        "GreaterThanOrEqual(temperature_2m,-50.0)",
        "LessThanOrEqual(temperature_2m,50.0)",
        "OrEqual(date,",
    ):
        assert pushed_filter in plan


def test_scan_prunes_unused_columns(spark, sample_dir):
    read_schema = "struct<location_id:bigint,date:timestamp,temperature_2m:double,ingested_at:timestamp>"
    assert f"ReadSchema: {read_schema}" in get_physical_plan(
        monthly_anomalies(spark, sample_dir)
    )


def test_dashboard_date_filter_is_pushed_down(spark, sample_dir):
    assert "LessThan(date,2025-04-01" in get_physical_plan(
        dashboard_refresh(spark, sample_dir)
    )


def test_rolling_weather_partitions_by_location_and_time_block(spark, sample_dir):
    assert get_shuffle_keys(rolling_weather(spark, sample_dir)) == [
        ["location_id", "_block"],
        ["location_id", "date"],
    ]


def test_top_temperatures_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(top_temperatures(spark, sample_dir))
    assert plan.count("TakeOrderedAndProject") == 2 and "Exchange" not in plan


def load_described_readings(spark, data_dir: str) -> DataFrame:
    return join_code_descriptions(
        load_readings(spark, data_dir),
        deduplicate_codes(read_input(spark, data_dir, CODE_LOOKUP)),
    )


def test_small_code_list_is_broadcast(spark, sample_dir):
    assert "BroadcastHashJoin" in get_physical_plan(
        load_described_readings(spark, sample_dir)
    )


def test_large_code_list_uses_salted_join_for_hot_keys(
    spark, sample_dir, no_broadcast, monkeypatch
):
    assert get_shuffle_keys(load_described_readings(spark, sample_dir))[0] == [
        "weather_code"
    ]
    monkeypatch.setattr(joins, "HOT_ABOVE", 10_000)
    assert get_shuffle_keys(load_described_readings(spark, sample_dir))[0] == [
        "weather_code",
        "_salt",
    ]


@pytest.mark.parametrize("view", [hourly_rows, rejected])
def test_envelope_and_body_are_parsed_once_plus_once_for_reject_reason(
    spark, sample_dir, view
):
    parsed_df = parse_daily_responses(read_input(spark, sample_dir, API_RESPONSES))
    assert get_physical_plan(view(parsed_df)).count("from_json(") == 3


def test_lines_are_split_once_despite_downstream_filter(spark, sample_dir):
    assert (
        get_physical_plan(
            parse_valid_rows(read_input(spark, sample_dir, EXTRACT_LINES)).filter(
                "rain > 0"
            )
        ).count("split(")
        == 1
    )


def test_large_table_is_shuffled_by_time_bucket_for_partial_monthly_aggregation(
    spark, sample_dir, as_if_large
):
    keys = get_shuffle_keys(monthly_weather(spark, sample_dir))
    assert len(keys) == 2 and keys[1] == ["location_id", "_stretch"]


def test_duplicate_hours_uses_single_shuffle_without_hot_keys(spark, sample_dir):
    assert get_shuffle_keys(duplicate_hours(spark, sample_dir)) == [
        ["location_id", "date"]
    ]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_joins_and_row_wise_python_udfs(spark, empty_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython",
        get_physical_plan(REPORTS[name](spark, empty_dir)),
    )

"""Tests that jobs on partitioned tables avoid unnecessary shuffles of hourly rows without changing their results."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrame

from skyledger.forecast.analogs import analog_days
from skyledger.jobs import (
    clock_repair,
    daily,
    direct,
    exports,
    incremental,
    promotion,
    raw_upkeep,
)
from skyledger.operators import dedupe, similar, sizes, skew
from skyledger.operators.joins import full_join_by_month
from skyledger.plans.staging import clean_readings, publish_staging
from skyledger.plans.tables import EXTRAS, FACT, MONTHLY, RAW, STAGING
from skyledger.quality.loads import find_shifted_loads
from skyledger.schemas import (
    API_RESPONSES,
    ARCHIVE_SERIES,
    CODE_LOOKUP,
    WEATHER_DATA,
    WEATHER_EXTRAS,
)
from skyledger.sources.code_list import standard_code_list
from skyledger.streaming.readings import STREAMED_READINGS, stream_monthly_mart
from skyledger.warehouse import layout
from skyledger.warehouse import target as targets
from tests.support import (
    assert_same_result,
    utc_timestamp,
    frame,
    raw_row,
    response_row,
    sorted_rows,
    series_row,
    run_spec,
)


def get_shuffle_types(df: DataFrame) -> list[str]:
    """Return the type of each hash or range shuffle in the physical plan, in reverse execution order."""
    return re.findall(
        r"Exchange (hash|range)partitioning",
        df._jdf.queryExecution().executedPlan().toString(),
    )


def get_range_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each range repartition in the physical plan, in reverse execution order."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        int(count)
        for count in re.findall(
            r"Exchange rangepartitioning\(.*, (\d+)\), REPARTITION", plan
        )
    ]


@pytest.fixture
def small_ranges(monkeypatch):
    """Set the target range partition size to ten rows. The session uses eight shuffle partitions."""
    monkeypatch.setattr(sizes, "ROWS_PER_RANGE", 10)
    # Sample every row so that the estimates are exact.
    monkeypatch.setattr(sizes, "SAMPLED_AT_LIMIT", dedupe.ROWS_PER_TASK)


@pytest.fixture
def writes_of(spark, awkward_dir, monkeypatch):
    """Run a job on yearly partitions, check it against its spec, and return each write's shuffle types by table."""
    shuffles_by_table = defaultdict(list)
    original_arrange = targets._arrange

    def spy_arrange(df, table, *args):
        arranged_df = original_arrange(df, table, *args)
        shuffles_by_table[table.name].append(get_shuffle_types(arranged_df))
        return arranged_df

    def run_job(job, spec_name):
        assert_same_result(job(spark, awkward_dir), run_spec(spec_name, awkward_dir))
        return shuffles_by_table

    monkeypatch.setattr(layout, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(targets, "_arrange", spy_arrange)
    return run_job


def test_clock_repair_copies_and_rewrites_raw_table_without_shuffle(writes_of):
    assert writes_of(clock_repair.clock_shift_repair, "repaired_loads")[RAW.name] == [
        [],
        [],
    ]


@pytest.mark.parametrize("shift", [-12, 12])
def test_detects_clock_shifts_across_blocks_with_one_row_shuffle_and_two_aggregate_shuffles(
    spark, monkeypatch, shift
):
    correct_rows = [
        raw_row(utc_timestamp("2020-01-01", hour), hour / 10) for hour in range(400)
    ]
    shifted_rows = [
        raw_row(
            utc_timestamp("2020-01-01", hour + shift),
            hour / 10,
            ingested_at=utc_timestamp("2025-02-01"),
        )
        for hour in range(400)
    ]
    raw_df = frame(
        spark, WEATHER_DATA, correct_rows + shifted_rows + shifted_rows[:50] * 20
    )
    assert len(get_shuffle_types(find_shifted_loads(raw_df))) == 3
    for skew_threshold in (skew.CROWDED_ABOVE, 700):
        monkeypatch.setattr(skew, "CROWDED_ABOVE", skew_threshold)
        assert sorted_rows(find_shifted_loads(raw_df)) == [
            (1, utc_timestamp("2025-02-01"), shift, 400, 400)
        ]


def test_reload_shuffles_only_for_join(writes_of, monkeypatch):
    monkeypatch.setattr(
        layout.PartitionLayout,
        "distribute",
        lambda *_: pytest.fail("the rows were shuffled to be written"),
    )
    assert len(writes_of(raw_upkeep.range_reload, "reload_balance")[RAW.name]) == 2


def test_reload_deletes_full_days_and_only_covered_hours_of_partial_days(spark, target):
    raw_rows = [
        raw_row(utc_timestamp("1969-12-29", hour), 1.0, location_id)
        for hour in range(144)
        for location_id in (1, 2)
    ]
    target.replace(RAW, frame(spark, WEATHER_DATA, [*raw_rows, raw_row(None)]))
    raw_upkeep.reload_ranges(
        target,
        frame(spark, ARCHIVE_SERIES, [series_row(1, "1969-12-30T20:00", [9.0] * 60)]),
    )
    retained_df = target.read(RAW).filter("temperature_2m = 1")
    expected = [
        (utc_timestamp("1969-12-29", hour),)
        for hour in range(144)
        if not 44 <= hour < 104
    ]
    assert sorted_rows(retained_df.filter("location_id = 1"), "date") == [
        (None,),
        *expected,
    ]
    assert retained_df.filter("location_id = 2").count() == 144


def test_readings_are_joined_to_extras_and_written_with_only_range_shuffles(writes_of):
    assert writes_of(direct.direct_feed_run, "facts_after_direct_feed")[FACT.name] == [
        ["range"] * 3
    ]


def test_hot_keys_are_deduplicated_before_range_partitioning(writes_of, monkeypatch):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", 1)
    [shuffle_types] = writes_of(direct.direct_feed_run, "facts_after_direct_feed")[
        FACT.name
    ]
    assert shuffle_types.count("hash") == 2 and shuffle_types[0] == "range"


def test_full_join_by_month_matches_full_join_with_duplicate_and_null_keys(spark):
    january = utc_timestamp("2020-01-31", 23)
    february = utc_timestamp("2020-02-01")
    march = utc_timestamp("2020-03-01")
    left_df, right_df = (
        frame(
            spark,
            WEATHER_DATA,
            [
                raw_row(date, base_temperature + index)
                for index, date in enumerate(dates)
            ],
        )
        for base_temperature, dates in (
            (1.0, [january, january, february, None]),
            (11.0, [january, march, None]),
        )
    )
    join_keys = ["location_id", "date"]
    actual_df = full_join_by_month(left_df, right_df, join_keys)
    expected_df = left_df.alias("left").join(right_df.alias("right"), join_keys, "full")
    columns = [*join_keys, "left.temperature_2m AS old", "right.temperature_2m AS new"]
    assert_same_result(actual_df.selectExpr(*columns), expected_df.selectExpr(*columns))


def test_outlier_deletion_does_not_shuffle_or_sort_remaining_rows(spark, writes_of):
    assert writes_of(raw_upkeep.raw_quality_run, "quality_checks")[RAW.name] == [[], []]
    assert (
        int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        > layout.MAX_PARTITIONS_PER_TASK
    )


def test_catch_up_appends_new_responses_without_shuffle(writes_of):
    assert writes_of(daily.daily_catch_up, "daily_rows")[RAW.name] == [[], []]


def test_micro_batch_write_reuses_merge_shuffle(writes_of):
    assert writes_of(stream_monthly_mart, "monthly_weather")[
        STREAMED_READINGS.name
    ] == [["range"], ["range"]]


def test_dev_and_prod_each_build_fact_table_with_one_shuffle(writes_of):
    assert writes_of(promotion.dev_prod_diff, "dev_prod_diff")[FACT.name] == [
        ["range"],
        ["range"],
    ]


@pytest.mark.parametrize("rows_per_task", [10**6, 1], ids=["even", "hot"])
@pytest.mark.parametrize("hours, expected", [(10, 8), (60, 12), (180, 36)])
def test_range_partition_count_scales_with_raw_row_count(
    spark, target, small_ranges, monkeypatch, rows_per_task, hours, expected
):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", rows_per_task)
    dates = [utc_timestamp("2020-01-30", hour) for hour in range(hours)]
    raw_rows = [
        raw_row(date, temperature) for date in dates for temperature in (1.0, 2.0, 99.0)
    ]
    target.replace(RAW, frame(spark, WEATHER_DATA, raw_rows))
    publish_staging(target)
    for readings_df in (
        target.read(STAGING),
        clean_readings(target.read(RAW), choose=dedupe.keep_greatest_by_month),
    ):
        assert get_range_partition_counts(readings_df) == [expected]
        assert sorted_rows(readings_df, "date", "temperature") == [
            (date, 2.0) for date in dates
        ]


def test_initial_build_and_merge_are_written_without_extra_shuffle(writes_of):
    assert writes_of(incremental.fact_incremental_merge, "merged_facts")[FACT.name] == [
        ["range"],
        ["range"],
    ]


def test_analog_search_shuffles_hourly_rows_once_and_emits_probe_once_per_grid_cell(
    spark, awkward_dir, monkeypatch
):
    search_shuffles = []
    join_row_counts = []
    original_nearest = similar.ProfileSearch.nearest
    original_join_lookup = similar.join_lookup

    def spy_nearest(search, profiles_df, count):
        search_shuffles.append(get_shuffle_types(profiles_df))
        return original_nearest(search, profiles_df, count)

    def spy_join_lookup(df, *args, **kwargs):
        join_row_counts.append(df.count())
        return original_join_lookup(df, *args, **kwargs)

    monkeypatch.setattr(similar.ProfileSearch, "nearest", spy_nearest)
    analog_days(spark, awkward_dir)
    assert search_shuffles == [["hash"]]

    monkeypatch.setattr(similar, "join_lookup", spy_join_lookup)
    summary_expr = f"struct({', '.join(f'nullif(double(id), -1) AS {column}' for column in similar.SUMMARY_COLUMNS)}) AS summary"
    probes_df = spark.range(1).selectExpr("id", summary_expr, "3D AS reach")
    candidates_df = similar.find_candidates_within_radius(
        probes_df, spark.range(100).selectExpr("id AS number", summary_expr)
    )
    assert sorted_rows(candidates_df) == [(0, 0), (0, 1)] and join_row_counts == [1, 1]


def test_daily_run_shuffles_hourly_rows_once(writes_of):
    shuffles_by_table = writes_of(daily.daily_run, "monthly_weather_after_daily_load")
    assert shuffles_by_table[RAW.name] == [[], []] and shuffles_by_table[FACT.name] == [
        ["range"]
    ]


@pytest.mark.parametrize(
    "has_extras, expected",
    [(False, [13]), (True, [25, 13, 12])],
    ids=["plain", "extras"],
)
def test_daily_run_sizes_range_partitions_for_existing_and_appended_rows(
    spark, target, small_ranges, monkeypatch, has_extras, expected
):
    partition_counts_by_table = {}
    original_arrange = targets._arrange

    def spy_arrange(df, table, *args):
        partition_counts_by_table[table.name] = get_range_partition_counts(df)
        return original_arrange(df, table, *args)

    existing_rows = [
        raw_row(utc_timestamp("2025-03-30", hour), cloudcover=float(hour))
        for hour in range(120)
    ]
    target.replace(CODE_LOOKUP, standard_code_list(spark))
    target.replace(RAW, frame(spark, WEATHER_DATA, existing_rows))
    if has_extras:
        target.replace(EXTRAS, frame(spark, WEATHER_EXTRAS, existing_rows))
    monkeypatch.setattr(targets, "_arrange", spy_arrange)
    daily.run_daily(
        target,
        frame(spark, API_RESPONSES, [response_row(1)]),
        utc_timestamp("2025-04-09").date(),
    )
    assert partition_counts_by_table[FACT.name] == expected
    assert sorted_rows(target.read(MONTHLY), "date_month", "hours") == [
        (utc_timestamp("2025-03-01"), 48),
        (utc_timestamp("2025-04-01"), 75),
    ]
    if has_extras:
        with_cloud_cover_df = target.read(FACT).filter("cloudcover IS NOT NULL")
        assert sorted_rows(with_cloud_cover_df, "date", "cloudcover") == [
            (row["date"], row["cloudcover"]) for row in existing_rows
        ]


@pytest.mark.parametrize(
    "rows_per_task, expected",
    [(10**6, ["range"]), (1, ["range", "hash"])],
    ids=["even", "hot"],
)
def test_compaction_shuffles_once_unless_skewed(
    writes_of, monkeypatch, rows_per_task, expected
):
    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", rows_per_task)
    assert writes_of(raw_upkeep.raw_compaction, "compaction_balance")[RAW.name] == [
        [],
        expected,
    ]


@pytest.mark.parametrize(
    "rows_per_task, expected", [(10**6, 1), (1, 2)], ids=["even", "hot"]
)
def test_json_export_shuffles_once_unless_skewed(
    spark, awkward_dir, monkeypatch, rows_per_task, expected
):
    shuffle_types = []
    original_hourly_documents = exports.hourly_documents

    def spy_hourly_documents(readings_df):
        shuffle_types.extend(get_shuffle_types(original_hourly_documents(readings_df)))
        return original_hourly_documents(readings_df)

    monkeypatch.setattr(dedupe, "ROWS_PER_TASK", rows_per_task)
    monkeypatch.setattr(exports, "hourly_documents", spy_hourly_documents)
    exported_df = exports.hourly_json_export(spark, awkward_dir)
    assert len(shuffle_types) == expected
    assert_same_result(
        exported_df,
        original_hourly_documents(exports.load_readings(spark, awkward_dir)),
    )

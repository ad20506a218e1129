"""Tests for overwriting, appending to and updating target tables, including recovery from mid-job failures."""

import datetime as dt
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from skyledger.operators.sizes import estimate_stored_bytes
from skyledger.plans.staging import StagingRules, publish_staging
from skyledger.plans.tables import RAW, STAGING
from skyledger.schemas import HOUR_KEY, WEATHER_DATA, Table
from skyledger.warehouse.catalog import Catalog
from skyledger.warehouse.changes import append_new_rows, upsert
from skyledger.warehouse.layout import UNPARTITIONED, PartitionLayout
from skyledger.warehouse.target import Target
from tests.support import (
    utc_timestamp,
    list_data_files,
    frame,
    raw_row,
    sorted_rows,
    stopped_at,
)


@pytest.fixture
def months(spark):
    """Return a factory that builds a DataFrame with one raw row per given month of 2024, all at the same temperature."""

    def build_df(month_numbers, temperature=1.0):
        return frame(
            spark,
            WEATHER_DATA,
            [
                raw_row(utc_timestamp(f"2024-{month:02}-15"), temperature)
                for month in month_numbers
            ],
        )

    return build_df


def read_stored_temperatures(target) -> list[tuple]:
    return [
        (date.month, temperature)
        for date, temperature in sorted_rows(target.read(RAW), "date", "temperature_2m")
    ]


def test_replace_overwrites_all_existing_rows(target, months):
    for month_numbers in ([1, 2], [3], [2, 4], []):
        assert target.replace(RAW, months(month_numbers)) == len(month_numbers)
        assert read_stored_temperatures(target) == [
            (month, 1.0) for month in month_numbers
        ]


def test_replace_can_read_from_table_being_overwritten(target, months):
    target.replace(RAW, months([1, 2]))
    target.replace(RAW, target.read(RAW).withColumn("temperature_2m", F.lit(5)))
    assert read_stored_temperatures(target) == [(1, 5.0), (2, 5.0)]


def test_failed_replace_preserves_existing_rows(open_target, months):
    open_target().replace(RAW, months([1]))
    with pytest.raises(Exception, match="broken input"):
        open_target().replace(
            RAW, months([2]).withColumn("rain", F.raise_error("broken input"))
        )
    assert read_stored_temperatures(open_target()) == [(1, 1.0)]


def test_reopening_target_recovers_from_crash_before_catalog_update(
    spark, target, months, tmp_path
):
    target.replace(RAW, months([1]))
    with stopped_at(Catalog, "_register"):
        target.replace(RAW, months([2]))
    assert read_stored_temperatures(
        Target(spark, str(tmp_path / "targets"), database=target.catalog.database)
    ) == [(2, 1.0)]


def test_append_casts_to_declared_schema(target, months):
    target.create_empty(RAW)
    mismatched_df = months([3]).withColumns(
        {"temperature_2m": F.lit("2.5"), "index": F.lit(0)}
    )
    assert target.append(RAW, mismatched_df.select(*sorted(mismatched_df.columns))) == 1
    assert dict(target.read(RAW).dtypes) == RAW.columns
    assert read_stored_temperatures(target) == [(3, 2.5)]


def test_append_rejects_rows_with_missing_columns(target, months):
    with pytest.raises(ValueError, match="lack the columns rain"):
        target.append(RAW, months([1]).drop("rain"))


def test_tables_and_views_persist_across_session_catalogs(spark, open_target, months):
    initial_target = open_target()
    initial_target.replace(RAW, months([1]).union(months([2], 40.0)))
    publish_staging(initial_target, StagingRules(max_temperature=35))
    database = open_target().catalog.database
    assert sorted_rows(
        spark.sql(f"SELECT temperature FROM {database}.{STAGING.name}")
    ) == [(1.0,)]


def test_missing_table_error_includes_table_name(target):
    with pytest.raises(LookupError, match="dev has no table or view weather_data"):
        target.read(RAW)


def test_mounted_tables_are_read_only(target, months, sample_dir):
    target.mount(RAW, f"{sample_dir}/weather_data.parquet")
    for write_method in (target.replace, target.append):
        with pytest.raises(PermissionError):
            write_method(RAW, months([1]))


def test_replace_does_not_drop_externally_created_table(spark, target, months):
    qualified_name = target.catalog.qualified(RAW.name)
    months([1]).write.saveAsTable(qualified_name)
    with pytest.raises(FileExistsError, match="not made by this library"):
        target.replace(RAW, months([2]))
    assert sorted_rows(spark.table(qualified_name), "date") == [
        (utc_timestamp("2024-01-15"),)
    ]


def test_mount_cannot_shadow_stored_table(target, months, sample_dir):
    target.replace(RAW, months([1]))
    with pytest.raises(FileExistsError):
        target.mount(RAW, f"{sample_dir}/weather_data.parquet")


@pytest.mark.parametrize("name", ["../elsewhere", "a b", ""])
def test_rejects_path_traversal_and_invalid_table_names(target, months, name):
    with pytest.raises(ValueError, match="not a valid name"):
        target.replace(Table(name, WEATHER_DATA.columns), months([1]))


def test_partition_overwrite_leaves_other_files_untouched(target, months):
    target.replace(RAW, months(range(1, 9)))
    untouched_files = list_data_files(target.read(RAW, [202403, 202408]))
    target.replace_periods(RAW, [202401, 202402, 202412], months([1, 12], 7.0))
    assert read_stored_temperatures(target) == [
        (1, 7.0),
        *((month, 1.0) for month in range(3, 9)),
        (12, 7.0),
    ]
    assert len(untouched_files) == 2 and untouched_files < list_data_files(
        target.read(RAW)
    )


def test_overwriting_most_partitions_preserves_remaining_partitions(target, months):
    target.replace(RAW, months([1, 2, 3]))
    target.replace_periods(RAW, [202401, 202402], months([1], 7.0))
    assert read_stored_temperatures(target) == [(1, 7.0), (3, 1.0)]


def test_interrupted_partition_overwrite_leaves_table_unchanged(open_target, months):
    target = open_target()
    target.replace(RAW, months([1, 2, 3]))
    with stopped_at(Catalog, "put"):
        target.replace_periods(RAW, [202401, 202402], months([1], 7.0))
    assert read_stored_temperatures(open_target()) == [(1, 1.0), (2, 1.0), (3, 1.0)]


def test_partition_overwrite_rejects_rows_from_other_partitions(target, months):
    target.replace(RAW, months([1, 2]))
    with pytest.raises(ValueError, match=r"not replaced: \[202402\]"):
        target.replace_periods(RAW, [202401], months([1, 2], 7.0))
    assert read_stored_temperatures(target) == [(1, 1.0), (2, 1.0)]


def test_append_writes_to_rewritten_emptied_and_new_partitions(open_target, months):
    target = open_target()
    target.replace(RAW, months([1, 2]))
    target.replace_periods(RAW, [202401, 202402], months([1], 7.0))
    assert (
        append_new_rows(target, RAW, months([1, 2, 3], 9.0), ["date", "temperature_2m"])
        == 3
    )
    assert (
        read_stored_temperatures(target)
        == read_stored_temperatures(open_target())
        == [(1, 7.0), (1, 9.0), (2, 9.0), (3, 9.0)]
    )


def test_superseded_folders_contain_exactly_the_unreferenced_files(target, months):
    target.replace(RAW, months([5]))
    superseded_files = list_data_files(target.read(RAW))
    target.replace(RAW, months([1, 2]))
    superseded_files |= list_data_files(target.read(RAW, [202401]))
    target.replace_periods(RAW, [202401], months([1], 7.0))
    superseded_folders = tuple(
        urlparse(folder).path for folder in target.superseded_folders(RAW)
    )
    all_files = superseded_files | list_data_files(target.read(RAW))
    assert {
        file for file in all_files if urlparse(file).path.startswith(superseded_folders)
    } == superseded_files


def test_date_range_read_prunes_partitions(target, months):
    target.replace(RAW, months(range(1, 9)))
    df = target.read_days(RAW, dt.date(2024, 2, 16), dt.date(2024, 3, 15))
    assert len(list_data_files(df)) == 2
    assert sorted_rows(df, "date") == [(utc_timestamp("2024-03-15"),)]


def test_estimates_size_of_partitioned_table(target, months):
    target.replace(RAW, months([1, 2]))
    assert 0 < estimate_stored_bytes(target.read(RAW)) < 100_000


def test_added_columns_read_as_null_in_old_files_and_persist_across_writes(
    target, months
):
    target.replace(RAW, months([1]))
    files_before = list_data_files(target.read(RAW))
    target.add_columns(RAW, {"note": "string"})
    assert list_data_files(target.read(RAW)) == files_before
    target.append(RAW, months([2]).withColumn("note", F.lit("new")))
    upsert(target, RAW, months([1], 3.0), HOUR_KEY)
    assert sorted_rows(target.read(RAW), "temperature_2m", "note") == [
        (1.0, "new"),
        (3.0, None),
    ]


def test_append_new_rows_and_upsert_are_idempotent(target, months):
    appended_counts = [
        append_new_rows(target, RAW, months(month_numbers), HOUR_KEY)
        for month_numbers in ([1], [1, 2], [1, 2], [])
    ]
    assert appended_counts == [1, 1, 0, 0]
    for _ in range(2):
        upsert(target, RAW, months([2, 3], 9.0), HOUR_KEY)
        assert read_stored_temperatures(target) == [(1, 1.0), (2, 9.0), (3, 9.0)]


@pytest.mark.parametrize(
    "fixtures", [[], ["no_broadcast"]], ids=["small batch", "large batch"]
)
def test_custom_merge_updates_only_specified_columns_for_incoming_keys(
    request, target, months, fixtures
):
    def sum_temperatures(old, new):
        return F.struct(
            (F.zeroifnull(old["temperature_2m"]) + new["temperature_2m"]).alias(
                "temperature_2m"
            )
        )

    for fixture in fixtures:
        request.getfixturevalue(fixture)
    target.replace(
        RAW,
        months([1, 2])
        .union(months([2]).withColumn("location_id", F.lit(2)))
        .fillna({"rain": 0.5}),
    )
    upsert(target, RAW, months([2, 3], 9.0), HOUR_KEY, sum_temperatures)
    actual = sorted_rows(target.read(RAW), "location_id", "temperature_2m", "rain")
    assert actual == [(1, 1.0, 0.5), (1, 9.0, None), (1, 10.0, 0.5), (2, 1.0, 0.5)]


@pytest.mark.parametrize(
    "grain, period", [("year", 2024), ("month", 202412), ("day", 20241231)]
)
def test_partition_values_are_derived_in_utc(spark, target, grain, period):
    df = frame(
        spark, WEATHER_DATA, [raw_row(utc_timestamp("2024-12-31 23:59")), raw_row(None)]
    )
    target.replace(RAW, df, PartitionLayout(grain, files_per_period=3))
    assert target.periods_of(RAW, df) == {0, period}
    assert sorted_rows(target.read(RAW, [period]), "date") == [
        (utc_timestamp("2024-12-31 23:59"),)
    ]


def test_larger_tables_use_finer_partition_granularity():
    assert PartitionLayout.for_size(0) == UNPARTITIONED
    assert PartitionLayout.for_size(2 << 30) == PartitionLayout("year", 2, shares=2)
    assert PartitionLayout.for_size(500 << 30) == PartitionLayout(
        "month", 34, shares=16
    )
    assert PartitionLayout.for_size(100 << 40) == PartitionLayout("day", 225, shares=16)


@pytest.mark.parametrize(
    "layout",
    [UNPARTITIONED, PartitionLayout("day", 2, shares=2)],
    ids=["small", "large"],
)
def test_upsert_does_not_recreate_catalog_table(target, months, monkeypatch, layout):
    target.replace(RAW, months([1, 2]), layout)
    monkeypatch.setattr(Catalog, "_create_table", None)
    upsert(target, RAW, months([2, 3], 9.0), HOUR_KEY)
    assert read_stored_temperatures(target) == [(1, 1.0), (2, 9.0), (3, 9.0)]

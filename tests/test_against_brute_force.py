"""Brute-force and round-trip tests for queries whose results cannot be specified in SQL."""

import json
import math
import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from skyledger.climate import storms
from skyledger.climate.storms import storm_systems
from skyledger.jobs.exports import hourly_json_export
from skyledger.plans.tables import RAW_NAMES
from skyledger.quality.profile import approx_coverage_counts, estimate_coverage
from skyledger.reports.periods import approx_temperature_quantiles
from skyledger.schemas import MEASURES, WEATHER_DATA
from skyledger.sources.landed import read_input
from skyledger.sources.responses import parse_direct_responses, hourly_rows
from tests.support import (
    utc_timestamp,
    in_order,
    location_row,
    raw_row,
    sorted_rows,
    run_spec,
    write_inputs,
)


def brute_force_systems(data_dir: str) -> list[tuple]:
    locations_pdf = pq.read_table(f"{data_dir}/locations.parquet").to_pandas()
    wet_pdf = (
        run_spec("readings", data_dir)
        .to_pandas()
        .query("precipitation >= 1")
        .merge(locations_pdf, on="location_id")
    )
    lat = np.radians(wet_pdf.latitude.to_numpy())
    lon = np.radians(wet_pdf.longitude.to_numpy())
    dates = wet_pdf.date.to_numpy()

    def get_neighbour_mask(index: int) -> np.ndarray:
        lon_term = (
            np.cos(lat) * math.cos(lat[index]) * np.sin((lon - lon[index]) / 2) ** 2
        )
        distances_km = (
            2
            * 6371
            * np.arcsin(np.sqrt(np.sin((lat - lat[index]) / 2) ** 2 + lon_term))
        )
        return (distances_km <= 25) & (
            abs(dates - dates[index]) <= np.timedelta64(1, "h")
        )

    systems = []
    unvisited = np.ones(len(wet_pdf), bool)
    while unvisited.any():
        members = [int(unvisited.argmax())]
        unvisited[members] = False
        for index in members:
            neighbours = np.flatnonzero(get_neighbour_mask(index) & unvisited)
            unvisited[neighbours] = False
            members.extend(neighbours)
        system_pdf = wet_pdf.iloc[members]
        counts = len(system_pdf), system_pdf.location_id.nunique()
        origin = min(zip(system_pdf.date, system_pdf.location_id))
        systems.append(
            (*origin, system_pdf.date.max(), *counts, system_pdf.precipitation.max())
        )
    return in_order(systems)


def test_storm_systems_match_brute_force(spark, data_dir):
    assert sorted_rows(storm_systems(spark, data_dir)) == brute_force_systems(data_dir)


def test_storm_systems_near_pole_and_antimeridian(spark, tmp_path):
    rng = random.Random(5)
    coordinates = [(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(40)]
    coordinates += [
        (rng.uniform(64.5, 65.5), rng.choice([-1, 1]) * rng.uniform(178.7, 180))
        for _ in range(40)
    ]
    coordinates += [coordinates[0]] * 20
    readings = [
        raw_row(
            utc_timestamp("2024-12-31", rng.randrange(400) / 4),
            1.0,
            rng.randrange(100),
            precipitation=rng.uniform(0.9, 3),
        )
        for _ in range(1500)
    ]
    locations = [
        location_row(location_id, *point)
        for location_id, point in enumerate(coordinates)
    ]
    data_dir = write_inputs(tmp_path, weather_data=readings, locations=locations)
    expected = brute_force_systems(data_dir)
    assert 100 < len(expected) < 1000
    assert sorted_rows(storm_systems(spark, data_dir)) == expected


def test_dense_storms_near_distance_threshold_scale_linearly(
    spark, tmp_path, monkeypatch
):
    def count_comparisons(pairs_df, *args):
        comparison_counts[-1] += pairs_df.agg(F.sum("point_pairs")).first()[0] or 0
        return original_linked_directly(pairs_df, *args)

    comparison_counts = []
    original_linked_directly = storms._linked_directly
    rng = random.Random(6)
    monkeypatch.setattr(storms, "_linked_directly", count_comparisons)
    for size in (300, 1200):
        # Two diagonal lines of locations 26 km apart, with bounding boxes well within the distance threshold.
        positions = [(rng.uniform(0, 0.06), 0.1654 * (i % 2)) for i in range(size)]
        locations = [
            location_row(i, 1 + step + offset, 1 + step - offset)
            for i, (step, offset) in enumerate(positions)
        ]
        readings = [
            raw_row(utc_timestamp("2024-12-31"), 1.0, i, precipitation=2.0)
            for i in range(size)
        ]
        (tmp_path / str(size)).mkdir()
        data_dir = write_inputs(
            tmp_path / str(size), weather_data=readings, locations=locations
        )
        comparison_counts.append(0)
        actual = sorted_rows(storm_systems(spark, data_dir))
        assert actual == brute_force_systems(data_dir) and len(actual) == 2
        assert comparison_counts[-1] < 10 * size


def test_temperature_quantiles_are_within_rank_error(spark, data_dir):
    readings_pdf = run_spec("readings", data_dir).to_pandas()
    temperatures_by_month = dict(
        list(
            readings_pdf.groupby(
                readings_pdf.date.dt.to_period("M").dt.start_time
            ).temperature
        )
    )
    rows = sorted_rows(approx_temperature_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (month, len(values)) for month, values in temperatures_by_month.items()
    ]
    for month, num_hours, *estimates in rows:
        values = temperatures_by_month[pd.Timestamp(month)].to_numpy()
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.01, 0.1, 0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.002) * num_hours + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * num_hours - 1


def test_coverage_estimates_are_within_tolerance(spark, data_dir):
    raw_pdf = run_spec("raw_rows", data_dir).to_pandas().dropna(subset="date")
    raw_by_year = {0: raw_pdf} | dict(list(raw_pdf.groupby(raw_pdf.date.dt.year)))
    rows = sorted_rows(approx_coverage_counts(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (year, len(group)) for year, group in raw_by_year.items()
    ]
    for year, _, num_locations, num_hours in rows:
        for estimate, key_columns in (
            (num_locations, ["location_id"]),
            (num_hours, ["location_id", "date"]),
        ):
            exact_count = len(raw_by_year[year].drop_duplicates(key_columns))
            assert abs(estimate - exact_count) <= 0.03 * exact_count


def test_coverage_estimates_ignore_duplicates_partitioning_and_order(spark, sample_dir):
    raw_df = read_input(spark, sample_dir, WEATHER_DATA)
    variants = (
        raw_df,
        raw_df.union(raw_df),
        raw_df.repartition(7),
        raw_df.orderBy(F.desc("date")).coalesce(1),
    )
    baseline, *results = (
        sorted_rows(estimate_coverage(df).drop("total_records")) for df in variants
    )
    assert results == [baseline] * 3


def test_json_export_matches_readings(spark, data_dir):
    actual = []
    for location_id, day, num_hours, text in sorted_rows(
        hourly_json_export(spark, data_dir)
    ):
        document = json.loads(text)
        assert "\n" not in text and "NaN" not in text
        assert (
            list(document) == ["timezone", "hourly"] and document["timezone"] == "UTC"
        )
        assert list(document["hourly"]) == ["time", *MEASURES]
        assert [utc_timestamp(time).date() for time in document["hourly"]["time"]] == [
            day
        ] * num_hours
        actual += [
            (location_id, *values)
            for values in zip(*document["hourly"].values(), strict=True)
        ]
    readings = sorted_rows(
        run_spec("readings", data_dir), "location_id", "date", *RAW_NAMES
    )
    assert actual == [
        (location_id, f"{date:%Y-%m-%dT%H:%M}", *values)
        for location_id, date, *values in readings
    ]


def test_json_export_round_trips_through_response_parser(spark, sample_dir):
    responses_df = hourly_json_export(spark, sample_dir).withColumns(
        {
            "response_id": F.lit(0),
            "timezone": F.lit("UTC"),
            "fetched_at": F.current_timestamp(),
            "status_code": F.lit(200),
            "body": F.col("document"),
        }
    )
    actual = sorted_rows(
        hourly_rows(parse_direct_responses(responses_df)),
        "location_id",
        "date",
        *MEASURES,
    )
    assert actual == sorted_rows(
        run_spec("readings", sample_dir), "location_id", "date", *RAW_NAMES
    )

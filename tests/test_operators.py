"""Test the generic operators against reference implementations, using small blocks and tasks to exercise boundaries."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, elapsed_micros
from skyledger.operators import dedupe, joins, similar, sizes
from skyledger.operators.components import connected_components
from skyledger.operators.dedupe import deduplicate, deduplicate_by_time_bucket
from skyledger.operators.joins import join_lookup
from skyledger.operators.neighbours import nearest_neighbours
from skyledger.operators.quantiles import quantile_of_large_groups
from skyledger.operators.ranges import aggregate_over_ranges
from skyledger.operators.regression import BinnedFeature, fit_log_odds, fit_ridge
from skyledger.operators.reuse import materialise, new_scratch_path
from skyledger.operators.similar import ProfileSearch
from skyledger.operators.sizes import fits_broadcast
from skyledger.operators.skew import crowded_keys
from skyledger.operators.timeblocks import TimeBlocks, with_previous_time
from skyledger.operators.versions import build_version_history
from skyledger.schemas import WEATHER_DATA
from tests.support import (
    assert_same_result,
    assert_same_rows,
    utc_timestamp,
    frame,
    raw_row,
    count_operator_output_rows,
    sorted_rows,
    without_adaptive_execution,
)

WHOLE_SERIES_SPAN = 10**7 * HOUR


@pytest.fixture(scope="module")
def series(spark):
    """Two time series on a half-hourly grid, with gaps."""
    rng = random.Random(1)
    rows = [
        raw_row(
            utc_timestamp("2020-01-01", half_hours / 2),
            rng.choice([1.0, 1.0, 1.0, 2.5]),
            location_id,
        )
        for location_id in (1, 2)
        for half_hours in rng.sample(range(600), 350)
    ]
    return frame(spark, WEATHER_DATA, rows).select(
        "location_id", "date", F.col("temperature_2m").alias("value")
    )


def test_deduplicate_keeps_greatest_row_with_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, 2, None), (1, 2, -5), (1, 1, 9), (2, None, None)], "key int, a int, b int"
    )
    assert sorted_rows(deduplicate(df.union(df), ["key"], ["a", "b"])) == [
        (1, 2, -5),
        (2, None, None),
    ]


@pytest.mark.parametrize(
    "rows_per_task, max_hot",
    [(10_000, 10), (500, 10), (500, 0)],
    ids=["none", "one", "too many"],
)
def test_time_bucket_deduplication_is_independent_of_hot_series_count(
    series, monkeypatch, rows_per_task, max_hot
):
    monkeypatch.setattr(dedupe, "MAX_HOT_SERIES", max_hot)
    df = series.union(series.filter("location_id = 1").withColumn("value", F.lit(2.0)))
    actual_df = deduplicate_by_time_bucket(
        df, "location_id", "date", ["value"], rows_per_task
    )
    assert_same_result(
        actual_df, df.groupBy("location_id", "date").agg(F.max("value").alias("value"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot_above", [100, 1000], ids=["hot keys", "no hot key"])
def test_salted_lookup_join_matches_unsalted_join(
    spark, series, no_broadcast, monkeypatch, hot_above, how
):
    monkeypatch.setattr(joins, "HOT_ABOVE", hot_above)
    lookup_df = spark.createDataFrame(
        [(1, "one"), (3, "three")], "location_id int, name string"
    )
    assert not fits_broadcast(lookup_df)
    assert_same_result(
        join_lookup(series, lookup_df, ["location_id"], how),
        series.join(lookup_df, "location_id", how),
    )


def test_salting_avoids_column_name_collisions(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ABOVE", 3)
    df = spark.range(20).selectExpr("id", "id % 2 AS key", "'coarse' AS _salt")
    lookup_df = spark.range(2).selectExpr("id AS key", "'fine' AS __SALT")
    assert_same_result(
        join_lookup(df, lookup_df, ["key"], spread_by="id"), df.join(lookup_df, "key")
    )


def test_only_hot_keys_are_replicated_and_salted(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ABOVE", 2000)
    df = spark.range(30_000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )
    lookup_df = spark.range(30_000).toDF("key")
    with without_adaptive_execution(spark):
        joined_df = join_lookup(df, lookup_df, ["key"], spread_by="id").withColumn(
            "task", F.spark_partition_id()
        )
        actual_rows = joined_df.collect()
    assert len(actual_rows) == 30_000
    assert (
        count_operator_output_rows(joined_df, "Generate") == 29_999 + joins.SALT_BUCKETS
    )
    assert len({row.task for row in actual_rows if row.key == 0}) > 4


def test_lookup_above_threshold_is_broadcast_only_within_row_and_byte_limits(spark):
    def make_lookup(num_rows: int, num_columns: int):
        return spark.range(num_rows).select(
            *(F.col("id") + i for i in range(num_columns))
        )

    assert fits_broadcast(make_lookup(sizes.MAX_BROADCAST_ROWS, 4))
    assert not fits_broadcast(make_lookup(sizes.MAX_BROADCAST_ROWS + 1, 4))
    assert not fits_broadcast(make_lookup(sizes.MAX_BROADCAST_ROWS, 50))


@pytest.mark.parametrize("block_hours", [1, 5, 48])
def test_windows_and_runs_are_independent_of_block_length(series, block_hours):
    def compute_results(block_length: int):
        blocks = TimeBlocks(hours_before=7, hours_after=2, length=block_length)
        annotated_df = blocks.annotate(
            series,
            trailing=blocks.trailing(7).sum("value"),
            earlier=blocks.earlier("value", 3),
            upcoming=F.when(
                elapsed_micros("date", blocks.following("date")) <= 2 * HOUR,
                blocks.following("value"),
            ),
            continues=F.coalesce(
                elapsed_micros(blocks.previous("date"), "date") <= 2 * HOUR,
                F.lit(False),
            ),
        )
        runs_df = blocks.runs(
            annotated_df, total=(F.sum, "value"), least=(F.min, "value")
        )
        return annotated_df.drop("_block"), runs_df

    for actual_df, expected_df in zip(
        compute_results(block_hours * HOUR), compute_results(WHOLE_SERIES_SPAN)
    ):
        assert_same_result(actual_df, expected_df)


def test_running_totals_match_sliding_windows_after_extreme_values(spark):
    rng = random.Random(6)
    values = [rng.choice([None, None, None, 0.0, 0.1, -0.3, 999.0]) for _ in range(900)]
    values[100], values[400] = 1e15, -1e30
    df = frame(
        spark,
        WEATHER_DATA,
        [
            raw_row(utc_timestamp("2020-01-01", hour), rain=x)
            for hour, x in enumerate(values)
        ],
    )
    blocks = TimeBlocks(hours_before=5, length=WHOLE_SERIES_SPAN)
    window = blocks.between(5, 2)
    running_aggs = {
        "count": window.count("rain"),
        "sum": window.sum("rain"),
        "mean": window.mean("rain"),
    }
    sliding_aggs = {
        name: getattr(F, name)("rain").over(window.frame) for name in running_aggs
    }
    assert_same_result(
        blocks.annotate(df, **running_aggs), blocks.annotate(df, **sliding_aggs)
    )


def test_window_frame_exceeding_block_overlap_is_rejected(spark):
    with pytest.raises(ValueError, match="further back"):
        TimeBlocks(hours_before=3).trailing(4)


@pytest.mark.parametrize("block_hours", [1, 30])
def test_previous_time_is_found_across_blocks(series, block_hours):
    keys = ["location_id", "value"]
    expected_df = series.withColumn(
        "before", F.lag("date").over(Window.partitionBy(*keys).orderBy("date"))
    )
    assert_same_result(
        with_previous_time(series, keys, "date", "before", block_hours * HOUR),
        expected_df,
    )


def test_version_history_matches_with_and_without_skew_handling(spark):
    rng = random.Random(2)
    rows = [
        raw_row(
            None,
            rng.choice(choices),
            location_id,
            ingested_at=utc_timestamp("2025-01-01", second / 3600),
        )
        for location_id, choices in enumerate(
            [[None], [None, 1.0], [1.0] * 12 + [2.0, None]]
        )
        for second in rng.sample(range(6000), 250)
    ]
    args = (
        frame(spark, WEATHER_DATA, rows),
        ["location_id"],
        "ingested_at",
        ["temperature_2m", "rain"],
    )
    assert_same_result(
        build_version_history(*args, crowded=True), build_version_history(*args)
    )


def test_detects_hot_keys(spark):
    df = spark.range(90_000).select(
        F.greatest(F.col("id") - 30_000, F.lit(0)).alias("key")
    )
    assert sorted_rows(crowded_keys(df, ["key"], limit=10_000)) == [(0,)]
    assert sorted_rows(crowded_keys(df, ["key"], limit=90_000)) == []


@pytest.mark.parametrize("fraction", [0.0, 0.1, 0.5, 1.0])
def test_quantiles_of_large_groups_are_exact(spark, fraction):
    rng = random.Random(3)
    groups = [
        [7.0],
        [-1e9, 1e-9],
        [0.0, -0.0, 5.0, 5.0],
        [rng.gauss(50, 0.5) for _ in range(500)],
    ]
    groups.append([float(rng.randrange(-3, 4)) for _ in range(501)])
    df = spark.createDataFrame(
        [(key, x) for key, values in enumerate(groups) for x in values],
        "key int, x double",
    )
    actual_rows = sorted_rows(quantile_of_large_groups(df, ["key"], "x", fraction))
    assert_same_rows(
        actual_rows,
        [(key, np.quantile(values, fraction)) for key, values in enumerate(groups)],
    )


def test_range_aggregates_at_tree_node_boundaries(spark):
    bounds = [
        None,
        -2049,
        -1025,
        -1024,
        -33,
        -32,
        -1,
        0,
        1,
        30,
        31,
        32,
        33,
        63,
        1023,
        1024,
        1055,
        1056,
        2047,
        9999,
    ]
    ranges = [(1, first, last) for first in bounds for last in bounds] + [
        (2, None, None)
    ]
    df = spark.range(-2100, 2100).withColumn("key", F.lit(1))
    aggregations = {
        "rows": (F.sum, F.lit(1)),
        "least": (F.min, "id"),
        "most": (F.max, "id"),
    }
    ranges_df = spark.createDataFrame(ranges, "key int, first int, last int")
    actual_rows = sorted_rows(
        aggregate_over_ranges(df, F.col("id"), ranges_df, "key", aggregations)
    )
    assert len(actual_rows) == len(ranges)
    for key, first, last, *agg_values in actual_rows:
        ids_in_range = range(
            -2100 if first is None else first,
            2100 if last is None else min(last + 1, 2100),
        )
        assert agg_values == (
            [len(ids_in_range), ids_in_range[0], ids_in_range[-1]]
            if ids_in_range and key == 1
            else [None] * 3
        )


@pytest.mark.parametrize("edges_per_task", [150, 10_000])
def test_connected_components_of_chains_stars_and_pairs(spark, edges_per_task):
    nodes = random.Random(4).sample(range(-(2**61), 2**61), 1000)
    chain = nodes[:600]
    star = nodes[600:900]
    pairs = list(zip(nodes[900:950], nodes[950:]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task
    )
    members_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert sorted_rows(members_df, "nodes") == sorted(
        (sorted(group),) for group in [chain, star, *pairs]
    )


def test_nearest_neighbours_with_many_identical_coordinates(spark):
    colocated_df = spark.range(20_000).select(
        "id", F.lit(60.0).alias("latitude"), F.lit(25.0).alias("longitude")
    )
    isolated_df = spark.createDataFrame([(-1, 60.1, 25.0)], colocated_df.schema)
    actual_df = nearest_neighbours(colocated_df.union(isolated_df), "id", 2, 50.0)
    distance_km = round(6371 * math.radians(0.1), 3)
    assert sorted_rows(
        actual_df.groupBy("place", "neighbour_id", "distance_km").count()
    ) == [
        (1, 0, 0.0, 19_999),
        (1, 0, distance_km, 1),
        (1, 1, 0.0, 1),
        (2, 1, 0.0, 19_998),
        (2, 1, distance_km, 1),
        (2, 2, 0.0, 2),
    ]


@pytest.mark.parametrize("factor, slack", [(1.0, 0.0), (1.25, 0.5)])
def test_profile_search_stays_within_tolerance_with_poor_initial_candidates(
    spark, monkeypatch, factor, slack
):
    monkeypatch.setattr(similar, "PACKED_TOGETHER", 256)
    rng = np.random.default_rng(8)
    random_walks = rng.normal(size=(700, 8)).cumsum(axis=1)
    random_walks[::50, 3] += 30
    profiles = np.concatenate([random_walks, np.tile(random_walks[0], (300, 1))])
    rows = [(i, profile, i < 60) for i, profile in enumerate(profiles.tolist())]
    search = ProfileSearch(
        length=8, limit=50, factor=factor, slack=slack, curves=1, page_size=1
    )
    actual_df = search.nearest(
        spark.createDataFrame(rows, "id int, course array<double>, is_query boolean"), 3
    )
    distances = np.array(sorted_rows(actual_df, "id", "place", "distance"))[
        :, 2
    ].reshape(60, 3)
    exact_distances = np.sort(
        np.linalg.norm(profiles[:60, None] - profiles[60:], axis=2)
    )[:, :3]
    assert (exact_distances - 1e-9 <= distances).all() and (
        distances <= factor * exact_distances + slack + 1e-9
    ).all()


def test_profile_search_join_input_scales_near_linearly_on_clustered_data(
    spark, monkeypatch
):
    def join_lookup_spy(probes_df, *args, **kwargs):
        probe_counts[-1] += probes_df.count()
        return join_lookup(probes_df, *args, **kwargs)

    probe_counts, rng = [], np.random.default_rng(3)
    monkeypatch.setattr(similar, "join_lookup", join_lookup_spy)
    centres = rng.normal(0, 4, (5, 8))
    for size in (2000, 20_000):
        profiles = centres[rng.integers(0, 5, size)] + rng.normal(
            0, 0.5, (size, 8)
        ).cumsum(axis=1)
        arrow_table = pa.table(
            {
                "id": np.arange(size),
                "course": list(profiles),
                "is_query": np.arange(size) % 20 == 0,
            }
        )
        probe_counts.append(0)
        ProfileSearch(length=8, limit=50).nearest(spark.createDataFrame(arrow_table), 5)
    assert probe_counts[1] < 14 * probe_counts[0]


def test_ridge_recovers_linear_relationship(spark):
    df = spark.range(100).selectExpr(
        "1D AS one", "sin(id) AS x", "3 - 2 * sin(id) AS y"
    )
    error = F.abs(fit_ridge(df, ["one", "x"], "y", penalty=1e-9) - F.col("y"))
    assert df.agg(F.max(error)).first()[0] < 1e-6


def test_logistic_fit_recovers_odds_per_bin(spark):
    counts = [
        (None, True, 10),
        (None, False, 10),
        (0.0, True, 1),
        (0.0, False, 9),
        (0.1, True, 30),
        (2.0, False, 10),
    ]
    df = spark.createDataFrame(
        [(x, y) for x, y, count in counts for _ in range(count)], "x double, y boolean"
    )
    [log_odds] = fit_log_odds(
        df, [BinnedFeature.of("x", [0.0])], [F.col("y")], penalty=1e-6
    )
    odds = sorted_rows(df.select("x", F.round(F.exp(log_odds), 3)).distinct())
    assert odds == [(None, 1.0), (0.0, 0.111), (0.1, 3.0), (2.0, 3.0)]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert new_scratch_path(spark, "one") != new_scratch_path(spark, "one")
    materialised_df = materialise(spark.range(3), "numbers")
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialised_df.inputFiles()
    )
    assert sorted_rows(materialised_df) == [(0,), (1,), (2,)]

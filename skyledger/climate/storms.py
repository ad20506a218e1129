"""Track storm systems by clustering heavy precipitation across neighbouring locations and hours.

Two wet readings are linked if they are at most an hour and ``link_km`` apart. Space is divided into cubic grid cells
small enough that all readings in one cell and hour bucket are linked, so they form one graph node without pairwise
comparison. Spatiotemporal bounding boxes determine whether most pairs of nodes are linked. Unresolved pairs are
compared by brute force if they have few readings, or else subdivided into smaller cells with their own bounding boxes.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    chord_km,
    great_circle_km,
    to_cartesian,
)
from skyledger.functions.times import HOUR, time_bucket
from skyledger.functions.values import sum_columns
from skyledger.operators.components import connected_components
from skyledger.operators.grid import grid_cell, explode_nearby_surface_cells
from skyledger.operators.joins import join_lookup
from skyledger.operators.reuse import materialise
from skyledger.plans.staging import load_readings
from skyledger.schemas import LOCATIONS
from skyledger.sources.landed import Inputs, read_input

# Cell pairs with at most this many pairs of readings are compared by brute force.
MAX_BRUTE_FORCE_PAIRS = 256
# At this subdivision depth, the cell size reaches the precision of the coordinates.
MAX_SPLIT_DEPTH = 32
# Safety margin for bounding-box checks, in km, so that borderline pairs fall back to the exact distance.
MARGIN_KM = 1e-6
DIMENSIONS = (*AXES, "micros")


@dataclass(frozen=True)
class _Grid:
    """Spatial grid that assigns ids to cubes and (hour, cube) nodes. A cube's diagonal is just under ``link_km``."""

    link_km: float

    @property
    def side(self) -> float:
        return 0.999 * chord_km(self.link_km) / math.sqrt(3)

    @property
    def cubes_per_axis(self) -> int:
        return 2 * math.ceil(EARTH_RADIUS_KM / self.side) + 6

    def cube(self, cell: Column) -> Column:
        return (
            cell["x"] * self.cubes_per_axis + cell["y"]
        ) * self.cubes_per_axis + cell["z"]

    def node(self, hour: Column, cube: str) -> Column:
        return hour * self.cubes_per_axis**3 + F.col(cube)


def track_systems(
    readings: DataFrame,
    locations: DataFrame,
    min_precipitation: float = 1.0,
    link_km: float = 25.0,
) -> DataFrame:
    """Return one row per storm system, defined as a connected component of linked wet readings."""
    grid = _Grid(link_km)
    wet = join_lookup(
        readings.filter(F.col("precipitation") >= min_precipitation),
        locations.select("location_id", to_cartesian().alias("place")),
        ["location_id"],
    ).withColumn("cube", grid.cube(grid_cell(F.col("place"), grid.side)))
    wet = materialise(
        wet.withColumn("node", grid.node(time_bucket("date", HOUR), "cube")),
        "wet_readings",
    )

    labelled = wet.join(connected_components(_build_edges(wet, grid)), "node", "left")
    location_stats = labelled.groupBy(
        F.coalesce("component", "node").alias("system"), "location_id"
    ).agg(
        F.min("date").alias("arrival"),
        F.max("date").alias("departure"),
        F.count("*").alias("readings"),
        F.max("precipitation").alias("heaviest"),
    )
    systems = location_stats.groupBy("system").agg(
        F.min("arrival").alias("first_hour"),
        F.min(F.struct("arrival", "location_id"))["location_id"].alias(
            "first_location_id"
        ),
        F.max("departure").alias("last_hour"),
        F.sum("readings").alias("readings"),
        F.count("*").alias("location_count"),
        F.max("heaviest").alias("max_precipitation"),
    )
    return systems.drop("system")


def _build_edges(wet: DataFrame, grid: _Grid) -> DataFrame:
    """Return the edges between linked nodes as columns ``a`` and ``b``, with ``a < b``."""
    points = wet.select(
        "node",
        "place.*",
        F.unix_micros("date").alias("micros"),
        F.col("node").alias("part"),
    )
    hour = F.col("hour")
    pairs = (
        wet.select(
            F.col("node").alias("a"),
            F.col("cube").alias("own_cube"),
            time_bucket("date", HOUR).alias("hour"),
        )
        .distinct()
        .join(_find_neighbour_cubes(wet, grid), "own_cube")
        .withColumn(
            "b",
            F.explode(F.array(grid.node(hour, "cube"), grid.node(hour + 1, "cube"))),
        )
        .filter(F.col("a") < F.col("b"))
        .selectExpr("a", "b", "a AS a_part", "b AS b_part")
    )
    edges = pairs.select("a", "b").limit(0)
    for depth in itertools.count(1):
        candidates = materialise(
            _prune_by_bounding_boxes(pairs, points, grid), "part_pairs"
        )
        confirmed = candidates.filter("certain").select("a", "b")
        unresolved = candidates.filter("NOT certain")
        use_brute_force = (F.col("point_pairs") <= MAX_BRUTE_FORCE_PAIRS) | F.lit(
            depth > MAX_SPLIT_DEPTH
        )
        edges = edges.union(confirmed).union(
            _linked_directly(unresolved.filter(use_brute_force), points, grid)
        )
        if unresolved.filter(~use_brute_force).isEmpty():
            return edges
        pairs_to_split = unresolved.filter(~use_brute_force).join(
            confirmed, ["a", "b"], "anti"
        )
        pairs, points = _subdivide_cells(pairs_to_split, points, grid, depth)


def _prune_by_bounding_boxes(
    pairs: DataFrame, points: DataFrame, grid: _Grid
) -> DataFrame:
    """Return cell pairs that may be linked, with a ``certain`` flag for guaranteed links and a ``point_pairs`` count."""
    corners = (
        F.struct(*(agg_func(dim).alias(dim) for dim in DIMENSIONS))
        for agg_func in (F.min, F.max)
    )
    boxes = points.groupBy("part").agg(*corners, F.count("*").cast("double"))
    for side in "ab":
        pairs = pairs.join(
            boxes.toDF(*(f"{side}_{name}" for name in ("part", "low", "high", "size"))),
            f"{side}_part",
        )

    def is_within(chord: float, left_bound: str, right_bound: str) -> Column:
        def axis_distance(dim: str) -> Column:
            diffs = (
                F.expr(f"{left}_{left_bound}.{dim} - {right}_{right_bound}.{dim}")
                for left, right in ("ab", "ba")
            )
            return F.greatest(*diffs, F.lit(0))

        return (
            sum_columns(axis_distance(axis) ** 2 for axis in AXES) <= chord**2
        ) & (axis_distance("micros") <= HOUR)

    max_chord_km = chord_km(grid.link_km)
    return pairs.filter(is_within(max_chord_km + MARGIN_KM, "low", "high")).select(
        *("a", "b", "a_part", "b_part"),
        is_within(max_chord_km - MARGIN_KM, "high", "low").alias("certain"),
        (F.col("a_size") * F.col("b_size")).alias("point_pairs"),
    )


def _linked_directly(pairs: DataFrame, points: DataFrame, grid: _Grid) -> DataFrame:
    """Compare the readings in each cell pair by brute force and return the node pairs with at least one link."""
    left, right = (
        points.select("part", F.struct(*DIMENSIONS)).toDF(f"{side}_part", side)
        for side in ("own", "other")
    )
    is_link = (
        (F.col("b_part") == F.col("other_part"))
        & (F.abs(F.col("own.micros") - F.col("other.micros")) <= HOUR)
        & (great_circle_km(F.col("own"), F.col("other")) <= grid.link_km)
    )
    return (
        pairs.join(left, F.col("a_part") == F.col("own_part"))
        .join(right, is_link, "semi")
        .select("a", "b")
    )


def _subdivide_cells(
    pairs: DataFrame, points: DataFrame, grid: _Grid, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Bisect the cells in ``pairs`` along each spatial axis and in time; return the new pairs and their points."""
    parent_cells = pairs.select(
        F.explode(F.array("a_part", "b_part")).alias("part")
    ).distinct()
    sizes = dict.fromkeys(AXES, grid.side) | {"micros": HOUR}
    child_key = F.struct(
        "node",
        *(
            F.floor(F.col(dim) / (size / 2**depth)).alias(dim)
            for dim, size in sizes.items()
        ),
    )
    child_points = points.join(parent_cells, "part", "semi").withColumns(
        {"whole": F.col("part"), "part": child_key}
    )
    child_points = materialise(child_points.distinct(), "halved_parts")
    children = child_points.select("whole", "part").distinct()
    for side in "ab":
        pairs = pairs.withColumnRenamed(f"{side}_part", "whole").join(
            children.toDF("whole", f"{side}_part"), "whole"
        )
        pairs = pairs.select("a", "b", "a_part", "b_part")
    return pairs, child_points.drop("whole")


def _find_neighbour_cubes(wet: DataFrame, grid: _Grid) -> DataFrame:
    """Pair each ``own_cube`` with the cubes (a few dozen at most) whose bounding box of wet locations is in range."""
    positions = wet.select("place", "cube").distinct()
    position = F.col("place")
    boxes = positions.groupBy("cube").agg(
        F.struct(*(F.min(position[axis]).alias(axis) for axis in AXES)).alias("low"),
        F.struct(*(F.max(position[axis]).alias(axis) for axis in AXES)).alias("high"),
    )
    cells = explode_nearby_surface_cells(positions, position, grid.side, grid.link_km)
    candidates = cells.withColumns(
        {"own_cube": F.col("cube"), "cube": grid.cube(F.col("cell"))}
    ).join(boxes, "cube")
    low, high = F.col("low"), F.col("high")
    gaps = (
        F.greatest(low[axis] - position[axis], position[axis] - high[axis], F.lit(0.0))
        for axis in AXES
    )
    return (
        candidates.filter(sum_columns(gap**2 for gap in gaps) <= grid.link_km**2)
        .select("own_cube", "cube")
        .distinct()
    )


def storm_systems(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return storm systems: clusters of heavy precipitation connected in space and time."""
    return track_systems(
        load_readings(spark, inputs, "precipitation"),
        read_input(spark, inputs, LOCATIONS),
    )

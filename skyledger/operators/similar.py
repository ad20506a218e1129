"""Approximate nearest-neighbour search over profiles (smooth, equal-length series) with a guaranteed error bound.

Each profile is summarised by its first few discrete cosine transform (DCT) coefficients and the residual norm. The
distance between two summaries is a lower bound on the distance between their profiles. The search has two passes:

1. Initial search. The coefficients are bit-interleaved into a Z-order value, so similar profiles tend to sort
   together. Each query is compared with nearby candidates on shifted copies of the curve. See Yao, Li and
   Kumar, "K Nearest Neighbor Queries and KNN-Joins in Large Relational Databases (Almost) for Free", ICDE 2010.
2. Verification. Each query is compared with every candidate whose summary is close enough that it could improve on
   the initial matches by more than the tolerance. These are found by traversing a bounding-box tree. Each node has
   at most ``FAN_OUT`` children regardless of data density, and no candidate is replicated.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.values import sum_columns, floor_div
from skyledger.operators.dedupe import top_n_per_group
from skyledger.operators.joins import join_lookup
from skyledger.operators.reuse import materialise

COEFFICIENT_COLUMNS = tuple(f"wave_{k}" for k in range(5))
SUMMARY_COLUMNS = (*COEFFICIENT_COLUMNS, "rest")
BITS = 12
FAN_OUT = 16
PACKED_TOGETHER = FAN_OUT**4
MATCH_ORDER = ["distance", "match"]


@dataclass(frozen=True)
class ProfileSearch:
    """Similarity search over profiles of ``length`` values that mostly lie within ``[-limit, limit]``.

    Each returned distance is at most ``factor`` times that of the true neighbour of the same rank, plus ``slack``.
    With ``factor=1`` and ``slack=0`` the search is exact. A query's initial matches come from two pages of
    candidates on each of ``curves`` Z-order curves.
    """

    length: int
    limit: float
    factor: float = 1.25
    slack: float = 0.5
    curves: int = 2
    page_size: int = 128

    def nearest(self, profiles: DataFrame, count: int) -> DataFrame:
        """Return ``count`` distinct matches for each query, or all candidates if there are fewer.

        ``profiles`` must have a unique ``id``, the array ``course``, and ``is_query`` (false for candidates).
        The result has ``id``, ``place`` (rank), ``match`` (candidate id) and the exact Euclidean ``distance``.
        """
        # Among identical candidates, only the first ``count`` can match. A scalar leading key speeds up the sort.
        dedupe_keys = [
            F.col("course")[0],
            "course",
            F.when(F.col("is_query"), F.col("id")),
        ]
        profiles = materialise(
            self._with_summary(
                top_n_per_group(profiles, dedupe_keys, ["id"], count).drop("place")
            ),
            "courses",
        )
        ranked = materialise(
            _count_candidates_before(self._on_curves(profiles)), "ranked_courses"
        )
        initial_matches = materialise(self._guess(ranked, count), "guesses")
        matches = initial_matches.unionByName(
            self._verify(ranked.filter("curve = 0"), initial_matches, count)
        )
        return top_n_per_group(
            matches.repartition("id").distinct(), ["id"], MATCH_ORDER, count
        )

    def _with_summary(self, profiles: DataFrame) -> DataFrame:
        def dot_product_sql(weights: str) -> str:
            return f"aggregate(zip_with(course, {weights}, (x, y) -> x * y), 0D, (total, term) -> total + term)"

        def dct_basis_sql(k: int) -> str:
            scale = math.sqrt((2 if k else 1) / self.length)
            weights = (
                scale * math.cos(math.pi * k * (i + 0.5) / self.length)
                for i in range(self.length)
            )
            return "array(" + ", ".join(f"{weight!r}D" for weight in weights) + ")"

        squared_residual = " - ".join(
            [
                dot_product_sql("course"),
                *(f"{name} * {name}" for name in COEFFICIENT_COLUMNS),
            ]
        )
        return (
            profiles.withColumns(
                {
                    name: F.expr(dot_product_sql(dct_basis_sql(k)))
                    for k, name in enumerate(COEFFICIENT_COLUMNS)
                }
            )
            .withColumn("rest", F.expr(f"sqrt(greatest({squared_residual}, 0))"))
            .select(*profiles.columns, F.struct(*SUMMARY_COLUMNS).alias("summary"))
        )

    def _guess(self, ranked: DataFrame, count: int) -> DataFrame:
        """Return each query's ``count`` best matches among nearby candidates on the Z-order curves."""
        # A query at the end of a curve may be compared with only half a page of candidates.
        page_size = max(self.page_size, 2 * count)
        candidates = ranked.filter("NOT is_query").withColumn(
            "page", floor_div(F.col("before"), page_size)
        )
        first_page = floor_div(F.col("before") - page_size // 2, page_size)
        queries = ranked.filter("is_query").withColumn(
            "page", F.explode(F.array(first_page, first_page + 1))
        )
        candidate_profiles = candidates.selectExpr(
            "curve", "page", "id AS match", "course AS other"
        )
        matches = self._nearest_of(
            queries.join(candidate_profiles, ["curve", "page"]), count * self.curves
        ).distinct()
        return top_n_per_group(matches, ["id"], MATCH_ORDER, count).drop("place")

    def _verify(
        self, ranked: DataFrame, initial_matches: DataFrame, count: int
    ) -> DataFrame:
        """Return each query's ``count`` nearest candidates that could beat its initial matches by the tolerance."""
        queries = ranked.filter("is_query")
        candidates = ranked.filter("NOT is_query")
        search_radii = initial_matches.groupBy("id").agg(
            ((F.max("distance") - self.slack) / self.factor).alias("reach")
        )
        probes = queries.select("id", "summary").join(
            search_radii.filter("reach > 0"), "id"
        )
        pairs = find_candidates_within_radius(
            probes, candidates.select(F.col("before").alias("number"), "summary")
        )
        candidate_profiles = candidates.selectExpr(
            "before AS number", "id AS match", "course AS other"
        )
        return self._nearest_of(
            pairs.join(candidate_profiles, "number").join(
                queries.select("id", "course"), "id"
            ),
            count,
        )

    def _nearest_of(self, pairs: DataFrame, count: int) -> DataFrame:
        squared_distance = " + ".join(
            f"pow(course[{i}] - other[{i}], 2)" for i in range(self.length)
        )
        distances = pairs.selectExpr(
            "id", "match", f"sqrt({squared_distance}) AS distance"
        )
        return top_n_per_group(distances, ["id"], MATCH_ORDER, count).drop("place")

    def _on_curves(self, profiles: DataFrame) -> DataFrame:
        """Explode each profile into one row per ``curve``, with its Z-order value ``z`` on that curve."""
        # Orthonormal coefficients are bounded by the profile's norm. Half of each axis is reserved for the shift.
        bound = self.limit * math.sqrt(self.length)
        half_axis = 1 << (BITS - 1)
        rng = random.Random(0)
        shifts = [
            [rng.uniform(0, half_axis - 1) for _ in COEFFICIENT_COLUMNS]
            for _ in range(self.curves)
        ]

        def spread_bits_sql(k: int) -> str:
            quantised = f"floor((summary.{COEFFICIENT_COLUMNS[k]} / {bound}D + 1) / 2 * {half_axis} + shift[{k}])"
            # Parsing the binary digits in a larger base leaves gaps for interleaving the bits of the other axes.
            return f"shiftleft(bigint(conv(bin(pmod({quantised}, {1 << BITS})), {1 << len(COEFFICIENT_COLUMNS)}, 10)), {k})"

        shifted = profiles.select(
            "*", F.posexplode(F.lit(shifts)).alias("curve", "shift")
        )
        interleaved = " | ".join(map(spread_bits_sql, range(len(COEFFICIENT_COLUMNS))))
        return shifted.selectExpr(
            "id", "course", "summary", "is_query", "curve", f"{interleaved} AS z"
        )


def find_candidates_within_radius(
    probes: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Pair each probe's ``id`` with the ``number`` of every candidate within radius ``reach`` of its ``summary``.

    Candidates must be numbered from 0, with similar ones close together. They are packed into a bounding-box tree
    with up to ``FAN_OUT`` children per node. The tree is traversed with one join per level, pruning boxes outside
    the radius. The probe side of each join has one row per probe and parent box, rather than one per child.
    """
    candidates = materialise(_pack_candidates(candidates), "packed_courses")
    depth = max(1, math.ceil(math.log(candidates.count() + 1, FAN_OUT)))
    spans = F.explode(
        F.lit([FAN_OUT**level for level in range(1, depth)]).cast("array<bigint>")
    )
    bounds = (
        F.struct(*(agg_fn(f"summary.{axis}").alias(axis) for axis in SUMMARY_COLUMNS))
        for agg_fn in (F.min, F.max)
    )
    boxes = (
        candidates.withColumn("span", spans)
        .groupBy("span", F.expr("number div span"))
        .agg(*bounds)
    )
    boxes = materialise(boxes.toDF("span", "number", "low", "high"), "course_boxes")
    levels = [
        boxes.filter(F.col("span") == FAN_OUT**level).drop("span")
        for level in range(depth - 1, 0, -1)
    ]

    def axis_distance(axis: str) -> Column:
        return F.expr(
            f"greatest(low.{axis} - summary.{axis}, summary.{axis} - high.{axis}, 0)"
        )

    # Use a generator for the root key: the optimizer would turn a join on a constant key into a cross join.
    probes = probes.withColumn("number", F.explode(F.array(F.lit(0).cast("bigint"))))
    parent_box = floor_div(F.col("number"), FAN_OUT)
    for children in [
        *levels,
        candidates.selectExpr("number", "given", "summary AS low", "summary AS high"),
    ]:
        frontier = probes.withColumnRenamed("number", "box")
        joined = join_lookup(
            frontier, children.withColumn("box", parent_box), ["box"], spread_by="id"
        ).drop("box")
        probes = joined.filter(
            sum_columns(axis_distance(axis) ** 2 for axis in SUMMARY_COLUMNS)
            <= F.col("reach") ** 2
        ).drop("low", "high")
    return probes.selectExpr("id", "given AS number")


def _pack_candidates(candidates: DataFrame) -> DataFrame:
    """Reassign each candidate's ``number`` to reduce bounding-box overlap, keeping the original as ``given``.

    Z-order curves have discontinuities, and a box that spans one is rarely pruned. Each block of ``PACKED_TOGETHER``
    candidates is therefore split recursively at the median of its highest-variance axis, as in a k-d tree.
    """

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("number")
        points = np.column_stack(
            [axis.to_numpy() for axis in block["summary"].flatten()]
        )
        order = indices = np.arange(len(block))
        span = PACKED_TOGETHER
        while span > FAN_OUT:
            node_ids, sorted_points = indices // span, points[order]
            sums, sums_of_squares = (
                np.add.reduceat(sorted_points**power, indices[::span])
                for power in (1, 2)
            )
            split_axes = (
                sums_of_squares - sums**2 / np.bincount(node_ids)[:, None]
            ).argmax(axis=1)
            order = order[
                np.lexsort((sorted_points[indices, split_axes[node_ids]], node_ids))
            ]
            span //= 2
        reordered = block.take(order)
        return pa.table(
            {
                "number": block["number"],
                "given": reordered["number"],
                "summary": reordered["summary"],
            }
        )

    summary_schema = ", ".join(f"{axis}: double" for axis in SUMMARY_COLUMNS)
    blocks = candidates.withColumn(
        "block", floor_div(F.col("number"), PACKED_TOGETHER)
    ).groupBy("block")
    return blocks.applyInArrow(
        pack_block, f"number bigint, given bigint, summary struct<{summary_schema}>"
    )


def _count_candidates_before(profiles: DataFrame) -> DataFrame:
    """Add ``before``, the number of preceding candidates on the row's curve, using a range-partitioned prefix sum."""
    partitioned = profiles.repartitionByRange("curve", "z", "id").withColumn(
        "range", F.spark_partition_id()
    )
    # Partition boundaries are sampled, so materialise to keep them stable for all downstream reads.
    partitioned = materialise(partitioned, "curves")
    is_candidate = (~F.col("is_query")).cast("int")
    partition_counts = partitioned.groupBy("curve", "range").agg(
        F.sum(is_candidate).alias("size")
    )
    partition_offset = F.sum("size").over(
        Window.partitionBy("curve").orderBy("range")
    ) - F.col("size")
    local_rank = (
        F.sum(is_candidate).over(
            Window.partitionBy("curve", "range").orderBy("z", "id")
        )
        - is_candidate
    )
    offsets = partition_counts.select(
        "curve", "range", partition_offset.alias("skipped")
    )
    return partitioned.join(offsets, ["curve", "range"]).withColumn(
        "before", F.col("skipped") + local_rank
    )

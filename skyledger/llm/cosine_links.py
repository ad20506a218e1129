"""Find near-duplicate embeddings with an exact, tiled cosine similarity join along principal axes.

Unit vectors are rotated so that their leading coordinates carry the most energy. After a prefix of coordinates,
the rest of a dot product is at most the product of the two residual norms, so a pair is pruned as soon as the
partial sum plus that bound is below the threshold. The remaining candidates are verified in double precision.

Vectors are range-partitioned into tiles along the first axis, and tiles too far apart on it are never compared.
Each tile pair is a group of bounded size that returns link counts and spanning edges instead of every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import as_matrix
from skyledger.llm.graphs import UnionFind, smallest_reachable
from skyledger.llm.runtime import configure_workers
from skyledger.llm.vectors import group_by_dimension, is_valid_vector, rescale_vectors
from skyledger.operators.joins import join_lookup
from skyledger.operators.reuse import materialise

TILE_VECTORS = 4096
# Tiles are compared in blocks of TILE_SIZE vectors per side, checking bounds every STEP_DIMENSIONS coordinates.
TILE_SIZE = 512
STEP_DIMENSIONS = 16
# Number of equal-width buckets (slabs) along the first axis, from -1 to 1.
SLABS = 2048
# Bounds are computed in single precision. This tolerance is well above their rounding error.
BOUND_TOLERANCE = 1e-3


def link_embeddings(
    embeddings: DataFrame,
    threshold: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
) -> DataFrame:
    """Return the integer id, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two rows link if their cosine similarity is at least ``threshold``, their vectors have the same dimension and,
    with ``label_col``, their labels are equal and not null. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the minimum id in the connected component, and the row with that id is ``kept``. Identical
    vectors always link.

    A row has no links if its id is null, or its vector is null, empty, zero or contains a null or non-finite
    value. Duplicate rows link with each other, rows that share an id share a component, and other columns are
    ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies between -1 and 1")
    configure_workers(embeddings.sparkSession)
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"),
        (F.col(label_col) if label_col else F.lit(0)).alias("label"),
        F.col(vector_col).alias("vector"),
    )
    is_valid = (
        F.col("id").isNotNull()
        & F.col("label").isNotNull()
        & is_valid_vector(F.col("vector"))
    )
    valid_rows = rows.filter(is_valid)
    distinct = valid_rows.groupBy("label", "vector").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    distinct = materialise(
        distinct.withColumn("number", F.monotonically_increasing_id()),
        "distinct_vectors",
    )

    axes = embeddings.sparkSession.sparkContext.broadcast(
        compute_principal_axes(distinct)
    )
    matches = materialise(
        _compare_cells(_cells(distinct, axes, threshold), axes, threshold),
        "vector_links",
    )
    degrees = matches.groupBy("number").agg(F.sum("links").alias("links"))
    members = materialise(_join_vector_results(valid_rows, distinct), "vector_members")

    edges = (
        matches.select("root", "node")
        .union(members.select("node", "id"))
        .toDF("a", "b")
        .filter("a != b")
    )
    nodes = members.select(
        F.col("id").alias("node"), F.col("id").alias("value")
    ).distinct()
    components = smallest_reachable(nodes, edges).select(
        F.col("node").alias("id"), "smallest"
    )
    linked = join_lookup(
        members,
        materialise(degrees, "vector_degrees"),
        ["number"],
        "left",
        spread_by="id",
    )
    linked = linked.join(components, "id", "left").select(
        "id",
        F.coalesce("links", F.lit(0)) + F.col("copies") - 1,
        F.coalesce("smallest", "id"),
    )
    invalid_rows = rows.filter(~is_valid).select("id", F.lit(0), "id")
    result = linked.union(invalid_rows).toDF(id_col, "n_links", "component_id")
    return result.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def compute_principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Compute the principal axes of the normalised ``vector`` column, separately for each vector dimension.

    Axes are matrix columns in descending eigenvalue order. The vectors are not centred, so the rotation preserves
    dot products. Each task emits one second-moment matrix per vector dimension.
    """

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in group_by_dimension(batch["vector"]):
                normalised = _l2_normalise(matrix)
                moments[normalised.shape[1]] = (
                    moments.get(normalised.shape[1], 0) + normalised.T @ normalised
                )
        for dim, moment in moments.items():
            indices = np.arange(moment.size)
            yield pa.record_batch(
                {
                    "length": np.full_like(indices, dim),
                    "cell": indices,
                    "moment": moment.ravel(),
                }
            )

    partial = vectors.select("vector").mapInArrow(
        compute_second_moments, "length bigint, cell bigint, moment double"
    )
    totals = (
        partial.groupBy("length", "cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    dims = totals["length"].to_numpy()
    moments = totals["moment"].to_numpy()
    return {
        int(dim): np.linalg.eigh(moments[dims == dim].reshape(dim, dim))
        .eigenvectors[:, ::-1]
        .copy()
        for dim in np.unique(dims)
    }


class Tiles:
    """Rotated vectors with precomputed residual norms after each step, used to prune comparisons."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray) -> None:
        self.vectors = rescale_vectors(vectors)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        rotated = self.vectors @ axes / self.norms[:, None]
        split_points = range(STEP_DIMENSIONS, rotated.shape[1], STEP_DIMENSIONS)
        self.steps = [
            step.astype(np.float32) for step in np.split(rotated, split_points, axis=1)
        ]
        energies = np.array(
            [np.square(step).sum(axis=1) for step in self.steps[1:]]
            + [np.zeros(len(rotated))]
        )
        self.remainders = np.sqrt(energies[::-1].cumsum(axis=0)[::-1]).astype(
            np.float32
        )

    def survivors(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate indices on each side after pruning, considering only pairs with left < right."""
        partial_dots = np.where(
            left[:, None] < right, np.float32(0), np.float32(-np.inf)
        )
        for step, residuals in zip(self.steps, self.remainders):
            partial_dots += step[left] @ step[right].T
            is_candidate = (
                partial_dots + np.outer(residuals[left], residuals[right])
                >= threshold - BOUND_TOLERANCE
            )
            row_mask = is_candidate.any(axis=1)
            col_mask = is_candidate.any(axis=0)
            left = left[row_mask]
            right = right[col_mask]
            partial_dots = partial_dots[row_mask][:, col_mask]
            if not len(left):
                break
        return left, right

    def links(
        self, left: np.ndarray, right: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs with left < right whose cosine similarity is at least ``threshold``."""
        left, right = self.survivors(left, right, threshold)
        cosines = (
            self.vectors[left]
            @ self.vectors[right].T
            / np.outer(self.norms[left], self.norms[right])
        )
        i, j = np.nonzero((cosines >= threshold) & (left[:, None] < right))
        return left[i], right[j]


def _join_vector_results(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """Pair each row's ``id`` with its distinct vector's metadata. Only duplicates need the vector as a join key."""
    duplicates = materialise(distinct.filter("copies > 1"), "copied_vectors")
    singletons = distinct.filter("copies = 1").withColumn("id", F.col("node"))
    members = singletons.unionByName(
        join_lookup(rows, duplicates, ["label", "vector"], spread_by="id")
    )
    return members.select("id", "node", "copies", "number")


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cells(
    distinct: DataFrame, axes: Broadcast[Mapping[int, np.ndarray]], threshold: float
) -> DataFrame:
    """Replicate each vector for every tile that may contain a match, keyed by the (``low``, ``high``) tile pair.

    Only the per-slab counts are sorted. Hashing distributes a slab's vectors over its range in that order, so tiles
    stay balanced even if the data is skewed towards one label or region.
    """

    @F.arrow_udf("double")
    def first_coordinate(vectors: pa.Array) -> pa.Array:
        coordinates = np.zeros(len(vectors))
        for indices, matrix in group_by_dimension(vectors):
            coordinates[indices] = (
                _l2_normalise(matrix) @ axes.value[matrix.shape[1]][:, 0]
            )
        return pa.array(coordinates)

    slab = F.floor(first_coordinate("vector") * SLABS / 2)
    bucketed = materialise(
        distinct.withColumns({"length": F.size("vector"), "slab": slab}),
        "placed_vectors",
    )
    # Unit vectors with cosine c are sqrt(2 - 2c) apart, which bounds their distance along any axis.
    slab_radius = math.ceil(math.sqrt(2 - 2 * threshold) * SLABS / 2) + 1
    window = Window.partitionBy("label", "length").orderBy("slab")

    def count_before(offset: int) -> Column:
        return F.coalesce(
            F.sum("count").over(
                window.rangeBetween(Window.unboundedPreceding, offset - 1)
            ),
            F.lit(0),
        )

    slabs = (
        bucketed.groupBy("label", "length", "slab")
        .count()
        .withColumns(
            {
                "start": count_before(0),
                "first_tile": F.floor(count_before(-slab_radius) / TILE_VECTORS),
                "last_tile": F.floor(
                    (count_before(slab_radius + 1) - 1) / TILE_VECTORS
                ),
            }
        )
    )
    tiled = join_lookup(
        bucketed,
        materialise(slabs, "vector_slabs"),
        ["label", "length", "slab"],
        spread_by="number",
    )
    tile_id = F.floor(
        (F.col("start") + F.pmod(F.xxhash64("number"), F.col("count"))) / TILE_VECTORS
    )
    return tiled.withColumn(
        "other", F.explode(F.sequence("first_tile", "last_tile"))
    ).select(
        "label",
        "length",
        F.least(tile_id, "other").alias("low"),
        F.greatest(tile_id, "other").alias("high"),
        (tile_id > F.col("other")).alias("second"),
        *("number", "node", "copies", "vector"),
    )


def _compare_cells(
    cells: DataFrame, axes: Broadcast[Mapping[int, np.ndarray]], threshold: float
) -> DataFrame:
    """Return each linked vector's matching row count (``links``) and union-find ``root`` per cell (tile pair)."""

    def split_into_blocks(start: int, stop: int) -> list[np.ndarray]:
        return [
            np.arange(offset, min(offset + TILE_SIZE, stop))
            for offset in range(start, stop, TILE_SIZE)
        ]

    def compare_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("second")
        size = len(cell)
        left_size = len(cell) - int(cell["second"].to_numpy().sum())
        nodes = cell["node"].to_numpy()
        copies = cell["copies"].to_numpy()
        tiles = Tiles(as_matrix(cell["vector"]), axes.value[cell["length"][0].as_py()])
        link_counts = np.zeros(size, np.int64)
        union_find = UnionFind(size)
        for left in split_into_blocks(0, left_size):
            for right in split_into_blocks(
                left[0] if cell["low"][0] == cell["high"][0] else left_size, size
            ):
                i, j = tiles.links(left, right, threshold)
                np.add.at(link_counts, i, copies[j])
                np.add.at(link_counts, j, copies[i])
                union_find.link(i, j)
        columns = {
            "number": cell["number"],
            "node": nodes,
            "links": link_counts,
            "root": nodes[union_find.roots],
        }
        return pa.table(columns).filter(link_counts > 0)

    grouped = cells.groupBy("label", "length", "low", "high")
    return grouped.applyInArrow(
        compare_cell, "number bigint, node bigint, links bigint, root bigint"
    )

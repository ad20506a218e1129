"""Approximate nearest neighbour search by inner product, using a sharded hash-prefix forest.

Rows are hash-partitioned into bounded shards, each with its own forest, and queries into blocks. Every block
searches every shard, scores only the candidates returned by the forest, and emits the top k per query.

The required search budget depends on the data: small for clustered vectors, large for unstructured ones. It is
therefore calibrated to a target recall against brute-force results for a bounded sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.arrays import as_matrix
from skyledger.llm.hash_forest import HashForest
from skyledger.llm.runtime import configure_workers
from skyledger.llm.vectors import is_valid_vector
from skyledger.operators.skew import apply_with_skew_handling

_MATCH_SCHEMA = "query_id bigint, id bigint, score double, needed bigint"
# Every block replicates all rows and rebuilds their forests, so blocks are split below their configured size only
# to use idle cores, and never below this size.
MIN_BLOCK_QUERIES = 256


@dataclass(frozen=True)
class SearchConfig:
    """Index and partitioning parameters. ``sample_queries`` caps the distinct queries used for calibration."""

    trees: int = 64
    target_recall: float = 0.97
    sample_queries: int = 128
    shard_rows: int = 16_384
    block_queries: int = 16_384
    seed: int = 0


@dataclass(frozen=True)
class SearchBudget:
    """The minimum index ``entries`` a query retrieves per shard, and the resulting ``recall`` on the sample."""

    entries: int
    recall: float


def nearest_by_inner_product(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    search: SearchConfig = SearchConfig(),
    effort: SearchBudget | None = None,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, row id and ``score``.

    Both inputs need an integer id and a vector. The score is the double-precision inner product of the original
    vectors, with ties broken by the smaller id. A query's candidates are all rows with a different id and the same
    dimension; if there are fewer than ``k``, all are returned. If ``effort`` is omitted, it is calibrated as in
    ``calibrate_search_budget``.

    A row or query is skipped if its id is null, or its vector is null, empty, all zeros or contains a null or
    non-finite component. Duplicate id pairs are reduced to the one with the highest score. Other columns are
    ignored.
    """
    valid_rows, valid_queries = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (embeddings, queries)
    )
    effort = effort or _find_min_budget(valid_rows, valid_queries, k, search)

    def get_forest_candidates(
        forest: HashForest, vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        return forest.candidates(vectors, effort.entries)

    neighbours = _search_shards(
        valid_rows, valid_queries, k, search, get_forest_candidates, measure=False
    )
    return neighbours.select("query_id", "rank", F.col("id").alias(id_col), "score")


def calibrate_search_budget(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    search: SearchConfig = SearchConfig(),
) -> SearchBudget:
    """Return the smallest search budget that reaches ``search.target_recall`` on a sample of the queries."""
    valid_rows, valid_queries = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (embeddings, queries)
    )
    return _find_min_budget(valid_rows, valid_queries, k, search)


def _find_min_budget(
    rows: DataFrame, queries: DataFrame, k: int, search: SearchConfig
) -> SearchBudget:
    def get_all_candidates(
        forest: HashForest, vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        return (np.arange(forest.size) for _ in vectors)

    # Deduplicate first: duplicate ids sort together, so a few queries could otherwise fill the sample.
    unique_queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    sample = unique_queries.orderBy(F.xxhash64(F.lit(search.seed), "id")).limit(
        search.sample_queries
    )
    entries_needed = (
        _search_shards(rows, sample, k, search, get_all_candidates, measure=True)
        .select("needed")
        .toArrow()["needed"]
        .to_numpy()
    )
    # Each row has one entry per tree, so this many entries cover at least k rows besides the query itself.
    min_entries = (k + 1) * search.trees
    if not len(entries_needed):
        return SearchBudget(min_entries, 1.0)
    entries = max(
        min_entries,
        int(np.quantile(entries_needed, search.target_recall, method="higher")),
    )
    return SearchBudget(entries, float(np.mean(entries_needed <= entries)))


def _filter_valid_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Keep rows with a non-null id and a valid vector. Hot ids are deduplicated to avoid skewing a single cell."""
    rows = table.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    ).dropna(subset="id")
    deduplicated = apply_with_skew_handling(
        rows,
        ["id"],
        lambda df: df,
        lambda hot_df: hot_df.distinct(),
        spread_by="vector",
    )
    return deduplicated.filter(is_valid_vector(F.col("vector")))


def _search_shards(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    search: SearchConfig,
    get_candidates: Callable[[HashForest, np.ndarray], Iterator[np.ndarray]],
    measure: bool,
) -> DataFrame:
    """Return each query's top ``k`` candidates across shards, plus the entries ``needed`` for each if ``measure``."""
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    configure_workers(rows.sparkSession)

    def search_cell(cell: pa.Table) -> pa.Table:
        block = cell.filter(cell["is_query"])
        shard = cell.filter(pc.invert(cell["is_query"]))
        matches = [
            (
                np.zeros(0, np.int64),
                np.zeros(0, np.int64),
                np.zeros(0),
                np.zeros(0, np.int64),
            )
        ]
        if len(block) and len(shard):
            ids, vectors = _deduplicate_vectors(shard)
            query_ids, query_vectors = _deduplicate_vectors(block)
            forest = HashForest(vectors, search.trees, search.seed)
            for query_id, query, candidates in zip(
                query_ids, query_vectors, get_candidates(forest, query_vectors)
            ):
                candidates = candidates[ids[candidates] != query_id]
                scores = np.einsum("ij,j->i", vectors.take(candidates, axis=0), query)
                top_k = _top_k_indices(scores, ids[candidates], k)
                entries_needed = (
                    forest.entries_needed(query, candidates[top_k])
                    if measure
                    else np.zeros_like(top_k)
                )
                matches.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        scores[top_k],
                        entries_needed,
                    )
                )
        table = pa.table(
            list(map(np.concatenate, zip(*matches))),
            ["query_id", "id", "score", "needed"],
        )
        pairs = table.group_by(["query_id", "id"], use_threads=False).aggregate(
            [("score", "max"), ("needed", "min")]
        )
        return pairs.rename_columns({"score_max": "score", "needed_min": "needed"})

    cells = _cells(rows, queries, search).groupBy("task", "shard", "block", "length")
    matches = cells.applyInArrow(search_cell, _MATCH_SCHEMA)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k)


def _cells(rows: DataFrame, queries: DataFrame, search: SearchConfig) -> DataFrame:
    """Replicate rows and queries into one cell per (shard, block) pair, and distribute the cells across tasks."""
    num_shards = max(1, math.ceil(rows.count() / search.shard_rows))
    num_queries = queries.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        1,
        math.ceil(num_queries / search.block_queries),
        min(math.ceil(num_cores / num_shards), num_queries // MIN_BLOCK_QUERIES),
    )
    all_shards, all_blocks = (
        F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        for count in (num_shards, num_blocks)
    )
    shard_id, block_id = (
        F.pmod(F.hash("id"), F.lit(count)) for count in (num_shards, num_blocks)
    )
    index_rows = rows.select(
        "*",
        shard_id.alias("shard"),
        all_blocks.alias("block"),
        F.lit(False).alias("is_query"),
    )
    query_rows = queries.select(
        "*",
        all_shards.alias("shard"),
        block_id.alias("block"),
        F.lit(True).alias("is_query"),
    )
    # Cells are small but CPU-intensive, so assign them round-robin instead of partitioning by hash and size.
    num_tasks = min(num_shards * num_blocks, max(num_shards, 16 * num_cores))
    task_id = (
        (F.col("shard").cast("long") * num_blocks + F.col("block")) % num_tasks
    ).cast("int")
    return (
        index_rows.union(query_rows)
        .withColumns({"task": task_id, "length": F.size("vector")})
        .repartitionById(num_tasks, "task")
    )


def _deduplicate_vectors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and double-precision vectors of the distinct rows."""
    ids = rows["id"].to_numpy()
    vectors = as_matrix(rows["vector"]).astype(np.float64)
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    _, unique_indices = np.unique(
        np.column_stack([ids, vectors.view(np.int64)]), axis=0, return_index=True
    )
    return ids[unique_indices], vectors[unique_indices]


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores with distinct ids, breaking ties by the smaller id."""
    limit = k
    while True:
        cutoff = (
            np.partition(scores, -limit)[-limit] if limit < len(scores) else -np.inf
        )
        candidates = np.flatnonzero(~(scores < cutoff))
        candidates = candidates[np.lexsort((ids[candidates], -scores[candidates]))]
        top_k = candidates[
            np.sort(np.unique(ids[candidates], return_index=True)[1])[:k]
        ]
        if len(top_k) == k or limit >= len(scores):
            return top_k
        limit *= 2

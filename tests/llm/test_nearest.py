"""Tests for hash-prefix forest nearest-neighbour search against brute-force scoring."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from skyledger.llm import nearest
from skyledger.llm.hash_forest import HashForest
from skyledger.llm.nearest import (
    SearchConfig,
    calibrate_search_budget,
    nearest_by_inner_product,
)
from skyledger.llm.queries import forest_neighbours
from skyledger.operators import skew
from tests.llm.corpus import frame
from tests.support import sorted_rows


def validate_and_compute_recall(
    results: list[tuple], vectors: dict[int, list], k: int
) -> float:
    """Validate ranks, ordering and scores, and return recall against the exact top-k neighbours."""
    valid_vectors = {
        id_: np.array(vector, float)
        for id_, vector in vectors.items()
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
        and any(vector)
    }
    hits = total = 0
    for query_id, query in (
        (id_, vector) for id_, vector in valid_vectors.items() if id_ % 20 == 0
    ):
        scores = {
            id_: row @ query
            for id_, row in valid_vectors.items()
            if id_ != query_id and len(row) == len(query)
        }
        expected_ids = sorted(scores, key=lambda id_: (-scores[id_], id_))[:k]
        neighbours = [row[1:] for row in results if row[0] == query_id]
        assert [rank for rank, _, _ in neighbours] == list(
            range(1, len(expected_ids) + 1)
        )
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert [score for _, _, score in neighbours] == pytest.approx(
            [scores[id_] for _, id_, _ in neighbours], rel=1e-12
        )
        hits = hits + len(set(expected_ids) & {id_ for _, id_, _ in neighbours})
        total = total + len(expected_ids)
    assert total == len(results)
    return hits / total if total else 1.0


def test_forest_neighbours_meets_recall_target(spark, corpus_dir):
    embeddings = pq.read_table(f"{corpus_dir}/embeddings.parquet").to_pydict()
    result_df = forest_neighbours(spark, corpus_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        validate_and_compute_recall(
            sorted_rows(result_df),
            dict(zip(embeddings["vec_id"], embeddings["embedding"])),
            20,
        )
        >= 0.9
    )


@pytest.mark.parametrize("shape", ["structureless", "clustered", "uneven lengths"])
def test_meets_recall_target_across_shards_and_query_blocks(spark, shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 32))
    if shape == "clustered":
        vectors += 4 * rng.normal(size=(80, 32))[rng.integers(0, 80, 4000)]
    if shape == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (4000, 1))
    vectors = dict(enumerate(vectors.astype(np.float32).tolist()))
    df = frame(spark, "embeddings", vectors.items())
    config = SearchConfig(
        trees=16, sample_queries=50, shard_rows=1500, block_queries=80
    )
    budget = calibrate_search_budget(
        df, df.filter("vec_id % 20 = 0"), 10, search=config
    )
    result_df = nearest_by_inner_product(
        df, df.filter("vec_id % 20 = 0"), 10, search=config, effort=budget
    )
    assert (
        budget.recall >= 0.97
        and validate_and_compute_recall(sorted_rows(result_df), vectors, 10) >= 0.9
    )
    assert shape != "clustered" or budget.entries < config.shard_rows / 4


def test_duplicate_queries_do_not_affect_budget_calibration(spark):
    vectors = list(
        enumerate(
            np.random.default_rng(2).normal(size=(1000, 16)).astype(np.float32).tolist()
        )
    )
    df, queries_df, duplicated_queries_df = (
        frame(spark, "embeddings", rows)
        for rows in (vectors, vectors[:200], vectors[:200] * 64)
    )
    assert calibrate_search_budget(
        df, duplicated_queries_df, 10
    ) == calibrate_search_budget(df, queries_df, 10)


def test_breaks_ties_by_smallest_id_and_deduplicates_rows(spark):
    rows = [(id_, [1, 1]) for id_ in range(300)] + [
        (0, [1, 1]),
        (2, [1, 1]),
        (7, [3, 0]),
        (7, [2, 2]),
        (None, [9, 9]),
    ]
    df = frame(spark, "embeddings", rows)
    result_df = nearest_by_inner_product(
        df, df.filter("vec_id = 0"), 4, search=SearchConfig(shard_rows=100)
    )
    assert sorted_rows(result_df) == [
        (0, 1, 7, 4),
        (0, 2, 1, 2),
        (0, 3, 2, 2),
        (0, 4, 3, 2),
    ]


def test_hot_key_rows_are_deduplicated_before_cell_assignment(spark, monkeypatch):
    cell_dfs, original_cells = [], nearest._cells

    def capture_cells(*args):
        cell_dfs.append(original_cells(*args))
        return cell_dfs[-1]

    monkeypatch.setattr(skew, "CROWDED_ABOVE", 50)
    monkeypatch.setattr(nearest, "_cells", capture_cells)
    df = frame(
        spark,
        "embeddings",
        [(0, [1, 1])] * 500 + [(1, [2, 0]), (2, [0, 3]), (2, [0, 3])],
    )
    result_df = nearest_by_inner_product(df, df.filter("vec_id < 2"), 2)
    assert sorted_rows(result_df) == [
        (0, 1, 2, 3),
        (0, 2, 1, 2),
        (1, 1, 0, 2),
        (1, 2, 2, 0),
    ]
    assert sorted_rows(cell_dfs[-1].filter("id = 0"), "is_query") == [(False,), (True,)]


def test_row_is_candidate_iff_budget_covers_required_entries():
    vectors = np.random.default_rng(1).normal(size=(501, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query = vectors[0]
    forest = HashForest(vectors[1:], trees=4, seed=0)
    required_entries = forest.entries_needed(query, np.arange(500))
    for budget in (1, 30, 400, 2000, 10**6):
        [candidates] = forest.candidates(query[None], budget)
        assert (
            candidates.tolist() == np.flatnonzero(required_entries <= budget).tolist()
        )
    assert len(candidates) == 500 and np.count_nonzero(required_entries <= 30) < 100

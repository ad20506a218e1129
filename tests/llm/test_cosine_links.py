"""Test near-duplicate embedding detection against brute-force pairwise comparison."""

import numpy as np
import pytest

from skyledger.llm import cosine_links
from skyledger.llm.cosine_links import Tiles, link_embeddings, compute_principal_axes
from skyledger.llm.queries import embedding_duplicates
from skyledger.llm.runtime import configure_workers
from skyledger.llm.statements import COSINE_GROUPS
from tests.llm.corpus import frame, brute_force_components, run_reference_sql
from tests.support import assert_same_result, sorted_rows


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    assert_same_result(
        embedding_duplicates(spark, corpus_dir),
        run_reference_sql(COSINE_GROUPS, corpus_dir),
    )


@pytest.mark.parametrize("tile_vectors", [64, 4096], ids=["many tiles", "many patches"])
def test_finds_all_links_in_clusters_chains_and_duplicates(
    spark, monkeypatch, tile_vectors
):
    monkeypatch.setattr(cosine_links, "TILE_VECTORS", tile_vectors)
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, 40)) * np.geomspace(4, 0.3, 40)
    cluster_ids = np.concatenate([np.zeros(500, int), rng.integers(0, 150, 700)])
    clusters = centroids[cluster_ids] + rng.normal(size=(1200, 40)) * rng.uniform(
        0, 0.4, (1200, 1)
    )
    angles = np.arange(25)[:, None] * 0.19
    chain = np.cos(angles) * np.eye(40)[0] + np.sin(angles) * np.eye(40)[39]
    vectors = np.concatenate([clusters, chain, clusters[[700] * 60]]).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    labels = np.append(rng.random(1200) < 0.1, [0] * 85).astype(int)

    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    expected = sorted(
        zip(ids, adjacency.sum(axis=1), brute_force_components(ids, adjacency))
    )
    df = frame(spark, "embeddings", zip(ids, vectors, labels))
    assert (
        sorted_rows(
            link_embeddings(df, 0.98, label_col="label"),
            "vec_id",
            "n_links",
            "component_id",
        )
        == expected
    )


def test_links_duplicate_rows_but_not_null_ids(spark):
    rows = [
        (5, [1, 0]),
        (5, [1, 0]),
        (5, [0, 1]),
        (3, [0, 2]),
        (None, [1, 0]),
        (8, [1, 1]),
    ]
    assert sorted_rows(link_embeddings(frame(spark, "embeddings", rows), 0.98)) == [
        *[(None, 0, None, True), (3, 1, 3, True)],
        *[(5, 1, 3, False)] * 3,
        (8, 0, 8, True),
    ]


def test_principal_axes_are_sorted_by_descending_energy(spark):
    configure_workers(spark)
    vectors = np.random.default_rng(1).normal(size=(500, 3)) * [1, 9, 3]
    axes = compute_principal_axes(
        spark.createDataFrame(
            [(vector,) for vector in vectors.tolist()], "vector array<double>"
        )
    )
    assert np.abs(axes[3]).argmax(axis=0).tolist() == [1, 2, 0]


def test_bounds_on_leading_dimensions_prune_all_but_the_similar_pair():
    vectors = np.random.default_rng(2).normal(size=(200, 64))
    vectors[150] = vectors[20] + 0.05
    tiles = Tiles(vectors, np.eye(64))
    tiles.steps = tiles.steps[:1]
    assert [
        indices.tolist()
        for indices in tiles.survivors(np.arange(100), np.arange(100, 200), 0.98)
    ] == [[20], [150]]

"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force, all-pairs reference."""

import random

import numpy as np
import pyarrow.parquet as pq
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm import simhash
from skyledger.llm.graphs import smallest_reachable
from skyledger.llm.queries import simhash_duplicates
from skyledger.llm.runtime import configure_workers
from skyledger.llm.simhash import (
    block_masks,
    close_fingerprint_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import frame, generate_text, brute_force_components, split_words
from tests.support import sorted_rows


def fingerprint(text: str | None) -> int:
    words = split_words(text)
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def near_duplicate_matrix(fingerprints: list[int]) -> np.ndarray:
    bits = np.array(fingerprints, np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= 4


def test_fingerprints_and_groups_match_brute_force(spark, corpus_dir):
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    fingerprints = list(map(fingerprint, docs["text"]))
    groups = brute_force_components(docs["doc_id"], near_duplicate_matrix(fingerprints))
    expected = sorted(zip(docs["doc_id"], map("{:016x}".format, fingerprints), groups))
    assert sorted_rows(simhash_duplicates(spark, corpus_dir)) == expected


@given(st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**8, 10**10]))
def test_near_duplicates_share_a_bucket_at_any_corpus_size(
    flipped_bits, num_fingerprints
):
    assert any(
        mask & sum(1 << bit for bit in flipped_bits) == 0
        for mask in block_masks(4, num_fingerprints)
    )


def test_skewed_buckets_preserve_connectivity_with_few_edges(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(simhash, "TILE_SIZE", 256)
    configure_workers(spark)
    rng = random.Random(0)
    fingerprints = {(1 << 63) + offset for offset in range(1024)}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([3, 4, 4, 5]))
            )
            fingerprints.add(value)
    adjacency = near_duplicate_matrix(sorted(fingerprints))
    nodes = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    nodes_df = spark.createDataFrame(
        list(zip(nodes, nodes)), "node bigint, value bigint"
    )
    edges_df = close_fingerprint_edges(nodes_df, 4)
    components = dict(zip(nodes, nodes)) | dict(
        sorted_rows(smallest_reachable(nodes_df, edges_df), "node", "smallest")
    )
    assert list(components.values()) == brute_force_components(nodes, adjacency)
    assert edges_df.count() < adjacency.sum() / 20


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    long_text = generate_text(1, 3000)
    other_text = generate_text(2, 50)
    rows = [
        (7, long_text),
        (7, long_text),
        (9, f"{long_text} more"),
        (None, long_text),
        (7, other_text),
        (None, "alone"),
        (2, None),
        (1, " "),
    ]
    docs_df = frame(spark, "documents", rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (1, " "),
        *sorted([(7, long_text), (7, other_text)]),
    ]
    groups = sorted_rows(near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (None, 7),
        (1, 1),
        (2, 1),
        (7, 7),
        (7, 7),
        (7, 7),
        (9, 7),
    ]

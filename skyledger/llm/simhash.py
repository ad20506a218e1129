"""Near-duplicate detection with SimHash fingerprints and pigeonhole blocking (Charikar 2002; Manku et al. 2007).

When split into b blocks, two fingerprints within Hamming distance k match in at least b - k blocks. Each
combination of b - k blocks defines a hash table, so every near-duplicate pair shares a bucket in some table.
An equi-join on buckets followed by a Hamming distance filter therefore finds every pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets, concat_ranges
from skyledger.llm.graphs import UnionFind, smallest_reachable
from skyledger.llm.runtime import configure_workers
from skyledger.llm.words import Words, words_by_slice
from skyledger.operators.joins import join_lookup
from skyledger.operators.names import unique_column_name
from skyledger.operators.reuse import materialise

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Hash tables are added until at most this many unrelated fingerprints are expected per bucket.
EXPECTED_BUCKET_SIZE = 8
# Buckets up to this size are self-joined. Larger ones are compared tile by tile.
MAX_JOIN_BUCKET_SIZE = 32
TILE_SIZE = 2048

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a bigint.

    A bit is set if it is set in the XXH64 of more than half of the text's shingles, including duplicates. Shingles
    are ``shingle_words`` consecutive words joined by spaces, with A-Z lowercased. A text with fewer words forms
    a single shingle. A null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        chunks = [
            _compute_fingerprints(words, shingle_words)
            for _, words in words_by_slice(texts)
        ]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *chunks]))

    return fingerprint(text)


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return the id, bigint ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id in
    the row's connected component. Texts without words are linked like any other. Null ids are never chosen, so
    ``component_id`` is null only if every id in the component is null. Duplicate rows are preserved, and other
    columns are ignored.
    """
    configure_workers(docs.sparkSession)
    fingerprints = docs.select(
        F.col(id_col).alias("value"), simhash(text_col, shingle_words).alias("node")
    )
    return _with_group_representatives(fingerprints, max_distance).select(
        F.col("value").alias(id_col),
        F.col("node").alias("fingerprint"),
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by a hash of the text, and
    arbitrarily among rows with the same id and text.
    """
    configure_workers(docs.sparkSession)
    row_key = F.struct(
        F.col(id_col).isNull().alias("no_id"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text_hash"),
    )
    fingerprints = docs.select(
        row_key.alias("value"), simhash(text_col, shingle_words).alias("node")
    )
    key_col = unique_column_name(docs.columns, "identity")
    grouped = _with_group_representatives(fingerprints, max_distance).groupBy(
        F.col("value").alias(key_col)
    )
    key_stats = grouped.agg(
        F.bool_or(F.col("value") == F.col("leader")).alias("leads"),
        F.count("*").alias("rows"),
    )
    # Join the full documents only against keys that have rows to drop, which are usually a small fraction.
    duplicate_keys = materialise(
        key_stats.filter("NOT leads OR rows > 1"), "simhash_surplus"
    )
    keyed_docs = docs.withColumn(key_col, row_key)
    duplicated_representatives = duplicate_keys.filter("leads").select(key_col)
    deduplicated = join_lookup(
        keyed_docs, duplicate_keys.select(key_col), [key_col], "anti", spread_by=id_col
    )
    if not duplicated_representatives.isEmpty():
        deduplicated = deduplicated.unionByName(
            keyed_docs.join(duplicated_representatives, key_col, "semi").dropDuplicates(
                [key_col]
            )
        )
    return deduplicated.drop(key_col)


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return each hash table's key as a signed bitmask. Fingerprints within ``max_distance`` match under some mask.

    Larger inputs use more, shorter blocks and therefore longer keys: at distance 4, 15 tables support up to
    21 million fingerprints, 35 up to 1.4 billion and 70 up to 34 billion.
    """
    if not 0 <= max_distance <= FINGERPRINT_BITS // 4:
        raise ValueError(
            f"the distance must be between 0 and {FINGERPRINT_BITS // 4} bits"
        )
    blocks_per_key = 2
    while num_fingerprints > EXPECTED_BUCKET_SIZE * 2 ** (
        FINGERPRINT_BITS * blocks_per_key / (blocks_per_key + max_distance)
    ):
        blocks_per_key += 1
    blocks = [
        sum(1 << int(bit) for bit in bits)
        for bits in np.array_split(
            np.arange(FINGERPRINT_BITS), blocks_per_key + max_distance
        )
    ]
    return (
        np.array(
            [sum(key_blocks) for key_blocks in combinations(blocks, blocks_per_key)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def close_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct bigint fingerprints in column ``node``.

    The edges yield the same connected components as the full set of pairs within ``max_distance``.
    """
    masks = block_masks(max_distance, fingerprints.count())
    bucketed = fingerprints.select(
        "node", F.posexplode(_bigint_array(masks)).alias("table", "mask")
    ).select("node", "table", F.col("node").bitwiseAND(F.col("mask")).alias("blocks"))
    bucket_sizes = (
        bucketed.groupBy("table", "blocks")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    members = join_lookup(
        bucketed,
        materialise(bucket_sizes, "simhash_buckets"),
        ["table", "blocks"],
        spread_by="node",
    )
    members = materialise(members, "simhash_members")
    is_small = F.col("size") <= MAX_JOIN_BUCKET_SIZE
    small_bucket_edges = _find_small_bucket_edges(
        members.filter(is_small), masks, max_distance
    )
    return small_bucket_edges.union(
        _find_large_bucket_edges(members.filter(~is_small), max_distance).distinct()
    )


def _compute_fingerprints(words: Words, shingle_words: int) -> np.ndarray:
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    first_word_indices = concat_ranges(
        lengths_to_offsets(words.counts)[:-1], shingle_counts
    )
    starts = words.offsets[first_word_indices] + 1
    stops = words.offsets[first_word_indices + np.repeat(widths, shingle_counts)]
    data = words.data.tobytes()
    shingles = (
        data[start:stop] for start, stop in zip(memoryview(starts), memoryview(stops))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(first_word_indices),
    )

    # Deriving bit counts from per-text byte histograms takes 8 passes instead of 64.
    bin_offsets = np.repeat(np.arange(len(shingle_counts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(shingle_counts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def _with_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """For each ``value`` and its fingerprint ``node``, add the minimum value in its component as ``leader``."""
    fingerprints = materialise(fingerprints, "simhash_prints")
    nodes = fingerprints.groupBy("node").agg(
        F.min("value").alias("value"), F.count("*").alias("copies")
    )
    nodes = materialise(nodes, "simhash_nodes")
    components = smallest_reachable(nodes, close_fingerprint_edges(nodes, max_distance))
    exact_matches = nodes.filter("copies > 1").select(
        "node", F.col("value").alias("smallest")
    )
    representatives = (
        components.select("node", "smallest")
        .union(exact_matches)
        .groupBy("node")
        .agg(F.min("smallest").alias("smallest"))
    )
    joined = join_lookup(
        fingerprints,
        materialise(representatives, "simhash_leaders"),
        ["node"],
        "left",
        spread_by="value",
    )
    return joined.select(
        "value", "node", F.coalesce("smallest", "value").alias("leader")
    )


def _bigint_array(values: Sequence[int]) -> Column:
    return F.array(*(F.lit(value).cast("long") for value in values))


def _find_small_bucket_edges(
    members: DataFrame, masks: Sequence[int], max_distance: int
) -> DataFrame:
    """Self-join small buckets to find near-duplicate pairs, emitting each only from the first table it collides in."""
    left, right = (
        members.select("table", "blocks", F.col("node").alias(endpoint))
        for endpoint in "ab"
    )
    differing_bits = F.col("a").bitwiseXOR(F.col("b"))
    mask_matches = F.transform(
        _bigint_array(masks), lambda mask: differing_bits.bitwiseAND(mask) == 0
    )
    return (
        left.join(right, ["table", "blocks"])
        .filter(
            (F.col("a") < F.col("b")) & (F.bit_count(differing_bits) <= max_distance)
        )
        .filter(F.array_position(mask_matches, True) == F.col("table") + 1)
        .select("a", "b")
    )


def _find_large_bucket_edges(members: DataFrame, max_distance: int) -> DataFrame:
    """Find spanning edges in large buckets. Each tile pair is a separate group that emits fewer edges than rows."""

    def build_spanning_forest(tile_pair: pa.Table) -> pa.Table:
        nodes = tile_pair["node"].to_numpy()
        in_second_tile = tile_pair["second"].to_numpy()
        left = np.flatnonzero(~in_second_tile)
        right = np.flatnonzero(in_second_tile) if in_second_tile.any() else left
        bits = nodes.view(np.uint64)
        union_find = UnionFind(len(nodes))
        for chunk in np.array_split(left, len(left) // 256 + 1):
            i, j = np.nonzero(
                np.bitwise_count(bits[chunk, None] ^ bits[right]) <= max_distance
            )
            union_find.link(chunk[i], right[j])
        is_non_root = union_find.roots != np.arange(len(nodes))
        return pa.table(
            {"a": nodes[union_find.roots[is_non_root]], "b": nodes[is_non_root]}
        )

    num_tiles = F.ceil(F.col("size") / TILE_SIZE)
    tiled = members.withColumn("own", F.pmod(F.xxhash64("node"), num_tiles))
    tile_pairs = tiled.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).select(
        "table",
        "blocks",
        F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high"),
        "node",
        (F.col("own") > F.col("other")).alias("second"),
    )
    return tile_pairs.groupBy("table", "blocks", "low", "high").applyInArrow(
        build_spanning_forest, "a bigint, b bigint"
    )

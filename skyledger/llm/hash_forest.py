"""A locality-sensitive hashing (LSH) forest over one shard of vectors (Bawa, Condie and Ganesan 2005).

Each tree hashes a vector to a bit string, one bit per random hyperplane, and is stored as a sorted array of those
hashes, so vectors that share a prefix form a contiguous range. A query descends to its longest prefix match in every
tree. All trees then ascend together, one bit at a time, until their ranges hold enough entries.

Hyperplane hashes depend on angles, not norms. Indexed vectors therefore get an extra coordinate that equalises their
norms, and queries get 0 there; a smaller angle then means a larger inner product (Neyshabur and Srebro 2015).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from skyledger.llm.arrays import concat_ranges
from skyledger.llm.vectors import rescale_vectors

HASH_BITS = 32
HASH_BATCH_SIZE = 1024


class HashForest:
    """An LSH index over the rows of ``vectors``, deterministic for the same vectors, ``trees`` and ``seed``."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int) -> None:
        self.trees, self.size = trees, len(vectors)
        self.planes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1] + 1, trees * HASH_BITS), np.float32
        )
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.square(scaled).sum(axis=1)
        self.row_hashes = self._hashes(
            scaled, np.sqrt(squared_norms.max() - squared_norms)
        )
        # Hashes are prefixed with their tree index, so concatenating the sorted per-tree arrays keeps them sorted.
        hashes_by_tree = np.ascontiguousarray(self.row_hashes.T)
        order = np.argsort(hashes_by_tree, axis=1)
        self.sorted_rows = order.ravel()
        self.sorted_hashes = np.take_along_axis(hashes_by_tree, order, axis=1).ravel()

    def candidates(self, queries: np.ndarray, min_entries: int) -> Iterator[np.ndarray]:
        """Yield each query's candidate rows from the deepest level with at least ``min_entries`` prefix matches."""
        hashes = self._query_hashes(queries)
        levels = self._longest_matches(hashes)
        starts = np.zeros_like(hashes)
        lengths = np.zeros_like(hashes)
        pending = np.arange(len(queries))
        while len(pending):
            starts[pending], lengths[pending] = self._prefix_ranges(
                hashes[pending], levels[pending]
            )
            pending = pending[
                (lengths[pending].sum(axis=1) < min_entries) & (levels[pending] > 0)
            ]
            levels[pending] -= 1
        for start, length in zip(starts, lengths):
            is_candidate = np.zeros(self.size, bool)
            is_candidate[self.sorted_rows[concat_ranges(start, length)]] = True
            yield np.flatnonzero(is_candidate)

    def entries_needed(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return, for each of ``rows``, the smallest ``min_entries`` that makes it a candidate for the query."""
        hashes = self._query_hashes(query[None])
        levels = _common_prefix_length(self.row_hashes[rows], hashes).max(axis=1)
        _, next_level_counts = self._prefix_ranges(
            hashes, np.minimum(levels + 1, HASH_BITS)
        )
        return np.where(levels < HASH_BITS, next_level_counts.sum(axis=1), 0) + 1

    def _hashes(self, vectors: np.ndarray, extra_coordinate: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([vectors, extra_coordinate]).astype(np.float32)
        batches = np.array_split(augmented, len(augmented) // HASH_BATCH_SIZE + 1)
        bits = np.concatenate(
            [np.packbits(batch @ self.planes > 0, axis=1) for batch in batches]
        )
        return bits.view(">u4") + (np.arange(self.trees) << HASH_BITS)

    def _query_hashes(self, queries: np.ndarray) -> np.ndarray:
        return self._hashes(rescale_vectors(queries), np.zeros(len(queries)))

    def _longest_matches(self, hashes: np.ndarray) -> np.ndarray:
        """Return each query's longest prefix match length in any tree, by checking its neighbours in sorted order."""
        positions = np.searchsorted(self.sorted_hashes, hashes)
        tree_offsets = np.arange(self.trees) * self.size
        neighbours = np.clip(
            [positions - 1, positions], tree_offsets, tree_offsets + self.size - 1
        )
        return _common_prefix_length(self.sorted_hashes[neighbours], hashes).max(
            axis=(0, 2)
        )

    def _prefix_ranges(
        self, hashes: np.ndarray, levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of the range matching the first ``levels`` bits in each tree."""
        suffix_bits = HASH_BITS - levels[:, None]
        prefixes = hashes >> suffix_bits
        starts = np.searchsorted(self.sorted_hashes, (prefixes << suffix_bits).T).T
        return (
            starts,
            np.searchsorted(self.sorted_hashes, ((prefixes + 1) << suffix_bits).T).T
            - starts,
        )


def _common_prefix_length(hashes: np.ndarray, other_hashes: np.ndarray) -> np.ndarray:
    return HASH_BITS - np.frexp(hashes ^ other_hashes)[1].astype(np.int64)

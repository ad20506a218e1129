"""Byte-pair encoding (BPE) as a tree reduction over a monoid.

BPE repeatedly merges the leftmost adjacent pair whose concatenation has the lowest rank. Two properties allow a
divide-and-conquer approach (Berglund and van der Merwe 2023): any contiguous slice of an encoding is the encoding
of its own bytes, and a token sequence is a valid encoding if every adjacent pair in it is one.

``join`` therefore re-encodes a window around the boundary between two encodings. If the two pairs that cross the
window's edges are valid encodings, then so are all adjacent pairs, which proves that the tokens outside are final.
Otherwise the window is expanded. Encodings form a monoid under ``join``, so halves can be encoded independently.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Callable, Hashable, Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from skyledger.llm.splitting import split_text

TokenIds = tuple[int, ...]

# Maximum entry count and key length for each of a codec's three caches.
MEMO_ENTRIES = 400_000
MAX_CACHE_KEY_LENGTH = 48
# Long pieces are split at a multiple of this, which aligns with token boundaries in runs of a repeated character.
ALIGNMENT = 64
DECODE_LEAF_IDS = 2048


class _BoundedCache(dict):
    """A cache that computes values on a miss, stores them only for short keys and is cleared when full."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key: Hashable) -> object:
        value = self.compute(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MEMO_ENTRIES:
                self.clear()
            self[key] = value
        return value


class BytePairCodec:
    """A BPE encoder and decoder. ``ranks`` maps each token's bytes to its id, and ``pattern`` pre-tokenises text."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"the vocabulary lacks {len(missing)} of the 256 single bytes"
            )
        self.ranks = dict(ranks)
        self.pattern = regex.compile(pattern)
        if self.pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._pieces = _BoundedCache(self._encode_piece)
        self._halves = _BoundedCache(self.encode_bytes)
        self._windows = _BoundedCache(self._encode_window)

    def __reduce__(self) -> tuple:
        return type(self), (self.ranks, self.pattern.pattern)

    @classmethod
    def from_rank_file(cls, path: str | Path, pattern: str) -> BytePairCodec:
        """Load a codec from a file with one base64 token and its rank per line."""
        lines = map(
            bytes.split, filter(bytes.strip, Path(path).read_bytes().splitlines())
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text to token ids. Each pattern match is encoded independently, with no special-token handling."""
        pieces = split_text(self.pattern, text)
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), np.intc)

    def encode_bytes(self, data: bytes) -> TokenIds:
        """Recursively encode each half of ``data``, down to single bytes, and join the results."""
        if len(data) < 2:
            return (self.ranks[data],) if data else ()
        middle = len(data) // (2 * ALIGNMENT) * ALIGNMENT or len(data) // 2
        return self.join(self._halves[data[:middle]], self._halves[data[middle:]])

    def join(self, left: TokenIds, right: TokenIds) -> TokenIds:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right:
            return left + right
        left_width = 1
        right_width = 1
        window_cache = self._windows
        while True:
            window = window_cache[left[-left_width:] + right[:right_width]]
            left_stable = (
                left_width >= len(left)
                or window_cache[edge_pair := (left[-left_width - 1], window[0])]
                == edge_pair
            )
            right_stable = (
                right_width >= len(right)
                or window_cache[edge_pair := (window[-1], right[right_width])]
                == edge_pair
            )
            if left_stable and right_stable:
                return left[:-left_width] + window + right[right_width:]
            if not left_stable:
                left_width *= 2
            if not right_stable:
                right_width *= 2

    def decode(self, ids: pa.Array) -> bytes:
        """Decode ``ids`` to bytes, looking up short sequences directly and recursively halving longer ones."""
        if len(ids) > DECODE_LEAF_IDS:
            return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])
        try:
            tokens = self._token_column.take(ids)
        except IndexError as error:
            raise ValueError("an id is not in the vocabulary") from error
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    @cached_property
    def _token_column(self) -> pa.Array:
        return pa.array(map(self.tokens.get, range(max(self.tokens) + 1)), pa.binary())

    def _encode_piece(self, piece: str) -> bytes:
        """Encode one match to packed ids. A match in the vocabulary is one token, even if no merges produce it."""
        data = piece.encode()
        token_id = self.ranks.get(data)
        return array(
            "i", self.encode_bytes(data) if token_id is None else (token_id,)
        ).tobytes()

    def _encode_window(self, window: TokenIds) -> TokenIds:
        """Re-encode the window's bytes using a linked list of segments and a min-heap of candidate merges."""
        data = b"".join(map(self.tokens.__getitem__, window))
        get_rank = self.ranks.get
        size = len(data)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        merge_heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(data[pos : pos + 2])) is not None
        ]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends[:size]) if end]
        )

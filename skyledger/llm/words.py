"""Word tokenization on ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.llm.arrays import to_binary_array, flatten_bytes, slices_by_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20
# Lowercases A-Z and maps all ASCII whitespace to spaces.
NORMALIZATION_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     "
)
SLICE_BYTES = 2 << 20


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


class Words(NamedTuple):
    """The ASCII-lowercased words of a batch of texts.

    ``data`` is a contiguous buffer of words, each prefixed with one space. Word i, including its space, is
    ``data[offsets[i]:offsets[i + 1]]``, and ``counts`` holds the word count of each text.
    """

    data: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray

    def as_arrow(self) -> pa.Array:
        """Return an Arrow array with one value per word, including its leading space."""
        return to_binary_array(self.data, self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array) -> Words:
    """Tokenize ``texts`` into words. Null texts produce no words."""
    data, offsets = flatten_bytes(texts)
    padded = np.insert(
        np.frombuffer(data.tobytes().translate(NORMALIZATION_TABLE), np.uint8),
        offsets[:-1],
        SPACE,
    )
    word_mask = padded != SPACE
    word_boundaries = np.flatnonzero(word_mask[1:] & ~word_mask[:-1])
    counts = np.diff(
        np.searchsorted(word_boundaries, offsets + np.arange(len(offsets)))
    )
    word_mask[word_boundaries] = True
    packed = padded[word_mask]
    return Words(
        packed, np.append(np.flatnonzero(packed == SPACE), len(packed)), counts
    )


def words_by_slice(texts: pa.Array) -> Iterator[tuple[slice, Words]]:
    """Tokenize ``texts`` in chunks of a few megabytes, never splitting a text across chunks."""
    for chunk in slices_by_size(np.diff(flatten_bytes(texts)[1]), SLICE_BYTES):
        yield chunk, split_words(texts[chunk])

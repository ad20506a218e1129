"""Byte-level byte-pair encoding (BPE) and decoding of text columns. See ``bpe_tree`` for the algorithm.

Both are narrow transformations, so there is no shuffle. The vocabulary is broadcast, and each worker reuses its
codec, including its cache of encoded subtrees, across tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.bpe_tree import BytePairCodec
from skyledger.llm.runtime import configure_workers

# Standard pre-tokenisation pattern for byte-level BPE: contractions, letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def encode_texts(
    docs_df: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    ids_col: str = "token_ids",
    decoded_col: str | None = None,
) -> DataFrame:
    """Add the token ids of each full text as ``ids_col`` and, optionally, their decoded bytes as ``decoded_col``.

    Null or empty text produces an empty list, and special tokens are encoded as ordinary text. Invalid UTF-8 is
    replaced with U+FFFD. All rows are preserved, and existing columns with the output names are overwritten.
    """
    configure_workers(docs_df.sparkSession)
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("ids array<int>, decoded binary")
    def encode(texts: pa.Array) -> pa.Array:
        ids = _encode_column(broadcast_codec.value, texts)
        decoded = (
            _decode_column(broadcast_codec.value, ids)
            if decoded_col
            else pa.nulls(len(ids), pa.binary())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    encoded = encode(F.col(text_col).cast("binary"))
    return docs_df.withColumns(
        {ids_col: encoded["ids"]}
        | ({decoded_col: encoded["decoded"]} if decoded_col else {})
    )


def decode_ids(
    docs_df: DataFrame,
    codec: BytePairCodec,
    ids_col: str = "token_ids",
    decoded_col: str = "decoded",
) -> DataFrame:
    """Decode each list of token ids to bytes in ``decoded_col``. The result may not be valid UTF-8.

    A null or empty list decodes to empty bytes, and a null or unknown id raises an error. All rows are preserved,
    and an existing column with the output name is overwritten.
    """
    configure_workers(docs_df.sparkSession)
    broadcast_codec = docs_df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode_column(broadcast_codec.value, ids)

    return docs_df.withColumn(decoded_col, decode(ids_col))


def _encode_column(codec: BytePairCodec, texts: pa.Array) -> pa.Array:
    encoded = [
        codec.encode((text.as_py() or b"").decode(errors="replace")) for text in texts
    ]
    offsets = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate([np.zeros(0, np.intc), *encoded])
    )


def _decode_column(codec: BytePairCodec, id_lists: pa.Array) -> pa.Array:
    return pa.array(
        [codec.decode(ids.values) if ids.is_valid else b"" for ids in id_lists],
        pa.binary(),
    )

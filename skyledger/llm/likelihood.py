"""Score texts by their marginal probability under a subword unigram model.

Pieces never span words, so a text's lattice is the concatenation of its word lattices and the forward algorithm is
needed only once per distinct word. The corpus vocabulary is therefore a Spark table of any size. Frequent words are
bounded in number and would be hot join keys, so they are broadcast; all other words are joined back to their texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import lengths_to_offsets
from skyledger.llm.lattice import END, PieceModel
from skyledger.llm.runtime import configure_workers
from skyledger.llm.words import words_by_slice
from skyledger.operators.reuse import materialise

SMOOTHING = 0.1
# A word is frequent if it makes up at least 1 / FREQUENT_WORDS of all tokens, or proportionally more if it is longer
# than MAX_WORD_BYTES. This caps the broadcast at FREQUENT_WORDS words, totalling at most 64 MiB.
FREQUENT_WORDS = 1 << 21
MAX_WORD_BYTES = 32
# Each task buffers word counts up to this many bytes, then merges them and flushes them to the shuffle.
MERGED_BYTES = 32 << 20
# Weight of the vocabulary's own scores, as an equivalent number of training pieces.
PRIOR_STRENGTH = 10_000.0

_SUM_COLUMNS = ("known", "base_score", "score")


def score_texts(
    docs: DataFrame,
    model: PieceModel,
    held_out: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    passes: int = 1,
) -> DataFrame:
    """Score each row of ``docs``, returning its id and the columns below.

    - ``held_out``: whether the row is excluded from training, with null treated as false;
    - ``n_tokens``: the number of words in the text (with A-Z lower-cased), plus one end token;
    - ``n_known``: how many of those occur in training texts, and ``train_tokens``: the total training token count;
    - ``base_score``: the text's baseline log10 probability, from smoothed whole-word counts;
    - ``score``: its log10 probability under ``model``, marginalised over all segmentations into pieces.

    The set of pieces is fixed, but their scores are first fitted to all training texts with ``passes`` iterations of
    expectation maximisation; 0 uses them as given. A null or empty text is just the end token. Duplicate rows each
    count in training and are scored separately, null ids are kept, and other columns are ignored.
    """
    configure_workers(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(text_col).alias("text"),
    )
    vocabulary = materialise(count_words(texts), "word_counts")
    totals = vocabulary.agg(
        F.sum("seen"), F.sum("trained"), F.count_if(F.col("trained") > 0)
    ).first()
    total_tokens, train_tokens, train_vocab_size = (total or 0 for total in totals)
    for _ in range(passes):
        model = model.updated(_expected_piece_counts(vocabulary, model), PRIOR_STRENGTH)

    word_scores = vocabulary.select(
        "word",
        "seen",
        (F.col("trained") > 0).cast("double").alias("known"),
        F.log10(
            (F.col("trained") + SMOOTHING)
            / (train_tokens + SMOOTHING * (train_vocab_size + 1))
        ).alias("base_score"),
        _log10_likelihood(vocabulary, model).alias("score"),
    )
    length_factor = F.greatest(F.length("word") / MAX_WORD_BYTES, F.lit(1.0))
    is_frequent = (F.col("seen") >= length_factor * total_tokens / FREQUENT_WORDS) | (
        F.length("word") == 0
    )
    frequent_sums = materialise(
        _sum_frequent_words(texts, word_scores.filter(is_frequent).toArrow()),
        "frequent_word_sums",
    )
    rare_scores = frequent_sums.select("row", F.explode("rare").alias("word")).join(
        word_scores.filter(~is_frequent), "word"
    )
    rare_sums = rare_scores.groupBy("row").agg(
        *(F.sum(_as_decimal(name)).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    )
    n_known, base_score, score = (
        F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)).cast("double")
        for name in _SUM_COLUMNS
    )
    return frequent_sums.join(rare_sums, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        n_known.cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Count each ``word`` in the ``text`` column, over all rows (``seen``) and rows not ``held_out`` (``trained``).

    Words are bytes with a leading space. The empty word is the end token.
    """

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
        sums = by_word.aggregate([("seen", "sum"), ("trained", "sum")])
        return sums.rename_columns(
            {"seen_sum": "seen", "trained_sum": "trained"}
        ).to_batches()

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.Table] = []
        for batch in batches:
            is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
            buffer.append(
                pa.table(
                    {
                        "word": [END],
                        "seen": [len(is_train)],
                        "trained": [int(is_train.sum())],
                    }
                )
            )
            for row_slice, words in words_by_slice(batch["text"]):
                encoded = words.as_arrow().dictionary_encode()
                codes = encoded.indices.to_numpy()
                distinct_words = encoded.dictionary.cast(pa.binary())
                train_counts = np.bincount(
                    codes[np.repeat(is_train[row_slice], words.counts)],
                    minlength=len(distinct_words),
                )
                buffer.append(
                    pa.table(
                        {
                            "word": distinct_words,
                            "seen": np.bincount(codes),
                            "trained": train_counts,
                        }
                    )
                )
            if sum(counts.nbytes for counts in buffer) >= MERGED_BYTES:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = texts.select("held_out", "text").mapInArrow(
        count_partition_words, "word binary, seen bigint, trained bigint"
    )
    # Counts are already aggregated per task. Repartitioning first avoids a redundant map-side aggregation.
    return (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in ("seen", "trained")))
    )


def _as_decimal(name: str) -> Column:
    """Cast the column to decimal so that its sum does not depend on row order."""
    return F.col(name).cast("decimal(28, 12)")


def _expected_piece_counts(vocabulary: DataFrame, model: PieceModel) -> np.ndarray:
    """Run the E-step over all training words. The driver collects one count per piece, regardless of corpus size."""
    broadcast_model = vocabulary.sparkSession.sparkContext.broadcast(model)

    def count_partition_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_model.value.pieces))
        for batch in batches:
            frequencies = batch["trained"].to_numpy()
            counts += broadcast_model.value.expected_counts(batch["word"], frequencies)
            counts[0] += frequencies[_is_end_token(batch["word"])].sum()
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts = (
        vocabulary.filter("trained > 0")
        .select("word", "trained")
        .mapInArrow(count_partition_pieces, "piece bigint, uses double")
    )
    totals = (
        partial_counts.groupBy("piece")
        .agg(F.sum(_as_decimal("uses")).cast("double").alias("uses"))
        .toArrow()
    )
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.pieces)
    )


def _is_end_token(words: pa.Array) -> np.ndarray:
    return pc.binary_length(words).to_numpy() == 0


def _log10_likelihood(vocabulary: DataFrame, model: PieceModel) -> Column:
    broadcast_model = vocabulary.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def log10_likelihood(words: pa.Array) -> pa.Array:
        log_probs = np.where(
            _is_end_token(words),
            broadcast_model.value.end_log_probability,
            broadcast_model.value.log_likelihoods(words),
        )
        return pa.array(log_probs / math.log(10))

    return log10_likelihood("word")


def _sum_frequent_words(texts: DataFrame, frequent_words: pa.Table) -> DataFrame:
    """Return each text's generated ``row`` id, its sums over frequent words and the end token, and its ``rare`` words."""
    metrics = np.array([frequent_words[name].to_numpy() for name in _SUM_COLUMNS])
    word_keys = frequent_words["word"].cast(pa.large_binary()).combine_chunks()
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast((word_keys, metrics))

    @F.arrow_udf(
        "n_tokens bigint, known double, base_score double, score double, rare array<binary>"
    )
    def sum_frequent(batch: pa.Array) -> pa.Array:
        lookup_keys, lookup_values = broadcast_lookup.value
        end_values = lookup_values[:, _is_end_token(lookup_keys)].sum(axis=1)
        results = []
        for _, words in words_by_slice(batch):
            tokens, text_ids, n_texts = (
                words.as_arrow(),
                words.text_numbers(),
                len(words.counts),
            )
            indices = pc.index_in(tokens, lookup_keys).fill_null(-1).to_numpy()
            is_rare = indices < 0
            matched_indices, matched_text_ids = indices[~is_rare], text_ids[~is_rare]
            sums = [
                np.bincount(matched_text_ids, values[matched_indices], n_texts)
                + end_value
                for values, end_value in zip(lookup_values, end_values)
            ]
            offsets = pa.array(
                lengths_to_offsets(np.bincount(text_ids[is_rare], minlength=n_texts)),
                pa.int32(),
            )
            rare_words = pa.ListArray.from_arrays(
                offsets, tokens.filter(is_rare).cast(pa.binary())
            )
            results.append(
                pa.StructArray.from_arrays(
                    [words.counts + 1, *sums, rare_words],
                    ["n_tokens", *_SUM_COLUMNS, "rare"],
                )
            )
        return pa.concat_arrays(results)

    text_sums = texts.select("id", "held_out", sum_frequent("text").alias("sums"))
    return text_sums.select(
        F.monotonically_increasing_id().alias("row"), "id", "held_out", "sums.*"
    )

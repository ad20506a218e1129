"""Language identification with a byte-level bidirectional recurrent network.

Each text's UTF-8 bytes are split into consecutive windows. The network classifies every byte using context from both
directions in its window, and the probabilities are averaged over the text. Training uses a bounded sample of windows.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm import gru
from skyledger.llm.arrays import flatten_bytes, concat_ranges
from skyledger.llm.runtime import configure_workers
from skyledger.llm.words import NORMALIZATION_TABLE

UNDETERMINED = "und"
WINDOW_BYTES = 64
# Inference batch size, small enough for the hidden states to stay in the CPU cache.
WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample holds at most ``max_documents`` times ``windows_per_document`` windows.

    ``max_documents`` is split equally among the languages. By default, the ``hidden`` units per direction and the
    training ``steps`` scale with the number of languages.
    """

    max_documents: int = 4000
    windows_per_document: int = 12
    hidden: int | None = None
    steps: int | None = None
    batch_size: int = 64
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels, in output order. ``network`` is None if there are no languages."""

    languages: tuple[str, ...]
    network: gru.Network | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes. Empty texts get zeros."""
        data, offsets = flatten_bytes(texts)
        data = _normalise_bytes(data)
        lengths = np.diff(offsets)
        window_counts = -(-lengths // WINDOW_BYTES)
        text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
        starts = offsets[text_ids] + WINDOW_BYTES * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )
        sums = np.zeros((len(window_counts), len(self.languages)))
        for batch_start in range(0, len(starts), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            symbols = _windows(data, starts[batch], offsets[text_ids[batch] + 1])
            np.add.at(
                sums,
                text_ids[batch],
                gru.predict_position_probs(self.network, symbols)
                .sum(axis=0, dtype=np.float64)
                .T,
            )
        return np.minimum(sums / np.maximum(lengths, 1)[:, None], 1.0)


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a language classifier on the labelled rows whose text contains a letter.

    Documents are sampled by text hash, so the model is deterministic regardless of partitioning and duplicate texts
    count once. If no rows qualify, the model predicts undetermined for every text.
    """
    sample = _sample_windows(docs, text_col, label_col, training).toArrow()
    if not sample.num_rows:
        return LanguageModel((), None)
    sample = sample.sort_by([("label", "ascending"), ("window", "ascending")])
    labels = sample["label"].combine_chunks().dictionary_encode()
    data, offsets = flatten_bytes(sample["window"].combine_chunks())
    network = gru.train(
        _windows(_normalise_bytes(data), offsets[:-1], offsets[1:]).T,
        labels.indices.to_numpy(),
        training.hidden or min(max(12, 8 + len(labels.dictionary)), 96),
        training.steps or min(max(200, 50 * len(labels.dictionary)), 5000),
        training.batch_size,
        training.rate,
        training.seed,
    )
    return LanguageModel(tuple(labels.dictionary.to_pylist()), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred``, and its probability as ``score``.

    Only the text column is read. Null texts and texts without letters get ``und`` with score 0. Ties go to the first
    language in code point order. All rows are kept, and existing columns with these two names are overwritten.
    """
    configure_workers(docs.sparkSession)
    language, score = _prediction_columns(model, text_col)
    return docs.withColumns({"lang_pred": language, "score": score})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float,
    languages: Collection[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Keep the rows that ``identify_languages`` assigns to one of ``languages`` with at least ``min_score``.

    Rows are unchanged. ``languages`` defaults to all of the model's languages. Undetermined texts are always dropped.
    """
    configure_workers(docs.sparkSession)
    language, score = _prediction_columns(model, text_col)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(language.isin(sorted(allowed_languages)) & (score >= min_score))


def _prediction_columns(model: LanguageModel, text_col: str) -> tuple[Column, Column]:
    if model.network is None:
        return F.lit(UNDETERMINED), F.lit(0.0)

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        probabilities = model.probabilities(texts)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False)
        label_ids = np.where(
            is_classifiable, probabilities.argmax(axis=1), len(model.languages)
        )
        labels = pa.array([*model.languages, UNDETERMINED]).take(label_ids)
        # Round because the last digits of float32 results can vary with a window's position in its batch.
        scores = np.where(is_classifiable, probabilities.max(axis=1).round(5), 0.0)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["language", "score"]
        )

    prediction = predict(text_col, _has_letter(text_col))
    return prediction["language"], prediction["score"]


def _has_letter(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def _normalise_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(NORMALIZATION_TABLE), np.uint8)


def _windows(data: np.ndarray, starts: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Return the windows of ``data`` at ``starts``, one per column, padded beyond their ``limits``."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < limits,
        data.take(positions, mode="clip").astype(np.intp),
        gru.PADDING,
    )


def _sample_windows(
    docs: DataFrame, text_col: str, label_col: str, training: TrainingConfig
) -> DataFrame:
    """Sample evenly spaced windows from the texts with the smallest hashes in each language."""
    labelled = docs.filter(F.col(label_col).isNotNull() & _has_letter(text_col)).select(
        F.col(label_col).cast("string").alias("label"),
        F.col(text_col).cast("binary").alias("bytes"),
        (
            F.shiftrightunsigned(F.xxhash64(F.lit(training.seed), text_col), 11)
            / 2.0**53
        ).alias("lot"),
    )
    label_counts = (
        labelled.groupBy("label")
        .agg(F.count_distinct("lot"))
        .take(training.max_documents + 1)
    )
    if len(label_counts) > training.max_documents:
        raise ValueError(
            f"{label_col} has more values than the sample has documents: {training.max_documents}"
        )
    quota = training.max_documents // max(1, len(label_counts))
    # Prefilter to texts likely to fall within the quota, so a large language shuffles no more data than the others.
    cutoffs = (
        F.when(F.col("label") == label, (2 * quota + 20) / n_texts)
        for label, n_texts in label_counts
    )
    candidates = labelled.filter(F.col("lot") <= F.coalesce(*cutoffs, F.lit(0.0)))

    n_windows = F.least(
        F.ceil(F.length("bytes") / WINDOW_BYTES), F.lit(training.windows_per_document)
    )
    stride = F.greatest(F.floor(F.length("bytes") / n_windows), F.lit(WINDOW_BYTES))
    windows = F.transform(
        F.sequence(F.lit(0), n_windows - 1),
        lambda index: F.substring(
            "bytes", (index * stride + 1).cast("int"), F.lit(WINDOW_BYTES)
        ),
    )
    rank = F.row_number().over(Window.partitionBy("label").orderBy("lot"))
    ranked = (
        candidates.select("label", "lot", windows.alias("windows"))
        .distinct()
        .withColumn("rank", rank)
    )
    return ranked.filter(F.col("rank") <= quota).select(
        "label", F.explode("windows").alias("window")
    )

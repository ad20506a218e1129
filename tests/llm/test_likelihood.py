"""Test lattice likelihoods against brute-force segmentation, and whole-word scores against reference SQL."""

import math
import random
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.llm import lattice, likelihood, settings
from skyledger.llm.lattice import END, PieceModel
from skyledger.llm.likelihood import score_texts
from skyledger.llm.queries import lattice_likelihood
from skyledger.llm.statements import WHOLE_WORD_SCORES
from tests.llm.corpus import frame, generate_text, run_reference_sql, split_words
from tests.support import in_order, sorted_rows

MODEL = PieceModel(
    {
        b" ": 3,
        b"k": 5,
        b"a": 9,
        b" k": 4,
        b"ka": 7,
        b" ka": 2,
        b"kaka": 1,
        b"ta": 6,
        "é".encode(): 2,
    }
)
WORDS = [b" kakaka", b" ka", b" taka", " éka?".encode(), b" zz", b"k"]


def enumerate_segmentations(
    word: bytes, model: PieceModel
) -> Iterator[tuple[float, list[bytes]]]:
    if not word:
        yield 1.0, []
    for piece, log_probability in zip(model.pieces, model.log_probabilities):
        if piece and word.startswith(piece):
            for probability, rest in enumerate_segmentations(word[len(piece) :], model):
                yield math.exp(log_probability) * probability, [piece, *rest]


def marginal_probability(word: bytes, model: PieceModel) -> float:
    return sum(probability for probability, _ in enumerate_segmentations(word, model))


def brute_force_expected_counts(frequencies: dict[bytes, int]) -> np.ndarray:
    counts = Counter()
    for word, frequency in frequencies.items():
        total = marginal_probability(word, MODEL)
        for probability, pieces in enumerate_segmentations(word, MODEL):
            for piece in pieces:
                counts[piece] += frequency * probability / total
    return np.array([counts[piece] for piece in MODEL.pieces], float)


def test_likelihood_sums_over_all_segmentations():
    expected = [math.log(marginal_probability(word, MODEL)) for word in WORDS]
    assert MODEL.log_likelihoods(pa.array(WORDS)) == pytest.approx(expected, rel=1e-12)


def test_expected_counts_weight_segmentations_by_posterior_probability():
    frequencies = np.arange(1, len(WORDS) + 1)
    expected = brute_force_expected_counts(dict(zip(WORDS, frequencies)))
    assert MODEL.expected_counts(pa.array(WORDS), frequencies) == pytest.approx(
        expected
    )


def test_long_word_does_not_underflow():
    [actual] = MODEL.log_likelihoods(pa.array([b"z" * 20_000]))
    assert actual == pytest.approx(20_000 * math.log(marginal_probability(b"z", MODEL)))


@pytest.mark.parametrize("stretch", [1, 5, 7])
def test_chunking_words_preserves_all_segmentations(monkeypatch, stretch):
    monkeypatch.setattr(lattice, "STRETCH_BYTES", stretch)
    monkeypatch.setattr(lattice, "POSITIONS_PER_PASS", 15)
    model = PieceModel(dict(zip(MODEL.pieces, np.exp(MODEL.log_probabilities))))
    rng = random.Random(stretch)
    random_words = (
        " " + "".join(rng.choices(["ka", "ka", "ta", "é", "z"], k=size % 8))
        for size in range(30)
    )
    words = list(dict.fromkeys([*WORDS, b"z" * 40, *map(str.encode, random_words)]))
    frequencies = np.arange(1, len(words) + 1)
    expected_log_likelihoods = [
        math.log(marginal_probability(word, MODEL)) for word in words
    ]
    assert model.log_likelihoods(pa.array(words)) == pytest.approx(
        expected_log_likelihoods, rel=1e-12
    )
    counts = brute_force_expected_counts(dict(zip(words, frequencies)))
    assert model.expected_counts(pa.array(words), frequencies) == pytest.approx(counts)


def test_expected_piece_lengths_sum_to_length_of_megabyte_word():
    word = b"kakata" * 170_000
    counts = MODEL.expected_counts(pa.array([word]), np.ones(1))
    assert counts @ list(map(len, MODEL.pieces)) == pytest.approx(len(word))


def test_from_sentencepiece_builds_distribution_over_lowercase_pieces():
    model = PieceModel.from_sentencepiece(
        settings.resolve_tokenizer_path(settings.PIECE_VOCABULARY)
    )
    assert np.exp(model.log_probabilities).sum() == pytest.approx(1)
    assert b" the" in model.pieces and b" The" not in model.pieces
    common_score, rare_score = model.log_likelihoods(pa.array([b" there", b" qxzjv"]))
    assert common_score > rare_score + 10


@pytest.mark.parametrize(
    "frequent_words", [1, 100], ids=["all joined", "some broadcast"]
)
def test_scores_texts_with_model_fitted_on_training_rows(
    spark, monkeypatch, frequent_words
):
    monkeypatch.setattr(likelihood, "FREQUENT_WORDS", frequent_words)
    rows = (
        [(n, generate_text(n, 20)) for n in range(12)]
        + [(1, "KA  ka\nÉ")] * 2
        + [(None, "ta"), (20, None), (21, "")]
    )
    training_texts = [text for id_, text in rows if id_ is None or id_ % 4]
    counts = brute_force_expected_counts(
        Counter(b" " + word for text in training_texts for word in split_words(text))
    )
    counts[MODEL.pieces.index(END)] = len(training_texts)
    trained_model = MODEL.updated(counts, likelihood.PRIOR_STRENGTH)

    def score(text: str | None) -> float:
        words_score = sum(
            math.log10(marginal_probability(b" " + word, trained_model))
            for word in split_words(text)
        )
        return words_score + trained_model.end_log_probability / math.log(10)

    actual = sorted_rows(
        score_texts(frame(spark, "documents", rows), MODEL, F.col("doc_id") % 4 == 0),
        "doc_id",
        "score",
    )
    assert actual == [
        (id_, pytest.approx(value))
        for id_, value in in_order((id_, score(text)) for id_, text in rows)
    ]


def test_counts_and_base_scores_match_reference_sql(spark, corpus_dir, monkeypatch):
    monkeypatch.setattr(likelihood, "FREQUENT_WORDS", 2000)
    expected = run_reference_sql(WHOLE_WORD_SCORES, corpus_dir)
    result = lattice_likelihood(spark, corpus_dir).toArrow()
    assert sorted_rows(result, *expected.column_names) == [
        pytest.approx(row, rel=1e-10) for row in sorted_rows(expected)
    ]
    assert all(-math.inf < score < 0 for score in result["score"].to_pylist())


def test_unseen_text_in_training_language_scores_higher_than_reversed_text(spark):
    unseen = generate_text("unseen", 200)
    docs_df = frame(
        spark,
        "documents",
        [(n, generate_text(n, 500)) for n in range(40)]
        + [(-1, unseen), (-2, unseen[::-1])],
    )
    model = PieceModel.from_sentencepiece(
        settings.resolve_tokenizer_path(settings.PIECE_VOCABULARY)
    )
    (_, reversed_score), (_, original_score) = sorted_rows(
        score_texts(docs_df, model, F.col("doc_id") < 0), "doc_id", "score"
    )[:2]
    assert original_score > 0.8 * reversed_score

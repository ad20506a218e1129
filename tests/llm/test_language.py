"""Test GRU backpropagation against numerical gradients, and language identification accuracy on held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyledger.llm import gru
from skyledger.llm.language import (
    TrainingConfig,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from skyledger.llm.queries import language_predictions
from tests.llm.corpus import SYLLABLES, frame, generate_text
from tests.support import sorted_rows

FAST_TRAINING = TrainingConfig(max_documents=30, steps=60)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 100, language), language)
        for language in SYLLABLES
        for n in range(30)
    ]
    return frame(
        spark,
        "documents",
        rows + rows[:5] + [(1, None, "none"), (2, "123", "digits"), (3, "unlabelled")],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, training=FAST_TRAINING)


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(weights.astype(float) for weights in gru.init_network(3, 2, rng))
    )
    symbols = np.array([[1, 2], [2, 2], [3, gru.PADDING], [1, gru.PADDING]])
    labels = np.array([0, 1])
    _, gradients = gru.loss_and_gradients(network, symbols, labels)
    for name, gradient in gradients._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        perturbed_networks = (
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            gru.loss_and_gradients(net, symbols, labels)[0]
            for net in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_predictions_use_bidirectional_context():
    network = gru.init_network(4, 2, np.random.default_rng(1))
    middle_probs = gru.predict_position_probs(
        network, np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]])
    )[1, 0]
    assert len(set(middle_probs)) == 3


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    ground_truth = pq.read_table(f"{sample_dir}/documents.parquet").to_pandas()
    joined = (
        language_predictions(spark, sample_dir)
        .toPandas()
        .merge(ground_truth, on="doc_id", validate="1:1")
    )
    assert joined.held_out.tolist() == [
        zlib.crc32(str(id_).encode()) % 4 == 2 for id_ in joined.doc_id
    ]
    assert len(joined) == len(ground_truth) and joined.score.between(0, 1).all()
    assert (joined.lang_pred == joined.lang)[joined.held_out].mean() >= 0.98


def test_training_is_invariant_to_partitioning_and_duplicates(labelled, model):
    retrained = train_language_model(
        labelled.distinct().repartition(3), training=FAST_TRAINING
    )
    assert model.languages == retrained.languages == tuple(SYLLABLES)
    assert all(map(np.array_equal, model.network, retrained.network))


def test_long_text_is_scored_without_truncation(model):
    prefix = generate_text(1, 30_000, "ka")
    suffix = generate_text(2, 40_000, "zh")
    [probabilities] = model.probabilities(pa.array([prefix + suffix]))
    prefix_fraction = len(prefix) / len((prefix + suffix).encode())
    assert probabilities == pytest.approx(
        [prefix_fraction, 0, 1 - prefix_fraction], abs=0.03
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀"),
        *[(4, generate_text("new", 20, "sv").upper(), "ka")] * 2,
        (None, "жако"),
    ]
    docs_df = frame(spark, "documents", rows)
    actual = sorted_rows(
        identify_languages(docs_df, model).selectExpr(
            "doc_id", "lang_pred", "score > 0"
        )
    )
    assert actual == [
        (None, "zh", True),
        *((id_, "und", False) for id_ in (1, 2, 3)),
        *[(4, "sv", True)] * 2,
    ]
    filtered_df = filter_by_language(docs_df, model, 0.4, ["sv", "ka"])
    assert (
        filtered_df.columns == docs_df.columns
        and sorted_rows(filtered_df, "doc_id", "score") == [(4, "extra")] * 2
    )
    assert filter_by_language(docs_df, model, 1.1).isEmpty()


def test_model_trained_without_labels_predicts_undetermined(spark, empty_corpus):
    docs_df = frame(spark, "documents", [(1, "words")])
    model = train_language_model(docs_df)
    assert sorted_rows(identify_languages(docs_df, model), "lang_pred", "score") == [
        ("und", 0)
    ]
    assert (
        filter_by_language(docs_df, model, 0).isEmpty()
        and language_predictions(spark, empty_corpus).isEmpty()
    )

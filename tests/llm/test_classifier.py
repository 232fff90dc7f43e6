"""Tests for the quality classifier's held-out accuracy and calibration."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendlab.llm.classifier import (
    TrainingConfig,
    fit_classifier,
    filter_accepted,
    with_scores,
)
from spendlab.llm.network import Network, fit_temperature
from spendlab.llm.word_vectors import WordVectors
from spendlab.llm.words import Words
from spendlab.sources.tables import inline_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_clashing_columns,
    words_of,
)

SMALL_TRAINING_CONFIG = TrainingConfig(spellings=1 << 10, max_examples=150)
QUALITY = {n: int(n % 5 != 0) for n in range(400)}
ROWS = [
    *((n, (prose if label else junk)(n, 30 + n)) for n, label in QUALITY.items()),
    *[(1, prose(1, 31))] * 200,
    *((None, text, None, None) for text in EDGE_CASE_TEXTS),
    *((-1, None), (-2, prose(1, 60_000)), (-3, f"{prose(1, 500)} {junk(1, 60_000)}")),
]
LABELS = [
    *list(QUALITY.items())[:200],
    (2, 1),
    (3, 0),
    (4, None),
    (None, 1),
    (-1, 1),
    (999, 0),
]


def fit(spark, docs, labels=LABELS):
    labels_df = with_clashing_columns(
        inline_table(spark, labels, "doc_id long, quality int")
    )
    return fit_classifier(docs, labels_df, SMALL_TRAINING_CONFIG)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS)


@pytest.fixture(scope="module")
def classifier(spark, docs):
    return fit(spark, docs)


@pytest.fixture(scope="module")
def scored(docs, classifier):
    return with_scores(docs, classifier).collect()


def test_classifies_unlabelled_documents_using_full_text(scored):
    expected = {n: label for n, label in QUALITY.items() if n >= 200} | {-2: 1, -3: 0}
    predicted = {
        row.doc_id: int(row.score >= 0.5) for row in scored if row.doc_id in expected
    }
    assert predicted == expected


def test_all_rows_are_scored_and_blank_texts_score_zero(scored):
    assert len(scored) == len(ROWS)
    assert all(0 <= row.score <= 1 for row in scored)
    assert all((row.score > 0) == bool(words_of(row.text)) for row in scored)


def test_filter_returns_accepted_rows_unchanged(docs, classifier, scored):
    accepted = filter_accepted(docs, classifier).collect()
    assert Counter(r.doc_id for r in accepted) == Counter(
        r.doc_id for r in scored if r.score >= 0.5
    )
    assert set(accepted) <= set(docs.collect())


def test_model_is_independent_of_partitioning(spark, docs, classifier):
    texts = pa.array([row[1] for row in ROWS[:50]])
    retrained = fit(spark, docs.repartition(5, "text"), LABELS[::-1])
    np.testing.assert_allclose(
        retrained.scores(texts), classifier.scores(texts), rtol=1e-9
    )


def test_empty_training_set_gives_neutral_scores(spark):
    empty_df = documents(spark, [])
    classifier = fit(spark, empty_df, [])
    assert classifier.scores(pa.array([prose(1), junk(1), ""])).tolist() == [
        0.5,
        0.5,
        0,
    ]
    assert with_scores(empty_df, classifier).collect() == []


def test_words_with_same_context_have_similar_vectors(spark):
    texts = ["red cat sleeps", "red dog sleeps", "old stone sinks"]
    vectors = WordVectors.learn(
        documents(spark, enumerate(texts)), 256, 1 << 10, seed=1
    )
    cat, dog, stone = vectors.pool(Words(pa.array(["cat", "dog", "stone"])))[:, 256:]
    assert cat @ dog > 0.7 > 0.3 > abs(cat @ stone)


def test_hidden_layer_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (inputs.prod(axis=1) > 0).astype(float)
    network = Network.fit(inputs[:2000], labels[:2000], hidden=16, seed=1)
    assert (
        np.mean((network.probabilities(inputs[2000:]) >= 0.5) == labels[2000:]) > 0.95
    )


def test_single_class_training_predicts_smoothed_prior():
    network = Network.fit(np.eye(8), np.ones(8), hidden=4, seed=1)
    assert network.probabilities(np.eye(8)) == pytest.approx(0.9)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)

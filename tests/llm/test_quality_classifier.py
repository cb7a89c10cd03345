"""Tests for the byte-level quality classifier: gradients, full-text coverage and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import TEXT_SCHEMA, generate_words, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from wardlight.llm import queries
from wardlight.llm.quality_classifier import (
    ByteNetwork,
    NetworkConfig,
    TrainingConfig,
    fit_classifier,
    score_documents,
)
from wardlight.llm.tables import LABELS
from wardlight.llm.texts import Texts

SMALL_NETWORK_CONFIG = NetworkConfig(
    chunk_bytes=16, overlap=4, embedding=3, filter_bytes=3, filters=4, hidden=3
)


def make_random_network(config):
    network = ByteNetwork(config)
    rng = np.random.default_rng(1)
    network.weights = {
        name: 0.3 * rng.standard_normal(values.shape)
        for name, values in network.weights.items()
    }
    return network


def test_gradients_match_finite_differences():
    network = make_random_network(SMALL_NETWORK_CONFIG)
    labels = np.array([1, 0, 1, 0])
    texts = Texts.of(
        pa.array(["", "short", "a text of several chunks, with é in it", "ab" * 30])
    )

    def compute_loss():
        return -np.log(np.abs(network.probabilities(texts) - 1 + labels)).mean()

    for name, gradient in network.gradients(texts, labels).items():
        step = 1e-7 * np.random.default_rng(2).standard_normal(gradient.shape)
        baseline_loss = compute_loss()
        network.weights[name] += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name
        network.weights[name] -= step


def test_every_byte_affects_score():
    network = make_random_network(NetworkConfig(chunk_bytes=16, overlap=4))
    mutated_texts = [
        "a" * position + "#" + "a" * (60 - position) for position in range(61)
    ]
    baseline_score, *mutated_scores = network.probabilities(
        Texts.of(pa.array(["a" * 61, *mutated_texts]))
    )
    assert all(abs(score - baseline_score) > 1e-9 for score in mutated_scores)


def test_accuracy_on_held_out_documents(spark, medium_data):
    rows = (
        queries.quality_classifier(spark, medium_data)
        .join(LABELS.read(spark, medium_data), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )


def test_training_sample_is_bounded_and_has_full_texts_with_consistent_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(
        ByteNetwork,
        "fit",
        lambda self, texts, labels, training: sorted(zip(texts.sizes, labels)),
    )
    rows = [
        (1, "x" * 900),
        (2, "xx"),
        (2, "xx"),
        (3, None),
        (4, "4"),
        (5, "5"),
        (6, "6"),
        (None, "n"),
    ]
    documents_df = create_df(spark, rows, TEXT_SCHEMA)
    labels_df = create_df(
        spark,
        [(1, 1), (2, 1), (2, 1), (3, 0), (4, 0), (4, 1), (5, None), (6, 7), (None, 1)],
        LABELS.schema,
    )
    documents_df = with_conflicting_columns(documents_df)
    labels_df = with_conflicting_columns(labels_df)
    assert fit_classifier(documents_df, labels_df, TrainingConfig(max_bytes=100)) == [
        (0, 0),
        (2, 1),
    ]
    assert (
        len(fit_classifier(documents_df, labels_df, TrainingConfig(max_documents=1)))
        == 1
    )


def test_scores_null_empty_long_and_duplicate_texts_with_conflicting_columns(spark):
    long_text = " ".join(generate_words(random.Random(0), 300_000))
    df = with_conflicting_columns(
        create_df(
            spark,
            [(None, None), (1, ""), (2, "same"), (2, "same"), (3, long_text)],
            TEXT_SCHEMA,
        )
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            score_documents(df, make_random_network(NetworkConfig())).select(
                "doc_id", "score"
            )
        )
    ]
    assert scores[0] == pytest.approx(scores[1]) and scores[2] == pytest.approx(
        scores[3]
    )
    assert all(0 < score < 1 for score in scores)


def test_handles_empty_input(spark):
    empty_df = create_df(spark, [], TEXT_SCHEMA)
    untrained_model = fit_classifier(empty_df, create_df(spark, [], LABELS.schema))
    assert score_documents(empty_df, untrained_model).collect() == []
    assert untrained_model.probabilities(Texts.of(pa.array(["anything"]))).tolist() == [
        0.5
    ]

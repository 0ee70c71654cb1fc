"""Tests for the quality classifier's held-out accuracy, calibration and word vectors."""

import random

import numpy as np
import pyarrow as pa

from bondrecon.llm import queries
from bondrecon.llm.quality_classifier.classifier import train_quality_classifier
from bondrecon.llm.quality_classifier.network import fit_network
from bondrecon.llm.quality_classifier.word_vectors import (
    DIMENSIONS,
    learn_context_vectors,
    pool_features,
)
from bondrecon.llm.tables import read_corpus_table
from tests.llm import corpora
from tests.llm.corpora import make_corpus_df

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir).filter("held_out")
    rows = scores_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= 0.9
        )


def test_probabilities_are_calibrated_on_noisy_xor_labels():
    rng = np.random.default_rng(0)
    features = rng.choice([-1.0, 1.0], (6000, 2))
    true_probs = np.where(features[:, 0] == features[:, 1], 0.8, 0.3)
    network = fit_network(features, (rng.random(6000) < true_probs).astype(int))
    assert np.abs(network.probabilities(features) - true_probs).max() < 0.05


def test_words_with_same_context_get_similar_vectors_regardless_of_partitioning(spark):
    rows = list(
        enumerate(["we eat figs daily", "we eat plums daily", "an old tram stops"] * 5)
    )
    vectors = learn_context_vectors(make_corpus_df(spark, rows, partitions=1))
    assert np.array_equal(
        vectors, learn_context_vectors(make_corpus_df(spark, rows, partitions=4))
    )
    figs, plums, tram = pool_features(pa.array(["figs", "plums", "tram"]), vectors)[
        :, :DIMENSIONS
    ]
    assert figs @ plums > 0.99 > 0.5 > figs @ tram


def test_handles_edge_case_rows_and_labels(spark):
    rows = [*enumerate(corpora.EDGE_CASE_TEXTS), (None, "a"), (3, "x")]
    rows.append((9, corpora.prose(random.Random(1), 100_000)))
    labels = [(0, 0), (1, None), (3, 1), (3, 1), (4, 7), (9, 1), (None, 0), (99, 0)]
    docs = corpora.with_colliding_columns(
        make_corpus_df(spark, rows), "score", "quality"
    )
    classifier = train_quality_classifier(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    actual = classifier.score(docs).collect()
    scores = {row.text: row.score for row in actual}
    assert len(actual) == len(rows)
    assert all(0 <= row.score == scores[row.text] <= 1 for row in actual)
    assert scores[None] == scores[""] < 0.5 < scores["x"]
    corpora.assert_colliding_columns_preserved(actual)


def test_accepts_all_documents_when_trained_without_labels(spark):
    classifier = train_quality_classifier(
        make_corpus_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert classifier.score(make_corpus_df(spark, [(1, "a")])).first()[2:] == (0.5, 1)
    assert classifier.score(make_corpus_df(spark, [])).collect() == []

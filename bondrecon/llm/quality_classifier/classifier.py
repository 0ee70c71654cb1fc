"""Train the quality classifier on a corpus and use it to score documents."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from bondrecon.llm.quality_classifier.network import Network, fit_network
from bondrecon.llm.quality_classifier.word_vectors import (
    NUM_FEATURES,
    learn_context_vectors,
    pool_features,
)
from bondrecon.llm.support import frames
from bondrecon.llm.support.words import to_binary_array

MAX_LABELLED_ROWS = 20_000
THRESHOLD = 0.5


@dataclass(frozen=True)
class QualityClassifier:
    """A trained classifier that uses only text features; see ``train_quality_classifier``."""

    context_vectors: Broadcast
    network: Network

    def probability(self, text: Column) -> Column:
        """Return the calibrated probability that a full text, of any length, has quality 1.

        Null and empty texts get the same score as a text with no words.
        """
        score_fn = partial(
            _score_batch, context_vectors=self.context_vectors, network=self.network
        )
        return frames.apply_text_udf(score_fn, "score double", text=text)["score"]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score`` and ``predicted`` (1 if ``score >= THRESHOLD``, otherwise 0)."""
        scored_df = docs.withColumn("score", self.probability(col("text")))
        return scored_df.withColumn(
            "predicted", (col("score") >= THRESHOLD).cast("int")
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    seed: int = 0,
) -> QualityClassifier:
    """Learn word vectors from all ``docs`` and fit a network on those with a ``quality`` label.

    The network is fitted on a deterministic sample of at most ``max_labelled_rows`` examples. Labels
    other than 0 and 1, null ids and labels with no matching document are ignored, and examples are
    deduplicated. With no examples, every text scores 0.5 and is therefore accepted.
    """
    context_vectors = docs.sparkSession.sparkContext.broadcast(
        learn_context_vectors(docs)
    )
    sort_hash = xxhash64(lit(seed), "doc_id")
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi").distinct()
    sampled_labels = valid_labels.orderBy(sort_hash, "doc_id", "quality").limit(
        max_labelled_rows
    )

    labelled_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    featurize_fn = partial(_featurize_batch, context_vectors=context_vectors)
    features = frames.apply_text_udf(featurize_fn, "features binary", text=col("text"))[
        "features"
    ]
    examples = labelled_df.select(
        sort_hash.alias("draw"), "quality", features.alias("features")
    ).distinct()
    rows = examples.orderBy(*examples.columns).limit(max_labelled_rows).collect()

    inputs = np.frombuffer(b"".join(row.features for row in rows), np.float32)
    targets = np.array([row.quality for row in rows])
    network = fit_network(inputs.reshape(-1, NUM_FEATURES), targets, seed)
    return QualityClassifier(context_vectors, network)


def _featurize_batch(
    batch: pa.RecordBatch, context_vectors: Broadcast
) -> frames.Columns:
    features = pool_features(batch["text"], context_vectors.value).astype(np.float32)
    return {
        "features": to_binary_array(
            features.ravel(), np.arange(len(batch) + 1) * NUM_FEATURES
        )
    }


def _score_batch(
    batch: pa.RecordBatch, context_vectors: Broadcast, network: Network
) -> frames.Columns:
    """Score a batch, rounding because floating-point error in matrix products varies by batch size."""
    return {
        "score": network.probabilities(
            pool_features(batch["text"], context_vectors.value)
        ).round(9)
    }

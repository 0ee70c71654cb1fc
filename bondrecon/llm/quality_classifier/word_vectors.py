"""Word embeddings by random indexing (Kanerva et al., 2000), pooled into document features.

Every word has a sparse random *index vector* derived from its hash. Its *context vector* is the
sum of the index vectors of its neighbours throughout the corpus. Words are hashed into a fixed
number of rows, so the embedding table has the same size for any corpus. The sums are integers, so
the result does not depend on how the corpus is partitioned.

A word's embedding concatenates its centred context vector and the index vector of its word shape:
the character classes at its start, middle and end. The shape provides a signal for rare words.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from bondrecon.llm.support import arrays, frames
from bondrecon.llm.support.words import (
    TokenizedBatch,
    to_binary_array,
    concat_text_bytes,
)
from bondrecon.session import get_shuffle_partitions

EMBEDDING_ROWS = 1 << 15
DIMENSIONS = 64
NUM_FEATURES = 2 * DIMENSIONS + 3

_SIGNS = (1, -1, 1, -1)
_STRIPES = 64
_WORD_BATCH_SIZE = 1 << 12

# Remaining punctuation gets its own class. All other bytes, such as those of accented letters,
# default to the first class.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                i
                for i, chars in enumerate((*_CHAR_CLASSES, string.punctuation))
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_SHAPE_GRID = (len(_CHAR_CLASSES) + 1,) * 3


def learn_context_vectors(docs: DataFrame) -> np.ndarray:
    """Learn ``EMBEDDING_ROWS`` unit context vectors from the full corpus. Unused rows are zero."""
    schema = "stripe long, sums binary"
    num_salts = get_shuffle_partitions(docs.sparkSession) // _STRIPES + 1
    partials = frames.map_batches(docs.select("text"), _sum_neighbours, schema)
    salted = partials.withColumn("lane", spark_partition_id() % num_salts).groupBy(
        "stripe", "lane"
    )
    stripes = (
        salted.applyInArrow(_merge_stripe_sums, schema)
        .groupBy("stripe")
        .applyInArrow(_merge_stripe_sums, schema)
    )

    sums = np.zeros((_STRIPES, EMBEDDING_ROWS * DIMENSIONS // _STRIPES), np.float32)
    for stripe, values in frames.stage(stripes).toLocalIterator():
        sums[stripe] = np.frombuffer(values, np.int64)
    sums = sums.reshape(EMBEDDING_ROWS, DIMENSIONS)
    mean_direction = _l2_normalize(sums.sum(axis=0))
    sums -= np.outer(sums @ mean_direction, mean_direction)
    return _l2_normalize(sums)


def pool_features(texts: pa.Array, context_vectors: np.ndarray) -> np.ndarray:
    """Return ``NUM_FEATURES`` features per text, all zero for a text with no words.

    The features are the mean embedding of all its words, the L2 norm of the mean context vector,
    the mean cosine similarity of consecutive words, and the scaled log word count.
    """
    words = TokenizedBatch.split(texts)
    rows = (words.hashes() % EMBEDDING_ROWS).view(np.int64)
    shapes = _word_shapes(words)
    shape_vectors = _index_vectors(np.arange(np.prod(_SHAPE_GRID)))
    features = np.zeros((len(texts), NUM_FEATURES))
    for pooled, offset, count in zip(
        features, words.text_offsets.tolist(), words.counts().tolist()
    ):
        end = offset + count
        for start in range(offset, end, _WORD_BATCH_SIZE):
            vectors = context_vectors.take(
                rows[start : min(start + _WORD_BATCH_SIZE + 1, end)], 0
            )
            pooled[:DIMENSIONS] += vectors[:_WORD_BATCH_SIZE].sum(axis=0)
            pooled[-2] += np.einsum("ij,ij", vectors[1:], vectors[:-1])
        shape_counts = np.bincount(shapes[offset:end], minlength=len(shape_vectors))
        pooled[DIMENSIONS:-3] = shape_counts @ shape_vectors
    features /= np.maximum(words.counts(), 1)[:, None]
    features[:, -3] = np.linalg.norm(features[:, :DIMENSIONS], axis=1)
    features[:, -1] = np.log1p(words.counts()) / 10
    return features


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)


def _index_entries(hashes: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the dimension and sign of each non-zero entry of the index vectors."""
    bits = arrays.mix64(hashes + 1)
    for i, sign in enumerate(_SIGNS):
        yield ((bits >> 16 * i) % DIMENSIONS).view(np.int64), sign


def _index_vectors(keys: np.ndarray) -> np.ndarray:
    vectors = np.zeros((len(keys), DIMENSIONS))
    for dimension, sign in _index_entries(keys):
        vectors[np.arange(len(keys)), dimension] += sign
    return vectors


def _word_shapes(words: TokenizedBatch) -> np.ndarray:
    first = words.offsets[:-1]
    last = words.offsets[1:] - 2
    classes = [
        _BYTE_TO_CHAR_CLASS[words.data[pos]]
        for pos in (first, (first + last) // 2, last)
    ]
    return np.ravel_multi_index(classes, _SHAPE_GRID)


def _sum_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[frames.Columns]:
    sums = np.zeros(EMBEDDING_ROWS * DIMENSIONS, np.int64)
    for batch in frames.rebatch_by_text_size(batches):
        words = TokenizedBatch.split(batch["text"])
        hashes = words.hashes()
        bigram_starts = words.window_starts(2)
        left = hashes[bigram_starts]
        right = hashes[bigram_starts + 1]
        for word_hashes, neighbour_hashes in ((left, right), (right, left)):
            row_starts = (word_hashes % EMBEDDING_ROWS * DIMENSIONS).view(np.int64)
            for dimension, sign in _index_entries(neighbour_hashes):
                np.add.at(sums, row_starts + dimension, sign)
    if sums.any():
        bounds = np.arange(_STRIPES + 1) * (len(sums) // _STRIPES)
        yield {"stripe": np.arange(_STRIPES), "sums": to_binary_array(sums, bounds)}


def _merge_stripe_sums(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partials = (
        concat_text_bytes(batch["sums"])[0].view(np.int64).reshape(len(batch), -1)
        for batch in batches
    )
    sums = sum(partial.sum(axis=0) for partial in partials)
    yield pa.record_batch({"stripe": [key[0].as_py()], "sums": [sums.tobytes()]})

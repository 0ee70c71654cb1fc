"""A smoothed n-gram language model with counts stored in a log-frequency Bloom filter.

A text is tokenized into ASCII-lowercased words followed by an end token, which also serves as the
context of the first word. Smoothing is interpolated absolute discounting with a discount ``D``
below one, so singleton n-grams keep some probability mass. The filter stores the count ``c`` of
every n-gram and, for each context, the number ``t`` of distinct tokens that follow it::

    P(w)     = (max(c(w) - D, 0) + D * V / (V + 1)) / N
    P(w | h) = (max(c(h w) - D, 0) + D * t(h) * P(w | shorter h)) / c(h)

where ``N`` is the number of training tokens and ``V`` is the vocabulary size. Out-of-vocabulary
words share one extra vocabulary entry. For the few hot (skewed) contexts, ``t`` is summed across
all segments and stored outside the filter.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from bondrecon.llm.language_model import askers, bloom, counting, sharded
from bondrecon.llm.language_model.layout import FilterKeys, SegmentLayout
from bondrecon.llm.support import arrays, frames
from bondrecon.llm.support.frames import Columns
from bondrecon.llm.support.packets import Records, choose_bucket_count
from bondrecon.llm.support.words import LOWERCASE_TABLE, TokenizedBatch

ORDER = 3
DISCOUNT = 0.75
MAX_BROADCAST_BYTES = 192 << 20

_END_TOKEN_HASH = np.uint64(arrays.GOLDEN_RATIO_64)
_TYPICAL_TOKEN_BYTES = 6

# A context is hot above this fraction of a segment's tokens. Hot contexts are detected by sampling
# both texts and their n-grams at 1 / _SAMPLE_STEP. Sampling only affects partitioning; every n-gram
# is still counted.
_HOT_CONTEXT_FRACTION = 1 / 8
_SAMPLE_STEP = 32

# Completed segments also use disk, so each pass builds only this fraction of the previous pass's
# segment count.
_PASS_SIZE_RATIO = 0.8
_RESPONSE_PASSES = 2

_SCORES_SCHEMA = "n_tokens long, score double"
_KEYED_SCORES_SCHEMA = f"{frames.TEXT_KEY}, {_SCORES_SCHEMA}"

# One row per batch of texts: text keys, token counts and dictionary-encoded tokens.
_BATCH_SCHEMA = (
    "row_id binary, row_digest binary, counts binary, vocabulary binary, ids binary"
)


@dataclass(frozen=True)
class ModelStats:
    """A model's ``order``, training token count (``tokens``) and vocabulary size (``kinds``)."""

    order: int
    tokens: int
    kinds: int


@dataclass(frozen=True)
class NgramModel:
    """A trained model; see ``train_ngram_model``."""

    shape: ModelStats
    counts: bloom.CountFilter
    layout: SegmentLayout
    crowd_followers: np.ndarray
    known_scores: DataFrame | None = None  # keyed by ``text_key``

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add ``n_tokens`` and ``score``, the log10 probability of each full ``text``.

        Existing columns with these names are replaced. A null or empty text is scored as just the
        end token, identical texts get identical scores, and an untrained model scores every text 0.

        Scores computed during training are reused if they cover every row. Otherwise the filter is
        broadcast if it fits in ``max_broadcast_bytes``. A larger filter stays sharded and the keys
        are shuffled to its segments. All three strategies produce the same scores.
        """
        if self._has_scored(docs):
            return frames.join_results(docs, self.known_scores, **frames.text_key())
        scorer = _Scorer(self.shape, self.layout, self.crowd_followers)
        if self.counts.size_bytes <= max_broadcast_bytes:
            bits = docs.sparkSession.sparkContext.broadcast(self.counts.collect())
            score_fn = partial(_score_by_probing, bits=bits, scorer=scorer)
            return frames.with_struct_fields(
                docs, frames.apply_text_udf(score_fn, _SCORES_SCHEMA, text=docs["text"])
            )
        return frames.join_results(
            docs, self._score_sharded(docs, scorer), **frames.text_key()
        )

    def _has_scored(self, docs: DataFrame) -> bool:
        if self.known_scores is None:
            return False
        keys = docs.select(*frames.named(frames.text_key()))
        return keys.join(self.known_scores, keys.columns, "anti").isEmpty()

    def _score_sharded(self, docs: DataFrame, scorer: "_Scorer") -> DataFrame:
        """Score against the sharded filter and return one row per ``text_key``."""
        num_passes = self.shape.order + 1
        score_fn = partial(_score_from_levels, scorer=scorer)
        with _tokenize_batches(docs) as batches:
            batches_with_levels = sharded.fetch_levels(
                self.counts,
                batches,
                lambda row: scorer.probes(_Tokens.unpack(row)).keys(),
                num_passes,
            )
            scores = frames.stage(
                frames.map_rows(batches_with_levels, score_fn, _KEYED_SCORES_SCHEMA)
            )
        return scores.dropDuplicates(list(frames.text_key()))


def train_ngram_model(
    docs: DataFrame, order: int = ORDER, held_out: DataFrame | None = None
) -> NgramModel:
    """Count the n-grams up to ``order`` in every row's ``text``, including duplicate rows.

    Each filter segment is sized to its contents, so the error rate has the same bound for any
    corpus. Segments are built in multiple passes, with only one pass's n-grams on disk at a time.

    To score the training corpus, pass its remaining rows as ``held_out``, even if that DataFrame is
    empty. Held-out rows are not counted. Each segment is then probed for both DataFrames as soon as
    it is built, which avoids a second shuffle of all n-grams in ``score``. Both need a ``doc_id``.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = docs.select("text")
    estimated_tokens = F.sum(
        zeroifnull(octet_length("text")) / _TYPICAL_TOKEN_BYTES + 1
    )
    layout = _plan_layout(texts, order, texts.agg(estimated_tokens).first()[0] or 0)
    if held_out is None:
        with _tokenize_batches(texts.withColumn("doc_id", lit(0))) as training:
            return _build_model(
                _build_all_segments(order, layout, training), order, layout
            )

    with _tokenize_batches(docs) as training, _tokenize_batches(
        held_out, apart=True
    ) as held_out_batches:
        batches = training.union(held_out_batches)
        response_router = askers.WayHome.of(counting.RESPONSE_PACKETS, batches.count())
        segments_df = _build_all_segments(
            order, layout, training, held_out_batches, response_router
        )
        model = _build_model(segments_df, order, layout)
        score_fn = partial(
            _score_from_responses,
            scorer=_Scorer(model.shape, layout, model.crowd_followers),
        )
        responses = segments_df.select(inline("answers"))
        pass_dfs = response_router.deliver(
            batches, responses, score_fn, _KEYED_SCORES_SCHEMA, _RESPONSE_PASSES
        )
        scores = reduce(DataFrame.union, map(frames.stage, pass_dfs))
    return replace(model, known_scores=scores.dropDuplicates(list(frames.text_key())))


@dataclass(frozen=True)
class _Tokens:
    vocabulary: np.ndarray  # hashes of the distinct tokens
    ids: np.ndarray
    counts: np.ndarray  # token count per text

    @staticmethod
    def of(texts: pa.Array) -> "_Tokens":
        words = TokenizedBatch.split(texts, LOWERCASE_TABLE)
        hashes = np.insert(words.hashes(), words.text_offsets[1:], _END_TOKEN_HASH)
        encoded = pa.array(hashes).dictionary_encode()
        return _Tokens(
            encoded.dictionary.to_numpy(),
            encoded.indices.to_numpy(),
            words.counts() + 1,
        )

    @staticmethod
    def unpack(row: Columns) -> "_Tokens":
        """Deserialize the tokens in a ``_BATCH_SCHEMA`` row."""
        vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        return _Tokens(
            vocabulary, _unpack_ids(row["ids"]), np.frombuffer(row["counts"], np.int64)
        )

    def ngrams(self, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each order from 1, yield the key and context key of the n-gram ending at each token,
        and a mask of the n-grams that do not cross a text boundary."""
        keys = contexts = self.vocabulary.take(self.ids)
        suffix_hashes = keys >> 32 | 1
        in_bounds = np.ones(len(keys), bool)
        for n in range(1, order + 1):
            if n > 1:
                contexts = arrays.mix64(np.roll(keys, 1))
                keys = contexts + suffix_hashes
            if n > 2:
                in_bounds = np.roll(in_bounds, 1)
                in_bounds[arrays.lengths_to_offsets(self.counts)[:-1]] = False
            yield keys, contexts, in_bounds


@dataclass(frozen=True)
class _ProbeKeys:
    """The Bloom filter keys for each token position in a batch of texts."""

    counts: np.ndarray  # token count per text
    words: np.ndarray  # one key per vocabulary entry
    ids: np.ndarray
    longer: list[
        tuple[FilterKeys, np.ndarray]
    ]  # keys and in-bounds mask for each order above 1

    def keys(self) -> np.ndarray:
        """Return every key that scoring may look up, including duplicates."""
        key_arrays = (
            key[in_bounds]
            for keys, in_bounds in self.longer
            for key in (keys.ngrams, keys.contexts)
        )
        return np.concatenate([self.words, *key_arrays])


@dataclass(frozen=True)
class _Scorer:
    """The model state needed for scoring, excluding the Bloom filter."""

    shape: ModelStats
    layout: SegmentLayout
    crowd_followers: np.ndarray

    def probes(self, tokens: _Tokens) -> _ProbeKeys:
        orders = islice(tokens.ngrams(self.shape.order), 1, None)
        higher_order_keys = [
            (self.layout.keys(keys, contexts), in_bounds)
            for keys, contexts, in_bounds in orders
        ]
        return _ProbeKeys(
            tokens.counts,
            self.layout.word_keys(tokens.vocabulary),
            tokens.ids,
            higher_order_keys,
        )

    def score(self, probes: _ProbeKeys, lookup: bloom.Lookup) -> Columns:
        """Run ``interpolate`` with lookups deduplicated and sorted by filter block."""

        def masked_lookup(mask: np.ndarray, keys: np.ndarray) -> np.ndarray:
            estimates = np.zeros(len(keys))
            indices = np.flatnonzero(mask)
            indices = indices[bloom.block_order(keys[indices])]
            run_starts, run_lengths = arrays.runs(keys[indices])
            estimates[indices] = np.repeat(
                lookup(keys[indices[run_starts]]), run_lengths
            )
            return estimates

        return self.interpolate(probes, masked_lookup)

    def interpolate(
        self,
        probes: _ProbeKeys,
        masked_lookup: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Columns:
        """Interpolate probabilities across orders. An n-gram is probed only if its prefix and suffix
        are present, and its count is capped by theirs, which removes most false positives.
        """
        stats = self.shape
        hot_followers = np.append(self.crowd_followers, 0)
        count = masked_lookup(np.ones(len(probes.words), bool), probes.words)
        pseudocount = DISCOUNT * stats.kinds / (stats.kinds + 1) if stats.kinds else 1
        probability = (np.maximum(count - DISCOUNT, 0) + pseudocount) / max(
            stats.tokens, 1
        )
        count = count.take(probes.ids)
        probability = probability.take(probes.ids)
        for keys, in_bounds in probes.longer:
            context_count = np.roll(count, 1) * in_bounds
            followers = masked_lookup(
                (context_count > 0) & (keys.crowd < 0), keys.contexts
            )
            followers = np.minimum(
                followers + hot_followers.take(keys.crowd), context_count
            )
            max_count = np.minimum(count, context_count) * (followers > 0)
            count = np.minimum(masked_lookup(max_count > 0, keys.ngrams), max_count)
            smoothed_count = (
                np.maximum(count - DISCOUNT, 0) + DISCOUNT * followers * probability
            )
            np.divide(
                smoothed_count, context_count, out=probability, where=followers > 0
            )
        log_probs = np.log10(np.minimum(probability, 1))
        return {
            "n_tokens": probes.counts,
            "score": arrays.sums(log_probs, probes.counts),
        }


def _tokenize_batches(
    docs: DataFrame, apart: bool = False
) -> AbstractContextManager[DataFrame]:
    """Tokenize the texts once into ``_BATCH_SCHEMA`` rows; see ``askers.numbered``."""
    keyed_df = docs.select(*frames.named(frames.text_key()), "text")
    return askers.numbered(
        frames.map_texts(keyed_df, _pack_batch, _BATCH_SCHEMA), apart
    )


def _build_all_segments(
    order: int,
    layout: SegmentLayout,
    training: DataFrame,
    held_out: DataFrame | None = None,
    home: askers.WayHome | None = None,
) -> DataFrame:
    """Build all filter segments in multiple passes; see ``counting.build_segments``."""
    extract_ngrams = partial(_extract_segment_ngrams, order=order, layout=layout)
    pass_dfs = (
        counting.build_segments(part, layout, extract_ngrams, training, held_out, home)
        for part in bloom.split_segments(layout.segments, order, _PASS_SIZE_RATIO)
    )
    with askers.limit_rows_per_file(training.sparkSession):
        return reduce(DataFrame.union, map(frames.stage, pass_dfs))


def _build_model(
    segments_df: DataFrame, order: int, layout: SegmentLayout
) -> NgramModel:
    num_tokens, vocab_size = segments_df.agg(
        *(zeroifnull(F.sum(name)) for name in ("tokens", "kinds"))
    ).first()
    totals = segments_df.select(explode("followers")).groupBy("key").agg(F.sum("value"))
    followers = np.zeros(len(layout.crowded), np.int64)
    for hot_index, total in totals.collect():
        followers[hot_index] = total
    count_filter = bloom.CountFilter(
        layout.segments, segments_df.select("segment", "bits").dropna()
    )
    return NgramModel(
        ModelStats(order, num_tokens, vocab_size),
        count_filter,
        layout,
        bloom.quantise_counts(followers),
    )


def _plan_layout(texts: DataFrame, order: int, expected_tokens: float) -> SegmentLayout:
    num_segments = choose_bucket_count(expected_tokens)
    hot_contexts = []
    if num_segments > 1:
        sample_df = texts.filter(pmod(xxhash64("text"), _SAMPLE_STEP) == 0)
        sample_fn = partial(_sample_contexts, order=order, step=_SAMPLE_STEP)
        context_counts = (
            frames.map_texts(sample_df, sample_fn, "context long")
            .groupBy("context")
            .count()
        )
        threshold = (
            _HOT_CONTEXT_FRACTION * expected_tokens / num_segments / _SAMPLE_STEP**2
        )
        hot_contexts = sorted(
            row.context
            for row in context_counts.filter(col("count") > threshold).collect()
        )
    return SegmentLayout(num_segments, np.array(hot_contexts, np.int64).view(np.uint64))


def _extract_ngrams(batch: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys and context keys of all n-grams up to ``order``."""
    keys, contexts, in_bounds = map(
        np.concatenate, zip(*_Tokens.of(batch["text"]).ngrams(order))
    )
    return keys[in_bounds], contexts[in_bounds]


def _sample_contexts(batch: pa.RecordBatch, order: int, step: int) -> Columns:
    keys, contexts = _extract_ngrams(batch, order)
    distinct_indices = np.sort(bloom.rank_keys(arrays.mix64(keys))[0])
    higher_order_indices = distinct_indices[
        keys[distinct_indices] != contexts[distinct_indices]
    ]
    return {"context": contexts[higher_order_indices].view(np.int64)[::step]}


def _extract_segment_ngrams(
    row: Columns, part: range, order: int, layout: SegmentLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a ``_BATCH_SCHEMA`` row's n-gram keys, context keys and counts for segments in ``part``."""
    tokens, matches = _Tokens.unpack(row), []
    unigrams = (tokens.vocabulary, tokens.vocabulary, np.bincount(tokens.ids))
    for keys, contexts, counts in (unigrams, *islice(tokens.ngrams(order), 1, None)):
        indices = np.flatnonzero(
            np.logical_and(layout.in_part(keys, contexts, part), counts)
        )
        matches.append(
            (keys.take(indices), contexts.take(indices), counts.take(indices))
        )
    return tuple(map(np.concatenate, zip(*matches)))


def _score_by_probing(
    batch: pa.RecordBatch, bits: Broadcast, scorer: _Scorer
) -> Columns:
    return scorer.score(scorer.probes(_Tokens.of(batch["text"])), bits.value.look_up)


def _pack_batch(batch: pa.RecordBatch) -> Columns:
    tokens = _Tokens.of(batch["text"])
    fields = {
        "row_id": batch["row_id"],
        "row_digest": batch["row_digest"],
        "counts": tokens.counts,
        "vocabulary": tokens.vocabulary,
    }
    return askers.pack_row(fields) | {"ids": [_pack_ids(tokens.ids)]}


def _pack_ids(ids: np.ndarray) -> bytes:
    """Compress ids assigned in order of first occurrence, encoding each first occurrence as 0."""
    is_first = np.diff(np.maximum.accumulate(ids), prepend=-1) > 0
    codes = np.where(is_first, 0, ids + 1).astype("<u4")
    return zstandard.compress(codes.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack_ids(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    codes = byte_planes[0].astype(np.int32)
    for byte_index in np.flatnonzero(byte_planes[1:].max(axis=1)) + 1:
        codes |= byte_planes[byte_index].astype(np.int32) << 8 * int(byte_index)
    first_indices = np.flatnonzero(codes == 0)
    codes[first_indices] = np.arange(1, len(first_indices) + 1)
    return np.subtract(codes, 1, dtype=np.int64)


def _score_from_levels(row: Columns, scorer: _Scorer) -> Columns:
    probes = scorer.probes(_Tokens.unpack(row))
    scores = scorer.score(probes, sharded.build_lookup(probes.keys(), row["levels"]))
    return askers.unpack_text_keys(row) | scores


def _score_from_responses(row: Columns, answers: Records, scorer: _Scorer) -> Columns:
    """Score a batch by replacing each key with its index into the returned estimates."""
    probes = scorer.probes(_Tokens.unpack(row))
    estimates = counting.unpack_estimates(answers)
    # N-grams that cross a text boundary are never requested or read, so any requested key works as
    # a placeholder.
    requested_keys = [probes.words]
    requested_keys += (
        np.where(in_bounds, keys.ngrams, probes.words[0])
        for keys, in_bounds in probes.longer
    )
    ranks = bloom.rank_keys(np.concatenate(requested_keys))[1]
    word_indices, *ngram_indices = np.split(
        ranks, np.cumsum(list(map(len, requested_keys)))[:-1]
    )
    higher_order_keys = [
        (FilterKeys(indices, indices + len(estimates) // 2, keys.crowd), in_bounds)
        for indices, (keys, in_bounds) in zip(ngram_indices, probes.longer)
    ]
    indexed_probes = replace(probes, words=word_indices, longer=higher_order_keys)
    scores = scorer.interpolate(
        indexed_probes, lambda mask, indices: estimates.take(indices) * mask
    )
    return askers.unpack_text_keys(row) | scores

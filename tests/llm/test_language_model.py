"""Tests for the Bloom filter, the n-gram model it stores, and the exact unigram baseline."""

import random
from collections import Counter
from math import log10
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from bondrecon.llm import queries
from bondrecon.llm.language_model import askers, bloom, ngrams, sharded
from bondrecon.llm.language_model.layout import SegmentLayout
from bondrecon.llm.language_model.ngrams import train_ngram_model
from bondrecon.llm.language_model.unigrams import score_unigrams
from bondrecon.storage.scratch import get_shared_dir
from tests.llm import corpora
from tests.llm.corpora import make_corpus_df

TRAINING_ROWS = corpora.generate_repetitive_rows(1)
LONG_TEXT = corpora.prose(random.Random(3), 30_000)
ROWS = [
    *corpora.generate_repetitive_rows(2),
    (1, "W1É w2é"),
    (1, "W1É w2é"),
    (None, "w1é"),
    (2, LONG_TEXT),
]


def tokens(text):
    return [*corpora.words(corpora.lower(text)), None]


def ngrams_ending_at_each_token(text):
    padded = [None, *tokens(text)]
    for end in range(2, len(padded) + 1):
        yield [tuple(padded[end - n : end]) for n in (1, 2, 3) if n <= end]


def compute_exact_scores(texts):
    """Compute reference scores by applying the model's formula to exact n-gram counts."""
    ngrams_per_token = (
        grams
        for _, text in TRAINING_ROWS
        for grams in ngrams_ending_at_each_token(text)
    )
    counts = Counter(gram for grams in ngrams_per_token for gram in grams)
    context_totals = Counter()
    distinct_successors = Counter(gram[:-1] for gram in counts)
    for gram, count in counts.items():
        context_totals[gram[:-1]] += count

    def probability(*grams):
        prob = 1 / (distinct_successors[()] + 1)
        for gram in (gram for gram in grams if context_totals[gram[:-1]]):
            weight = (
                max(counts[gram] - 0.75, 0)
                + 0.75 * distinct_successors[gram[:-1]] * prob
            )
            prob = weight / context_totals[gram[:-1]]
        return prob

    return [
        sum(log10(probability(*grams)) for grams in ngrams_ending_at_each_token(text))
        for text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    return train_ngram_model(make_corpus_df(spark, TRAINING_ROWS))


def test_bloom_filter_has_bounded_count_error_and_few_false_positives():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.minimum(rng.zipf(1.8, len(keys)), 10**9)
    num_blocks = bloom.blocks_for(bloom.bits_to_set(counts))
    bits = np.zeros(num_blocks * bloom.BLOCK_BYTES, np.uint8)
    bloom.insert(bits, bloom.block_of(keys, num_blocks), keys, counts)

    ratios = bloom.probe(bits, bloom.block_of(keys, num_blocks), keys) / counts
    assert ratios.min() > 0.8
    assert np.mean(ratios > 1.25) < 0.08
    assert (
        np.mean(
            bloom.probe(bits, bloom.block_of(absent_keys, num_blocks), absent_keys) > 0
        )
        < 0.01
    )


def test_scores_approximate_exact_count_scores(spark, model):
    docs = corpora.with_colliding_columns(
        make_corpus_df(spark, ROWS + TRAINING_ROWS), "score"
    )
    actual = model.score(docs).collect()
    assert len(actual) == len(ROWS + TRAINING_ROWS)
    for row, exact_score in zip(
        actual, compute_exact_scores([row.text for row in actual])
    ):
        assert row.n_tokens == len(tokens(row.text))
        assert row.score == pytest.approx(exact_score, abs=0.15 * row.n_tokens + 1)
    corpora.assert_colliding_columns_preserved(actual)


@pytest.mark.parametrize(
    ("order", "unseen"), [(1, "a b z"), (2, "a c b"), (3, "a b e")]
)
def test_ngram_seen_once_scores_higher_than_unseen_ngram(spark, order, unseen):
    trained_model = train_ngram_model(
        make_corpus_df(spark, [(1, "a b c"), (2, "d b e")]), order
    )
    actual = trained_model.score(
        make_corpus_df(spark, [(1, "a b c"), (2, unseen)])
    ).collect()
    scores = {row.text: row.score for row in actual}
    assert scores["a b c"] > scores[unseen] + 0.1


def test_sharded_scoring_matches_broadcast_scoring(spark, model):
    docs = make_corpus_df(spark, ROWS)
    sharded_df = model.score(docs, max_broadcast_bytes=0)
    assert Counter(sharded_df.collect()) == Counter(model.score(docs).collect())


def test_sharded_scoring_handles_multiple_batches_colliding_columns_and_empty_input(
    spark, model, tiny_buckets
):
    docs = corpora.with_colliding_columns(
        make_corpus_df(spark, ROWS * 2), "score", "asker", "levels"
    )
    actual, expected = (model.score(docs, limit).collect() for limit in (0, 2**30))
    columns = sorted(expected[0].asDict())
    assert Counter(tuple(row[name] for name in columns) for row in actual) == Counter(
        tuple(row[name] for name in columns) for row in expected
    )
    assert model.score(make_corpus_df(spark, []), max_broadcast_bytes=0).collect() == []


def test_levels_fetched_across_segments_match_local_probe(spark, tiny_buckets):
    rng, num_segments = np.random.default_rng(1), 23
    keys = rng.integers(0, 2**64, 4000, np.uint64)
    num_blocks = num_segments * bloom.SEGMENT_BLOCKS
    bits = np.zeros((num_segments, bloom.SEGMENT_BYTES), np.uint8)
    bloom.insert(
        bits.ravel(),
        bloom.block_of(keys, num_blocks),
        keys,
        rng.integers(0, 50, len(keys)),
    )
    bits[[0, 7, 8]] = 0
    nonempty_segments = np.flatnonzero(bits.any(axis=1))
    table = pa.table(
        {
            "segment": nonempty_segments,
            "bits": [row.tobytes() for row in bits[nonempty_segments]],
        }
    )
    count_filter = bloom.CountFilter(num_segments, spark.createDataFrame(table))

    keys_by_request = [
        rng.choice(keys, size) for size in (1, 20_000, *rng.integers(1, 300, 48))
    ]
    requests_df = spark.createDataFrame(
        enumerate(map(bytes, keys_by_request)), "asker long, wanted binary"
    )
    actual = sharded.fetch_levels(
        count_filter,
        requests_df,
        lambda row: np.frombuffer(row["wanted"], np.uint64),
        turns=2,
    ).collect()
    assert sorted(row.asker for row in actual) == list(range(len(keys_by_request)))
    for row in actual:
        request_keys = keys_by_request[row.asker]
        expected = bloom.probe(
            bits.ravel(), bloom.block_of(request_keys, num_blocks), request_keys
        )
        assert np.array_equal(
            sharded.build_lookup(request_keys, row.levels)(request_keys), expected
        )


def forbid_count_filter_collect(monkeypatch):
    def fail(*_):
        pytest.fail("the finished filter was collected, or keys were sent to it")

    monkeypatch.setattr(sharded, "fetch_levels", fail)
    monkeypatch.setattr(bloom.CountFilter, "collect", fail)


@pytest.mark.parametrize(
    ("order", "training"), [(3, TRAINING_ROWS), (1, TRAINING_ROWS), (4, ROWS), (3, [])]
)
def test_scoring_during_training_produces_same_filter_and_scores(
    spark, request, monkeypatch, order, training
):
    if training is TRAINING_ROWS:
        request.getfixturevalue("tiny_buckets")
        monkeypatch.setattr(ngrams, "_SAMPLE_STEP", 2)
    docs = make_corpus_df(spark, training + ROWS)
    reference_model = train_ngram_model(
        make_corpus_df(spark, training).select("text"), order
    )
    expected = Counter(reference_model.score(docs).collect())

    forbid_count_filter_collect(monkeypatch)
    trained_model = train_ngram_model(
        make_corpus_df(spark, training), order, held_out=make_corpus_df(spark, ROWS)
    )
    assert trained_model.shape == reference_model.shape
    assert sorted(trained_model.counts.table.collect()) == sorted(
        reference_model.counts.table.collect()
    )
    assert Counter(trained_model.score(docs).collect()) == expected


def test_model_with_precomputed_scores_still_scores_new_texts(spark, model):
    trained_model = train_ngram_model(
        make_corpus_df(spark, TRAINING_ROWS), held_out=make_corpus_df(spark, [])
    )
    docs = make_corpus_df(spark, TRAINING_ROWS + ROWS)
    expected = Counter(model.score(docs).collect())
    assert Counter(trained_model.score(docs).collect()) == expected
    assert (
        Counter(trained_model.score(docs, max_broadcast_bytes=0).collect()) == expected
    )


def test_query_sends_ngrams_to_filter_only_once(spark, tmp_path, monkeypatch):
    make_corpus_df(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    forbid_count_filter_collect(monkeypatch)
    actual = queries.language_model_scores(spark, str(tmp_path)).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in actual) == Counter(
        (doc_id, len(tokens(text))) for doc_id, text in ROWS
    )
    assert all(row.score < 0 for row in actual)


def test_rank_keys_distinguishes_keys_differing_only_in_low_bits():
    keys = np.array([2**63 + 1, 5, 2**63, 4, 2**63 + 1, 5, 2**64 - 1], np.uint64)
    first_indexes, ranks = bloom.rank_keys(keys)
    assert (first_indexes.tolist(), ranks.tolist()) == (
        [3, 1, 2, 0, 6],
        [3, 1, 2, 0, 3, 1, 4],
    )


def test_layout_finds_all_hot_contexts_and_assigns_each_ngram_to_one_partition():
    rng = np.random.default_rng(2)
    hot_contexts = np.unique(
        [*rng.integers(-(2**63), 2**63, 300), -2, -1, 0, 1, 3]
    ).view(np.uint64)
    contexts = np.concatenate(
        [hot_contexts, hot_contexts + 1, rng.integers(0, 2**64, 5000, np.uint64)]
    )
    hashes = contexts + rng.integers(0, 3, len(contexts), np.uint64)
    layout = SegmentLayout(23, hot_contexts)
    hot_indexes = {value: n for n, value in enumerate(hot_contexts.tolist())}
    keys = layout.keys(hashes, contexts)
    assert keys.crowd.tolist() == [
        hot_indexes.get(value, -1) for value in contexts.tolist()
    ]
    partitions = bloom.split_segments(23, 4, taper=0.8)
    assert [segment for partition in partitions for segment in partition] == list(
        range(23)
    )
    for partition in partitions:
        expected = np.isin(bloom.segment_of(keys.ngrams, 23), partition)
        assert np.array_equal(layout.in_part(hashes, contexts, partition), expected)


def test_counts_do_not_depend_on_batches_or_buckets(spark, model, tiny_buckets):
    retrained_model = train_ngram_model(
        make_corpus_df(spark, TRAINING_ROWS, partitions=5)
    )
    assert retrained_model.shape == model.shape
    docs = make_corpus_df(spark, TRAINING_ROWS)
    totals = [
        sum(row.score for row in lm.score(docs).collect())
        for lm in (model, retrained_model)
    ]
    assert totals[0] == pytest.approx(totals[1], rel=0.01)


def test_scratch_usage_is_close_to_filter_size_after_training_and_scoring(spark):
    scratch_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_paths = set(scratch_dir.iterdir())

    def measure_scratch_bytes():
        files = (
            file
            for path in set(scratch_dir.iterdir()) - existing_paths
            for file in path.rglob("part-*")
        )
        return sum(file.stat().st_size for file in files)

    docs = make_corpus_df(
        spark, [(n, " ".join(f"w{n}x{k}" for k in range(1000))) for n in range(100)]
    )
    trained_model = train_ngram_model(docs)
    assert trained_model.shape.kinds == 100_001
    assert 0 < measure_scratch_bytes() < 1.2 * trained_model.counts.size_bytes
    scored_df = trained_model.score(docs, max_broadcast_bytes=0)
    assert measure_scratch_bytes() < 1.5 * trained_model.counts.size_bytes
    assert Counter(scored_df.collect()) == Counter(trained_model.score(docs).collect())


def test_hot_context_is_spread_across_segments_without_changing_scores(
    spark, request, monkeypatch
):
    rows = [(n, " ".join(f"of the w{n}x{pos}" for pos in range(40))) for n in range(50)]
    docs = make_corpus_df(spark, [*rows, (50, "the end of the w1x1 the"), (51, None)])
    expected = Counter(
        train_ngram_model(make_corpus_df(spark, rows)).score(docs).collect()
    )

    request.getfixturevalue("tiny_buckets")
    monkeypatch.setattr(ngrams, "_SAMPLE_STEP", 2)
    balanced_model = train_ngram_model(make_corpus_df(spark, rows))
    assert Counter(balanced_model.score(docs).collect()) == expected
    assert (
        Counter(balanced_model.score(docs, max_broadcast_bytes=0).collect()) == expected
    )
    segments = balanced_model.counts.table.collect()
    set_bits = [int.from_bytes(row.bits, "big").bit_count() for row in segments]
    assert len(set_bits) > 5
    assert max(set_bits) < 1.3 * np.mean(set_bits)


@pytest.mark.parametrize("max_frequent_words", [20, 10**6])
def test_baseline_is_exact_regardless_of_broadcast_vocabulary_size(
    spark, max_frequent_words
):
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    docs = corpora.with_colliding_columns(make_corpus_df(spark, ROWS), "n_known")
    actual = score_unigrams(
        docs, make_corpus_df(spark, TRAINING_ROWS), 0.1, max_frequent_words
    ).collect()
    assert len(actual) == len(ROWS)
    for row in actual:
        token_counts = [counts[token] for token in tokens(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == counts.total()
        assert row.base_score == pytest.approx(
            sum(log10((c + 0.1) / denominator) for c in token_counts)
        )
    corpora.assert_colliding_columns_preserved(actual)


def test_baseline_scores_edge_case_rows_without_shuffling_rare_words_back(
    spark, monkeypatch
):
    shuffled_rows = []
    original_deliver = askers.WayHome.deliver

    def spy_deliver(self, rows, *args):
        shuffled_rows.extend(rows.collect())
        return original_deliver(self, rows, *args)

    monkeypatch.setattr(askers.WayHome, "deliver", spy_deliver)
    rows = [(1, "quokka wombat"), (1, "quokka wombat"), (1, "Quokka"), (None, "numbat")]
    rows += [(2, None), (3, ""), (4, " \n")]
    training_df = make_corpus_df(spark, [(0, "quokka quokka wombat")])
    actual = score_unigrams(
        make_corpus_df(spark, rows), training_df, 0.1, max_frequent_words=1
    ).collect()
    assert shuffled_rows
    assert "quokka" not in repr(shuffled_rows)

    counts = Counter(tokens("quokka quokka wombat"))
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        expected = sum(log10((counts[token] + 0.1) / 4.4) for token in tokens(row.text))
        assert row.base_score == pytest.approx(expected)


def test_baseline_does_not_depend_on_batches_or_buckets(spark, request):
    docs = make_corpus_df(
        spark, [*ROWS, *((n, f"{'long' * 10} unseen") for n in range(200))]
    )
    training_df = make_corpus_df(spark, [*TRAINING_ROWS, (0, "long" * 10)])
    expected = Counter(
        score_unigrams(docs, training_df, max_frequent_words=20).collect()
    )
    request.getfixturevalue("tiny_buckets")
    assert (
        Counter(score_unigrams(docs, training_df, max_frequent_words=20).collect())
        == expected
    )


def test_baseline_distinguishes_words_with_common_prefix(spark):
    prefixed_words = [
        "x" * length + suffix
        for length in range(41)
        for suffix in ("a", "b", "\0", "a\0")
    ]
    training_df = make_corpus_df(
        spark, [(n, f"{word} " * (n % 3)) for n, word in enumerate(prefixed_words)]
    )
    denominator = sum(n % 3 + 1 for n in range(len(prefixed_words))) + 0.1 * (
        len(prefixed_words) * 2 // 3 + 2
    )
    actual = score_unigrams(
        make_corpus_df(spark, list(enumerate(prefixed_words))), training_df
    ).collect()
    assert len(actual) == len(prefixed_words)
    for row in actual:
        token_counts = (row.doc_id % 3, len(prefixed_words))
        assert row.n_known == sum(map(bool, token_counts))
        assert row.base_score == pytest.approx(
            sum(log10((c + 0.1) / denominator) for c in token_counts)
        )


def test_empty_training_set_gives_zero_scores(spark):
    empty_df = make_corpus_df(spark, [])
    docs = make_corpus_df(spark, [(1, "a b"), (2, None)])
    untrained_model = train_ngram_model(empty_df)
    actual = score_unigrams(untrained_model.score(docs), empty_df).collect()
    assert [(row.score, round(row.base_score, 9)) for row in actual] == [(0, 0), (0, 0)]
    assert score_unigrams(untrained_model.score(empty_df), empty_df).collect() == []


def test_model_outperforms_baseline_on_held_out_documents(spark, sample_dir):
    held_out = (
        queries.language_model_scores(spark, sample_dir).filter("held_out").collect()
    )
    assert np.mean([row.base_score < row.score <= 0 for row in held_out]) > 0.9

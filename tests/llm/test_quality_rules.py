"""Test text statistics against a pure-Python reference, and the likelihood ratio on unseen texts."""

import random
import re
from collections import Counter

from bondrecon.llm.quality_rules import LikelihoodRatio, evaluate_quality
from bondrecon.llm.tables import read_corpus_table
from tests.llm import corpora
from tests.llm.corpora import make_corpus_df

NEUTRAL_MODEL = LikelihoodRatio([0, 0])


def compute_expected_counts(text):
    words = corpora.words(text)
    lines = [line for line in (text or "").split("\n") if corpora.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_counts_are_exact_for_edge_case_and_long_texts(spark):
    rows = [
        *corpora.generate_repetitive_rows(1),
        (None, "a#\n \na#\n \na# \n<a>\r\n<a>"),
    ]
    rows += [(1, "a a a")] * 2
    rows.append((2, corpora.prose(random.Random(1), 200_000, vocabulary=10**5)))
    docs = corpora.with_colliding_columns(
        make_corpus_df(spark, rows), "kept", "n_words"
    )
    actual = evaluate_quality(docs, NEUTRAL_MODEL).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert compute_expected_counts(row.text).items() <= row.asDict().items()
        assert row.kept != row.base_failed
    corpora.assert_colliding_columns_preserved(actual)


def test_likelihood_ratio_separates_documents_with_held_out_labels(spark, large_dir):
    docs, labels_df = (
        read_corpus_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    labelled_df = docs.join(labels_df, "doc_id")
    model = LikelihoodRatio.fit(
        labelled_df.filter("quality = 1 AND doc_id % 2 = 0"), docs
    )
    evaluated_df = evaluate_quality(labelled_df.filter("doc_id % 2 = 1"), model)
    outcome_counts = Counter(
        evaluated_df.select("quality", "base_failed", "kept").collect()
    )
    assert outcome_counts[1, False, False] <= 0.01 * outcome_counts[1, False, True]
    assert outcome_counts[0, False, True] <= 0.1 * outcome_counts[0, False, False]


def test_score_is_length_normalised_and_needs_no_shuffle_or_python_udf(spark):
    trusted_df = make_corpus_df(spark, [(1, "a b " * 500)])
    raw_df = make_corpus_df(spark, [(1, "a b c " * 500)])
    model = LikelihoodRatio.fit(trusted_df, raw_df, buckets=64)
    docs = spark.createDataFrame(
        [("c " * 100,), ("c " * 1000,), ("a b " * 50,), (None,)], ["text"]
    )
    evaluated_df = evaluate_quality(docs, model)
    short_score, long_score, trusted_score, null_score = (
        row.log_ratio for row in evaluated_df.collect()
    )
    assert abs(short_score - long_score) < 0.05
    assert long_score < null_score == 0 < trusted_score
    assert not re.search(
        "Exchange|Python", evaluated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_inputs(spark):
    empty_df = make_corpus_df(spark, [])
    assert set(
        LikelihoodRatio.fit(empty_df, make_corpus_df(spark, [(1, "a")])).weights
    ) == {0}
    assert (
        evaluate_quality(empty_df, LikelihoodRatio.fit(empty_df, empty_df)).collect()
        == []
    )

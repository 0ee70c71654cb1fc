"""Test word-window deduplication against a brute-force reference."""

import random
from collections import Counter

import pytest

from bondrecon.llm.substring_dedup import remove_repeated_windows
from tests.llm import corpora
from tests.llm.corpora import make_corpus_df, words


def brute_force_dedup(rows, width):
    def extract_windows(text):
        tokens = words(text)
        return [
            tuple(tokens[pos : pos + width]) for pos in range(len(tokens) - width + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in rows:
        for window in extract_windows(text) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in rows:
        removed_positions = set()
        for pos, window in enumerate(extract_windows(text)):
            if doc_id is not None and min_doc_ids[window] < doc_id:
                removed_positions.update(range(pos, pos + width))
        retained_words = tuple(
            word for pos, word in enumerate(words(text)) if pos not in removed_positions
        )
        yield doc_id, len(words(text)), len(removed_positions), tuple(
            corpora.indexes_to_spans(removed_positions)
        ), retained_words


def assert_matches_brute_force(spark, rows, width=13):
    actual = remove_repeated_windows(make_corpus_df(spark, rows), width).collect()
    assert Counter(brute_force_dedup(rows, width)) == Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            (*row.removed_spans,),
            (*words(row.kept_text),),
        )
        for row in actual
    )


@pytest.mark.parametrize("width", [1, 4, 13])
def test_finds_duplicates_across_batches_buckets_and_chunks(spark, tiny_buckets, width):
    assert_matches_brute_force(spark, corpora.generate_repetitive_rows(width), width)


def test_text_longer_than_batch_is_fully_deduplicated(spark):
    long_text = corpora.prose(random.Random(1), 400_000)
    assert_matches_brute_force(
        spark, [(1, long_text[-400:]), (2, long_text), (3, long_text[:400])]
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    text_a, text_b = (corpora.prose(random.Random(seed), 30) for seed in (1, 2))
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_a),
        (2, text_b),
        (None, text_a),
        (3, text_b),
    ]
    assert_matches_brute_force(spark, rows)


def test_preserves_whitespace_in_retained_text(spark):
    rows = [
        (1, "b c d"),
        (2, " a\n\nb c  d\te\nf "),
        (3, None),
        (4, "\tonly\n"),
        (5, "b c d"),
    ]
    docs = corpora.with_colliding_columns(
        make_corpus_df(spark, rows), "kept_text", "removed_spans"
    )
    actual = remove_repeated_windows(docs, 3).sort("doc_id").collect()
    assert [row.kept_text for row in actual] == [
        "b c d",
        " a\n\ne\nf ",
        None,
        "\tonly\n",
        "",
    ]
    corpora.assert_colliding_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(make_corpus_df(spark, [])).collect() == []

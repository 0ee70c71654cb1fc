"""Test benchmark contamination detection against a brute-force n-gram search."""

import random
import re

import pytest

from bondrecon.llm.decontamination import find_contamination
from tests.llm import corpora
from tests.llm.corpora import make_corpus_df

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force_contamination(text, items):
    words = WORD_PATTERN.findall(corpora.lower(text))
    hit_indexes = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = WORD_PATTERN.findall(corpora.lower(item_text))
        n = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + n]) in ngrams:
                hit_indexes.update(range(i, i + n))
                matched_ids.add(item_id)
    return (
        len(words),
        corpora.indexes_to_spans(hit_indexes),
        len(hit_indexes),
        sorted(map(str, matched_ids - {None})),
    )


def benchmark(spark, items):
    return make_corpus_df(spark, items).toDF("item_id", "text")


@pytest.mark.parametrize("max_pattern_bytes", [10**6, 4000])
def test_matches_brute_force_with_single_or_multiple_automata(spark, max_pattern_bytes):
    rng, rows = random.Random(1), corpora.generate_repetitive_rows(1)
    tokenized_docs = [corpora.words(text) for _, text in rows[20:38]]
    items = [
        (n, ", ".join(words[n : 2 * n + 2])) for n, words in enumerate(tokenized_docs)
    ]
    items += [
        (50, None),
        (51, "?!"),
        (52, "LA la"),
        (52, "LA la"),
        (None, "x"),
        (53, "ß 日本語"),
    ]
    rows += [
        rows[30],
        (None, "la-la"),
        (1, f"{corpora.prose(rng, 5000)} {items[17][1].title()}"),
    ]

    docs_df = corpora.with_colliding_columns(
        make_corpus_df(spark, rows), "n_hit", "item_ids"
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, items), max_pattern_bytes=max_pattern_bytes
    )
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert (
            row.n_words,
            row.hit_words,
            row.n_hit,
            row.item_ids,
        ) == brute_force_contamination(row.text, items)
        assert row.contaminated == (row.n_hit > 0 and 20 * row.n_hit >= row.n_words)
    corpora.assert_colliding_columns_preserved(result_rows)


def test_question_and_answer_offsets_refer_to_original_text(spark):
    text = "Ünd 日本: WHAT is... the café's name? Well — Chez Zoé!"
    items_df = spark.createDataFrame(
        [(1, "What is the café's name", "chez zoé")],
        "item_id long, question string, answer string",
    )
    docs_df = make_corpus_df(spark, [(1, "é" * 9), (2, text)], partitions=1)
    row = (
        find_contamination(docs_df, items_df, ["question", "answer"])
        .filter("doc_id = 2")
        .first()
    )
    passages = [text[start:end] for start, end in row.hit_chars]
    assert passages == ["WHAT is... the café's name", "Chez Zoé"]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs_df = make_corpus_df(spark, [(1, "a b")])
    assert not find_contamination(docs_df, benchmark(spark, [])).first().contaminated
    assert (
        find_contamination(
            make_corpus_df(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )

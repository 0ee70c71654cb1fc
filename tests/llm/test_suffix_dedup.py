"""Test byte-level substring deduplication against a brute-force reference."""

import random
from collections import Counter

import pytest

from bondrecon.llm.suffix_dedup.removal import remove_repeated_bytes
from tests.llm import corpora
from tests.llm.corpora import make_corpus_df


def brute_force_dedup(rows, length):
    seen = set()
    for doc_id, text in sorted(rows):
        data, removed_positions, removed_end = (text or "").encode(), set(), 0
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                removed_positions.update(
                    range(max(pos, removed_end), removed_end := pos + length)
                )
            seen.add(data[pos : pos + length])
        retained_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        yield doc_id, len(data), len(removed_positions), tuple(
            corpora.indexes_to_spans(removed_positions)
        ), retained_bytes


def assert_matches_brute_force(spark, rows, length=100):
    actual = remove_repeated_bytes(make_corpus_df(spark, rows), length).collect()
    assert Counter(brute_force_dedup(rows, length)) == Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            (*row.removed_spans,),
            bytes(row.kept_bytes),
        )
        for row in actual
    )


@pytest.mark.parametrize("length", [1, 17, 100])
def test_finds_duplicates_across_blocks_buckets_and_chunks(spark, tiny_buckets, length):
    assert_matches_brute_force(spark, corpora.generate_repetitive_rows(length), length)


def test_duplicate_longer_than_block_is_removed_at_exact_byte_offsets(spark):
    long_text = corpora.prose(random.Random(1), 220_000)
    assert_matches_brute_force(
        spark, [(1, long_text), (2, f"<{long_text}>"), (3, long_text[-99:])]
    )


def test_duplicate_one_byte_below_threshold_is_retained(spark):
    shared_text = random.Random(1).randbytes(50).hex()
    assert_matches_brute_force(
        spark, [(1, f"a{shared_text}b"), (2, f"c{shared_text[:99]}!"), (3, shared_text)]
    )


def test_handles_duplicate_rows_duplicate_ids_null_ids_and_colliding_columns(spark):
    text_a, text_b = (random.Random(seed).randbytes(60).hex() for seed in (1, 2))
    rows = [
        (1, text_a),
        (1, text_a),
        (None, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
    ]
    docs = corpora.with_colliding_columns(
        make_corpus_df(spark, rows), "kept_bytes", "removed_spans"
    )
    actual = remove_repeated_bytes(docs).collect()
    assert Counter((row.doc_id, row.text, row.n_removed) for row in actual) == Counter(
        (*row, n_removed) for row, n_removed in zip(rows, [0, 0, 0, 120, 0, 120])
    )
    corpora.assert_colliding_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(make_corpus_df(spark, [])).collect() == []

"""Test SimHash fingerprints and grouping against per-bit majority vote and all-pairs references."""

import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from bondrecon.llm.simhash.groups import (
    drop_near_duplicates,
    fingerprint_groups,
    simhash_groups,
)
from tests.llm import corpora
from tests.llm.corpora import make_corpus_df


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def compute_reference_simhash(text):
    words = corpora.words(corpora.lower(text))
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_connected_components(fingerprints, max_distance=3):
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                node_fingerprint = fingerprints[node]
                stack += [
                    n
                    for n, f in fingerprints.items()
                    if (f ^ node_fingerprint).bit_count() <= max_distance
                ]
    return components


def test_groups_match_all_pairs_comparison(spark):
    long_text = corpora.prose(random.Random(1), 8000)
    rows = [
        *corpora.generate_repetitive_rows(1),
        (1, long_text),
        (2, f"{long_text} MORE"),
    ]
    rows += [(3, "A B"), (4, "a\nb")]
    fingerprints = {doc_id: compute_reference_simhash(text) for doc_id, text in rows}
    groups_df = simhash_groups(
        corpora.with_colliding_columns(make_corpus_df(spark, rows), "fingerprint")
    )
    assert {
        row.doc_id: row.fingerprint % 2**64 for row in groups_df.collect()
    } == fingerprints
    components = dict(groups_df.select("doc_id", "component_id").collect())
    assert components == brute_force_connected_components(fingerprints)


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(3, 7), (3, 10_000), (0, 7), (6, 50)]
)
def test_index_preserves_connectivity_in_chains_and_dense_clusters(
    spark, monkeypatch, distance, shard_size
):
    monkeypatch.setattr("bondrecon.llm.simhash.groups._LINKS_PER_TASK", 20 * shard_size)
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(600):
        flipped_bits = rng.sample(
            range(rng.choice([20, 64])), rng.randint(1, distance + 2)
        )
        fingerprints.append(
            rng.choice(fingerprints[-30:]) ^ sum(1 << bit for bit in flipped_bits)
        )
    distinct_fingerprints = sorted(set(fingerprints), key=lambda _: rng.random())
    rows = [
        (to_signed_int64(fingerprint), doc_id)
        for doc_id, fingerprint in enumerate(distinct_fingerprints)
    ]
    fingerprints_df = spark.createDataFrame(rows, "fingerprint long, doc_id long")
    actual = dict(fingerprint_groups(fingerprints_df, distance, shard_size).collect())
    expected = brute_force_connected_components(
        dict(enumerate(distinct_fingerprints)), distance
    )
    assert {doc_id: actual[fingerprint] for fingerprint, doc_id in rows} == expected


def test_drop_near_duplicates_retains_one_row_per_group(spark):
    rows = [
        *[(5, "a b c")] * 2,
        (7, "A  b c"),
        (8, None),
        (9, " "),
        (None, "a b c"),
        (5, "z"),
    ]
    actual = drop_near_duplicates(
        corpora.with_colliding_columns(make_corpus_df(spark, rows))
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        [rows[0], rows[3], rows[5], rows[6]]
    )
    corpora.assert_colliding_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus_df(spark, [])).collect() == []

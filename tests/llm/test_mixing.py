"""Tests for source mixing: target allocation, proportions and determinism."""

import random
from collections import Counter

import pytest

from bondrecon.llm.mixing import assign_cyclic_weights, mix_sources
from bondrecon.session import SHUFFLE_PARTITIONS, setting
from tests.llm import corpora

DOCUMENT_SCHEMA = "doc_id long, source string, text string"


def sources(spark, **doc_counts):
    """Build a DataFrame with the given number of synthetic ten-word documents per source."""
    names = [name for name, count in doc_counts.items() for _ in range(count)]
    return spark.createDataFrame(
        [(n, name, "w " * 10) for n, name in enumerate(names)], DOCUMENT_SCHEMA
    )


def weights(spark, **source_weights):
    return spark.createDataFrame(
        list(source_weights.items()), "source string, weight int"
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    names = [None, "é", "a", "Z", "a", "😀"]
    docs = spark.createDataFrame([(1, name, "") for name in names], DOCUMENT_SCHEMA)
    assert dict(assign_cyclic_weights(docs).collect()) == {
        "Z": 5,
        "a": 2,
        "é": 1,
        "😀": 5,
        None: 2,
    }


def test_shortfall_is_redistributed_until_no_source_exceeds_capacity(spark):
    docs = sources(spark, a=2, b=12, c=56, d=28, unweighted=2)
    rows = mix_sources(docs, weights(spark, a=6, b=4, c=3, d=1)).allocation().collect()
    targets = {row.source: row.target for row in rows}
    assert targets == pytest.approx(
        {"a": 60, "b": 360, "c": 435, "d": 145, "unweighted": 0}
    )
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target) <= 10
        )
    assert {row.taken for row in rows} == {0, 10, 30}


def test_every_prefix_of_mix_has_target_proportions(spark):
    mix = mix_sources(
        sources(spark, a=100, b=300), weights(spark, a=3, b=1), budget=2005
    )
    mixed_rows = mix.documents().sort("word_offset").collect()
    running_counts = Counter()
    assert [row.word_offset for row in mixed_rows] == list(range(0, 2000, 10))
    for row in mixed_rows:
        running_counts[row.source] += 1
        assert abs(running_counts["a"] - 0.75 * running_counts.total()) <= 1
    assert [row.epoch for row in mixed_rows if row.source == "a"] == [0] * 100 + [
        1
    ] * 50


def test_mix_depends_on_seed_but_not_on_partitioning(spark):
    rng = random.Random(1)
    rows = [(n, rng.choice("aaabc"), "w " * rng.randint(1, 30)) for n in range(300)]

    def collect_mix(num_partitions, seed):
        docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(num_partitions)
        with setting(spark, SHUFFLE_PARTITIONS, str(num_partitions)):
            return sorted(
                mix_sources(docs, assign_cyclic_weights(docs), seed=seed)
                .documents()
                .collect()
            )

    assert collect_mix(2, seed=0) == collect_mix(7, seed=0) != collect_mix(2, seed=1)


def test_handles_nulls_duplicates_long_texts_and_colliding_columns(spark):
    rows = [
        *[(1, None, "a b")] * 2,
        (None, None, "c " * 50_000),
        (2, "s", None),
        (3, "s", ""),
    ]
    docs = corpora.with_colliding_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "epoch"
    )
    mix = mix_sources(docs, assign_cyclic_weights(docs))
    allocation = dict(mix.allocation().select("doc_id", "taken").collect())
    assert allocation == {1: 2, None: 50_000, 2: 0, 3: 0}
    mixed_rows = mix.documents().collect()
    assert Counter((row.doc_id, row.epoch) for row in mixed_rows) == {
        (1, 0): 1,
        (None, 0): 1,
    }
    corpora.assert_colliding_columns_preserved(mixed_rows)


def test_empty_input_returns_no_rows(spark):
    mix = mix_sources(sources(spark), assign_cyclic_weights(sources(spark)))
    assert mix.allocation().collect() == mix.documents().collect() == []

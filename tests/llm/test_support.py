"""Test the array primitives and the tokeniser against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bondrecon.llm.support import arrays
from bondrecon.llm.support.packets import FAN_OUT, PacketLayout, BucketShuffle
from bondrecon.llm.support.words import TokenizedBatch
from tests.llm import corpora

many_examples = settings(max_examples=200)


@many_examples
@given(st.lists(st.integers(0, 9)))
def test_find_first_occurrences_is_exact_despite_hash_collisions(items):
    values = np.array(items, np.uint64)
    first_indexes = arrays.find_first_occurrences(
        arrays.mix64(values % 2), lambda a, b: values[a] != values[b]
    )
    assert first_indexes.tolist() == [items.index(item) for item in items]


@many_examples
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merge_spans_returns_maximal_contiguous_ranges(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    covered_positions = {
        pos for start, length in spans for pos in range(start, start + length)
    }
    assert list(
        zip(*arrays.merge_spans(starts, starts + lengths))
    ) == corpora.indexes_to_spans(covered_positions)


@many_examples
@given(st.lists(st.none() | st.text(" \t\n\r\x00\x1caé😀", max_size=25), min_size=1))
def test_tokens_have_correct_text_offsets_and_hashes(texts):
    batch = TokenizedBatch.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in corpora.words(text)]
    token_spans = zip(
        batch.text_index(),
        batch.source_starts(np.arange(len(batch))),
        batch.source_ends,
    )
    assert [
        texts[row].encode()[start:end] for row, start, end in token_spans
    ] == expected
    assert batch.spellings().to_pylist() == [word + b" " for word in expected]
    assert (
        len(set(zip(batch.hashes(), expected)))
        == len(set(batch.hashes()))
        == len(set(expected))
    )


def test_packets_per_batch_are_bounded_by_fan_out_for_any_bucket_count():
    keys = np.arange(100_000)
    for num_buckets in (1, FAN_OUT, FAN_OUT + 1, 10**9):
        shuffle = BucketShuffle(PacketLayout(key=np.int64), num_buckets)
        sizes = shuffle.pack(shuffle.bucket_of(keys), {"key": keys})["size"]
        assert len(sizes) <= FAN_OUT
        assert sizes.sum() == len(keys)

"""Count n-grams into Bloom filter segments, optionally serving lookups in the same pass.

Each text batch sends its distinct n-grams to their segments. Scoring the batch needs the counts of
those same n-grams, so a segment can probe them as soon as it is built, which avoids shuffling them
again. A batch sends its n-grams in filter key order, and responses contain only quantised levels in
that order: one for each n-gram's count and one for its context's number of distinct followers.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bondrecon.llm.language_model import askers, bloom
from bondrecon.llm.language_model.askers import WayHome
from bondrecon.llm.language_model.layout import SegmentLayout
from bondrecon.llm.support import arrays
from bondrecon.llm.support.frames import Columns, map_rows
from bondrecon.llm.support.packets import PacketLayout, Records, BucketShuffle
from bondrecon.llm.support.words import to_binary_array, concat_text_bytes

# Returns the hashes, context hashes and counts of a batch's n-grams in a range of segments. The
# result may contain duplicates, and a unigram is its own context.
NgramExtractor = Callable[[Columns, range], tuple[np.ndarray, np.ndarray, np.ndarray]]

RESPONSE_PACKETS = PacketLayout(
    work="keys",
    asker=np.int64,
    segment=np.int32,
    keys=np.int32,
    ngrams=bytes,
    contexts=bytes,
)

# An n-gram's hash is its context's hash plus a ``tail`` derived from the hash of its last word. A
# batch's n-grams for a segment follow a header record with count 0 and the requester ID as context.
_NGRAM_PACKETS = PacketLayout(context=np.uint64, tail=np.uint32, count=np.int32)
_SEGMENT_SCHEMA = (
    "segment long, bits binary, tokens long, kinds long, followers map<int, long>, "
    f"answers array<struct<{RESPONSE_PACKETS.ddl}>>"
)
_NULL_ROW = dict.fromkeys(
    ("segment", "bits", "tokens", "kinds", "followers", "answers"), (None,)
)


def build_segments(
    part: range,
    layout: SegmentLayout,
    ngrams_of: NgramExtractor,
    training: DataFrame,
    held_out: DataFrame | None = None,
    home: WayHome | None = None,
) -> DataFrame:
    """Build the ``bits`` and statistics of each ``segment`` in ``part`` from ``training`` batches.

    Given ``held_out`` batches, which are not counted, and the response router ``home``, the
    ``answers`` column holds response packets for both training and held-out batches. Some rows
    then contain only responses.
    """
    shuffle = BucketShuffle(_NGRAM_PACKETS, len(part))
    pack_ngrams = partial(
        _pack_ngrams, ngrams_of=ngrams_of, layout=layout, part=part, shuffle=shuffle
    )
    training_packets, held_out_packets = (
        (
            None
            if batches is None
            else shuffle.route(map_rows(batches, pack_ngrams, _NGRAM_PACKETS.ddl))
        )
        for batches in (training, held_out)
    )
    build_segment = partial(_build_segment, layout=layout, part=part, home=home)
    return askers.cogroup_buckets(
        training_packets, held_out_packets, len(part), build_segment, _SEGMENT_SCHEMA
    )


def unpack_estimates(responses: Records) -> np.ndarray:
    """Decode the counts of a batch's distinct n-grams by ascending key, then follower counts."""
    order = np.argsort(responses["segment"])
    levels = [
        concat_text_bytes(responses[name].take(order))[0]
        for name in ("ngrams", "contexts")
    ]
    return bloom.ESTIMATES.take(np.concatenate(levels))


class _SegmentCounts:
    """The distinct n-grams and their contexts in the ``packets`` for one ``segment``."""

    def __init__(self, packets: pa.RecordBatch, segment: int, layout: SegmentLayout):
        self.segment = segment
        self.segments = layout.segments
        contexts, tails, counts = (
            concat_text_bytes(packets[name])[0].view(dtype)
            for name, dtype in _NGRAM_PACKETS.fields.items()
        )
        is_ngram = counts > 0
        header_idx = np.flatnonzero(~is_ngram)
        self.askers = contexts[header_idx].view(np.int64)
        self.sent = np.diff([*header_idx, len(counts)]) - 1
        contexts = contexts[is_ngram]
        self.counts = counts[is_ngram]

        hashes = contexts + tails[is_ngram]
        first_idx, self.ngram_of = bloom.rank_keys(arrays.mix64(hashes))
        hashes = hashes.take(first_idx)
        contexts = contexts.take(first_idx)
        keys = layout.keys(hashes, contexts)
        self.single = hashes == contexts
        self.crowds = keys.crowd.compress((keys.crowd >= 0) & ~self.single)
        self.beside = np.flatnonzero((keys.crowd < 0) & ~self.single)
        context_keys = keys.contexts.take(self.beside)
        first_idx, self.context_of = bloom.rank_keys(context_keys)
        self.keys = np.concatenate([keys.ngrams, context_keys.take(first_idx)])

    def values(self) -> np.ndarray:
        """Return each key's value: an n-gram count or a context's distinct follower count."""
        counts = np.bincount(self.ngram_of, self.counts).astype(np.int64)
        return np.concatenate([counts, np.bincount(self.context_of)])

    def filled(self, values: np.ndarray) -> Columns:
        """Build the segment's bits and statistics, with partial follower counts of hot contexts."""
        hot_context_ids, partial_counts = np.unique(self.crowds, return_counts=True)
        return {
            "segment": [self.segment],
            "bits": [bloom.fill_segment(self.keys, values, self.segments)],
            "tokens": [values.compress(self.single).sum()],
            "kinds": [self.single.sum()],
            "followers": [list(zip(hot_context_ids.tolist(), partial_counts.tolist()))],
        }

    def answers(
        self, bits: bytes, home: WayHome, values: np.ndarray | None = None
    ) -> Columns:
        """Probe ``bits`` and pack each record's n-gram and context levels into response packets."""
        block_ids = bloom.block_in_segment(
            self.keys, self.segments, len(bits) // bloom.BLOCK_BYTES
        )
        levels = bloom.probe_levels(
            np.frombuffer(bits, np.uint8), block_ids, self.keys, values
        )
        ngram_levels, distinct_context_levels = np.split(levels, [len(self.single)])
        context_levels = np.zeros_like(ngram_levels)
        offsets = arrays.lengths_to_offsets(self.sent)
        context_levels[self.beside] = distinct_context_levels.take(self.context_of)
        responses = {
            "asker": self.askers,
            "segment": np.full(len(self.askers), self.segment),
            "keys": self.sent,
            "ngrams": to_binary_array(ngram_levels.take(self.ngram_of), offsets),
            "contexts": to_binary_array(context_levels.take(self.ngram_of), offsets),
        }
        return {"answers": [pa.record_batch(home.pack(responses)).to_pylist()]}


def _pack_ngrams(
    row: Columns,
    ngrams_of: NgramExtractor,
    layout: SegmentLayout,
    part: range,
    shuffle: BucketShuffle,
) -> Columns:
    hashes, contexts, counts = ngrams_of(row, part)
    keys = layout.keys(hashes, contexts).ngrams
    first_idx, ranks = bloom.rank_keys(keys)
    buckets = bloom.segment_of(keys.take(first_idx), layout.segments) - part.start
    starts, sizes = arrays.runs(buckets)
    records = {
        "context": np.insert(contexts.take(first_idx), starts, row["asker"] % 2**64),
        "tail": np.insert(
            (hashes - contexts).astype(np.uint32).take(first_idx), starts, 0
        ),
        "count": np.insert(np.bincount(ranks, counts).astype(np.int32), starts, 0),
    }
    return shuffle.pack(np.repeat(buckets[starts], sizes + 1), records)


def _build_segment(
    bucket: int,
    counted: pa.RecordBatch,
    asked: Iterable[pa.RecordBatch],
    layout: SegmentLayout,
    part: range,
    home: WayHome | None,
) -> Iterator[Columns]:
    bits = bytes(bloom.SEGMENT_BYTES)
    if len(counted):
        segment_counts = _SegmentCounts(counted, part[bucket], layout)
        values = segment_counts.values()
        segment_row = segment_counts.filled(values)
        (bits,) = segment_row["bits"]
        yield _NULL_ROW | segment_row | (
            segment_counts.answers(bits, home, values) if home else {}
        )
    for packets in asked:
        yield _NULL_ROW | _SegmentCounts(packets, part[bucket], layout).answers(
            bits, home
        )

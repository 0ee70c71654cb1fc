"""A log-frequency Bloom filter (Talbot and Osborne, 2007), built in parallel.

A count is quantised to a level on a logarithmic scale, and its key is inserted once for every
level up to that one. A lookup probes successive levels until one is absent, so it never
underestimates the level and rarely overestimates it. All bits of a key are stored in one small
block, so the filter can be built, stored and probed in partitions.

Keys are uniformly distributed 64-bit hashes. Each *segment* covers an equal-width key range, and
its number of blocks is sized for the counts it stores.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, zeroifnull

from bondrecon.llm.support import arrays

# Returns the estimated count of each key.
Lookup = Callable[[np.ndarray], np.ndarray]

_MAX_KEY = 2**64 - 1

# Number of keys inserted or probed at a time, chosen so the working set fits in the CPU cache.
_KEY_BATCH_SIZE = 1 << 15

BLOCK_BYTES = 256
_BLOCK_WORDS = BLOCK_BYTES // 8
_WORD_SHIFT = 65 - _BLOCK_WORDS.bit_length()

# Segment sizes are a multiple of this many blocks.
SEGMENT_BLOCKS = 2048
SEGMENT_BYTES = SEGMENT_BLOCKS * BLOCK_BYTES

# The minimum count of each level, and the estimate each level decodes to (its midpoint).
_LEVEL_RATIO = 1.5
_LEVELS = np.unique([ceil(_LEVEL_RATIO**power) for power in range(100)])
ESTIMATES = np.concatenate([[0], (_LEVELS[:-1] + _LEVELS[1:] - 1) / 2, _LEVELS[-1:]])

# Each probe tests a four-bit pattern in one 64-bit word. The first level takes two probes and
# each later level takes one. At this size the first level's false positive rate is about 1 in
# 200, and about 1 in 14 counts is overestimated by a level.
_PATTERN_BITS, _PATTERN_COUNT = 4, 1 << 12
_FILTER_BITS_PER_SET_BIT = 1.6
_MIN_COUNT_PER_PROBE = np.concatenate([_LEVELS[:1], _LEVELS])
_FACTOR_AFTER_PROBES = np.array(
    [arrays.GOLDEN_RATIO_64**n % 2**64 for n in range(256)], np.uint64
)
_SHUFFLED_BITS = (
    arrays.mix64(np.arange(_PATTERN_COUNT * 64)).reshape(-1, 64).argsort(axis=1)
)
_PATTERNS = (np.uint64(1) << _SHUFFLED_BITS[:, :_PATTERN_BITS].astype(np.uint64)).sum(
    axis=1
)


@dataclass(frozen=True)
class InMemoryFilter:
    """The concatenated ``bits`` of all segments, and the number of ``blocks`` in each."""

    bits: np.ndarray
    blocks: np.ndarray

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the estimated count of each key, or 0 if it is absent."""
        segment_ids = segment_of(keys, len(self.blocks))
        block_ids = block_in_segment(keys, len(self.blocks), self.blocks[segment_ids])
        return probe(
            self.bits,
            arrays.lengths_to_offsets(self.blocks)[segment_ids] + block_ids,
            keys,
        )


@dataclass(frozen=True)
class CountFilter:
    """A filter with a given number of ``segments``, stored as a ``table`` of the non-empty ones."""

    segments: int
    table: DataFrame

    @cached_property
    def size_bytes(self) -> int:
        """The size of the full bit array in bytes."""
        extra_bytes = zeroifnull(F.sum(length("bits") - SEGMENT_BYTES))
        return self.segments * SEGMENT_BYTES + self.table.agg(extra_bytes).first()[0]

    def collect(self) -> InMemoryFilter:
        """Collect the full bit array to the driver. Check ``size_bytes`` first."""
        buffers = [np.zeros(SEGMENT_BYTES, np.uint8)] * self.segments
        arrow_table = self.table.toArrow()
        for segment, bits in zip(
            arrow_table["segment"].to_pylist(), arrow_table["bits"]
        ):
            buffers[segment] = np.frombuffer(bits.as_buffer(), np.uint8)
        return InMemoryFilter(
            np.concatenate(buffers), np.array(list(map(len, buffers))) // BLOCK_BYTES
        )


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Map each count to the estimate for its quantisation level."""
    return ESTIMATES[np.searchsorted(_LEVELS, counts, "right")]


def probes_for(counts: np.ndarray) -> np.ndarray:
    """Return how many probes a key inserted with each positive count is guaranteed to pass."""
    probes = np.full(len(counts), 2, np.uint8)
    repeated_idx = np.flatnonzero(counts > 1)
    probes[repeated_idx] = np.searchsorted(
        _MIN_COUNT_PER_PROBE, counts.take(repeated_idx), "right"
    )
    return probes


def bits_to_set(counts: np.ndarray) -> int:
    """Return an upper bound on the number of bits set by inserting these positive ``counts``."""
    return _PATTERN_BITS * int(probes_for(counts).sum())


def blocks_for(set_bits: int) -> int:
    """Return the number of blocks at which ``set_bits`` gives a fill ratio just under 50%."""
    return int(set_bits * _FILTER_BITS_PER_SET_BIT) // (8 * BLOCK_BYTES) + 1


def fill_segment(keys: np.ndarray, counts: np.ndarray, segments: int) -> bytes:
    """Build one segment's bit array from all of its ``keys``, sized to be at most half full."""
    num_blocks = (
        blocks_for(bits_to_set(counts)) // SEGMENT_BLOCKS + 1
    ) * SEGMENT_BLOCKS
    bits = np.zeros(num_blocks * BLOCK_BYTES, np.uint8)
    insert(bits, block_in_segment(keys, segments, num_blocks), keys, counts)
    return bits.tobytes()


def split_segments(segments: int, turns: int, taper: float = 1) -> list[range]:
    """Split segments into up to ``turns`` ranges, each about ``taper`` times the previous size."""
    ends = np.cumsum(taper ** np.arange(turns))
    bounds = sorted(
        {0, segments, *(int(segments * end // ends[-1]) for end in ends[:-1])}
    )
    return [range(start, stop) for start, stop in pairwise(bounds)]


def segment_of(keys: np.ndarray, segments: int) -> np.ndarray:
    """Return each key's segment. Segments are range-partitioned in ascending key order."""
    return np.minimum(keys // (_MAX_KEY // segments), segments - 1).view(np.int64)


def in_part(keys: np.ndarray, part: range, segments: int) -> np.ndarray:
    """Return a mask of the keys whose segment (see ``segment_of``) is in ``part``."""
    width = _MAX_KEY // segments
    last_key = part.stop * width - 1 if part.stop < segments else _MAX_KEY
    return (keys >= part.start * width) & (keys <= last_key)


def beside(keys: np.ndarray, anchor_keys: np.ndarray, segments: int) -> np.ndarray:
    """Rescale ``keys`` to co-locate each in the same segment as its entry in ``anchor_keys``."""
    width = _MAX_KEY // segments
    starts = segment_of(anchor_keys, segments).view(np.uint64) * width
    return starts + np.minimum(keys // segments, width - 1)


def block_of(keys: np.ndarray, num_blocks: int | np.ndarray) -> np.ndarray:
    """Return each key's block. Blocks are range-partitioned in ascending key order."""
    return (keys // (_MAX_KEY // np.uint64(num_blocks) + 1)).view(np.int64)


def block_in_segment(
    keys: np.ndarray, segments: int, num_blocks: int | np.ndarray
) -> np.ndarray:
    """Return each key's block index within its segment of ``num_blocks`` blocks."""
    return block_of(keys * segments, num_blocks)


def block_order(keys: np.ndarray) -> np.ndarray:
    """Return indices that order keys for sequential access to any filter and cluster equal keys."""
    index_bits = len(keys).bit_length()
    packed_keys = keys >> index_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    return (np.sort(packed_keys) & (1 << index_bits) - 1).view(np.int64)


def rank_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key's first index, in ascending key order, and each key's dense rank."""
    order = block_order(keys)
    sorted_keys = keys.take(order)
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        # Keys can be out of order only if they differ solely in their low bits.
        exact_order = np.argsort(sorted_keys, kind="stable")
        order = order.take(exact_order)
        sorted_keys = sorted_keys.take(exact_order)
    is_first = np.ones(len(keys), bool)
    is_first[1:] = sorted_keys[1:] != sorted_keys[:-1]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_first) - 1
    return order.compress(is_first), ranks


def insert(
    bits: np.ndarray, block_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> None:
    """Set the bits for each key's levels in its block of ``bits``, in place."""
    for batch in _batch_slices(len(keys)):
        _insert(
            bits.view(np.uint64),
            block_ids[batch] * _BLOCK_WORDS,
            keys[batch] | 1,
            counts[batch],
        )


def probe(bits: np.ndarray, block_ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the estimated count of each key, or 0 if it is absent."""
    return ESTIMATES[probe_levels(bits, block_ids, keys)]


def probe_levels(
    bits: np.ndarray,
    block_ids: np.ndarray,
    keys: np.ndarray,
    inserted_counts: np.ndarray | None = None,
) -> np.ndarray:
    """Return each key's highest level before the first failed probe.

    If ``inserted_counts`` is given, probing starts above the level each key was inserted with.
    """
    num_passed = (
        np.zeros(len(keys), np.uint8)
        if inserted_counts is None
        else probes_for(inserted_counts)
    )
    for batch in _batch_slices(len(keys)):
        hashes = (keys[batch] | 1) * _FACTOR_AFTER_PROBES.take(num_passed[batch])
        num_passed[batch] += _count_passed_probes(
            bits.view(np.uint64), block_ids[batch] * _BLOCK_WORDS, hashes
        )
    return num_passed.clip(1, len(_MIN_COUNT_PER_PROBE)) - 1


def _batch_slices(keys: int) -> list[slice]:
    return [
        slice(start, start + _KEY_BATCH_SIZE)
        for start in range(0, keys, _KEY_BATCH_SIZE)
    ]


def _insert(
    words: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> None:
    for min_count in _MIN_COUNT_PER_PROBE:
        if not len(active_idx := np.flatnonzero(counts >= min_count)):
            break
        if len(active_idx) < len(counts):
            offsets = offsets.take(active_idx)
            hashes = hashes.take(active_idx)
            counts = counts.take(active_idx)
        np.bitwise_or.at(words, *_next_probe(offsets, hashes))


def _count_passed_probes(
    words: np.ndarray, offsets: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    num_passed = np.zeros(len(hashes), np.uint8)
    active_idx = np.arange(len(hashes))
    for probe_idx in range(len(_MIN_COUNT_PER_PROBE)):
        word_idx, pattern = _next_probe(offsets, hashes)
        if not len(hits := np.flatnonzero(words.take(word_idx) & pattern == pattern)):
            break
        if len(hits) < len(active_idx):
            offsets = offsets.take(hits)
            hashes = hashes.take(hits)
            active_idx = active_idx.take(hits)
        num_passed[active_idx] = probe_idx + 1
    return num_passed


def _next_probe(
    offsets: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Advance ``hashes`` in place and return the word index and bit pattern for each."""
    hashes *= arrays.GOLDEN_RATIO_64
    pattern_idx = (hashes >> 40 & _PATTERN_COUNT - 1).view(np.int64)
    return offsets + (hashes >> _WORD_SHIFT).view(np.int64), _PATTERNS.take(pattern_idx)

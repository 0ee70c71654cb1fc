"""Array primitives for the work inside a task."""

from collections.abc import Callable

import numpy as np

# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

_COMPARISON_BATCH_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned integers one to one, with the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of ``lengths`` start when laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each start in turn, ``length`` consecutive integers from it."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The totals of consecutive groups of ``values``; an empty group has a total of zero."""
    totals = np.zeros(len(lengths), np.result_type(values, np.int64))
    filled = lengths > 0
    totals[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths[filled])[:-1], dtype=totals.dtype
    )
    return totals


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each stretch over which none of the ``columns`` changes."""
    opens = np.zeros(len(columns[0]), bool)
    opens[:1] = True
    for column in columns:
        opens[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(opens))


def distinct(values: np.ndarray) -> np.ndarray:
    """Each value once, in order. For mostly distinct values this is faster than ``np.unique``."""
    ordered = np.sort(values)
    opens = np.ones(len(ordered), bool)
    opens[1:] = ordered[1:] != ordered[:-1]
    return ordered[opens]


def subtract_index(values: np.ndarray) -> np.ndarray:
    """Each value less its index, which stays the same for as long as the values count up."""
    return values - np.arange(len(values))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as sorted spans that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """At each position of ``data``, the next eight bytes as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_windows(values: np.ndarray, width: int, covered: int = 1) -> np.ndarray:
    """A hash of every ``width`` consecutive items, from values that cover ``covered`` each."""
    while covered < width:
        step = min(covered, width - covered)
        hashes = values[:-step] * np.uint64(GOLDEN_RATIO_64)
        hashes ^= hashes >> 29
        hashes *= GOLDEN_RATIO_64 + 2 * covered
        hashes += values[step:]
        values, covered = hashes, covered + step
    return values * np.uint64(GOLDEN_RATIO_64)


def hash_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive bytes."""
    covered = min(width, 8)
    heads = (
        sliding_uint64_view(data)[: max(len(data) - covered + 1, 0)]
        & (1 << 8 * covered) - 1
    )
    return hash_windows(heads, width, covered)


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_first_occurrences(
    hashes: np.ndarray, differ: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """For each item, the index of the first one that equals it.

    Sorting by hash brings equal items together. ``differ`` compares the items at two arrays of
    indexes, and those that only share a hash are grouped again, so the answer is exact.
    """
    first = np.arange(len(hashes))
    bits = len(hashes).bit_length()
    pending = hashes >> bits << bits | first.view(np.uint64)
    pending.sort()
    while len(pending):
        index = (pending & (1 << bits) - 1).view(np.int64)
        starts, lengths = runs(pending >> bits)
        leader = np.repeat(index[starts], lengths)
        follows = np.flatnonzero(index != leader)
        index, leader = index[follows], leader[follows]
        parts = len(index) // _COMPARISON_BATCH_SIZE + 1
        verdicts = map(
            differ, np.array_split(index, parts), np.array_split(leader, parts)
        )
        collides = np.concatenate(list(verdicts))
        first[index] = np.where(collides, index, leader)
        pending = pending[follows[collides]]
    return first

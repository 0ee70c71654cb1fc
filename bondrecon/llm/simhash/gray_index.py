"""An exact Hamming-distance self-join on a Gray-order hierarchy (based on Tang et al., 2015).

Fingerprints that are adjacent by Gray rank share most leading bits. Each node of a binary tree
over the sorted fingerprints stores the bits common to all its descendants as a mask and a
pattern. A node pair whose patterns already exceed the distance limit is pruned with its subtrees.

Fingerprints within distance ``d`` also match on at least one of ``d + 1`` blocks. The index is
built once with each block rotated to the front, and only nodes that can share that prefix (of
``lead_bits`` bits) are compared, which keeps each search local in the sort order. Spark sorts the
fingerprints, splits them into shards, and joins shards on their root nodes. A skewed prefix is
therefore spread over many tasks of bounded size.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from bondrecon.llm.support import arrays
from bondrecon.llm.support.frames import Columns, map_batches, rebatch, stage
from bondrecon.operators.skew import repartition_for_fanout

SHARD_SIZE = 1 << 16

_NODE_PAIR_BATCH_SIZE = 1 << 16
_SHARD_SCHEMA = (
    "turn int, shard long, mask long, pattern long, low long, high long, members binary"
)


class Nodes(NamedTuple):
    """One tree level, storing the common bits and prefix range of each node."""

    mask: np.ndarray
    pattern: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def parents(self) -> "Nodes":
        """Build the parent level from the bits common to each pair of siblings."""
        left = np.arange(0, len(self.mask), 2)
        right = np.minimum(left + 1, len(self.mask) - 1)
        mask = (
            self.mask[left]
            & self.mask[right]
            & ~(self.pattern[left] ^ self.pattern[right])
        )
        return Nodes(mask, self.pattern[left] & mask, self.low[left], self.high[right])


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) that span each connected component of distinct fingerprints.

    Two fingerprints are adjacent if they differ in at most ``max_distance`` bits. Each task reduces
    its pairs to a spanning forest, so the output scales with the number of fingerprints rather
    than the number of pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63 bits")
    lead_bits = 64 // (max_distance + 1)
    rotations = [block * lead_bits for block in range(max_distance + 1)]
    ranked = map_batches(
        fingerprints, partial(_gray_ranks, turns=rotations), "turn int, rank long"
    )
    build_shards = partial(_build_shards, lead_bits=lead_bits, size=shard_size)
    shards = stage(
        map_batches(ranked.sort("turn", "rank"), build_shards, _SHARD_SCHEMA)
    )

    left = shards.drop("members").alias("l")
    right = shards.drop("members").alias("r")
    join_condition = expr(
        "l.turn = r.turn AND l.high = r.low AND l.shard < r.shard"
        f" AND bit_count((l.pattern ^ r.pattern) & l.mask & r.mask) <= {max_distance}"
    )
    members = shards.select("turn", "shard", "members")
    shard_pairs = (
        left.join(right, join_condition)
        .select("l.turn", "l.shard", col("r.shard").alias("other"))
        .join(members, ["turn", "shard"])
        .join(members.toDF("turn", "other", "others"), ["turn", "other"])
    )
    tasks = repartition_for_fanout(
        members.unionByName(shard_pairs, allowMissingColumns=True), "shard", "other"
    )
    search = partial(_search, lead_bits=lead_bits, max_distance=max_distance)
    return map_batches(tasks, search, "a long, b long")


def merge_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each pair in place, so ``roots`` maps every item to its set's minimum."""
    while len(unmerged := np.flatnonzero(roots[a] != roots[b])):
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits % 64 | values >> -bits % 64


def _gray_ranks(
    batches: Iterator[pa.RecordBatch], turns: list[int]
) -> Iterator[Columns]:
    for batch in batches:
        for rotation in turns:
            ranks = _rotate_left(
                batch["fingerprint"].to_numpy().view(np.uint64), rotation
            )
            for shift in (1, 2, 4, 8, 16, 32):
                ranks ^= ranks >> shift
            yield {"turn": np.full(len(ranks), rotation), "rank": ranks.view(np.int64)}


def _build_tree(ranks: np.ndarray, lead_bits: int, height: int) -> list[Nodes]:
    """Build tree levels bottom-up from sorted Gray ``ranks``. Leaves are rotated fingerprints."""
    unsigned = ranks.view(np.uint64)
    prefixes = ranks >> 64 - lead_bits
    levels = [
        Nodes(~np.zeros_like(unsigned), unsigned ^ unsigned >> 1, prefixes, prefixes)
    ]
    for _ in range(height):
        levels.append(levels[-1].parents())
    return levels


def _build_shards(
    batches: Iterator[pa.RecordBatch], lead_bits: int, size: int
) -> Iterator[Columns]:
    for batch in rebatch(batches, size):
        rotations = batch["turn"].to_numpy()
        all_ranks = batch["rank"].to_numpy()
        for start, count in zip(*arrays.runs(rotations)):
            ranks = all_ranks[start : start + count]
            root = _build_tree(ranks, lead_bits, len(ranks).bit_length())[-1]
            summary = {
                name: value.view(np.int64) for name, value in root._asdict().items()
            }
            shard = {
                "turn": [rotations[start]],
                "shard": ranks[:1],
                "members": [ranks.tobytes()],
            }
            yield shard | summary


def _find_close_pairs(
    left: list[Nodes], right: list[Nodes], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two trees depth-first and yield indices of leaf pairs within ``max_distance``."""
    stack = [(len(left) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        x, y = left[level], right[level]
        is_valid = (
            (a < len(x.mask)) & (b < len(y.mask)) & ((a <= b) | (left is not right))
        )
        a, b = a[is_valid], b[is_valid]
        min_distances = np.bitwise_count(
            (x.pattern[a] ^ y.pattern[b]) & x.mask[a] & y.mask[b]
        )
        is_candidate = (min_distances <= max_distance) & (y.low[b] <= x.high[a])
        a, b = a[is_candidate], b[is_candidate]
        if level == 0:
            yield a, b
            continue
        a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
        for start in range(0, len(a), _NODE_PAIR_BATCH_SIZE):
            chunk = slice(start, start + _NODE_PAIR_BATCH_SIZE)
            stack.append((level - 1, a[chunk], b[chunk]))


def _search(
    batches: Iterator[pa.RecordBatch], lead_bits: int, max_distance: int
) -> Iterator[Columns]:
    for task in (row for batch in batches for row in batch.to_pylist()):
        shards = filter(None, (task["members"], task["others"]))
        shard_ranks = [np.frombuffer(shard, np.int64) for shard in shards]
        height = max(map(len, shard_ranks)).bit_length()
        trees = [_build_tree(ranks, lead_bits, height) for ranks in shard_ranks]
        members = _rotate_left(
            np.concatenate([tree[0].pattern for tree in trees]), -task["turn"]
        )
        roots = np.arange(len(members))
        for a, b in _find_close_pairs(trees[0], trees[-1], max_distance):
            merge_sets(roots, a, b + len(members) - len(shard_ranks[-1]))
        is_non_root = members[roots] != members
        members = members.view(np.int64)
        yield {"a": members[is_non_root], "b": members[roots[is_non_root]]}

"""Rank suffixes by prefix doubling (Manber and Myers, 1993), discarding unique suffixes.

At each depth, a suffix's rank is the first position with the same prefix of that length. The pair
of ranks at ``position`` and ``position + offset`` identifies a prefix ``offset`` bytes longer, so
sorting the pairs and reranking doubles the depth without reading the text.

Using first positions as ranks has two benefits. A suffix has an earlier occurrence if and only if
its rank is less than its position. Also, ranks increase in step with positions along a duplicated
passage, so ranks and pairs can be run-length encoded for the shuffle, using a few numbers for
hundreds of suffixes. The exception is the seed ranking, which compares the leading bytes directly
and may use any position with the same prefix as the rank.

Each block ranks its suffixes locally and shuffles only one representative per distinct prefix. A
suffix whose rank points into its own block therefore inherits that representative's global rank.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, inline, struct

from bondrecon.llm.suffix_dedup.blocks import BLOCK_SCHEMA, OFFSET_BITS
from bondrecon.llm.support import arrays
from bondrecon.llm.support.frames import (
    Columns,
    map_batches,
    stage,
    choose_partition_count,
)
from bondrecon.llm.support.packets import Chunk, PacketLayout, reduce_buckets
from bondrecon.llm.support.superkmers import WindowPartitioner, build_partitioner
from bondrecon.llm.support.words import slice_to_binary_array, concat_text_bytes

Keys = list[np.ndarray]

# Maximum number of leading bytes that the seed ranking compares directly.
_SEED_BYTES = 32
_MINIMISER_BYTES = 12

# Pairs are bucketed by left rank, in cells of 2 ** _CELL_BITS, and by distance to the right rank.
# This avoids skew from both heavily duplicated passages and common phrases with many continuations.
_CELL_BITS = 9
_BLOCKS_PER_TASK = 64

# Runs of suffixes in block ``bucket`` whose rank is their position minus ``distance``.
_RANK_PACKETS = PacketLayout(start=np.int32, length=np.int32, distance=np.int64)
_RANK_LIST_TYPE = "array<struct<start: binary, length: binary, distance: binary>>"
_PAIR_LIST_TYPE = (
    "array<struct<bucket: long, size: long, position: long, left: long, right: long>>"
)
_SEED_PACKETS = PacketLayout(
    work="length", position=np.int64, length=np.int32, text=bytes
)


def rank_suffixes(blocks: DataFrame, length: int) -> DataFrame:
    """Return each block's ``regions`` and its ``ranks`` at depth ``length``; see ``unpack_ranks``.

    Stops early once every suffix is unique. Each doubling round is materialised to shared storage.
    """
    depth = min(_SEED_BYTES, (length + 2) // 3)
    ddl = f"{BLOCK_SCHEMA}, own {_RANK_LIST_TYPE}"
    blocks = stage(map_blocks(blocks, partial(_rank_local_seeds, depth=depth), ddl))
    num_partitions = choose_partition_count(blocks, blocks.count(), _BLOCKS_PER_TASK)
    routing = build_partitioner(
        blocks, partial(_compute_batch_minimisers, depth=depth), _SEED_PACKETS
    )
    seeds = map_blocks(
        blocks, partial(_pack_seeds, depth=depth, routing=routing), _SEED_PACKETS.ddl
    )
    rerank_fn = partial(_rerank, unpack=partial(_unpack_seeds, depth=depth))
    ranked = _group_ranks_by_block(
        blocks,
        routing.shuffle.reduce(seeds, rerank_fn, _RANK_PACKETS.ddl),
        num_partitions,
    )

    while True:
        offset = min(depth, length - depth)
        ddl = f"block long, own {_RANK_LIST_TYPE}, pairs {_PAIR_LIST_TYPE}"
        paired = stage(
            map_blocks(ranked, partial(_build_rank_pairs, offset=offset), ddl)
        )
        pairs = paired.select(inline("pairs"))
        rerank_fn = partial(_rerank, unpack=_unpack_pairs)
        global_ranks = reduce_buckets(
            pairs, routing.shuffle.buckets, rerank_fn, _RANK_PACKETS.ddl, ["position"]
        )
        ranked = _group_ranks_by_block(paired, global_ranks, num_partitions)
        depth = depth + offset
        if depth == length or pairs.isEmpty():
            return ranked.join(blocks.select("block", "regions"), "block")


def unpack_ranks(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of a block's non-unique suffixes, and the ranks indexed by offset.

    Unique suffixes have rank -1.
    """
    packets = pa.RecordBatch.from_struct_array(block["ranks"].flatten())
    start, length, distance = _RANK_PACKETS.unpack(packets).values()
    starts, ends = arrays.merge_spans(start, start + length)
    duplicate_offsets = arrays.concat_ranges(starts, ends - starts)
    ranks = np.full(ends.max(initial=0), -1)
    ranks[duplicate_offsets] = _block_start_position(block) + duplicate_offsets

    def expand_runs(mask: np.ndarray) -> list[np.ndarray]:
        return [
            arrays.concat_ranges(run_starts[mask], length[mask])
            for run_starts in (start, start - distance)
        ]

    in_block = (start - distance) >> OFFSET_BITS == 0
    offsets, external_targets = expand_runs(~in_block)
    ranks[offsets] = _block_start_position(block) + external_targets
    offsets, local_targets = expand_runs(in_block & (distance != 0))
    ranks[offsets] = ranks[local_targets]
    return duplicate_offsets, ranks


def _block_start_position(block: pa.RecordBatch) -> int:
    return block["block"][0].as_py() << OFFSET_BITS


def map_blocks(
    blocks: DataFrame, function: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``function`` to one block at a time."""
    return map_batches(
        blocks, lambda batches: map(function, _iter_single_rows(batches)), ddl
    )


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _group_ranks_by_block(
    blocks: DataFrame, global_ranks: DataFrame, num_partitions: int
) -> DataFrame:
    """Collect each block's local and global ranks, giving at most two ranks per suffix."""
    global_packets = global_ranks.select(
        col("bucket").alias("block"), struct(*_RANK_PACKETS.fields).alias("packet")
    )
    packets = global_packets.union(blocks.select("block", explode("own"))).repartition(
        num_partitions, "block"
    )
    return packets.groupBy("block").agg(collect_list("packet").alias("ranks"))


def _find_first_occurrences(keys: Keys) -> np.ndarray:
    hashes = keys[0] * np.uint64(arrays.GOLDEN_RATIO_64)
    for key in keys[1:]:
        hashes ^= hashes >> 32
        hashes += key
        hashes *= arrays.GOLDEN_RATIO_64
    return arrays.find_first_occurrences(
        hashes, lambda a, b: np.logical_or.reduce([key[a] != key[b] for key in keys])
    )


def _build_rank_packets(
    positions: np.ndarray, first_indices: np.ndarray
) -> dict[str, object]:
    """Run-length encode the ranks of non-unique suffixes into one packet per block."""
    duplicate_indices = np.flatnonzero(np.bincount(first_indices)[first_indices] > 1)
    positions, distances = (
        positions[duplicate_indices],
        positions[duplicate_indices] - positions[first_indices[duplicate_indices]],
    )
    run_starts, run_lengths = arrays.runs(arrays.subtract_index(positions), distances)
    block, start = np.divmod(positions[run_starts], 1 << OFFSET_BITS)
    return _RANK_PACKETS.pack(
        block,
        {"start": start, "length": run_lengths, "distance": distances[run_starts]},
    )


def _to_single_list_array(**fields: object) -> pa.Array:
    structs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays([0, len(structs)], structs)


def _encode_local_ranks(offsets: np.ndarray, first_indices: np.ndarray) -> pa.Array:
    packets = _build_rank_packets(offsets, first_indices)
    return _to_single_list_array(
        **{name: packets[name] for name in _RANK_PACKETS.fields}
    )


def _rerank(
    chunks: Iterator[Chunk], unpack: Callable[[pa.RecordBatch], tuple[np.ndarray, Keys]]
) -> Iterator[Columns]:
    """Rank each suffix by the position of its key's first occurrence in bucket order."""
    carryover = None
    for rows, bucket_continues in chunks:
        positions, keys = unpack(rows)
        if carryover:
            positions, *keys = map(np.concatenate, zip(carryover, [positions, *keys]))
        first_indices = _find_first_occurrences(keys)
        yield _build_rank_packets(positions, first_indices)
        carryover = None
        if bucket_continues:
            is_first = first_indices == np.arange(len(first_indices))
            carryover = [column[is_first] for column in (positions, *keys)]


def _get_seed_offsets(block: pa.RecordBatch, depth: int) -> np.ndarray:
    lengths = block["regions"].flatten().field("length").to_numpy()
    return arrays.concat_ranges(
        arrays.lengths_to_offsets(lengths + 1)[:-1], lengths - depth + 1
    )


def _build_seed_keys(data: np.ndarray, offsets: np.ndarray, depth: int) -> Keys:
    """Encode the ``depth`` bytes starting at each offset as uint64 key columns."""
    packed_bytes = arrays.sliding_uint64_view(data) & (1 << 8 * min(depth, 8)) - 1
    return [
        packed_bytes[start:][offsets]
        for start in (*range(0, depth - 8, 8), max(depth - 8, 0))
    ]


def _rank_local_seeds(block: pa.RecordBatch, depth: int) -> Columns:
    offsets = _get_seed_offsets(block, depth)
    first_indices = _find_first_occurrences(
        _build_seed_keys(concat_text_bytes(block["text"])[0], offsets, depth)
    )
    return block.append_column("own", _encode_local_ranks(offsets, first_indices))


def _find_distinct_seeds(
    block: pa.RecordBatch, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first offset and the minimiser of each distinct seed in the block."""
    data = concat_text_bytes(block["text"])[0]
    local_ranks = _RANK_PACKETS.unpack(
        pa.RecordBatch.from_struct_array(block["own"].flatten())
    )
    is_first = np.ones(len(data), bool)
    is_duplicate_run = local_ranks["distance"] > 0
    is_first[
        arrays.concat_ranges(
            local_ranks["start"][is_duplicate_run],
            local_ranks["length"][is_duplicate_run],
        )
    ] = False
    offsets = _get_seed_offsets(block, depth)
    offsets = offsets[is_first[offsets]]
    width = min(_MINIMISER_BYTES, depth)
    minimisers = arrays.rolling_min(
        arrays.hash_byte_windows(data, width), depth - width + 1
    )
    return offsets, minimisers[offsets]


def _compute_batch_minimisers(blocks: pa.RecordBatch, depth: int) -> np.ndarray:
    return np.concatenate(
        [_find_distinct_seeds(block, depth)[1] for block in _iter_single_rows([blocks])]
    )


def _pack_seeds(
    block: pa.RecordBatch, depth: int, routing: WindowPartitioner
) -> Columns:
    data = concat_text_bytes(block["text"])[0]
    offsets, minimisers = _find_distinct_seeds(block, depth)
    hashes = arrays.hash_byte_windows(data, depth)[offsets]
    buckets, start, length = routing.superkmers(offsets, minimisers, hashes)
    text = slice_to_binary_array(data, start, start + length + depth - 1)
    seeds = {
        "position": _block_start_position(block) + start,
        "length": length,
        "text": text,
    }
    return routing.shuffle.pack(buckets, seeds)


def _unpack_seeds(packets: pa.RecordBatch, depth: int) -> tuple[np.ndarray, Keys]:
    position, length, text = _SEED_PACKETS.unpack(packets).values()
    (data, starts), order = concat_text_bytes(text), np.argsort(position)
    offsets = arrays.concat_ranges(starts[order], length[order])
    return arrays.concat_ranges(position[order], length[order]), _build_seed_keys(
        data, offsets, depth
    )


def _build_rank_pairs(block: pa.RecordBatch, offset: int) -> Columns:
    """Pair ranks ``offset`` bytes apart, skipping pairs that are unique because either rank is."""
    candidate_offsets, ranks = unpack_ranks(block)
    candidate_offsets = candidate_offsets[
        : np.searchsorted(candidate_offsets, len(ranks) - offset)
    ]
    candidate_offsets = candidate_offsets[ranks[offset:][candidate_offsets] >= 0]
    left = ranks[candidate_offsets]
    right = ranks[offset:][candidate_offsets]
    first_indices = _find_first_occurrences(
        [left.view(np.uint64), right.view(np.uint64)]
    )

    distinct_indices = np.flatnonzero(first_indices == np.arange(len(first_indices)))
    distinct_offsets = candidate_offsets[distinct_indices]
    left = left[distinct_indices]
    right = right[distinct_indices]
    cells, gaps = left >> _CELL_BITS, right - left
    run_starts, run_lengths = arrays.runs(
        arrays.subtract_index(distinct_offsets), left - distinct_offsets, gaps, cells
    )
    pairs = _to_single_list_array(
        bucket=cells[run_starts] ^ arrays.mix64(gaps[run_starts]).view(np.int64),
        size=run_lengths,
        position=_block_start_position(block) + distinct_offsets[run_starts],
        left=left[run_starts],
        right=right[run_starts],
    )
    return {
        "block": block["block"],
        "own": _encode_local_ranks(candidate_offsets, first_indices),
        "pairs": pairs,
    }


def _unpack_pairs(pairs: pa.RecordBatch) -> tuple[np.ndarray, Keys]:
    run_lengths = pairs["size"].to_numpy()
    position, left, right = (
        arrays.concat_ranges(pairs[name].to_numpy(), run_lengths)
        for name in ("position", "left", "right")
    )
    return position, [left.view(np.uint64), right.view(np.uint64)]

"""Select candidate suffixes for ranking and pack them into blocks in document order.

Most suffixes in a corpus become unique well before the threshold length, and ranking them would
cost several times the corpus size at every depth. Winnowing (Schleimer et al., 2003) filters most
of them out up front: each substring of the threshold length selects an anchor within itself based
only on content, so equal substrings select equal anchors. Only regions around duplicate anchors
are kept. Hash collisions can cause false positives but never false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from bondrecon.llm.support import arrays, spans
from bondrecon.llm.support.frames import Columns, map_batches, map_texts, stage
from bondrecon.llm.support.packets import (
    Chunk,
    PacketLayout,
    BucketShuffle,
    choose_bucket_count,
    split_resolved_packets,
)
from bondrecon.llm.support.words import to_binary_array, slice_bytes, concat_text_bytes

# A position stores the offset into a block's text in this many low bits, and the block id above.
OFFSET_BITS = 20

# A block holds document regions, each followed by a separator byte that is not part of any suffix.
BLOCK_SCHEMA = (
    "block long, text binary, "
    "regions array<struct<doc_id: long, version: int, start: int, length: int>>"
)

MAX_LENGTH = 1 << 14

_REGION_STARTS = 1 << 15
_BLOCK_BYTES = (1 << OFFSET_BITS) - _REGION_STARTS - MAX_LENGTH
_BLOCKS_PER_PARTITION = 1 << 20

_ANCHOR_PACKETS = PacketLayout(hash=np.uint64, doc_id=np.int64, offset=np.int32)
_REPEAT_PACKETS = PacketLayout(doc_id=np.int64, offset=np.int32)


def build_candidate_blocks(texts: DataFrame, length: int) -> DataFrame:
    """Build ``BLOCK_SCHEMA`` rows covering all occurrences of repeated ``length``-byte substrings.

    Positions are ordered by ``doc_id``, ``version`` and start. Duplicate rows are included once.
    """
    texts_with_spans = texts.join(stage(_find_candidate_spans(texts, length)), "doc_id")
    ddl = "doc_id long, version int, start int, text binary"
    regions = stage(
        map_texts(texts_with_spans, partial(_extract_regions, length=length), ddl)
    )
    sorted_regions = regions.sort("doc_id", "version", "start").withColumn(
        "part", spark_partition_id()
    )
    return map_batches(sorted_regions, _fill_blocks, BLOCK_SCHEMA)


def _anchor_bytes(length: int) -> int:
    return (length + 1) // 2


def _find_candidate_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return ``spans`` per ``doc_id`` for ``length``-byte substrings with a duplicate anchor."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = choose_bucket_count(
        2 * total_bytes / (length - _anchor_bytes(length) + 2)
    )
    by_hash = BucketShuffle(_ANCHOR_PACKETS, num_buckets)
    home = BucketShuffle(_REPEAT_PACKETS, num_buckets)
    pack_fn = partial(_pack_anchors, length=length, by_hash=by_hash, home=home)
    anchors = map_texts(texts.select("doc_id", "text"), pack_fn, _ANCHOR_PACKETS.ddl)
    duplicates = by_hash.reduce(
        anchors, partial(_find_repeated_anchors, home=home), _REPEAT_PACKETS.ddl
    )
    candidate_spans = home.reduce(
        duplicates,
        partial(_expand_anchors_to_spans, length=length),
        spans.DOCUMENT_SPANS_SCHEMA,
    )
    return spans.collect_spans_by_document(candidate_spans, "spans").drop("version")


def _pack_anchors(
    batch: pa.RecordBatch, length: int, by_hash: BucketShuffle, home: BucketShuffle
) -> Columns:
    """Pack one anchor per distinct hash, plus the batch's local duplicates marked as resolved."""
    data, text_offsets = concat_text_bytes(batch["text"])
    width = _anchor_bytes(length)
    hashes = arrays.hash_byte_windows(data, width)
    indexed_hashes = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    minimisers = arrays.rolling_min(indexed_hashes, length - width + 1)
    position = (minimisers[arrays.runs(minimisers)[0]] & 0xFFFFFFFF).astype(np.int64)
    row = np.searchsorted(text_offsets, position, "right") - 1
    in_bounds = position + width <= text_offsets[row + 1]
    position = position[in_bounds]
    row = row[in_bounds]

    hashes = hashes[position]
    distinct_indices, duplicate_indices = _distinct_and_repeated(hashes)
    doc_id = batch["doc_id"].to_numpy()[row]
    output_indices = np.concatenate([distinct_indices, duplicate_indices])
    anchors = {
        "hash": np.concatenate(
            [hashes[distinct_indices], np.zeros(len(duplicate_indices), np.uint64)]
        ),
        "doc_id": doc_id[output_indices],
        "offset": (position - text_offsets[row])[output_indices],
    }
    buckets = [
        by_hash.bucket_of(hashes[distinct_indices]),
        ~home.bucket_of(doc_id[duplicate_indices]),
    ]
    return by_hash.pack(np.concatenate(buckets), anchors)


def _distinct_and_repeated(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, and all indices of duplicated hashes."""
    first_indices = arrays.find_first_occurrences(
        arrays.mix64(hashes), lambda a, b: hashes[a] != hashes[b]
    )
    counts = np.bincount(first_indices, minlength=len(first_indices))
    return np.flatnonzero(counts), np.flatnonzero(counts[first_indices] > 1)


def _find_repeated_anchors(
    chunks: Iterator[Chunk], home: BucketShuffle
) -> Iterator[Columns]:
    carryover = []
    for chunk, bucket_continues in chunks:
        resolved_packets, packets = split_resolved_packets(chunk)
        yield resolved_packets

        anchors = _ANCHOR_PACKETS.unpack(packets, *carryover)
        distinct_indices, duplicate_indices = _distinct_and_repeated(anchors["hash"])
        duplicates = {
            key: anchors[key][duplicate_indices] for key in _REPEAT_PACKETS.fields
        }
        yield home.pack(home.bucket_of(duplicates["doc_id"]), duplicates)
        carryover = (
            [{key: anchors[key][distinct_indices] for key in anchors}]
            if bucket_continues
            else []
        )


def _expand_anchors_to_spans(chunks: Iterator[Chunk], length: int) -> Iterator[Columns]:
    for packets, _ in chunks:
        doc_id, offset = _REPEAT_PACKETS.unpack(packets).values()
        start = np.maximum(offset + _anchor_bytes(length) - length, 0)
        yield spans.build_document_spans(
            doc_id, np.zeros(len(doc_id), np.int32), start, offset + length
        )


def _extract_regions(batch: pa.RecordBatch, length: int) -> Columns:
    """Extract span bytes, splitting long spans so each substring lies in exactly one region."""
    data, text_offsets = concat_text_bytes(batch["text"])
    row, start, end = spans.merge_span_lists(batch["spans"])
    end = np.minimum(end, np.diff(text_offsets)[row])
    region_counts = np.maximum((end - start - length) // _REGION_STARTS + 1, 0)
    row, start, end = (np.repeat(values, region_counts) for values in (row, start, end))
    start += _REGION_STARTS * arrays.concat_ranges(
        np.zeros_like(region_counts), region_counts
    )
    end = np.minimum(end, start + _REGION_STARTS + length - 1)
    return {
        "doc_id": batch["doc_id"].take(row),
        "version": batch["version"].take(row),
        "start": start,
        "text": slice_bytes(data, text_offsets[row] + start, text_offsets[row] + end),
    }


def _fill_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    keys = ["doc_id", "version", "start"]
    block_count = 0
    previous_row = []
    for batch in batches:
        combined = pa.concat_batches([*previous_row, batch])
        distinct_indices = arrays.runs(*(combined[key].to_numpy() for key in keys))[0][
            len(previous_row) :
        ]
        regions = combined.take(distinct_indices)
        previous_row = [combined.slice(len(combined) - 1)]

        data, offsets = concat_text_bytes(regions["text"], b"\0")
        block_starts, region_counts = arrays.runs(offsets[:-1] // _BLOCK_BYTES)
        bounds = arrays.lengths_to_offsets(region_counts)
        region_metadata = regions.select(keys).append_column(
            "length", pa.array(np.diff(offsets) - 1)
        )
        partition_id = regions["part"].to_numpy()[block_starts].astype(np.int64)
        yield {
            "block": partition_id * _BLOCKS_PER_PARTITION
            + block_count
            + np.arange(len(block_starts)),
            "text": to_binary_array(data, offsets[bounds]),
            "regions": pa.ListArray.from_arrays(
                bounds, region_metadata.to_struct_array()
            ),
        }
        block_count += len(block_starts)

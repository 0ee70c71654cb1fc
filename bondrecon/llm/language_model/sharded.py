"""Probe a Bloom filter that is too large to broadcast by shuffling the keys to its segments.

A *requester*, identified by the ``asker`` column, is a row that needs counts for many keys, such as
a batch of texts. It sends its keys deduplicated and sorted, so even the most frequent word causes
no skew. Each segment responds with one level per key and omits the keys: concatenated in segment
order, the levels align with the requester's sorted keys.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, length

from bondrecon.llm.language_model import bloom
from bondrecon.llm.support import arrays
from bondrecon.llm.support.frames import Columns, map_batches, map_rows, stage
from bondrecon.llm.support.packets import (
    Chunk,
    PacketLayout,
    BucketShuffle,
    reduce_buckets,
)
from bondrecon.llm.support.words import to_binary_array, concat_text_bytes

KeyExtractor = Callable[[Columns], np.ndarray]

_REQUEST_PACKETS = PacketLayout(
    work="keys", asker=np.int64, keys=np.int32, wanted=bytes
)
_RESPONSE_PACKETS = PacketLayout(
    work="keys", asker=np.int64, segment=np.int32, keys=np.int32, levels=bytes
)
_REQUESTERS_PER_BUCKET = 8


def fetch_levels(
    counts: bloom.CountFilter, requesters: DataFrame, keys_of: KeyExtractor, turns: int
) -> DataFrame:
    """Add a ``levels`` column with the filter levels of each row's keys; see ``build_lookup``.

    Every row must have at least one key. Rows are read several times, so their ``asker`` ids must
    be unique and stable. The filter is probed in ``turns`` passes, each covering a range of
    segments, so only one pass's keys are on disk at a time.
    """
    response_shuffle = BucketShuffle(
        _RESPONSE_PACKETS, requesters.count() // _REQUESTERS_PER_BUCKET + 1
    )
    segment_ranges = bloom.split_segments(counts.segments, turns)
    responses = [
        stage(_probe_segments(counts, part, requesters, keys_of, response_shuffle))
        for part in segment_ranges
    ]
    levels = response_shuffle.reduce(
        reduce(DataFrame.union, responses),
        _assemble_levels,
        "asker long, levels binary",
    )
    # Force a sort-merge join: Spark sees only the levels' compressed size and might broadcast them.
    return requesters.join(levels.hint("merge"), "asker")


def build_lookup(keys: np.ndarray, levels: bytes) -> bloom.Lookup:
    """Return a function that maps any of ``keys`` to estimated counts using the fetched ``levels``."""
    sorted_keys = arrays.distinct(keys)
    key_levels = np.frombuffer(zstandard.decompress(levels), np.uint8)
    return lambda query_keys: bloom.ESTIMATES[
        key_levels[np.searchsorted(sorted_keys, query_keys)]
    ]


def _probe_segments(
    counts: bloom.CountFilter,
    part: range,
    requesters: DataFrame,
    keys_of: KeyExtractor,
    home: BucketShuffle,
) -> DataFrame:
    """Probe the segments in ``part``. Each gets its own bucket and sorts before its requests."""
    request_shuffle = BucketShuffle(_REQUEST_PACKETS, len(part))
    pack_fn = partial(
        _pack_requests,
        keys_of=keys_of,
        segments=counts.segments,
        part=part,
        outward=request_shuffle,
    )
    requests = request_shuffle.route(
        map_rows(requesters, pack_fn, _REQUEST_PACKETS.ddl)
    )
    segments_df = counts.table.filter(col("segment").between(part[0], part[-1])).select(
        (col("segment") - part[0]).alias("bucket"),
        (length("bits") / 8).cast("long").alias("size"),
        "bits",
    )
    combined_df = requests.unionByName(segments_df, allowMissingColumns=True)
    serve_fn = partial(_serve_requests, segments=counts.segments, home=home)
    return reduce_buckets(
        combined_df, len(part), serve_fn, _RESPONSE_PACKETS.ddl, order=[isnull("bits")]
    )


def _pack_requests(
    row: Columns,
    keys_of: KeyExtractor,
    segments: int,
    part: range,
    outward: BucketShuffle,
) -> Columns:
    keys = keys_of(row)
    segment_ids = bloom.segment_of(keys, segments)
    keys = arrays.distinct(
        keys.compress((segment_ids >= part.start) & (segment_ids < part.stop))
    )
    segment_ids = bloom.segment_of(keys, segments)
    run_starts, key_counts = arrays.runs(segment_ids)
    requests = {
        "asker": np.full(len(key_counts), row["asker"]),
        "keys": key_counts,
        "wanted": to_binary_array(keys, arrays.lengths_to_offsets(key_counts)),
    }
    return outward.pack(segment_ids[run_starts] - part.start, requests)


def _iter_segment_requests(
    chunks: Iterator[Chunk],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield requests and filter bits one segment at a time. A missing segment is all zeros."""
    current_bucket, bits = None, None
    for rows, _ in chunks:
        buckets = rows["bucket"].to_numpy()
        for start, count in zip(*arrays.runs(buckets)):
            stored_bits = rows["bits"][start].as_py()
            if buckets[start] != current_bucket:
                current_bucket = buckets[start]
                bits = np.frombuffer(
                    stored_bits or bytes(bloom.SEGMENT_BYTES), np.uint8
                )
            if len(requests := rows[start + bool(stored_bits) : start + count]):
                yield requests, bits


def _serve_requests(
    chunks: Iterator[Chunk], segments: int, home: BucketShuffle
) -> Iterator[Columns]:
    for rows, bits in _iter_segment_requests(chunks):
        requests = _REQUEST_PACKETS.unpack(rows)
        keys = concat_text_bytes(requests["wanted"])[0].view(np.uint64)
        block_ids = bloom.block_in_segment(
            keys, segments, len(bits) // bloom.BLOCK_BYTES
        )
        offsets = arrays.lengths_to_offsets(requests["keys"])
        responses = requests | {
            "segment": bloom.segment_of(keys[offsets[:-1]], segments),
            "levels": to_binary_array(
                bloom.probe_levels(bits, block_ids, keys), offsets
            ),
        }
        yield home.pack(home.bucket_of(requests["asker"]), responses)


def _assemble_levels(chunks: Iterator[Chunk]) -> Iterator[Columns]:
    """Concatenate each requester's levels in segment order. A bucket holds only a few requesters,
    so it is buffered in full."""
    buffered: list[pa.RecordBatch] = []
    for packets, has_more in chunks:
        buffered.append(packets)
        if has_more:
            continue
        responses = _RESPONSE_PACKETS.unpack(pa.concat_batches(buffered))
        buffered = []
        sort_indices = np.lexsort((responses["segment"], responses["asker"]))
        levels, offsets = concat_text_bytes(responses["levels"].take(sort_indices))
        requester_ids = responses["asker"][sort_indices]
        run_starts = arrays.runs(requester_ids)[0]
        level_groups = np.split(levels, offsets[run_starts[1:]])
        yield {
            "asker": requester_ids[run_starts],
            "levels": [zstandard.compress(group, 1) for group in level_groups],
        }

"""Shuffle many small records as packets and read the resulting buckets in bounded chunks.

One Spark row per word or byte position costs several times its payload. A packet is a single row
holding all of a batch's records for one ``bucket``, with one binary column per field. Its ``size``
is the processing cost of those records.

Buckets have a fixed size, so a large corpus has more buckets than a batch has records. Packets are
then routed to bucket ranges first and subdivided there, as in a radix sort. No step writes to more
than ``FAN_OUT`` destinations, which keeps both packets and shuffle blocks large.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from bondrecon.llm.support.arrays import mix64, lengths_to_offsets, runs, sums
from bondrecon.llm.support.frames import Columns, map_batches, choose_partition_count
from bondrecon.llm.support.words import to_binary_array, concat_text_bytes

Records = dict[str, np.ndarray | pa.Array]

# Rows from consecutive buckets, and a flag set when a single bucket continues in the next chunk.
Chunk = tuple[pa.RecordBatch, bool]
Reducer = Callable[[Iterator[Chunk]], Iterable[Columns]]

# Target total packet size per bucket and per chunk.
BUCKET_SIZE = 1 << 19
CHUNK_SIZE = BUCKET_SIZE * 3 // 2
FAN_OUT = 1 << 12

_BUCKETS_PER_TASK = 64


class PacketLayout:
    """Packet schema mapping each field to a NumPy type, or to ``bytes`` for compressed strings.

    ``work`` names the field holding a record's cost (1 if unset). The first field must be numeric.
    """

    def __init__(self, work: str | None = None, **fields: type):
        self.work, self.fields = work, fields
        length_columns = [
            f"{name}_lengths" for name, dtype in fields.items() if dtype is bytes
        ]
        columns = (f"{name} binary" for name in ("beyond", *fields, *length_columns))
        self.ddl = ", ".join(["bucket long, size long", *columns])

    def pack(
        self, buckets: np.ndarray, records: Records, width: int = 1
    ) -> dict[str, object]:
        """Build one packet per ``width`` consecutive ``buckets``, preserving record order in it."""
        range_ids, remainders = np.divmod(buckets.astype(np.int64), width)
        relative_ids = range_ids - range_ids.min(initial=0)
        # Narrow integer types sort in linear time.
        sort_keys = relative_ids.astype(np.min_scalar_type(relative_ids.max(initial=0)))
        order = np.argsort(sort_keys, kind="stable")
        starts, counts = runs(sort_keys[order])
        offsets = lengths_to_offsets(counts)
        packets = {
            "bucket": range_ids[order[starts]] * width,
            "size": sums(records[self.work][order], counts) if self.work else counts,
            "beyond": to_binary_array(
                remainders[order].astype(np.int32), offsets * (width > 1)
            ),
        }
        for name, dtype in self.fields.items():
            values = records[name].take(order)
            if dtype is bytes:
                packets[name], packets[f"{name}_lengths"] = _compress(values, offsets)
            else:
                packets[name] = to_binary_array(
                    values.astype(dtype, copy=False), offsets
                )
        return packets

    def unpack(self, packets: pa.RecordBatch, *earlier: Records) -> Records:
        """Decode the records in ``packets`` in order, appending them to any ``earlier`` records."""
        records = {}
        for name, dtype in self.fields.items():
            previous = [part[name] for part in earlier]
            if dtype is bytes:
                strings = _decompress(packets[name], packets[f"{name}_lengths"])
                records[name] = pa.concat_arrays([*previous, strings])
            else:
                records[name] = np.concatenate(
                    [*previous, concat_text_bytes(packets[name])[0].view(dtype)]
                )
        return records

    def divide(self, chunks: Iterator[Chunk], width: int) -> Iterator[Columns]:
        """Repack records into packets that each cover a narrower range of ``width`` buckets."""
        name, dtype = next(iter(self.fields.items()))
        for packets, _ in chunks:
            counts = (
                pc.binary_length(packets[name]).to_numpy() // np.dtype(dtype).itemsize
            )
            buckets = np.repeat(packets["bucket"].to_numpy(), counts)
            has_offset = np.repeat(
                pc.binary_length(packets["beyond"]).to_numpy() > 0, counts
            )
            buckets[has_offset] += concat_text_bytes(packets["beyond"])[0].view(
                np.int32
            )
            yield self.pack(buckets, self.unpack(packets), width)


@dataclass(frozen=True)
class BucketShuffle:
    """Shuffles records with the given ``layout`` into a fixed number of ``buckets``.

    An already resolved record can be placed in the negative bucket ``~n`` to be forwarded, without
    unpacking, to bucket ``n`` of the next shuffle; see ``split_resolved_packets``.
    """

    layout: PacketLayout
    buckets: int

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Hash integer ``keys`` uniformly into buckets."""
        return (mix64(keys) % self.buckets).view(np.int64)

    def pack(self, buckets: np.ndarray, records: Records) -> Columns:
        """Pack ``records`` for the first routing step towards their target ``buckets``."""
        return self.layout.pack(buckets, records, self._widths()[0])

    def route(self, packets: DataFrame) -> DataFrame:
        """Run all shuffle steps except the last, leaving each packet with a single target bucket.

        Records that start in the same packet and share a bucket stay together and in order.
        """
        widths = self._widths()
        for width, next_width in zip(widths, widths[1:]):
            repack = partial(self.layout.divide, width=next_width)
            lanes = ceil(width / _BUCKETS_PER_TASK * 4)
            packets = reduce_buckets(
                packets, self.buckets, repack, self.layout.ddl, lanes=lanes
            )
        return packets

    def reduce(self, packets: DataFrame, function: Reducer, ddl: str) -> DataFrame:
        """Route ``packets`` to their buckets and apply ``function``; see ``reduce_buckets``."""
        return reduce_buckets(self.route(packets), self.buckets, function, ddl)

    def _widths(self) -> list[int]:
        """Return the number of buckets a packet covers at each routing step."""
        steps = max(ceil(log(self.buckets, FAN_OUT)), 1)
        return [
            ceil(self.buckets ** (1 / steps)) ** power
            for power in reversed(range(steps))
        ]


def choose_bucket_count(num_records: float) -> int:
    """Return the number of buckets needed to hold ``num_records`` at the target bucket size."""
    return int(num_records) // BUCKET_SIZE + 1


def split_resolved_packets(
    packets: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a chunk into negative-bucket packets, rekeyed for the next shuffle, and the rest."""
    buckets = packets["bucket"].to_numpy()
    count = np.searchsorted(buckets, 0)
    return (
        packets[:count].set_column(0, "bucket", pa.array(~buckets[:count])),
        packets[count:],
    )


def reduce_buckets(
    rows: DataFrame,
    buckets: int,
    function: Reducer,
    ddl: str,
    order: Iterable[str | Column] = (),
    lanes: int = 1,
) -> DataFrame:
    """Partition by ``bucket``, sort by it and ``order``, and pass bounded chunks to ``function``.

    An oversized bucket spans several chunks, so ``function`` must carry state between them. With
    multiple ``lanes``, each bucket is salted across that many tasks instead of going to one.
    """
    num_partitions = choose_partition_count(rows, buckets, _BUCKETS_PER_TASK)
    chunk_size = CHUNK_SIZE
    salted_df = rows.withColumn(
        "lane", spark_partition_id() % lanes if lanes > 1 else lit(0)
    )
    sorted_df = salted_df.repartition(
        num_partitions, "bucket", "lane"
    ).sortWithinPartitions("bucket", *order)
    return map_batches(
        sorted_df, lambda batches: function(_iter_chunks(batches, chunk_size)), ddl
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch], chunk_size: int) -> Iterator[Chunk]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        buckets = rows["bucket"].to_numpy()
        offsets = lengths_to_offsets(rows["size"].to_numpy())
        start = 0
        while (stop := np.searchsorted(offsets, offsets[start] + chunk_size)) < len(
            rows
        ):
            bucket_start = np.searchsorted(buckets, buckets[stop])
            chunk_end = bucket_start if bucket_start > start else stop
            yield rows.slice(start, chunk_end - start), bucket_start <= start
            start = chunk_end
        pending = [rows.slice(start)]
    yield from ((rows, False) for rows in pending if len(rows))


def _compress(strings: pa.Array, offsets: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Join and compress the strings between consecutive ``offsets``; also return their lengths."""
    data, bounds = concat_text_bytes(strings)
    joined = to_binary_array(data, bounds[offsets]).to_numpy(zero_copy_only=False)
    compressed = pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, joined), pa.binary()
    )
    return compressed, to_binary_array(np.diff(bounds).astype(np.int32), offsets)


def _decompress(compressed: pa.Array, lengths: pa.Array) -> pa.Array:
    parts = map(
        zstandard.ZstdDecompressor().decompress,
        compressed.to_numpy(zero_copy_only=False),
    )
    bounds = lengths_to_offsets(concat_text_bytes(lengths)[0].view(np.int32))
    return to_binary_array(np.frombuffer(b"".join(parts), np.uint8), bounds)

"""Request and response routing for text batches that look up counts from other tasks.

A *requester* is a single row that packs a whole batch, identified by its ``asker`` column. It
requests each distinct key once, so even the most frequent word causes no skew. Both requests and
responses are shuffled in packets.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from bondrecon.llm.support import arrays
from bondrecon.llm.support.frames import Columns, staging
from bondrecon.llm.support.packets import (
    CHUNK_SIZE,
    Chunk,
    PacketLayout,
    Records,
    BucketShuffle,
    reduce_buckets,
)
from bondrecon.session import setting
from bondrecon.storage.scratch import materialized

# Takes a bucket ID, all of its buffered rows, and its streamed rows in bounded slices.
CogroupFunction = Callable[
    [int, pa.RecordBatch, Iterable[pa.RecordBatch]], Iterable[Columns]
]

# Takes a requester row and all of its responses, in any order.
ResponseHandler = Callable[[Columns, Records], Columns]

_LARGE_ROWS_PER_FILE = 12
_REQUESTERS_PER_BUCKET = 4


def pack_row(fields: Columns) -> dict[str, list[bytes]]:
    """Serialise each numeric array in ``fields`` to bytes and return them as a single row."""
    return {name: [np.asarray(values).tobytes()] for name, values in fields.items()}


def unpack_text_keys(row: Columns) -> Records:
    """Return the ``text_key`` of each text in a batch packed by ``pack_row``."""
    return {
        name: np.frombuffer(row[name], np.int64) for name in ("row_id", "row_digest")
    }


def limit_rows_per_file(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit files to a few large rows, since Parquet is read in batches of thousands of rows."""
    return setting(
        spark, "spark.sql.files.maxRecordsPerFile", str(_LARGE_ROWS_PER_FILE)
    )


@contextmanager
def numbered(batches: DataFrame, apart: bool = False) -> Iterator[DataFrame]:
    """Yield a materialised copy of ``batches`` with unique, uniformly distributed ``asker`` IDs.

    IDs generated with ``apart=True`` never collide with those generated with ``apart=False``.
    """
    spark = batches.sparkSession
    row_id = monotonically_increasing_id()
    # xxhash64 is a bijection on 64-bit integers, so the IDs stay unique.
    requesters = batches.withColumn("asker", xxhash64(-1 - row_id if apart else row_id))
    with ExitStack() as stack:
        with staging(spark), limit_rows_per_file(spark):
            materialized_df = stack.enter_context(materialized(requesters))
        yield materialized_df


def cogroup_buckets(
    buffered: DataFrame,
    streamed: DataFrame | None,
    num_buckets: int,
    function: CogroupFunction,
    ddl: str,
) -> DataFrame:
    """Cogroup by ``bucket`` and apply ``function``. Only ``buffered`` rows are loaded in full."""
    rows = buffered.withColumn("passing", lit(False))
    if streamed is not None:
        streamed_rows = streamed.withColumn("passing", lit(True))
        rows = rows.unionByName(streamed_rows, allowMissingColumns=True)
    return reduce_buckets(
        rows,
        num_buckets,
        partial(_cogroup_partition, function=function),
        ddl,
        order=["passing"],
    )


@dataclass(frozen=True)
class WayHome:
    """Routes response records back to their ``numbered`` requester rows by the ``asker`` field."""

    shuffle: BucketShuffle

    @staticmethod
    def of(response_layout: PacketLayout, num_requesters: int) -> "WayHome":
        """Create a router for ``response_layout`` packets, sized for ``num_requesters``."""
        return WayHome(
            BucketShuffle(response_layout, num_requesters // _REQUESTERS_PER_BUCKET + 1)
        )

    def pack(self, responses: Records) -> Columns:
        """Pack ``responses`` into packets, bucketed by requester ID."""
        return self.shuffle.pack(responses["asker"] % self.shuffle.buckets, responses)

    def deliver(
        self,
        requesters: DataFrame,
        packets: DataFrame,
        function: ResponseHandler,
        ddl: str,
        turns: int = 1,
    ) -> list[DataFrame]:
        """Apply ``function`` to each requester and its responses. Return one DataFrame per pass."""
        num_buckets = self.shuffle.buckets
        bucketed_requesters = requesters.select(
            pmod("asker", lit(num_buckets)).alias("bucket"),
            lit(CHUNK_SIZE).alias("size"),
            struct("*").alias("row"),
        )
        tables, turns = (self.shuffle.route(packets), bucketed_requesters), min(
            turns, num_buckets
        )
        dispatch = partial(self._hand_over, function=function)
        pass_filters = (col("bucket") % turns == pass_idx for pass_idx in range(turns))
        return [
            cogroup_buckets(
                *(df.filter(cond) for df in tables), num_buckets, dispatch, ddl
            )
            for cond in pass_filters
        ]

    def _hand_over(
        self,
        _: int,
        packets: pa.RecordBatch,
        requesters: Iterable[pa.RecordBatch],
        function: ResponseHandler,
    ) -> Iterator[Columns]:
        responses = self.shuffle.layout.unpack(packets)
        for row in chain.from_iterable(
            batch["row"].to_pylist() for batch in requesters
        ):
            indices = np.flatnonzero(responses["asker"] == row["asker"])
            yield function(
                row, {name: values.take(indices) for name, values in responses.items()}
            )


def _cogroup_partition(
    chunks: Iterator[Chunk], function: CogroupFunction
) -> Iterator[Columns]:
    slices = (
        batch.slice(start, size)
        for batch, _ in chunks
        for start, size in zip(
            *arrays.runs(*map(np.asarray, (batch["bucket"], batch["passing"])))
        )
    )
    for bucket, bucket_slices in groupby(
        slices, lambda batch: batch["bucket"][0].as_py()
    ):
        yield from function(bucket, *_split_buffered_and_streamed(bucket_slices))


def _split_buffered_and_streamed(
    slices: Iterator[pa.RecordBatch],
) -> tuple[pa.RecordBatch, Iterable[pa.RecordBatch]]:
    buffered = []
    for batch in slices:
        if batch["passing"][0].as_py():
            return pa.concat_batches([*buffered, batch[:0]]), chain([batch], slices)
        buffered.append(batch)
    return pa.concat_batches(buffered), ()

"""Shared input, checkpointing and execution logic for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bondrecon.sources.schemas import schema_ddl

Streams = Mapping[str, DataFrame]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, using the schema of ``table_name``."""
    reader = spark.readStream.schema(schema_ddl(table_name)).option(
        "recursiveFileLookup", True
    )
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under one ``folder``.

    All state is in partitioned tables, and each micro-batch reads and rewrites only the partitions
    it affects. Jobs use no watermark, so late-arriving rows are never dropped. Unlike with Spark's
    keyed state, the rows for a key don't have to be shuffled to a single task.

    Spark reprocesses the last batch after a restart. Tables record their committed batches and
    skip repeats, so writes are idempotent and output is neither lost nor duplicated.
    """

    inputs: ClassVar[tuple[str, ...]]
    arrival_column: ClassVar[str] = "received_at"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, streams: Streams) -> DataFrame:
        """Return the stream to process in micro-batches; defaults to the job's only input."""
        (input_name,) = self.inputs
        return streams[input_name]

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last completed micro-batch."""

    def start(
        self, streams: Streams, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, using ``trigger_interval`` if set, else ``availableNow``."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(streams)
            .writeStream.foreachBatch(self.apply)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, streams: Streams) -> None:
        """Process all available input, then stop."""
        query = self.start(streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()

"""DataFrame helpers for adding results without affecting other columns, and for staging data."""

import gc
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bondrecon.llm.support.arrays import runs
from bondrecon.session import setting, get_shuffle_partitions
from bondrecon.storage.scratch import materialize

Columns = Mapping[str, object]

TEXT_KEY = "row_id long, row_digest long"

# Target bytes of text per batch. A batch can exceed this because its last text is never split.
BATCH_BYTES = 2 << 20

_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # A retried task may batch its rows differently, so Spark must not mix output across attempts.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


@contextmanager
def staging(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark for an expensive step: small Arrow batches and safe retries."""
    with ExitStack() as stack:
        for key, value in _STAGE_SETTINGS.items():
            stack.enter_context(setting(spark, key, value))
        yield


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage, truncating its lineage and freeing its shuffle files.

    A job with several staged steps only needs disk space for its largest shuffle, and losing an
    executor recomputes at most the current step.
    """
    with staging(df.sparkSession):
        return materialize(df)


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``df`` as columns, replacing any of the same names."""
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def text_key() -> dict[str, Column]:
    """Return a non-null join key for results that depend only on a row's ``text``.

    The key includes ``doc_id`` to avoid skew when many rows have the same text.
    """
    return {"row_id": xxhash64("doc_id"), "row_digest": xxhash64("text")}


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its mapping key, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def join_results(df: DataFrame, results: DataFrame, **keys: Column) -> DataFrame:
    """Left-join ``results``, which has one row per key, replacing columns of the same names.

    ``keys`` maps each join key column in ``results`` to the matching expression on ``df``.
    """
    aliases = {key: temp_column_name() for key in keys}
    result_columns = [name for name in results.columns if name not in keys]
    keyed_df = df.withColumns(
        {aliases[key]: value for key, value in keys.items()}
    ).drop(*result_columns)
    joined_df = keyed_df.join(
        results.withColumnsRenamed(aliases), list(aliases.values()), "left"
    )
    return joined_df.drop(*aliases.values())


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    ddl: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to array or list."""
    schema = _ddl_to_arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers run GC after every task; freeze once to avoid rescanning loaded modules each time.
        if not gc.get_freeze_count():
            gc.freeze()
        for columns in function(batches):
            yield _to_record_batch(columns, schema)
        # Python workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, ddl)


def map_texts(
    df: DataFrame, function: Callable[[pa.RecordBatch], Columns], ddl: str
) -> DataFrame:
    """Apply ``function`` to batches bounded by total ``text`` size."""
    return map_batches(
        df, lambda batches: map(function, rebatch_by_text_size(batches)), ddl
    )


def map_rows(
    df: DataFrame, function: Callable[[Columns], Columns], ddl: str
) -> DataFrame:
    """Apply ``function`` to one row at a time, for rows that each contain a packed batch."""
    return map_batches(
        df,
        lambda batches: (
            function(row) for batch in batches for row in batch.to_pylist()
        ),
        ddl,
    )


def apply_text_udf(
    function: Callable[[pa.RecordBatch], Columns], ddl: str, **inputs: Column
) -> Column:
    """Compute a struct column from size-bounded batches of ``inputs``; one must be ``text``."""
    schema = _ddl_to_arrow_schema(ddl)
    names = list(inputs)

    def apply(*arrays: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size([pa.record_batch(list(arrays), names)])
        structs = [
            _to_record_batch(function(batch), schema).to_struct_array()
            for batch in batches
        ]
        return pa.chunked_array(structs, pa.struct(schema)).combine_chunks()

    return arrow_udf(apply, ddl)(*inputs.values())


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``BATCH_BYTES`` of ``text``."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        for start, length in zip(*runs((np.cumsum(sizes) - sizes) // BATCH_BYTES)):
            yield batch.slice(start, length)


def rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup the input into batches of ``size`` rows; the last batch may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            rows = pa.concat_batches(buffer)
            remainder_start = len(rows) // size * size
            yield from (
                rows.slice(start, size) for start in range(0, remainder_start, size)
            )
            buffer = [rows.slice(remainder_start)]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)


def choose_partition_count(df: DataFrame, units: int, units_per_task: int) -> int:
    """Return the session's shuffle partition count, adjusted to fit ``units`` of work."""
    target_partitions = max(
        get_shuffle_partitions(df.sparkSession), units // units_per_task
    )
    return max(1, min(target_partitions, 4 * units))


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in schema.names], schema=schema
    )

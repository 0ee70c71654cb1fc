"""Data skew handling: detect and redistribute groups that are too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from bondrecon.functions.text import quoted
from bondrecon.session import get_shuffle_partitions
from bondrecon.storage.scratch import materialize

# Groups up to this size are processed by a single task.
MAX_GROUP_ROWS = 100_000

# Target row count for a task that has to sort its input.
TASK_ROWS = 500_000

# Keys are counted in a fixed number of hash slots, so memory use is independent of cardinality.
_NUM_HASH_SLOTS = 4096

# Rows with up to this many copies stay in their partition, which limits the output file count.
_MAX_LOCAL_COPIES = 8


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return the keys with more than ``max_rows`` rows, with their count in ``group_rows``.

    The result is materialized, so Spark broadcasts it only if it really is small.
    """
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("group_rows"))
    return materialize(key_counts.filter(col("group_rows") > max_rows))


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    later step relies on the join's partitioning. An aggregation on the same key before or after
    the join silently disables this. Adding the key's hash to the join key gives the join its own
    partitioning. A small side is still broadcast once its runtime size is known.

    Skew is detected from compressed partition size, to which exact duplicates add very little, so
    callers should count or drop duplicates first.
    """
    key_hash = xxhash64(*on)
    joined = left.withColumn("_key_hash", key_hash).join(
        right.withColumn("_key_hash", key_hash), [*on, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all tasks before a step that multiplies the row count.

    Spark sizes tasks by their input and would otherwise run a small input in a single task.
    ``keys`` must differ from those of the preceding shuffle, or Spark skips the repartition.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], thin: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by ``keys`` into enough partitions to stay within about ``TASK_ROWS`` each.

    Aggregating whole rows sorts a task's entire input, and Spark sizes tasks by compressed bytes.
    Hot keys, and keys sharing their hash slots, are first reduced by ``thin``, which receives all
    their rows and returns the few that are needed. ``df`` is read twice.
    """
    slot = pmod(xxhash64(*keys), _NUM_HASH_SLOTS)
    slot_counts = dict(df.groupBy(slot).count().collect())
    total_rows = sum(slot_counts.values())
    if hot_slots := [
        n
        for n, count in slot_counts.items()
        if count > total_rows / _NUM_HASH_SLOTS + MAX_GROUP_ROWS
    ]:
        df = df.filter(~slot.isin(hot_slots)).unionByName(
            thin(df.filter(slot.isin(hot_slots)))
        )
    return df.repartition(
        max(get_shuffle_partitions(df.sparkSession), total_rows // TASK_ROWS + 1), *keys
    )


def repeat_rows(
    df: DataFrame, copies: str, max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Repeat each row ``copies`` times (at least once), distributing large counts across tasks.

    Rows with small counts keep their partition ID, so balanced partitions stay balanced. Having
    them bypass the shuffle would require computing ``df`` twice.
    """
    chunk_starts = sequence(lit(0), col(copies) - 1, lit(max_rows))
    chunk_size = least(col(copies) - col("_start"), lit(max_rows))
    target_partition = when(
        col(copies) <= _MAX_LOCAL_COPIES, spark_partition_id()
    ).otherwise(F.hash(*map(quoted, df.columns), "_start"))
    return (
        df.withColumn("_start", explode(chunk_starts))
        .withColumn("_destination", target_partition)
        .repartitionById(get_shuffle_partitions(df.sparkSession), "_destination")
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(copies, "_start", "_destination", "_copy")
    )


def file_position_hash() -> Column:
    """Hash a row's Parquet file path and row index, which distinguishes even exact duplicates."""
    return xxhash64("_metadata.file_path", "_metadata.row_index")

"""Window operations that scale to groups of any size.

A Spark window sorts an entire group in one task. Here each group is split into contiguous slices
that are processed in parallel, and only one or two rows per slice are combined across the group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from bondrecon.storage.scratch import pin_partitions

SLICE_COLUMN = "_slice"

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_POSITION_BITS = 33


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` (null-safe) and sorted by ``order``.

    Inputs need a non-null ``SLICE_COLUMN`` that is non-decreasing in sort order within each group
    and deterministic on recomputation. ``slice_by_range`` adds such a column.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]

    def running_sums(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add a cumulative sum within the group for each of the non-null ``values``."""
        # One struct serves as both join key and window key: nulls match and the shuffle is shared.
        slice_key = struct(*self.keys, SLICE_COLUMN).alias("_cell")
        group_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
        offsets = struct(
            *(F.sum(name).over(preceding_slices).alias(name) for name in values)
        )
        slices = (
            df.groupBy(*self.keys, SLICE_COLUMN)
            .agg(*(F.sum(value).alias(name) for name, value in values.items()))
            .select(slice_key, offsets.alias("_carried"))
        )

        slice_window = Window.partitionBy("_cell").orderBy(*self.order)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {
            name: F.sum(value).over(running_window) + zeroifnull(f"_carried.{name}")
            for name, value in values.items()
        }
        return (
            df.select("*", slice_key)
            .join(slices, "_cell")
            .withColumns(sums)
            .drop(*slices.columns)
        )

    def with_previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the group's preceding row (lag). The order must have no ties."""
        return self._shifted(df, name, value, rows_back=1)

    def with_next(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add ``value`` from the group's following row (lead). The order must have no ties."""
        return self._shifted(df, name, value, rows_back=-1)

    def _shifted(
        self, df: DataFrame, name: str, value: Column, rows_back: int
    ) -> DataFrame:
        """Compute lag or lead within each slice, then across the slices' boundary rows only."""
        # Wrapping in a struct distinguishes a null value in the adjacent row from a missing row.
        wrapped = struct(value.alias("value"))
        slice_window = Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)
        adjacent, opposite = (
            lag(wrapped, offset).over(slice_window)
            for offset in (rows_back, -rows_back)
        )
        inner_slice = when(
            adjacent.isNotNull() & opposite.isNotNull(), col(SLICE_COLUMN)
        )

        boundary_window = Window.partitionBy(*self.keys, "_inner_slice").orderBy(
            *self.order
        )
        shifted = coalesce("_adjacent", lag(wrapped, rows_back).over(boundary_window))
        return (
            df.withColumns({"_adjacent": adjacent, "_inner_slice": inner_slice})
            .withColumn(name, shifted["value"])
            .drop("_adjacent", "_inner_slice")
        )


def sort_balanced(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort ``df`` globally. Unlike in a plain sort, tied rows can be split across tasks."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .sort(*order, "_origin")
        .drop("_origin")
    )


def slice_by_range(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add a ``SLICE_COLUMN`` that splits ``df`` into evenly sized ranges of ``order``.

    Spark resamples the range boundaries on every execution of a plan, so the result is pinned.
    """
    return pin_partitions(
        sort_balanced(df, *order).withColumn(SLICE_COLUMN, spark_partition_id())
    )


def with_global_row_number(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Sort ``df`` globally and add consecutive 1-based row numbers, using a single shuffle."""
    position = monotonically_increasing_id() % (1 << _POSITION_BITS)
    sorted_df = pin_partitions(
        sort_balanced(df, *order).withColumns(
            {SLICE_COLUMN: spark_partition_id(), name: position + 1}
        )
    )
    rows_before = F.sum("count").over(Window.orderBy(SLICE_COLUMN)) - col("count")
    offsets = (
        sorted_df.groupBy(SLICE_COLUMN)
        .count()
        .select(SLICE_COLUMN, rows_before.alias("_offset"))
    )
    # Broadcast the offsets (one row per shuffle partition) to avoid reshuffling the sorted rows.
    numbered = sorted_df.join(broadcast(offsets), SLICE_COLUMN)
    return numbered.withColumn(name, col(name) + col("_offset")).drop(
        SLICE_COLUMN, "_offset"
    )

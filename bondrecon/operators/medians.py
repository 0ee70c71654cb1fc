"""Exact medians of decimal values in groups of any size."""

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, row_number, when

from bondrecon.operators.skew import MAX_GROUP_ROWS, find_hot_keys
from bondrecon.operators.windows import SlicedWindow, slice_by_range
from bondrecon.storage.scratch import materialize

_AddMedian = Callable[[DataFrame, list[str], str, str], DataFrame]


def with_median_deviation(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    beyond: Decimal | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add the group's ``median``, the row's absolute ``deviation`` and the ``median_deviation``.

    Keys and values must not be null. Spark's built-in median holds a whole group in memory and
    uses doubles; this uses decimals throughout. Regular groups need one shuffle for both medians,
    while hot keys are range-partitioned by value across all tasks.

    If ``beyond`` is set, only rows whose deviation exceeds it are returned, and medians are not
    computed for groups whose value range is within that threshold.
    """
    keys = list(keys)

    def exceeds_threshold(distance: Column) -> Column:
        return lit(True) if beyond is None else distance > lit(beyond)

    def compute_deviations(rows: DataFrame, add_median: _AddMedian) -> DataFrame:
        with_median = add_median(rows, keys, value, "median")
        with_deviation = with_median.withColumn(
            "deviation", F.abs(col(value) - col("median"))
        )
        with_mad = add_median(with_deviation, keys, "deviation", "median_deviation")
        return with_mad.filter(exceeds_threshold(col("deviation"))).drop("group_rows")

    def compute_window_deviations(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        value_range = F.max(value).over(window) - F.min(value).over(window)
        with_stats = rows.withColumns(
            {"group_rows": count("*").over(window), "_span": value_range}
        )
        return compute_deviations(
            with_stats.filter(exceeds_threshold(col("_span"))).drop("_span"),
            _add_window_median,
        )

    hot_keys = find_hot_keys(df, keys, max_group_rows)
    if hot_keys.isEmpty():
        return compute_window_deviations(df)
    return compute_window_deviations(df.join(hot_keys, keys, "anti")).unionByName(
        compute_deviations(df.join(hot_keys, keys), _add_sliced_median)
    )


def _add_window_median(
    rows: DataFrame, keys: list[str], value: str, name: str
) -> DataFrame:
    window = Window.partitionBy(*keys)
    ranked = rows.withColumn("_through", row_number().over(window.orderBy(value)))
    middle_value = when(_covers_median_rank(lit(1)), col(value))
    return ranked.withColumn(name, avg(middle_value).over(window)).drop("_through")


def _add_sliced_median(
    rows: DataFrame, keys: list[str], value: str, name: str
) -> DataFrame:
    histogram = rows.groupBy(*keys, "group_rows", value).agg(count("*").alias("_rows"))
    ranked = SlicedWindow(keys, [value]).running_sums(
        slice_by_range(histogram, *keys, value), _through=col("_rows")
    )
    middle_rows = ranked.filter(_covers_median_rank(col("_rows")))
    return rows.join(
        materialize(middle_rows.groupBy(*keys).agg(avg(value).alias(name))), keys
    )


def _covers_median_rank(rows: Column) -> Column:
    """Check whether the ``rows`` consecutive ranks ending at ``_through`` include a median rank."""
    end_rank = col("_through")
    return col("group_rows").between(2 * (end_rank - rows), 2 * end_rank)

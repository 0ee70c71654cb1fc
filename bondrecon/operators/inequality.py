"""An inequality join whose cost scales with output size rather than group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, transform

from bondrecon.operators.skew import find_hot_keys, skew_join
from bondrecon.storage.scratch import materialize

Condition = tuple[str, str]

_VALUE_BITS = 63

# Up to this group size, direct comparison is cheaper than shuffling a row's bit prefixes.
_FEW_ROWS = 16


def less_than_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], *conditions: Condition
) -> DataFrame:
    """Join by ``on``, requiring left column < right column for every pair in ``conditions``.

    Values must be non-negative longs. Keys with few right rows are joined and then filtered.
    Hot keys are joined on bit prefixes, which generates only the matching pairs.
    """
    hot_keys = find_hot_keys(right, on, _FEW_ROWS).select(*on)
    if hot_keys.isEmpty():
        return _join_and_filter(left, right, on, conditions)
    pairs = _join_and_filter(
        left, _shuffle_join(right, hot_keys, on, "anti"), on, conditions
    )
    left, right = (
        materialize(_shuffle_join(side, hot_keys, on, "semi")) for side in (left, right)
    )
    return pairs.unionByName(_join_on_bit_prefixes(left, right, on, conditions))


def _join_and_filter(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    conditions: Sequence[Condition],
) -> DataFrame:
    pairs = _shuffle_join(left, right, on)
    for left_column, right_column in conditions:
        pairs = pairs.filter(col(left_column) < col(right_column))
    return pairs


def _join_on_bit_prefixes(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    conditions: Sequence[Condition],
) -> DataFrame:
    """Evaluate less-than conditions as an equi-join on bit prefixes.

    ``a < b`` if and only if their highest differing bit is 0 in ``a`` and 1 in ``b``. That bit is
    unique, so joining on its prefix yields each matching pair exactly once. Rows and prefixes are
    first pruned by the other side's min or max, and each prefix extends the next step's join key.
    """
    prefix_columns, bounds = [], col("_extremes")
    for step, (left_column, right_column) in enumerate(conditions):
        join_keys, prefix, pending = (
            [*on, *prefix_columns],
            f"_fork_{step}",
            conditions[step:],
        )
        right_max = array(*(F.max(right_name) for _, right_name in pending)).alias(
            "_extremes"
        )
        left_min = array(*(F.min(left_name) for left_name, _ in pending)).alias(
            "_extremes"
        )
        left_rows = _shuffle_join(
            left, right.groupBy(*join_keys).agg(right_max), join_keys
        )
        right_rows = _shuffle_join(
            right, left.groupBy(*join_keys).agg(left_min), join_keys
        )
        for index, (left_name, right_name) in enumerate(pending):
            left_rows = left_rows.filter(col(left_name) < bounds[index])
            right_rows = right_rows.filter(col(right_name) > bounds[index])
        left_rows = left_rows.withColumn(
            prefix, _explode_bit_prefixes(left_column, bit=0)
        ).filter(col(prefix) <= bounds[0])
        right_rows = right_rows.withColumn(
            prefix, _explode_bit_prefixes(right_column, bit=1)
        ).filter(col(prefix) > bounds[0])
        # Truncate lineage: each side depends on both inputs, so the plan would double every step.
        left, right = (
            materialize(side.drop("_extremes")) for side in (left_rows, right_rows)
        )
        prefix_columns.append(prefix)
    return _shuffle_join(left, right, [*on, *prefix_columns]).drop(*prefix_columns)


def _shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join; Spark would underestimate and broadcast exploded or compressed data."""
    return skew_join(left, right.hint("merge"), on, how)


def _explode_bit_prefixes(column: str, bit: int) -> Column:
    """Emit one prefix per position where the value has ``bit``: the higher bits, a 1, then zeros."""
    value = col(column)
    masks = expr(
        f"array({', '.join(f'{1 << position}L' for position in range(_VALUE_BITS))})"
    )
    matching = F.filter(masks, lambda mask: value.bitwiseAND(mask) == mask * bit)
    return explode(
        transform(matching, lambda mask: value.bitwiseAND(-mask).bitwiseOR(mask))
    )

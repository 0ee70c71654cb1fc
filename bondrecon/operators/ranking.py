"""Row numbering per key, from newest to oldest."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    desc_nulls_last,
    expr,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from bondrecon.functions.text import normalize_text, quoted
from bondrecon.operators.skew import MAX_GROUP_ROWS, find_hot_keys
from bondrecon.operators.windows import SLICE_COLUMN, SlicedWindow

# Maximum number of salt buckets per hot key and date.
_MAX_SALT_BUCKETS = 4096


def rank_by_recency(
    feed: DataFrame,
    key: str = "cusip",
    date_column: str = "indication_date",
    spread: Column | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Prepend ``rank_id``, the 1-based row number per key by descending date, nulls last.

    Key comparison ignores case and trailing spaces, and null keys form one group. Date ties are
    numbered in arbitrary order. Regular keys use a standard window. Hot keys are sliced by date
    and salted with ``spread``, a deterministic hash that defaults to a hash of all columns.
    """
    columns = [quoted(name) for name in feed.columns]
    keyed = feed.select(
        struct(normalize_text(key).alias("key")).alias("_key"),
        (xxhash64(*columns) if spread is None else spread).alias("_spread"),
        *columns,
    )
    hot_keys = find_hot_keys(keyed, ["_key"], max_group_rows)

    def rank_with_window(df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy("_key.key").orderBy(
            desc_nulls_last(date_column)
        )
        rank = row_number().over(newest_first).cast("long")
        return df.select(rank.alias("rank_id"), *columns)

    if hot_keys.isEmpty():
        return rank_with_window(keyed)

    age = expr("DATE '9999-12-31'") - col(date_column)
    num_salt_buckets = least(
        ceil(col("group_rows") / max_group_rows), lit(_MAX_SALT_BUCKETS)
    )
    sliced = keyed.join(hot_keys, "_key").withColumn(
        SLICE_COLUMN,
        struct(isnull(date_column), age, pmod("_spread", num_salt_buckets)),
    )
    ranked = SlicedWindow(["_key"], ["_spread"]).running_sums(sliced, rank_id=lit(1))
    return rank_with_window(keyed.join(hot_keys, "_key", "anti")).union(
        ranked.select("rank_id", *columns)
    )

"""Deduplication to the latest or greatest row per key.

These operators use aggregations instead of ranking windows. Each task partially aggregates before
the shuffle, so a hot key with a third of the rows costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import AtomicType, VariantType

from bondrecon.functions.text import normalize_text, quoted
from bondrecon.sources.schemas import INDICATED_AT

# Tie-breakers for quotes on the same date: event time, then arrival time.
TIMESTAMP_COLUMNS = (INDICATED_AT, "received_at")


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the greatest tuple of ``order`` columns for each key, with nulls sorting lowest.

    ``totals`` are additional aggregates computed over all rows for the key.
    """
    aggregates = (total.alias(name) for name, total in totals.items())
    grouped = df.groupBy(*keys).agg(F.max(struct(*order)).alias("_winner"), *aggregates)
    return grouped.select(*keys, "_winner.*", *totals)


def get_latest_per_key(
    feed: DataFrame,
    key: str = "cusip",
    date_column: str = "indication_date",
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest row for each key, unchanged except for a leading ``rank_id`` of 1.

    Key comparison ignores case and trailing spaces, and null keys form one group. Date ties are
    resolved by the greatest ``tie_break`` values. These default to any ``TIMESTAMP_COLUMNS`` in the
    feed followed by the other comparable columns, so the result does not depend on row order.
    """
    if tie_break is None:
        comparable = [
            field.name
            for field in feed.schema
            if isinstance(field.dataType, AtomicType)
            and field.dataType != VariantType()
        ]
        comparable.remove(date_column)
        tie_break = sorted(
            comparable,
            key=lambda name: (*(name != t for t in TIMESTAMP_COLUMNS), name == key),
        )

    order = [date_column, *tie_break]
    sort_key = struct(*map(quoted, order))
    if set(order) == set(feed.columns):
        latest_row = F.max(sort_key)
    else:
        latest_row = max_by(struct(*map(quoted, feed.columns)), sort_key)
    return (
        feed.groupBy(normalize_text(key))
        .agg(latest_row.alias("_newest"))
        .select("_newest.*")
        .select(lit(1).cast("long").alias("rank_id"), *map(quoted, feed.columns))
    )

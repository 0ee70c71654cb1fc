"""Snapshots: all rows of a feed that share one date."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    row_number,
    to_date,
    when,
)

SnapshotDates = Mapping[str, date | None]

DATE = "indication_date"
SNAPSHOT_COLUMN = "snapshot"


def get_max_date(
    feed: DataFrame, on_or_before: date | None = None, column: str = DATE
) -> DataFrame:
    """Return one row with the feed's ``latest_date``, which is null if no row has a date."""
    if on_or_before is not None:
        feed = feed.filter(to_date(column) <= lit(on_or_before))
    return feed.agg(F.max(column).alias("latest_date"))


def get_latest_snapshot(
    feed: DataFrame, on_or_before: date | None = None, column: str = DATE
) -> DataFrame:
    """Return all rows on the feed's latest date, with no fallback to a bond's older quotes.

    The date is a scalar subquery, which Spark pushes down to the scan to skip other dates' files.
    """
    return feed.filter(col(column) == get_max_date(feed, on_or_before, column).scalar())


def get_snapshot_dates(feed: DataFrame, cutoffs: SnapshotDates) -> SnapshotDates:
    """Return the latest date on or before each named cutoff (``None`` is unbounded) in one scan."""
    row_date = col(DATE)
    max_dates = (
        F.max(
            row_date if cutoff is None else when(row_date <= lit(cutoff), row_date)
        ).alias(name)
        for name, cutoff in cutoffs.items()
    )
    return feed.agg(*max_dates).collect()[0].asDict()


def select_snapshot_rows(feed: DataFrame, dates: SnapshotDates) -> DataFrame:
    """Select rows on ``dates`` in one scan, once per snapshot, labelled in ``SNAPSHOT_COLUMN``."""
    names = array(*(when(col(DATE) == day, name) for name, day in dates.items()))
    rows = feed.filter(col(DATE).isin(*filter(None, dates.values())))
    return rows.select(explode(names).alias(SNAPSHOT_COLUMN), "*").filter(
        isnotnull(SNAPSHOT_COLUMN)
    )


def get_named_snapshots(feed: DataFrame, cutoffs: SnapshotDates) -> DataFrame:
    """Return the latest snapshot as of each cutoff, labelled in a leading ``SNAPSHOT_COLUMN``."""
    return select_snapshot_rows(feed, get_snapshot_dates(feed, cutoffs))


def with_sheet_no(df: DataFrame, sheets: DataFrame, column: str = DATE) -> DataFrame:
    """Add ``sheet_no``, the rank of each row's date among the distinct dates in ``sheets``."""
    date_rank = row_number().over(Window.orderBy(column)).cast("long")
    calendar = sheets.select(column).distinct().withColumn("sheet_no", date_rank)
    # Safe to broadcast: at most one row per calendar day, regardless of quote volume.
    return df.join(broadcast(calendar), column)

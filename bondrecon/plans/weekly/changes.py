"""Detect and classify changes between two weekly sheets.

The rules are this library's interpretation of the four statuses; the stored procedure they replace
was not available for comparison. The first matching rule takes precedence, so a bond whose coupon
and price both changed is counted once. A null coupon or price is never treated as a change.
"""

from datetime import date, timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from bondrecon.defaults import PRICE_TOLERANCE
from bondrecon.functions.cusip import cusip_key
from bondrecon.functions.labels import bond_label, wrap_label
from bondrecon.functions.prices import has_moved, price_change
from bondrecon.operators.latest import TIMESTAMP_COLUMNS, greatest_per_key
from bondrecon.operators.skew import repartition_by_keys
from bondrecon.operators.snapshots import SNAPSHOT_COLUMN, get_named_snapshots

NEW = "New"
EXPIRED = "Expired"
COUPON_CHANGED = "Coupon Changed"
PRICE_CHANGED = "Price Changed"

# Status -> summary column name.
SUMMARY_COLUMNS = {
    COUPON_CHANGED: "coupon_changed",
    PRICE_CHANGED: "price_changed",
    NEW: "new_bonds",
    EXPIRED: "expired_bonds",
}

SHEET_VALUE_COLUMNS = ("mid_price", "coupon", "bond_name")
# Deduplication keeps the row that sorts last per bond and sheet. Timestamp columns are optional.
ROW_ORDER = (*TIMESTAMP_COLUMNS, *SHEET_VALUE_COLUMNS)

WEEK_DAYS = 7


def get_sheet_bounds(as_of: date, lookback_days: int = WEEK_DAYS) -> dict[str, date]:
    """Return the as-of dates used to select the ``prev`` and ``curr`` sheets."""
    return {"prev": as_of - timedelta(days=lookback_days), "curr": as_of}


def weekly_changes(
    feed: DataFrame,
    as_of: date,
    lookback_days: int = WEEK_DAYS,
    tolerance: Decimal = PRICE_TOLERANCE,
) -> DataFrame:
    """Return bond changes between the sheets in effect on ``as_of`` and ``lookback_days`` earlier.

    A week without a new sheet has no changes. If there is no earlier sheet, every bond is new.
    """
    return compare_sheets(
        get_named_snapshots(feed, get_sheet_bounds(as_of, lookback_days)), tolerance
    )


def compute_weekly_change_history(
    feed: DataFrame, end_date: date, tolerance: Decimal = PRICE_TOLERANCE
) -> DataFrame:
    """Compute ``weekly_changes`` for each ``run_date`` in a weekly series ending on ``end_date``.

    All weeks are computed in one pass over the feed. Each week's last sheet is used twice: as that
    week's current snapshot and as the previous snapshot of the next week that has a sheet.
    """
    quotes = feed.filter(col("indication_date") <= lit(end_date))
    weeks = (
        quotes.groupBy(next_run_date(col("indication_date"), end_date).alias("curr"))
        .agg(F.max("indication_date").alias("indication_date"))
        .withColumn("prev", lead("curr").over(Window.orderBy("curr")))
    )
    run_lookup = weeks.unpivot(
        "indication_date", ["prev", "curr"], SNAPSHOT_COLUMN, "run_date"
    ).dropna()
    # Safe to broadcast: at most two rows per calendar week, regardless of quote volume.
    return compare_weeks(
        quotes.join(broadcast(run_lookup), "indication_date"), tolerance
    )


def next_run_date(date_col: Column, end_date: date) -> Column:
    """Return the first date on or after ``date_col`` with the same weekday as ``end_date``, or null
    if ``date_col`` is after ``end_date``."""
    days_remaining = datediff(lit(end_date), date_col)
    return when(days_remaining >= 0, date_add(date_col, days_remaining % WEEK_DAYS))


def count_changes_by_status(changes: DataFrame) -> DataFrame:
    """Return a single row of change counts per status, with zero for absent statuses."""
    status = col("status")
    return changes.agg(
        *(count_if(status == s).alias(c) for s, c in SUMMARY_COLUMNS.items())
    )


def price_change_series(changes: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return chart data with a line-wrapped ``label`` and the ``price_change`` for each change."""
    label = wrap_label(bond_label("bond_name", "status")).alias("label")
    return changes.select(
        *passthrough_cols, label, price_change("curr_mid_price", "prev_mid_price")
    )


def compare_sheets(
    quotes: DataFrame, tolerance: Decimal, *group_cols: str
) -> DataFrame:
    """Detect changes between the ``prev`` and ``curr`` snapshots in a single aggregation."""
    return _detect_changes(
        _select_keyed_rows(quotes, *group_cols), tolerance, *group_cols
    )


def compare_weeks(quotes: DataFrame, tolerance: Decimal) -> DataFrame:
    """Compare sheets per ``run_date``, repartitioning to bound task size as the history grows."""
    keyed_quotes = _select_keyed_rows(quotes, "run_date")
    keys = ["run_date", "cusip_key"]
    deduplicate = partial(
        greatest_per_key,
        keys=[*keys, SNAPSHOT_COLUMN],
        order=_get_sort_columns(keyed_quotes),
    )
    return _detect_changes(
        repartition_by_keys(keyed_quotes, keys, thin=deduplicate), tolerance, "run_date"
    )


def _get_sort_columns(quotes: DataFrame) -> list[str]:
    return [name for name in ROW_ORDER if name in quotes.columns]


def _select_keyed_rows(quotes: DataFrame, *group_cols: str) -> DataFrame:
    quotes_with_cusip = quotes.filter(isnotnull("cusip"))
    return quotes_with_cusip.select(
        *group_cols, cusip_key(), SNAPSHOT_COLUMN, *_get_sort_columns(quotes)
    )


def _detect_changes(
    quotes: DataFrame, tolerance: Decimal, *group_cols: str
) -> DataFrame:
    row_struct = struct(*_get_sort_columns(quotes))
    snapshot_aggs = (
        F.max(when(col(SNAPSHOT_COLUMN) == side, row_struct)).alias(side)
        for side in ("prev", "curr")
    )
    status = (
        when(isnull("prev"), NEW)
        .when(isnull("curr"), EXPIRED)
        .when(col("curr.coupon") != col("prev.coupon"), COUPON_CHANGED)
        .when(has_moved("curr.mid_price", "prev.mid_price", tolerance), PRICE_CHANGED)
    )
    bonds = quotes.groupBy(*group_cols, "cusip_key").agg(*snapshot_aggs)
    return bonds.select(
        *group_cols,
        "cusip_key",
        coalesce("curr", "prev")["bond_name"].alias("bond_name"),
        status.alias("status"),
        col("prev.mid_price").alias("prev_mid_price"),
        col("curr.mid_price").alias("curr_mid_price"),
        col("prev.coupon").alias("prev_coupon"),
        col("curr.coupon").alias("curr_coupon"),
    ).filter(isnotnull("status"))

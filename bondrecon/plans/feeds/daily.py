"""Aggregate raw quotes to one value per bond and date.

Quotes per bond are unbounded, but quote dates are not. Aggregating by day first, which Spark does
map-side before the shuffle, protects downstream per-bond windows from data skew.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, isnotnull, lit

from bondrecon.defaults import RECENT_DAYS
from bondrecon.functions.cusip import cusip_key, has_cusip
from bondrecon.functions.dates import is_recent
from bondrecon.operators.latest import greatest_per_key
from bondrecon.operators.stacking import union_with_label

BOND_DAY_KEY = ["cusip_key", "indication_date"]


def has_bond_day_key() -> Column:
    """Return whether a quote has both a CUSIP and an indication date. Never null."""
    return has_cusip() & isnotnull("indication_date")


def is_current(as_of: date, lookback_days: int = RECENT_DAYS) -> Column:
    """Return whether a quote is recent and dated on or before ``as_of``."""
    return is_recent("indication_date", as_of, lookback_days) & (
        col("indication_date") <= lit(as_of)
    )


def get_keyed_quotes(feed: DataFrame) -> DataFrame:
    """Filter to quotes with a CUSIP and a date, and add ``cusip_key``."""
    return feed.filter(has_bond_day_key()).select(cusip_key(), "*")


def union_bond_day_keys(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the feeds' keyed quotes, keeping ``feed``, ``cusip_key`` and ``indication_date``."""
    return get_keyed_quotes(union_with_label(feeds)).select("feed", *BOND_DAY_KEY)


def get_priced_quotes(feed: DataFrame) -> DataFrame:
    """Return the keyed quotes with a positive ``mid_price``."""
    return get_keyed_quotes(feed).filter(col("mid_price") > 0)


def get_last_daily_values(keyed_quotes: DataFrame, column: str) -> DataFrame:
    """Return the last received non-null value per bond and date, taking the highest on ties."""
    non_null_quotes = keyed_quotes.filter(isnotnull(column))
    return greatest_per_key(
        non_null_quotes, BOND_DAY_KEY, ["received_at", column]
    ).drop("received_at")


def get_daily_closes(feed: DataFrame) -> DataFrame:
    """Return the last received positive price per bond and date as ``close_price``."""
    return get_last_daily_values(
        get_priced_quotes(feed), "mid_price"
    ).withColumnRenamed("mid_price", "close_price")


def bond_history_window() -> WindowSpec:
    """Return a per-bond window ordered by date. Use only when rows per day are bounded."""
    return Window.partitionBy("cusip_key").orderBy("indication_date")

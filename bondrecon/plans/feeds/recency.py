"""Reports on recent, new and lapsed broker quotes."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from bondrecon.defaults import RECENT_DAYS
from bondrecon.functions.dates import age_in_days, is_recent
from bondrecon.operators.latest import greatest_per_key, get_latest_per_key
from bondrecon.operators.stacking import union_with_label
from bondrecon.operators.windows import with_global_row_number, sort_balanced
from bondrecon.plans.feeds.daily import (
    BOND_DAY_KEY,
    get_keyed_quotes,
    union_bond_day_keys,
)
from bondrecon.sources.schemas import INDICATED_AT


def recent_quotes(
    feed: DataFrame, as_of: date, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Return each bond's latest quote, if recent, with ``rank_id``, sorted newest first.

    Filtering out old quotes first gives the same result and avoids scanning most of the history.
    """
    recent = feed.filter(is_recent("indication_date", as_of, lookback_days))
    sort_column = INDICATED_AT if INDICATED_AT in feed.columns else "indication_date"
    return sort_balanced(get_latest_per_key(recent), desc(sort_column))


def build_recent_quote_log(
    feed: DataFrame, as_of: date, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Return all recent quotes with ``age_days``, newest first and numbered by ``line_no``."""
    detail_columns = ["received_at", "cusip", "bond_name", "mid_price"]
    recent = feed.filter(is_recent("indication_date", as_of, lookback_days))
    quote_log = with_global_row_number(
        recent.select("indication_date", *detail_columns),
        "line_no",
        desc("indication_date"),
        desc("received_at"),
    )
    age = age_in_days("indication_date", as_of).alias("age_days")
    return quote_log.select("line_no", "indication_date", age, *detail_columns)


def find_newly_quoted_bonds(
    feeds: Mapping[str, DataFrame], as_of: date, lookback_days: int = 30
) -> DataFrame:
    """Find bonds a broker first quoted within ``lookback_days``, flagging those new to market."""
    first_dates = (
        union_bond_day_keys(feeds)
        .groupBy("feed", "cusip_key")
        .agg(F.min("indication_date").alias("first_date"))
    )
    return (
        first_dates.withColumn(
            "debut", F.min("first_date").over(Window.partitionBy("cusip_key"))
        )
        .filter(is_recent("first_date", as_of, lookback_days))
        .select(
            *first_dates.columns,
            is_recent("debut", as_of, lookback_days).alias("new_to_market")
        )
    )


def lapsed_quotes(
    feeds: Mapping[str, DataFrame], as_of: date, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Return the latest quote per broker and bond if it is at least ``lookback_days`` old."""
    quotes = get_keyed_quotes(union_with_label(feeds))
    price_columns = [name for name in quotes.columns if name.endswith("_price")]
    latest_quotes = greatest_per_key(
        quotes,
        ["feed", "cusip_key"],
        ["indication_date", "received_at", *price_columns],
    )
    age = age_in_days("indication_date", as_of)
    return latest_quotes.filter(age >= lookback_days).select(
        "feed", *BOND_DAY_KEY, age.alias("age_days"), *price_columns
    )

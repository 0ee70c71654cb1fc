"""Track changes in each bond's terms, presence and identifier across snapshots."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lag, lead, lit, nullif

from bondrecon.functions.cusip import cusip_key, has_full_cusip
from bondrecon.functions.text import normalize_name
from bondrecon.operators.graphs import connected_components
from bondrecon.operators.runs import collapse_runs
from bondrecon.operators.skew import skew_join
from bondrecon.operators.snapshots import with_sheet_no
from bondrecon.operators.stacking import union_with_label
from bondrecon.plans.feeds.daily import (
    BOND_DAY_KEY,
    bond_history_window,
    get_keyed_quotes,
    get_last_daily_values,
)
from bondrecon.sources.schemas import MONEY_TOTAL_TYPE
from bondrecon.storage.scratch import materialize


def build_coupon_periods(feed: DataFrame) -> DataFrame:
    """Build each bond's coupon history (SCD Type 2); the current period has a null ``valid_to``."""
    return collapse_runs(
        get_last_daily_values(get_keyed_quotes(feed), "coupon"), "cusip_key", "coupon"
    ).select(
        "cusip_key",
        col("first_date").alias("valid_from"),
        col("next_date").alias("valid_to"),
        "coupon",
        col("previous_value").alias("prev_coupon"),
        col("dates").alias("quote_dates"),
    )


def find_notional_writedowns(feed: DataFrame) -> DataFrame:
    """Find decreases in notional, flagged as ``reversed`` if a later snapshot restores it."""
    notional = col("notional_outstanding")
    prev_notional = col("prev_notional")
    # Descending order lets a running maximum cover all later dates, avoiding a rescan per row.
    descending_window = Window.partitionBy("cusip_key").orderBy(desc("indication_date"))
    daily_notionals = get_last_daily_values(
        get_keyed_quotes(feed), "notional_outstanding"
    ).select(
        *BOND_DAY_KEY,
        lead("indication_date").over(descending_window).alias("prev_date"),
        lead(notional).over(descending_window).alias("prev_notional"),
        notional,
        F.max(notional).over(descending_window).alias("highest_since"),
    )
    writedowns = daily_notionals.filter(notional < prev_notional).withColumns(
        {
            "reduction": (prev_notional - notional).cast(MONEY_TOTAL_TYPE),
            "reversed": col("highest_since") >= prev_notional,
        }
    )
    return writedowns.drop("highest_since")


def snapshot_gaps(feed: DataFrame) -> DataFrame:
    """Find bonds that reappear after missing snapshots. Weeks with no snapshot are not gaps."""
    quotes = get_keyed_quotes(feed)
    bond_window = bond_history_window()
    appearances = with_sheet_no(quotes.select(*BOND_DAY_KEY).distinct(), sheets=quotes)
    return appearances.select(
        "cusip_key",
        lag("indication_date").over(bond_window).alias("last_seen"),
        col("indication_date").alias("back_on"),
        (col("sheet_no") - lag("sheet_no").over(bond_window) - 1).alias(
            "missed_sheets"
        ),
    ).filter(col("missed_sheets") > 0)


def get_quoted_names(quotes: DataFrame) -> DataFrame:
    """Return distinct pairs of full-length ``cusip_key`` and normalized ``name`` (null if empty).

    Deduplicates first so that normalization runs once per distinct pair instead of once per quote.
    """
    raw_names = (
        quotes.filter(has_full_cusip()).select(cusip_key(), "bond_name").distinct()
    )
    normalized_name = nullif(normalize_name("bond_name"), lit(""))
    return materialize(
        raw_names.select("cusip_key", normalized_name.alias("name")).distinct()
    )


def resolve_bond_identities(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Map each full-length CUSIP to its bond's smallest CUSIP and CUSIP count.

    A bond is a connected component of CUSIPs linked by shared names. Each CUSIP links only to the
    smallest one with the same name, so a name shared by n CUSIPs yields n edges, not all pairs.
    """
    names = get_quoted_names(union_with_label(feeds))
    min_cusips = names.groupBy("name").agg(F.min("cusip_key").alias("anchor"))
    edges = skew_join(names, min_cusips, ["name"]).select("cusip_key", "anchor")
    components = materialize(connected_components(edges).toDF("cusip_key", "component"))

    component_stats = components.groupBy("component").agg(
        F.min("cusip_key").alias("first"), count("*")
    )
    members = skew_join(
        components, component_stats.toDF("component", "first", "size"), ["component"]
    )
    return (
        names.select("cusip_key")
        .distinct()
        .join(members, "cusip_key", "left")
        .select(
            "cusip_key",
            coalesce("first", "cusip_key").alias("group_key"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )

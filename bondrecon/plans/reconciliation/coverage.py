"""Coverage gaps between the book and the broker feeds."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from bondrecon.functions.cusip import cusip_key
from bondrecon.functions.dates import age_in_days, is_recent
from bondrecon.functions.text import normalize_name
from bondrecon.operators.fuzzy import find_nearest_texts
from bondrecon.operators.skew import skew_join
from bondrecon.operators.snapshots import get_latest_snapshot, get_max_date
from bondrecon.plans.book.active import Book, missing_cusip
from bondrecon.plans.feeds.daily import get_keyed_quotes, union_bond_day_keys
from bondrecon.plans.feeds.history import get_quoted_names


def join_by_cusip(
    bonds: DataFrame, quote_summary: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``bonds`` to a quote summary that has few rows per non-blank ``cusip_key``."""
    return skew_join(bonds.select("*", cusip_key()), quote_summary, ["cusip_key"], how)


def compute_quote_coverage(
    book: Book, feeds: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Return each active bond's last quote date per feed (``last_<name>``), up to ``as_of``.

    ``recent_feeds`` counts the feeds with a recent quote for the bond.
    """
    date_columns = {name: f"last_{name.removeprefix('quotes_')}" for name in feeds}
    quote_date = col("indication_date")
    last_dates = (
        union_bond_day_keys(feeds)
        .filter(quote_date <= lit(as_of))
        .groupBy("cusip_key")
        .agg(
            *(
                F.max(when(col("feed") == name, quote_date)).alias(date_columns[name])
                for name in feeds
            )
        )
    )
    recent_feed_count = sum(
        when(is_recent(column, as_of), 1).otherwise(0)
        for column in date_columns.values()
    )
    return join_by_cusip(book.bonds(), last_dates).select(
        "instrument_id", *date_columns.values(), recent_feed_count.alias("recent_feeds")
    )


def find_matured_active_bonds(book: Book, feed: DataFrame, as_of: date) -> DataFrame:
    """Find expired bonds still booked as active, flagging those in the latest snapshot."""
    matured = book.bonds().filter(col("expiration_date") < lit(as_of))
    last_dates = (
        get_keyed_quotes(feed)
        .groupBy("cusip_key")
        .agg(F.max("indication_date").alias("last_quoted"))
    )
    in_latest_snapshot = col("last_quoted") == get_max_date(feed).scalar()
    return join_by_cusip(matured, last_dates).select(
        "instrument_id",
        "expiration_date",
        age_in_days("expiration_date", as_of).alias("days_past"),
        "last_quoted",
        coalesce(in_latest_snapshot, lit(False)).alias("still_quoted"),
    )


def find_unbooked_quoted_bonds(
    instruments: DataFrame, feeds: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Find recently quoted CUSIPs that match no non-deleted instrument of any status or type."""
    broker_count = sum(F.max((col("feed") == name).cast("int")) for name in feeds)
    quote_summary = (
        union_bond_day_keys(feeds)
        .filter(is_recent("indication_date", as_of))
        .groupBy("cusip_key")
        .agg(
            broker_count.alias("broker_count"),
            count("*").alias("row_count"),
            F.max("indication_date").alias("last_date"),
        )
    )
    booked_cusips = (
        instruments.filter(~col("instrument_deleted")).select(cusip_key()).distinct()
    )
    return quote_summary.join(booked_cusips, "cusip_key", "anti")


def suggest_missing_cusips(instruments: DataFrame, feed: DataFrame) -> DataFrame:
    """Suggest missing CUSIPs by fuzzy matching bond names to quoted names within edit distance 2.

    ``candidate_keys`` counts the CUSIPs tied for the closest match; the smallest is suggested.
    """
    bonds = missing_cusip(instruments).select(
        "instrument_id", normalize_name("instrument_name").alias("sought")
    )
    quoted_names = get_quoted_names(feed).toDF("cusip_key", "known").dropna()
    nearest_matches = find_nearest_texts(
        bonds.select("sought").filter(col("sought") != "").distinct(),
        quoted_names.select("known").distinct(),
    )
    suggestions = (
        skew_join(nearest_matches, quoted_names, ["known"])
        .groupBy("sought", col("distance").alias("edit_distance"))
        .agg(
            count_distinct("cusip_key").alias("candidate_keys"),
            F.min("cusip_key").alias("suggested_cusip"),
        )
    )
    return (
        skew_join(bonds, suggestions, ["sought"], "left")
        .select("instrument_id", "edit_distance", "candidate_keys", "suggested_cusip")
        .fillna({"candidate_keys": 0})
    )


def find_superseded_cusips(
    book: Book, feed: DataFrame, identities: DataFrame
) -> DataFrame:
    """Find active bonds the audit misses because the latest snapshot uses a different CUSIP.

    ``identities`` maps each CUSIP to its ``group_key``. ``current_keys`` counts the bond's CUSIPs
    in the snapshot, and ``current_cusip`` is the smallest of them.
    """
    quoted_cusips = (
        get_keyed_quotes(get_latest_snapshot(feed)).select("cusip_key").distinct()
    )
    current_cusips = (
        identities.join(quoted_cusips, "cusip_key", "semi")
        .groupBy("group_key")
        .agg(
            F.min("cusip_key").alias("current_cusip"), count("*").alias("current_keys")
        )
    )
    superseded_cusips = skew_join(
        identities.join(quoted_cusips, "cusip_key", "anti"),
        current_cusips,
        ["group_key"],
    )
    return join_by_cusip(book.bonds(), superseded_cusips, "inner").select(
        "instrument_id", "cusip_key", "current_cusip", "current_keys"
    )

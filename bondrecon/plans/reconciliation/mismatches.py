"""Reconcile booked terms against a feed's latest snapshot."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from bondrecon.functions.cusip import cusip_key, has_cusip
from bondrecon.operators.reconcile import reconcile
from bondrecon.operators.snapshots import get_latest_snapshot
from bondrecon.plans.book.active import Book
from bondrecon.plans.feeds.daily import get_keyed_quotes
from bondrecon.sources.source import Source


class ReconciliationCheck(NamedTuple):
    """A column of the book's terms and the feed column it is expected to match."""

    booked: str
    quoted: str


PRINCIPAL_CHECK = ReconciliationCheck("principal_amount", "notional_outstanding")
SPREAD_CHECK = ReconciliationCheck("annual_spread_pct", "floating_spread")

FEED_BY_CHECK = {PRINCIPAL_CHECK: "quotes_swissre", SPREAD_CHECK: "quotes_bloomberg"}


def latest_quotes(source: Source, check: ReconciliationCheck) -> DataFrame:
    """Read the latest snapshot of the feed used by ``check``."""
    return source.snapshots(
        FEED_BY_CHECK[check], {"latest": None}, needs=[check.quoted]
    )


def find_mismatches(
    book_df: DataFrame, feed: DataFrame, check: ReconciliationCheck
) -> DataFrame:
    """Return book rows joined to each mismatched value in the feed's latest snapshot.

    Values are compared exactly, with no tolerance or unit conversion. Bonds that are missing or
    have a null value on either side are excluded; ``reconcile_two_way`` reports those.
    """
    return find_snapshot_mismatches(book_df, get_latest_snapshot(feed), check)


def find_snapshot_mismatches(
    book_df: DataFrame, snapshot: DataFrame, check: ReconciliationCheck
) -> DataFrame:
    """Run the ``find_mismatches`` comparison against a preselected snapshot."""
    return reconcile(book_df, snapshot, *check, copies="book_rows").drop("cusip")


def booked_values(book: Book, check: ReconciliationCheck) -> DataFrame:
    """Count ``book_rows`` per distinct booked value of each active bond with a CUSIP."""
    grouped_layers = book.counted_layers().groupBy("instrument_id", check.booked)
    value_counts = grouped_layers.agg(F.sum("book_rows").alias("book_rows"))
    instruments = book.sponsored_instruments().filter(has_cusip())
    return instruments.join(value_counts, "instrument_id").select(
        cusip_key(), *value_counts.columns
    )


def compute_booked_ranges(
    value_counts: DataFrame, check: ReconciliationCheck
) -> DataFrame:
    """Aggregate ``booked_values`` into a row count, non-null count, minimum and maximum per bond.

    Comparing booked and quoted ranges detects any mismatch without a many-to-many join.
    """
    non_null_rows = when(isnotnull(check.booked), col("book_rows"))
    return value_counts.groupBy("cusip_key", "instrument_id").agg(
        F.sum("book_rows").alias("book_rows"),
        F.sum(non_null_rows).alias("booked_values"),
        F.min(check.booked).alias("booked_low"),
        F.max(check.booked).alias("booked_high"),
    )


def quoted_range_aggs(check: ReconciliationCheck) -> list[Column]:
    """Return aggregate expressions for the minimum and maximum quoted value."""
    return [
        F.min(check.quoted).alias("quoted_low"),
        F.max(check.quoted).alias("quoted_high"),
    ]


def largest_gap() -> Column:
    """Return the maximum absolute booked-to-quoted difference, or null if either side is null."""
    return greatest(
        col("quoted_high") - col("booked_low"), col("booked_high") - col("quoted_low")
    )


def reconcile_two_way(
    book: Book, feed: DataFrame, check: ReconciliationCheck = PRINCIPAL_CHECK
) -> DataFrame:
    """Full outer join the book to the latest snapshot and assign each CUSIP an ``outcome``."""
    booked = (
        compute_booked_ranges(booked_values(book, check), check)
        .groupBy("cusip_key")
        .agg(
            F.sum("book_rows").alias("book_rows"),
            F.min("booked_low").alias("booked_low"),
            F.max("booked_high").alias("booked_high"),
        )
    )
    grouped_quotes = get_keyed_quotes(get_latest_snapshot(feed)).groupBy("cusip_key")
    quoted = grouped_quotes.agg(
        count("*").alias("feed_rows"), *quoted_range_aggs(check)
    )
    gap = largest_gap()
    outcome = (
        when(isnull("feed_rows"), "book_only")
        .when(isnull("book_rows"), "feed_only")
        .when(gap.isNull(), "not_comparable")
        .when(gap == 0, "matched")
        .otherwise("mismatched")
    )
    return booked.join(quoted, "cusip_key", "full").select(
        "cusip_key",
        outcome.alias("outcome"),
        zeroifnull("book_rows").alias("book_rows"),
        zeroifnull("feed_rows").alias("feed_rows"),
        col("booked_high").alias(check.booked),
        col("quoted_high").alias(check.quoted),
    )

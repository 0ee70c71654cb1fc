"""Entry points that run the reconciliation reports on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bondrecon.defaults import REPORT_DATE
from bondrecon.operators.stacking import union_with_label
from bondrecon.plans.book.active import Book
from bondrecon.plans.feeds.history import resolve_bond_identities
from bondrecon.plans.reconciliation import causes, coverage, risk, timeline, valuation
from bondrecon.plans.reconciliation.mismatches import (
    PRINCIPAL_CHECK,
    SPREAD_CHECK,
    ReconciliationCheck,
    latest_quotes,
    find_snapshot_mismatches,
    reconcile_two_way,
)
from bondrecon.session import run_concurrently
from bondrecon.sources.folder import read_table, read_tables
from bondrecon.sources.schemas import ALL_FEEDS, BROKER_FEEDS
from bondrecon.sources.source import open_source
from bondrecon.storage.scratch import materialize


def principal_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active bonds whose booked principal differs from the latest broker sheet's notional."""
    return _mismatches(spark, data_dir, PRINCIPAL_CHECK)


def spread_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active bonds whose booked spread differs from the latest market-data snapshot."""
    return _mismatches(spark, data_dir, SPREAD_CHECK)


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify principal and spread mismatches by likely cause, such as units or a stale book."""
    book_df = materialize(Book.read(spark, data_dir).counted_rows())
    checks = {
        "principal": ("quotes_swissre", PRINCIPAL_CHECK),
        "spread": ("quotes_bloomberg", SPREAD_CHECK),
    }
    causes_by_term = {
        term: causes.classify_mismatches(
            book_df, read_table(spark, data_dir, feed), check
        )
        for term, (feed, check) in checks.items()
    }
    return union_with_label(causes_by_term, "term")


def book_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the book and the latest sheet in both directions, with one row per CUSIP."""
    sheets = read_table(spark, data_dir, "quotes_swissre")
    return reconcile_two_way(Book.read(spark, data_dir), sheets)


def principal_mismatch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the principal check for the current book against every historical sheet."""
    sheets = read_table(spark, data_dir, "quotes_swissre")
    return timeline.compute_mismatch_history(
        Book.read(spark, data_dir), sheets, PRINCIPAL_CHECK
    )


def principal_mismatch_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """List principal mismatches that opened, persisted or were resolved since the prior sheet."""
    sheets = read_table(spark, data_dir, "quotes_swissre")
    return timeline.compute_mismatch_delta(
        Book.read(spark, data_dir), sheets, PRINCIPAL_CHECK
    )


def spread_mismatch_cases(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Group spread mismatches into cases, each with an open date, close date and age."""
    market_data = read_table(spark, data_dir, "quotes_bloomberg")
    return timeline.build_mismatch_cases(
        Book.read(spark, data_dir), market_data, SPREAD_CHECK, as_of
    )


def quote_coverage(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report the latest quote date for each active bond in each feed."""
    feeds = read_tables(spark, data_dir, ALL_FEEDS)
    return coverage.compute_quote_coverage(Book.read(spark, data_dir), feeds, as_of)


def matured_active_bonds(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find expired bonds booked as active and flag those the broker still quotes."""
    sheets = read_table(spark, data_dir, "quotes_swissre")
    return coverage.find_matured_active_bonds(Book.read(spark, data_dir), sheets, as_of)


def unbooked_quoted_bonds(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find bonds that have recent broker quotes but are missing from the book."""
    feeds = read_tables(spark, data_dir, BROKER_FEEDS)
    return coverage.find_unbooked_quoted_bonds(
        read_table(spark, data_dir, "instruments"), feeds, as_of
    )


def missing_cusip_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a CUSIP for each bond without one by fuzzy matching its name against the sheets."""
    sheets = read_table(spark, data_dir, "quotes_swissre")
    return coverage.suggest_missing_cusips(
        read_table(spark, data_dir, "instruments"), sheets
    )


def superseded_cusips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active bonds booked under a superseded CUSIP, with the latest sheet's replacement."""
    feeds = read_tables(spark, data_dir, ("quotes_swissre", "quotes_ak"))
    book = Book.read(spark, data_dir)
    return coverage.find_superseded_cusips(
        book, feeds["quotes_swissre"], resolve_bond_identities(feeds)
    )


def book_market_value(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Value active bonds at the primary broker's latest price, falling back to the secondary's."""
    feeds = read_tables(spark, data_dir, ("quotes_swissre", "quotes_ak"))
    return valuation.compute_market_values(Book.read(spark, data_dir), feeds, as_of)


def implied_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each active bond's price-implied spread alongside its booked spread."""
    sheets = read_table(spark, data_dir, "quotes_swissre")
    return valuation.compute_implied_spreads(Book.read(spark, data_dir), sheets)


def comparable_bond_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each unquoted active bond's price from its five nearest quoted neighbours."""
    sheets = read_table(spark, data_dir, "quotes_swissre")
    return valuation.estimate_prices_from_comparables(
        Book.read(spark, data_dir), sheets
    )


def catastrophe_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active book's market value lost to sustained price drops, by sheet and peril."""
    sheets = read_table(spark, data_dir, "quotes_swissre")
    return valuation.compute_catastrophe_losses(Book.read(spark, data_dir), sheets)


def book_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the active book's 95% value at risk and expected shortfall, by peril and overall."""
    sheets = read_table(spark, data_dir, "quotes_swissre")
    return risk.value_at_risk(Book.read(spark, data_dir), sheets)


def _mismatches(
    spark: SparkSession, data_dir: str, check: ReconciliationCheck
) -> DataFrame:
    source = open_source(spark, data_dir)
    loaders = (
        lambda: Book.read(spark, source).counted_rows(),
        lambda: latest_quotes(source, check),
    )
    return find_snapshot_mismatches(*run_concurrently(spark, loaders), check)

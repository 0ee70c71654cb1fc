"""Entry points for running the feed reports on a directory of Parquet tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from bondrecon.defaults import REPORT_DATE
from bondrecon.functions.cusip import cusip_key
from bondrecon.operators.ranking import rank_by_recency
from bondrecon.operators.skew import file_position_hash
from bondrecon.operators.snapshots import get_latest_snapshot
from bondrecon.plans.feeds import history, quality, recency, sketches
from bondrecon.sources.folder import read_table, read_tables
from bondrecon.sources.schemas import ALL_FEEDS, BROKER_FEEDS
from bondrecon.storage.archive import ReportArchive
from bondrecon.storage.scratch import create_scratch_dir
from bondrecon.storage.table import Table


def recent_quotes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the latest recent RBC quote per bond; corrections supersede the original quote."""
    feed = read_table(spark, data_dir, "quotes_rbc")
    return recency.recent_quotes(feed, as_of).select(
        "rank_id", cusip_key(), *feed.columns
    )


def recent_quote_log(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write recent Swiss Re quotes as a numbered log, newest first, and read it back."""
    quote_log = recency.build_recent_quote_log(
        read_table(spark, data_dir, "quotes_swissre"), as_of
    )
    archive = ReportArchive(spark, create_scratch_dir(spark, "quote_log"))
    archive.publish(as_of, {"log": quote_log})
    return archive.read(as_of)["log"]


def quote_recency_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all Swiss Re quotes for each bond from newest to oldest."""
    feed = read_table(spark, data_dir, "quotes_swissre")
    ranked = rank_by_recency(feed, spread=file_position_hash())
    return ranked.select(cusip_key(), "rank_id", *feed.columns)


def newly_quoted_bonds(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find the bonds that each broker first quoted in the last 30 days."""
    return recency.find_newly_quoted_bonds(
        read_tables(spark, data_dir, BROKER_FEEDS), as_of
    )


def lapsed_quotes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the latest quote for each bond that a broker has not quoted for 100 days."""
    return recency.lapsed_quotes(read_tables(spark, data_dir, BROKER_FEEDS), as_of)


def snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the Bloomberg snapshot in effect at the end of the quarter before ``as_of``."""
    quarter_start = date(as_of.year, as_of.month - (as_of.month - 1) % 3, 1)
    feed = read_table(spark, data_dir, "quotes_bloomberg")
    return get_latest_snapshot(feed, on_or_before=quarter_start - timedelta(days=1))


def feed_freshness(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the date, age and size of each feed's latest snapshot."""
    return quality.compute_feed_freshness(
        read_tables(spark, data_dir, ALL_FEEDS), as_of
    )


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's duplicate, missing-key, late and future-dated quotes by month."""
    return quality.compute_feed_quality(read_tables(spark, data_dir, ALL_FEEDS))


def cusip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the length, characters and check digit of every CUSIP in the book and feeds."""
    return quality.validate_cusips(
        read_tables(spark, data_dir, ("instruments", *ALL_FEEDS))
    )


def coupon_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each bond's coupon periods from the weekly snapshots."""
    return history.build_coupon_periods(read_table(spark, data_dir, "quotes_swissre"))


def notional_writedowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decreases in outstanding notional, flagging those that were later reversed."""
    return history.find_notional_writedowns(
        read_table(spark, data_dir, "quotes_swissre")
    )


def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bonds with snapshot gaps, which the weekly report shows as expired and then new."""
    return history.snapshot_gaps(read_table(spark, data_dir, "quotes_swissre"))


def bond_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the CUSIPs that belong to the same bond across identifier and name changes."""
    return history.resolve_bond_identities(
        read_tables(spark, data_dir, ("quotes_swissre", "quotes_ak"))
    )


def approx_quoted_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per feed and month, then estimate distinct bond counts from the sketches."""
    sketch_table = Table(spark, create_scratch_dir(spark, "bond_sketches"))
    sketch_table.replace(
        sketches.build_monthly_bond_sketches(read_tables(spark, data_dir, ALL_FEEDS))
    )
    return sketches.estimate_quoted_bonds(sketch_table.read())

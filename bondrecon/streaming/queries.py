"""Queries that replay each streaming job over the full history in a folder of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bondrecon.defaults import REPORT_DATE
from bondrecon.plans.book.active import Book
from bondrecon.sources.folder import read_table, read_tables
from bondrecon.storage.scratch import create_scratch_dir
from bondrecon.streaming.arrivals import FeedArrivals
from bondrecon.streaming.bars import PriceBars
from bondrecon.streaming.crosscheck import BrokerCrosscheck
from bondrecon.streaming.digest import LiveDigest
from bondrecon.streaming.ingest import QuoteIngest
from bondrecon.streaming.job import StreamJob
from bondrecon.streaming.price_alerts import PriceAlerts
from bondrecon.streaming.principal_alerts import PrincipalAlerts
from bondrecon.streaming.replay import replay
from bondrecon.streaming.worklist import MissingCusipWorklist


def stream_quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the main broker's quotes exactly once into the history or quarantine table."""
    return _replay(QuoteIngest(spark, create_scratch_dir(spark, "ingest")), data_dir)


def stream_broker_digest(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Maintain the latest quote per bond for each of the three brokers."""
    return _replay(
        LiveDigest(spark, create_scratch_dir(spark, "digest"), as_of), data_dir
    )


def stream_principal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once when an incoming notional differs from the booked principal."""
    book = Book.read(spark, data_dir)
    return _replay(
        PrincipalAlerts(spark, create_scratch_dir(spark, "alerts"), book), data_dir
    )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an incoming price moves more than 3% from the bond's previous price."""
    return _replay(PriceAlerts(spark, create_scratch_dir(spark, "alerts")), data_dir)


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly OHLC price bars, updating them when late quotes arrive."""
    return _replay(PriceBars(spark, create_scratch_dir(spark, "bars")), data_dir)


def stream_feed_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, late and unidentified arrivals per feed and hour."""
    return _replay(FeedArrivals(spark, create_scratch_dir(spark, "arrivals")), data_dir)


def stream_broker_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the irregular broker's prices that fall outside the two-sided broker's bid-ask range."""
    return _replay(
        BrokerCrosscheck(spark, create_scratch_dir(spark, "crosscheck")), data_dir
    )


def stream_missing_cusip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the worklist of bonds with a missing CUSIP as instruments are edited."""
    instruments = read_table(spark, data_dir, "instruments")
    job = MissingCusipWorklist(
        spark, create_scratch_dir(spark, "worklist"), instruments
    )
    return _replay(job, data_dir)


def _replay(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, read_tables(job.spark, data_dir, job.inputs))

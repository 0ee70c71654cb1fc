"""Entry points for running the price reports on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bondrecon.defaults import REPORT_DATE
from bondrecon.plans.prices import market, series
from bondrecon.sources.folder import read_table, read_tables
from bondrecon.sources.schemas import BROKER_FEEDS


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Swiss Re prices that stayed unchanged for four or more snapshots."""
    return series.find_stale_price_runs(read_table(spark, data_dir, "quotes_swissre"))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bond's rolling volatility and drawdown from its peak price."""
    return series.compute_price_volatility(
        read_table(spark, data_dir, "quotes_swissre")
    )


def month_end_prices(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Resample the irregularly spaced AK quotes to month-end prices per bond."""
    return series.get_month_end_prices(read_table(spark, data_dir, "quotes_ak"), as_of)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes far from the bond's quarterly median price, such as decimal point errors."""
    return series.find_price_outliers(read_table(spark, data_dir, "quotes_swissre"))


def top_price_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest price increases and ten largest decreases per snapshot."""
    return market.top_price_movers(read_table(spark, data_dir, "quotes_swissre"))


def market_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chain-linked price index over the weekly snapshots."""
    return market.market_price_index(read_table(spark, data_dir, "quotes_swissre"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for each snapshot."""
    return market.approx_price_quantiles(read_table(spark, data_dir, "quotes_swissre"))

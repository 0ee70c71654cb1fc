"""Entry points that run the weekly change reports on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bondrecon.defaults import REPORT_DATE
from bondrecon.plans.book.active import Book
from bondrecon.plans.weekly import attribution, changes, restatements
from bondrecon.sources.folder import read_table


def weekly_changes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find bonds that are new, expired, or changed in coupon or price since last week's sheet."""
    return changes.weekly_changes(read_table(spark, data_dir, "quotes_swissre"), as_of)


def weekly_status_summary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return a single row with the week's change count for each of the four statuses."""
    return changes.count_changes_by_status(weekly_changes(spark, data_dir, as_of))


def price_change_series(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each changed bond's line-wrapped label and price change for the weekly chart."""
    return changes.price_change_series(
        weekly_changes(spark, data_dir, as_of), "cusip_key"
    )


def weekly_value_attribution(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Attribute each peril's weekly market value change to prices, write-downs and turnover."""
    sheets = read_table(spark, data_dir, "quotes_swissre")
    return attribution.compute_value_attribution(
        Book.read(spark, data_dir), sheets, as_of
    )


def weekly_report_restatements(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find rows of past weekly reports that were restated by late-arriving or corrected quotes."""
    return restatements.find_report_restatements(
        read_table(spark, data_dir, "quotes_swissre"), as_of
    )

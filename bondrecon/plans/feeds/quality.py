"""Data quality and freshness checks for the quote feeds."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    isnull,
    lit,
    max_by,
    trunc,
    when,
    zeroifnull,
)

from bondrecon.functions.cusip import cusip_key, validate_cusip, has_cusip
from bondrecon.functions.dates import age_in_days
from bondrecon.operators.stacking import transform_feeds, union_with_label


def delivery_lag_days() -> Column:
    """Return the calendar days from a quote's indication date to its received date."""
    return datediff(col("received_at").cast("date"), "indication_date")


def compute_feed_freshness(feeds: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Return the date, age and size of the latest snapshot for each feed, including empty feeds.

    The audit relies on that snapshot, so stale or future-dated data should be detected first.
    """

    def compute_freshness(feed: DataFrame) -> DataFrame:
        daily_counts = feed.groupBy("indication_date").count()
        return daily_counts.agg(
            F.max("indication_date").alias("latest_date"),
            age_in_days(F.max("indication_date"), as_of).alias("age_days"),
            zeroifnull(max_by("count", "indication_date")).alias("snapshot_rows"),
            _rows(col("indication_date") > lit(as_of)).alias("future_rows"),
            _rows(lit(True)).alias("row_count"),
        )

    return union_with_label(transform_feeds(feeds, compute_freshness))


def compute_feed_quality(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count duplicate, missing-key, late and future-dated rows per feed and month received."""
    row_counts = union_with_label(
        transform_feeds(feeds, lambda feed: feed.groupBy(feed.columns).count())
    )
    month = trunc(col("received_at").cast("date"), "month")
    lag_days = delivery_lag_days()
    return row_counts.groupBy("feed", month.alias("received_month")).agg(
        F.sum("count").alias("row_count"),
        F.sum(col("count") - 1).alias("repeated_rows"),
        _rows(~has_cusip()).alias("no_cusip_rows"),
        _rows(isnull("indication_date")).alias("no_date_rows"),
        _rows(lag_days > 0).alias("late_rows"),
        _rows(lag_days < 0).alias("future_rows"),
        F.max(lag_days).alias("max_lag_days"),
    )


def validate_cusips(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the validation result and row count for each distinct CUSIP in each table."""
    counts = (
        union_with_label(tables, "source_table")
        .groupBy("source_table", cusip_key())
        .count()
    )
    return counts.select(
        "source_table",
        "cusip_key",
        validate_cusip(col("cusip_key")).alias("verdict"),
        col("count").alias("row_count"),
    )


def _rows(condition: Column) -> Column:
    """Count the rows matching ``condition`` by summing a pre-aggregated ``count`` column."""
    return zeroifnull(F.sum(when(condition, col("count"))))

"""Streaming alerts for large price moves."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from bondrecon.defaults import PRICE_TOLERANCE
from bondrecon.functions.dates import epoch_minutes
from bondrecon.functions.prices import has_moved, price_change
from bondrecon.operators.skew import skew_join
from bondrecon.operators.windows import SLICE_COLUMN, SlicedWindow
from bondrecon.plans.feeds.daily import get_priced_quotes
from bondrecon.sources.schemas import RATE_TYPE
from bondrecon.storage.scratch import cached
from bondrecon.storage.table import BucketedTable, Table
from bondrecon.streaming.job import StreamJob, Streams

# Partition for finalized alerts, which can no longer change.
_FINALIZED_PARTITION = -1
_PARTITION_COLUMN = "open_bucket"
_PRICE_COLUMNS = ("curr_mid_price", "prev_mid_price")


class PriceAlerts(StreamJob):
    """Alerts when a price moves more than ``tolerance`` from the bond's previously received price.

    Each alert is written by the batch that detects it. Quotes with the same bond and timestamp are
    aggregated into one observation at their maximum price, and the next batch may add more quotes
    for the latest timestamp. The alert for that observation is therefore stored in an overwritable
    partition (one per ``last_prices`` bucket) and moves to the finalized partition once a later
    quote arrives.
    """

    inputs = ("quotes_swissre",)

    def __init__(
        self, spark: SparkSession, folder: str, tolerance: Decimal = PRICE_TOLERANCE
    ):
        super().__init__(spark, folder)
        self.tolerance = tolerance
        self.alerts = Table(spark, f"{folder}/alerts", _PARTITION_COLUMN)
        self.last_prices = BucketedTable(spark, f"{folder}/last_prices", ["cusip_key"])

    def prepare(self, streams: Streams) -> DataFrame:
        return get_priced_quotes(streams["quotes_swissre"]).select(
            "cusip_key",
            "received_at",
            col("mid_price").alias("curr_mid_price"),
            lit(None).cast(RATE_TYPE).alias("prev_mid_price"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the alerts and latest prices in the buckets affected by the micro-batch.

        ``last_prices`` is written after ``alerts``, so a batch that fails partway is retried from
        the same state.
        """
        is_alert = has_moved(*_PRICE_COLUMNS, self.tolerance)
        # Cache the batch so Spark doesn't re-read its files for each of its three uses.
        with cached(batch_df):
            buckets = self.last_prices.partitions_in(batch_df)
            quotes = batch_df.unionByName(self.last_prices.read(buckets, like=batch_df))
            with cached(
                _build_price_series(quotes).filter(is_alert | col("is_newest"))
            ) as series_df:
                partition_expr = when(
                    col("is_newest"), self.last_prices.partition()
                ).otherwise(_FINALIZED_PARTITION)
                alerts_df = series_df.filter(is_alert).select(
                    *("cusip_key", "received_at", "prev_mid_price", "curr_mid_price"),
                    price_change(*_PRICE_COLUMNS),
                    partition_expr.alias(_PARTITION_COLUMN),
                )
                self.alerts.replace(alerts_df, buckets, batch_id)
                latest_df = series_df.filter("is_newest").select(*batch_df.columns)
                self.last_prices.replace(latest_df, buckets, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read().drop(_PARTITION_COLUMN)


def _build_price_series(quotes: DataFrame) -> DataFrame:
    """Return one row per bond and timestamp, with the previous price and an ``is_newest`` flag."""
    observations_df = (
        quotes.groupBy("cusip_key", "received_at")
        .agg(*(F.max(name).alias(name) for name in _PRICE_COLUMNS))
        .withColumn(SLICE_COLUMN, epoch_minutes("received_at"))
    )
    window = SlicedWindow(["cusip_key"], ["received_at"])
    lagged_df = window.with_previous(observations_df, "before", col("curr_mid_price"))
    latest_timestamps_df = quotes.groupBy("cusip_key").agg(
        F.max("received_at").alias("newest")
    )
    return (
        skew_join(lagged_df, latest_timestamps_df, ["cusip_key"])
        .withColumn("prev_mid_price", coalesce("prev_mid_price", "before"))
        .select(
            *quotes.columns, (col("received_at") == col("newest")).alias("is_newest")
        )
    )

"""Hourly monitoring of feed arrivals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from bondrecon.functions.cusip import has_cusip
from bondrecon.functions.dates import hour_start
from bondrecon.operators.stacking import union_with_label
from bondrecon.plans.feeds.quality import delivery_lag_days
from bondrecon.sources.schemas import ALL_FEEDS
from bondrecon.storage.table import BucketedTable
from bondrecon.streaming.job import StreamJob, Streams

_GROUP_KEYS = ("feed", "hour_start")


class FeedArrivals(StreamJob):
    """Counts total, late and missing-CUSIP quotes per feed and arrival hour.

    Counts are published with every batch, so they include the current hour. There is no watermark:
    a feed's counts sum to its total row count regardless of file order or timestamps.
    """

    inputs = ALL_FEEDS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = BucketedTable(spark, f"{folder}/hours", ["hour_start"])

    def prepare(self, streams: Streams) -> DataFrame:
        conditions = {
            "row_count": lit(True),
            "late_rows": delivery_lag_days() > 0,
            "no_cusip_rows": ~has_cusip(),
        }
        flags = (
            zeroifnull(cond.cast("long")).alias(name)
            for name, cond in conditions.items()
        )
        return union_with_label(streams).select(
            "feed", hour_start("received_at").alias("hour_start"), *flags
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.hours.merge(batch, _sum_counts, batch_id)

    def read(self) -> DataFrame:
        return self.hours.read()


def _sum_counts(counts: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name) for name in counts.columns if name not in _GROUP_KEYS
    )
    return counts.groupBy(*_GROUP_KEYS).agg(*totals)

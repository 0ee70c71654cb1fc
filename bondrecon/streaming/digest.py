"""Streaming job that incrementally maintains the broker digest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bondrecon.functions.cusip import cusip_key
from bondrecon.functions.dates import is_recent, resolve_run_date
from bondrecon.operators.latest import greatest_per_key
from bondrecon.operators.stacking import union_with_label
from bondrecon.sources.schemas import BROKER_FEEDS
from bondrecon.storage.table import BucketedTable
from bondrecon.streaming.job import StreamJob, Streams

_KEY_COLUMNS = ("feed", "cusip_key")
_ORDER_COLUMNS = (
    "indication_date",
    "received_at",
    "mid_price",
    "bid_price",
    "ask_price",
)


class LiveDigest(StreamJob):
    """Upserts the latest quote per broker and bond.

    A late-arriving quote for an older date never overwrites a newer one. The table is the only
    state. The recency filter is applied at read time, relative to ``as_of`` (default: today).
    """

    inputs = BROKER_FEEDS

    def __init__(self, spark: SparkSession, folder: str, as_of: date | None = None):
        super().__init__(spark, folder)
        self.as_of = as_of
        self.newest = BucketedTable(spark, f"{folder}/newest", ["cusip_key"])

    def prepare(self, streams: Streams) -> DataFrame:
        return union_with_label(streams).select("feed", cusip_key(), *_ORDER_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.newest.merge(batch_df, _newest, batch_id)

    def read(self) -> DataFrame:
        return self.newest.read().filter(
            is_recent("indication_date", resolve_run_date(self.as_of))
        )


def _newest(quotes: DataFrame) -> DataFrame:
    return greatest_per_key(quotes, _KEY_COLUMNS, _ORDER_COLUMNS)

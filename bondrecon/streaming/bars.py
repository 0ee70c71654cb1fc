"""Monthly open, high, low and close (OHLC) prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trunc

from bondrecon.plans.feeds.daily import get_priced_quotes
from bondrecon.storage.table import Table
from bondrecon.streaming.job import StreamJob, Streams

_PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


class PriceBars(StreamJob):
    """Maintains an OHLC bar per bond and month, updating it no matter how late a quote arrives.

    A batch rewrites only the months that it has quotes for. Each bar also stores the indication
    date and arrival time of its opening and closing quotes, for comparison with incoming quotes.
    """

    inputs = ("quotes_swissre",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bars = Table(spark, f"{folder}/bars", "month_start")

    def prepare(self, streams: Streams) -> DataFrame:
        return get_priced_quotes(streams["quotes_swissre"]).select(
            "cusip_key",
            trunc("indication_date", "month").alias("month_start"),
            *(col("mid_price").alias(name) for name in _PRICE_COLUMNS),
            lit(1).cast("long").alias("row_count"),
            *(
                col("indication_date").alias(f"{prefix}_date")
                for prefix in ("open", "close")
            ),
            *(
                col("received_at").alias(f"{prefix}_received_at")
                for prefix in ("open", "close")
            ),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.bars.merge(batch, _merge_bars, batch_id)

    def read(self) -> DataFrame:
        return self.bars.read().select(
            "cusip_key", "month_start", *_PRICE_COLUMNS, "row_count"
        )


def _merge_bars(bars: DataFrame) -> DataFrame:
    merged_df = bars.groupBy("cusip_key", "month_start").agg(
        F.min(struct("open_date", "open_received_at", "open_price")).alias("first"),
        F.max(struct("close_date", "close_received_at", "close_price")).alias("last"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("row_count").alias("row_count"),
    )
    return merged_df.select("*", "first.*", "last.*").select(*bars.columns)

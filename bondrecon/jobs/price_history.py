"""Quote history tables with one row per bond and date, partitioned by date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct, when

from bondrecon.operators.latest import greatest_per_key
from bondrecon.plans.feeds.daily import BOND_DAY_KEY, has_bond_day_key, get_keyed_quotes
from bondrecon.plans.weekly.changes import ROW_ORDER
from bondrecon.sources.price_sheets import parse_sheet_lines
from bondrecon.storage.scratch import cached
from bondrecon.storage.table import Table


class CompactedQuotes:
    """A deduplicated ``history`` table and a ``quarantine`` table for quotes with missing keys."""

    def __init__(self, spark: SparkSession, path: str):
        self.history = Table(spark, f"{path}/history", partition_by="indication_date")
        self.quarantine = Table(spark, f"{path}/quarantine")

    def rebuild(self, sheets: DataFrame) -> None:
        """Rebuild both tables from the raw feed, keeping the latest quote per bond and date.

        ``row_count`` is the number of rows per key before deduplication.
        """
        self.quarantine.replace(sheets.filter(~has_bond_day_key()))
        order_cols = [
            name
            for name in (*ROW_ORDER, "notional_outstanding")
            if name in sheets.columns
        ]
        latest = greatest_per_key(
            get_keyed_quotes(sheets), BOND_DAY_KEY, order_cols, row_count=count("*")
        )
        value_cols = [name for name in sheets.columns if name in order_cols]
        self.history.replace(latest.select(*BOND_DAY_KEY, *value_cols, "row_count"))


class PriceHistory:
    """A table of the latest received price per bond and date, upserted from price sheets.

    The ``outcome`` column records each row's merge result: ``inserted``, ``updated`` or ``kept``.
    """

    _VERSION = ("received_at", "mid_price")

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by="indication_date")

    def start_from(self, feed: DataFrame) -> None:
        """Overwrite the history with the prices from a quote feed."""
        self.table.replace(self._prices(feed).withColumn("outcome", lit("kept")))

    def merge(self, lines: DataFrame) -> None:
        """Upsert valid sheet lines, reading and rewriting only the affected date partitions.

        Only a strictly greater version replaces a stored row, so the merge is idempotent.
        """
        quotes = parse_sheet_lines(lines).select(
            "cusip", "indication_date", *self._VERSION
        )
        with cached(quotes):
            partitions = self.table.partitions_in(get_keyed_quotes(quotes))
            version = struct(*self._VERSION)
            upserts = self._prices(quotes).select(
                *BOND_DAY_KEY, version.alias("offered")
            )
            target = self.table.read(partitions).select(
                *BOND_DAY_KEY, version.alias("stored"), "outcome"
            )

            latest_version = greatest("stored", "offered")
            updates_feed_row = (col("offered") > col("stored")) & (
                col("outcome") == "kept"
            )
            outcome = when(updates_feed_row, "updated").otherwise(
                coalesce("outcome", lit("inserted"))
            )
            merged = target.join(upserts, BOND_DAY_KEY, "full").select(
                *BOND_DAY_KEY,
                latest_version["mid_price"].alias("mid_price"),
                latest_version["received_at"].alias("received_at"),
                outcome.alias("outcome"),
            )
            self.table.replace(merged, partitions)

    def _prices(self, quotes: DataFrame) -> DataFrame:
        latest = greatest_per_key(get_keyed_quotes(quotes), BOND_DAY_KEY, self._VERSION)
        return latest.select(*BOND_DAY_KEY, "mid_price", "received_at")

"""Incrementally maintain the latest quote for each bond."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bondrecon.operators.latest import greatest_per_key
from bondrecon.plans.feeds.daily import BOND_DAY_KEY, get_keyed_quotes
from bondrecon.storage.table import BucketedTable


class IncrementalDigest:
    """One row per bond with its latest quote, ``first_date`` and cumulative ``row_count``."""

    def __init__(self, spark: SparkSession, path: str):
        self._bonds = BucketedTable(spark, path, ["cusip_key"])

    def merge(self, quotes: DataFrame, load: int) -> None:
        """Upsert ``quotes`` as load number ``load`` (1-based), without rereading earlier loads.

        Loads that were already applied are skipped. A load that would leave a gap in the sequence
        raises ``ValueError``.
        """
        next_load = (self._bonds.last_load() or 0) + 1
        if not 1 <= load <= next_load:
            raise ValueError(f"load {load} was offered, but load {next_load} is due")
        updates = get_keyed_quotes(quotes).select(
            *BOND_DAY_KEY,
            "mid_price",
            "received_at",
            col("indication_date").alias("first_date"),
            lit(1).cast("long").alias("row_count"),
        )
        self._bonds.merge(updates, _merge_digests, load)

    def read(self) -> DataFrame:
        """Return the digest of all loads merged so far."""
        return self._bonds.read()


def _merge_digests(digests: DataFrame) -> DataFrame:
    merged = greatest_per_key(
        digests,
        ["cusip_key"],
        ["indication_date", "received_at", "mid_price"],
        first_date=F.min("first_date"),
        row_count=F.sum("row_count"),
    )
    return merged.select(*digests.columns)

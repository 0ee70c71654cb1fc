"""Streaming alerts for quoted notionals that don't match the booked principal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bondrecon.functions.cusip import cusip_key, has_cusip
from bondrecon.operators.skew import skew_join
from bondrecon.plans.book.active import Book
from bondrecon.plans.reconciliation.mismatches import PRINCIPAL_CHECK, booked_values
from bondrecon.storage.table import BucketedTable
from bondrecon.streaming.job import StreamJob, Streams


class PrincipalAlerts(StreamJob):
    """Emits one alert per distinct bond, booked principal and mismatched notional.

    Booked principals are snapshotted on the first start and never refreshed. The principals and
    alerts tables share the same CUSIP bucketing, so a batch reads only the affected buckets of each.
    """

    inputs = ("quotes_swissre",)

    def __init__(self, spark: SparkSession, folder: str, book: Book):
        super().__init__(spark, folder)
        self.book = book
        bucket_columns = ["cusip_key"]
        self.principals = BucketedTable(spark, f"{folder}/principals", bucket_columns)
        self.alerts = BucketedTable(
            spark, f"{folder}/alerts", bucket_columns, self.principals.buckets
        )

    def prepare(self, streams: Streams) -> DataFrame:
        if not self.principals.exists():
            self.principals.replace(booked_values(self.book, PRINCIPAL_CHECK))
        quotes_with_cusip_df = streams["quotes_swissre"].filter(has_cusip())
        return quotes_with_cusip_df.select(
            cusip_key(), PRINCIPAL_CHECK.quoted, "received_at"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch's mismatches that don't already have an alert."""
        buckets = self.principals.partitions_in(batch_df)
        first_received_at = F.min("received_at").alias("first_received_at")
        notionals_df = batch_df.groupBy("cusip_key", PRINCIPAL_CHECK.quoted).agg(
            first_received_at
        )
        alert_keys = ["instrument_id", *PRINCIPAL_CHECK]
        mismatches_df = (
            skew_join(notionals_df, self.principals.read(buckets), ["cusip_key"])
            .filter(col(PRINCIPAL_CHECK.booked) != col(PRINCIPAL_CHECK.quoted))
            .select(*alert_keys, "first_received_at", "cusip_key")
        )
        existing_alerts_df = self.alerts.read(buckets, like=mismatches_df)
        self.alerts.append(
            mismatches_df.join(existing_alerts_df, alert_keys, "anti"), batch_id
        )

    def read(self) -> DataFrame:
        return self.alerts.read().drop("cusip_key")

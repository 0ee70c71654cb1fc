"""Exactly-once quote ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from bondrecon.operators.stacking import union_with_label
from bondrecon.plans.feeds.daily import has_bond_day_key
from bondrecon.storage.table import Table
from bondrecon.streaming.job import StreamJob

_PARTITION_COLUMN = "received_month"


class QuoteIngest(StreamJob):
    """Appends each distinct quote to ``history``, or to ``quarantine`` if it has no valid key.

    A redelivered row keeps its original arrival time, so each batch is deduplicated only against
    stored rows in its own time range. This needs no state store or watermark: duplicates are
    dropped and new rows are accepted no matter how late they arrive.
    """

    inputs = ("quotes_swissre",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.history = Table(spark, f"{folder}/history", partition_by=_PARTITION_COLUMN)
        self.quarantine = Table(
            spark, f"{folder}/quarantine", partition_by=_PARTITION_COLUMN
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the micro-batch rows that are not already in either table."""
        quotes_df = batch_df.withColumn(
            _PARTITION_COLUMN, trunc(col("received_at").cast("date"), "month")
        )
        earliest_by_month = dict(
            quotes_df.groupBy(_PARTITION_COLUMN)
            .agg(F.min("received_at").cast("string"))
            .collect()
        )
        min_received_at = lit(min(earliest_by_month.values(), default=None)).cast(
            "timestamp_ntz"
        )
        for table, condition in (
            (self.history, has_bond_day_key()),
            (self.quarantine, ~has_bond_day_key()),
        ):
            existing_df = table.read(earliest_by_month.keys(), like=quotes_df).filter(
                col("received_at") >= min_received_at
            )
            table.append(
                _get_distinct_new_rows(quotes_df.filter(condition), existing_df),
                load=batch_id,
            )

    def read(self) -> DataFrame:
        tables = {"history": self.history.read(), "quarantine": self.quarantine.read()}
        return union_with_label(tables, "destination").drop(_PARTITION_COLUMN)


def _get_distinct_new_rows(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Like ``subtract``, but deduplicate before the join so duplicates don't skew one task."""
    join_conditions = [
        col(f"new.{name}").eqNullSafe(col(f"old.{name}"))
        for name in incoming_df.columns
    ]
    return (
        incoming_df.distinct()
        .alias("new")
        .join(existing_df.alias("old"), join_conditions, "anti")
    )

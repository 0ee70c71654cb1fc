"""Ingest raw price sheets into a typed quotes table and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bondrecon.sources.price_sheets import (
    LINE_KEY,
    LOADED,
    SHEET_COLUMNS,
    parse_sheet_lines,
)
from bondrecon.storage.scratch import cached
from bondrecon.storage.table import Table


class SheetIngestResult:
    """Price sheet output tables: ``quotes`` for valid lines, ``quarantine`` for rejected lines."""

    def __init__(self, spark: SparkSession, path: str):
        self.quotes = Table(spark, f"{path}/quotes")
        self.quarantine = Table(spark, f"{path}/quarantine")

    def load(self, lines: DataFrame) -> None:
        """Parse ``lines`` and append those that are not already stored.

        Each write is anti-joined against its own target table, so retrying after a failure between
        the two writes completes the second without duplicating rows from the first.
        """
        is_valid = col("outcome") == LOADED
        with cached(parse_sheet_lines(lines.distinct())) as parsed:
            valid = parsed.filter(is_valid).select(
                *LINE_KEY, *SHEET_COLUMNS, "received_at"
            )
            rejected = parsed.filter(~is_valid).select(
                *LINE_KEY, "line_text", col("outcome").alias("reason"), "received_at"
            )
            for table, df in ((self.quotes, valid), (self.quarantine, rejected)):
                table.append(df.join(table.read(like=df), LINE_KEY, "anti"))

    def outcomes(self) -> DataFrame:
        """Return every stored line with its ``outcome`` and, for valid lines, its parsed values."""
        valid = self.quotes.read().withColumn("outcome", lit(LOADED))
        rejected = self.quarantine.read().withColumnRenamed("reason", "outcome")
        lines = valid.unionByName(rejected, allowMissingColumns=True)
        return lines.select(*LINE_KEY, "outcome", *SHEET_COLUMNS)

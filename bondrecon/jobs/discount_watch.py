"""Watch list of quotes below a price threshold, archived by run date."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bondrecon.storage.archive import ReportArchive

REPORT = "discounted"


def publish_discounted_quotes(
    archive: ReportArchive, sheets: DataFrame, run_date: date, threshold: Decimal | int
) -> str:
    """Publish the quotes for ``run_date`` priced below ``threshold`` and return the output path."""
    discounted = sheets.filter(
        (col("indication_date") == lit(run_date)) & (col("mid_price") < lit(threshold))
    )
    report = discounted.select("cusip", "bond_name", "mid_price", "received_at")
    return archive.publish(run_date, {REPORT: report})

"""Generate the weekly change report for one week, or backfill all past weeks."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from bondrecon.defaults import PRICE_TOLERANCE
from bondrecon.functions.dates import resolve_run_date
from bondrecon.plans.weekly.changes import (
    SHEET_VALUE_COLUMNS,
    compare_sheets,
    price_change_series,
    get_sheet_bounds,
    count_changes_by_status,
    compute_weekly_change_history,
)
from bondrecon.sources.source import Source, open_source
from bondrecon.storage.archive import ProgressCallback, ReportArchive
from bondrecon.storage.scratch import cached
from bondrecon.storage.table import Table


def run_weekly_change(
    spark: SparkSession,
    source: Source | str,
    output: str,
    run_date: date | None = None,
    *,
    tolerance: Decimal = PRICE_TOLERANCE,
    fmt: str = "parquet",
    progress: ProgressCallback | None = None,
) -> str:
    """Write the week's ``changes``, ``summary`` and chart ``series``; return the bundle path."""
    run_date = resolve_run_date(run_date)
    tables = open_source(spark, source)
    sheets = tables.snapshots(
        "quotes_swissre", get_sheet_bounds(run_date), needs=SHEET_VALUE_COLUMNS
    )
    with cached(compare_sheets(sheets, tolerance)) as changes:
        reports = {
            "changes": changes,
            "summary": count_changes_by_status(changes),
            "series": price_change_series(changes, "cusip_key"),
        }
        return ReportArchive(spark, output).publish(run_date, reports, fmt, progress)


def backfill_weekly_changes(
    sheets: DataFrame, output_path: str, end_date: date
) -> Table:
    """Write the changes for every week through ``end_date``, partitioned by run date.

    All partitions through ``end_date`` are overwritten, including weeks that no longer have any
    changes. Later partitions are preserved.
    """
    table = Table(sheets.sparkSession, output_path, partition_by="run_date")
    dates_to_overwrite = [
        run_date for run_date in table.dates() if run_date <= end_date
    ]
    table.replace(compute_weekly_change_history(sheets, end_date), dates_to_overwrite)
    return table

"""Queries that run each batch job in a scratch directory and return its output."""

from contextlib import suppress
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, map_from_arrays

from bondrecon.defaults import REPORT_DATE, REPORT_MOMENT
from bondrecon.functions.cusip import cusip_key
from bondrecon.functions.dates import timestamp_ntz_literal
from bondrecon.functions.prices import PAR, price_change
from bondrecon.jobs import discount_watch
from bondrecon.jobs.book_audit import run_audit_as_of, run_book_audit
from bondrecon.jobs.broker_digest import run_broker_digest
from bondrecon.jobs.instrument_log import InstrumentStore, build_status_periods
from bondrecon.jobs.price_history import CompactedQuotes, PriceHistory
from bondrecon.jobs.report_run import count_report_rows, run_reports
from bondrecon.jobs.running_digest import IncrementalDigest
from bondrecon.jobs.sheet_intake import SheetIngestResult
from bondrecon.jobs.terms_correction import run_terms_correction
from bondrecon.jobs.weekly_change import backfill_weekly_changes, run_weekly_change
from bondrecon.operators.stacking import union_with_label
from bondrecon.plans.book.active import BOOK_COLUMNS
from bondrecon.plans.reconciliation.mismatches import PRINCIPAL_CHECK, SPREAD_CHECK
from bondrecon.plans.weekly.changes import SUMMARY_COLUMNS
from bondrecon.sources.folder import read_table
from bondrecon.sources.price_sheets import SHEET_COLUMNS
from bondrecon.storage.archive import ReportArchive
from bondrecon.storage.scratch import create_scratch_dir
from bondrecon.storage.table import Table


def book_audit_job(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run the book audit and union its four reports."""
    archive = _create_temp_archive(spark)
    run_book_audit(spark, data_dir, archive.root, as_of)
    reports = union_with_label(archive.read(as_of), "report")
    return _with_run_date(
        reports.select(
            "report", *BOOK_COLUMNS, PRINCIPAL_CHECK.quoted, SPREAD_CHECK.quoted
        ),
        as_of,
    )


def audit_as_of_edit(
    spark: SparkSession, data_dir: str, moment: datetime = REPORT_MOMENT
) -> DataFrame:
    """Run a point-in-time book audit using the instrument change log."""
    archive = run_audit_as_of(
        spark, data_dir, create_scratch_dir(spark, "audits"), moment
    )
    return union_with_label(archive.read(moment.date()), "report").select(
        timestamp_ntz_literal(moment).alias("as_of"),
        *(
            "report",
            *BOOK_COLUMNS,
            PRINCIPAL_CHECK.quoted,
            SPREAD_CHECK.quoted,
            "last_edit_id",
        ),
    )


def terms_correction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write terms corrected with the principals and spreads confirmed by two snapshots."""
    return run_terms_correction(
        spark, data_dir, create_scratch_dir(spark, "terms")
    ).read()


def broker_digest_job(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run the broker digest and union its three datasets."""
    archive = _create_temp_archive(spark)
    run_broker_digest(spark, data_dir, archive.root, as_of)
    digests = union_with_label(archive.read(as_of)).select(
        "feed",
        cusip_key(),
        "rank_id",
        *SHEET_COLUMNS,
        "bid_price",
        "ask_price",
        "received_at",
    )
    return _with_run_date(digests, as_of)


def weekly_change_job(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run the weekly report and return each change with its price move and status count."""
    archive = _create_temp_archive(spark)
    run_weekly_change(spark, data_dir, archive.root, as_of)
    reports = archive.read(as_of)
    counts = map_from_arrays(
        array(*map(lit, SUMMARY_COLUMNS)), array(*SUMMARY_COLUMNS.values())
    )
    changes = reports["changes"].select(
        "*",
        price_change("curr_mid_price", "prev_mid_price"),
        reports["summary"].select(counts).scalar()[col("status")].alias("status_count"),
    )
    return _with_run_date(changes, as_of)


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt in a restart simulation."""


def report_run_restart(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Simulate a failure in the digest job, restart the run and return the report row counts."""

    def fail_during_digest(job: str, report: str) -> None:
        if job == "broker_digest_job":
            raise _SimulatedFailure(report)

    output = create_scratch_dir(spark, "report_run")
    with suppress(_SimulatedFailure):
        run_reports(spark, data_dir, output, as_of, progress=fail_during_digest)
    run_reports(spark, data_dir, output, as_of)
    return count_report_rows(spark, output, as_of)


def weekly_changes_backfill(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Backfill the weekly changes for all past weeks in one run."""
    sheets = read_table(spark, data_dir, "quotes_swissre")
    table = backfill_weekly_changes(
        sheets, create_scratch_dir(spark, "backfill"), as_of
    )
    return table.read().drop("bond_name")


def csv_report_bundle(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Export the instruments as CSV reports split by delete flag, then read them back."""
    instruments = read_table(spark, data_dir, "instruments")
    is_deleted = col("instrument_deleted")
    reports = {
        "Live": instruments.filter(~is_deleted),
        "Deleted": instruments.filter(is_deleted),
        "Unflagged": instruments.filter(is_deleted.isNull()),
        "Empty": instruments.filter(lit(False)),
    }
    archive = _create_temp_archive(spark)
    archive.publish(as_of, reports, fmt="csv")
    return _with_run_date(union_with_label(archive.read(as_of), "report"), as_of)


def dated_report_rerun(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Archive three weekly reports of quotes below par, then overwrite two to simulate reruns.

    One rerun uses a lower price threshold and the other uses empty input.
    """
    sheets = read_table(spark, data_dir, "quotes_swissre")
    archive = _create_temp_archive(spark)
    last_week = as_of - timedelta(weeks=1)
    for run_date in (as_of - timedelta(weeks=2), last_week, as_of):
        discount_watch.publish_discounted_quotes(archive, sheets, run_date, PAR)
    discount_watch.publish_discounted_quotes(archive, sheets, as_of, PAR - 3)
    discount_watch.publish_discounted_quotes(
        archive, sheets.filter(lit(False)), last_week, PAR
    )
    return archive.history(discount_watch.REPORT)


def price_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending price sheets and return the outcome of each line."""
    ingest_result = SheetIngestResult(spark, create_scratch_dir(spark, "sheet_intake"))
    ingest_result.load(read_table(spark, data_dir, "sheet_lines"))
    return ingest_result.outcomes()


def price_sheet_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and restated price sheets into the primary broker's price history."""
    history = PriceHistory(spark, create_scratch_dir(spark, "price_history"))
    history.start_from(read_table(spark, data_dir, "quotes_swissre"))
    history.merge(read_table(spark, data_dir, "sheet_lines"))
    return history.table.read()


def quote_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the primary broker's raw quotes to one row per bond and date, partitioned by date."""
    compacted = CompactedQuotes(spark, create_scratch_dir(spark, "compacted_quotes"))
    compacted.rebuild(read_table(spark, data_dir, "quotes_swissre"))
    return compacted.history.read()


def incremental_digest_merge(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the ``quotes_ak`` digest from three batches, simulating a restart after the second.

    Batches are split on ``received_at``, with cutoffs four weeks and one week before ``as_of``.
    """
    quotes = read_table(spark, data_dir, "quotes_ak")
    output_dir = create_scratch_dir(spark, "digest")
    within_first_cutoff, within_second_cutoff = (
        col("received_at").cast("date") <= lit(as_of - timedelta(weeks=weeks))
        for weeks in (4, 1)
    )
    batch_filters = {
        1: within_first_cutoff,
        2: within_second_cutoff & ~within_first_cutoff,
        3: ~within_second_cutoff,
    }
    for batch_ids in ((1, 2), (2, 3)):
        digest = IncrementalDigest(spark, output_dir)
        for batch_id in batch_ids:
            digest.merge(quotes.filter(batch_filters[batch_id]), batch_id)
    return digest.read()


def instrument_edit_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the instruments table and merge the change log into it."""
    store = InstrumentStore(spark, create_scratch_dir(spark, "instruments"))
    store.start_from(read_table(spark, data_dir, "instruments"))
    store.merge(read_table(spark, data_dir, "instrument_edits"))
    return store.table.read()


def instrument_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each instrument's status history (SCD Type 2), used to trace past audit results."""
    instruments = read_table(spark, data_dir, "instruments")
    history = Table(spark, create_scratch_dir(spark, "status_history"))
    history.replace(
        build_status_periods(
            instruments, read_table(spark, data_dir, "instrument_edits")
        )
    )
    return history.read()


def _create_temp_archive(spark: SparkSession) -> ReportArchive:
    return ReportArchive(spark, create_scratch_dir(spark, "reports"))


def _with_run_date(df: DataFrame, run_date: date) -> DataFrame:
    return df.select(lit(run_date).alias("run_date"), "*")

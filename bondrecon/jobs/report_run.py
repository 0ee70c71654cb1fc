"""Run all three report jobs for one date, with support for resuming after a failure."""

import logging
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from bondrecon.functions.dates import resolve_run_date
from bondrecon.jobs.book_audit import run_book_audit
from bondrecon.jobs.broker_digest import run_broker_digest
from bondrecon.jobs.weekly_change import run_weekly_change
from bondrecon.operators.stacking import union_with_label
from bondrecon.sources.source import Source
from bondrecon.storage.archive import ReportArchive

logger = logging.getLogger(__name__)

REPORT_JOBS = {
    "book_audit_job": run_book_audit,
    "broker_digest_job": run_broker_digest,
    "weekly_change_job": run_weekly_change,
}


def run_reports(
    spark: SparkSession,
    source: Source | str,
    output_path: str,
    run_date: date | None = None,
    *,
    jobs: Iterable[str] = tuple(REPORT_JOBS),
    rerun: bool = False,
    fmt: str = "parquet",
    progress: Callable[[str, str], None] | None = None,
) -> dict[str, str]:
    """Run the report jobs for ``run_date`` and return their bundle paths, keyed by job name.

    Each job writes to its own archive at ``output_path/<job>``. Jobs with a complete bundle are
    skipped unless ``rerun`` is set, so repeating the call resumes a failed run. ``progress`` is
    called with the job name and report name after each report is written.
    """
    run_date = resolve_run_date(run_date)
    locations = {}
    for job_name in jobs:
        job = REPORT_JOBS[job_name]
        archive = ReportArchive(spark, f"{output_path}/{job_name}")
        if rerun or not archive.is_complete(run_date):
            logger.info("running %s for %s", job_name, run_date)
            job_progress = partial(progress, job_name) if progress else None
            job(spark, source, archive.root, run_date, fmt=fmt, progress=job_progress)
        else:
            logger.info("%s is already complete for %s", job_name, run_date)
        locations[job_name] = archive.location(run_date)
    return locations


def count_report_rows(
    spark: SparkSession, output_path: str, run_date: date
) -> DataFrame:
    """Return the ``row_count`` of every report in the complete bundles for ``run_date``."""
    counts_by_job = {}
    for job_name in REPORT_JOBS:
        archive = ReportArchive(spark, f"{output_path}/{job_name}")
        if archive.is_complete(run_date):
            reports = archive.read(run_date).items()
            counts = {
                report: df.agg(count("*").alias("row_count")) for report, df in reports
            }
            counts_by_job[job_name] = union_with_label(counts, "report")
    return union_with_label(
        {run_date: union_with_label(counts_by_job, "job")}, "run_date"
    )

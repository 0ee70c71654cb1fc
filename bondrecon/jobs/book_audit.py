"""Book audit job: active bonds, missing identifiers, and principal and spread mismatches."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bondrecon.functions.dates import resolve_run_date
from bondrecon.jobs.instrument_log import get_states_as_of
from bondrecon.plans.book.active import Book, active_bonds, missing_cusip
from bondrecon.plans.book.rules import DEFAULT_RULES, BookRules
from bondrecon.plans.reconciliation.mismatches import (
    PRINCIPAL_CHECK,
    SPREAD_CHECK,
    latest_quotes,
    find_snapshot_mismatches,
)
from bondrecon.session import run_concurrently
from bondrecon.sources.schemas import BOOK_TABLES
from bondrecon.sources.source import Source, open_source
from bondrecon.storage.archive import ProgressCallback, ReportArchive
from bondrecon.storage.scratch import cached


def run_book_audit(
    spark: SparkSession,
    source: Source | str,
    output: str,
    run_date: date | None = None,
    *,
    rules: BookRules = DEFAULT_RULES,
    fmt: str = "parquet",
    progress: ProgressCallback | None = None,
) -> str:
    """Write the four audit reports as the bundle for ``run_date`` and return its path.

    The run date (default: today) only labels the bundle; each feed's latest snapshot is always
    used. All six input tables are validated before anything is written.
    """
    data_source = open_source(spark, source)
    with _build_audit_reports(*_read_inputs(spark, data_source, rules)) as reports:
        archive = ReportArchive(spark, output)
        return archive.publish(resolve_run_date(run_date), reports, fmt, progress)


def run_audit_as_of(
    spark: SparkSession,
    source: Source | str,
    output: str,
    as_of_ts: datetime,
    *,
    rules: BookRules = DEFAULT_RULES,
    fmt: str = "parquet",
) -> ReportArchive:
    """Write a point-in-time audit by replaying the instrument change log up to ``as_of_ts``.

    Other tables are read in their current state. ``last_edit_id`` identifies the edit each row
    reflects. Reports are published under the timestamp's date in an archive for its time of day,
    so a rerun overwrites only that timestamp. Return that archive.
    """
    data_source = open_source(spark, source)
    book, *snapshots = _read_inputs(spark, data_source, rules)
    states = get_states_as_of(
        book.instruments, data_source.read("instrument_edits"), as_of_ts
    )
    archive = ReportArchive(spark, f"{output}/time={as_of_ts:%H%M%S.%f}")
    with _build_audit_reports(
        replace(book, instruments=states), *snapshots, "last_edit_id"
    ) as reports:
        archive.publish(as_of_ts.date(), reports, fmt)
    return archive


def _read_inputs(
    spark: SparkSession, source: Source, rules: BookRules
) -> tuple[Book, DataFrame, DataFrame]:
    """Read the book, the latest price sheet and the latest market data concurrently."""
    tasks = [partial(source.read, name) for name in BOOK_TABLES]
    tasks += [
        partial(latest_quotes, source, check)
        for check in (PRINCIPAL_CHECK, SPREAD_CHECK)
    ]
    *book_tables, sheet, market_data = run_concurrently(spark, tasks)
    return Book(*book_tables, rules=rules), sheet, market_data


@contextmanager
def _build_audit_reports(
    book: Book, sheet: DataFrame, market_data: DataFrame, *extra: str
) -> Iterator[dict[str, DataFrame]]:
    """Yield the four audit reports, caching their shared book rows until the context exits."""
    with cached(book.counted_rows(*extra)) as book_rows:
        yield {
            "ActiveCAT": active_bonds(book_rows),
            "MissingCUSIP": missing_cusip(book.instruments, book.rules),
            "PrincipalMismatch": find_snapshot_mismatches(
                book_rows, sheet, PRINCIPAL_CHECK
            ),
            "SpreadMismatch": find_snapshot_mismatches(
                book_rows, market_data, SPREAD_CHECK
            ),
        }

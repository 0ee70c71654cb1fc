"""Tests for batch job output, idempotency and crash recovery."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bondrecon.jobs.book_audit import run_book_audit
from bondrecon.jobs.broker_digest import run_broker_digest
from bondrecon.jobs.instrument_log import InstrumentStore
from bondrecon.jobs.price_history import CompactedQuotes, PriceHistory
from bondrecon.jobs.report_run import count_report_rows, run_reports
from bondrecon.jobs.running_digest import IncrementalDigest
from bondrecon.jobs.sheet_intake import SheetIngestResult
from bondrecon.jobs.weekly_change import backfill_weekly_changes, run_weekly_change
from bondrecon.plans.weekly.queries import price_change_series
from bondrecon.sources.folder import read_table
from bondrecon.sources.schemas import BROKER_FEEDS, COLUMN_TYPES, SchemaError
from bondrecon.storage.archive import ReportArchive
from tests.support import (
    RUN_DATE,
    SimulatedCrash,
    assert_tables_equal,
    collect_column,
    expected_table,
    get_file_mtimes,
    make_df_from_tuples,
    collect_row_counts,
    stop,
    write_tables,
)


def read_written_column(path: str, column: str) -> list:
    """Read a Parquet column in on-disk order: by file name, then by row position."""
    part_files = sorted(Path(path).glob("*.parquet"))
    return [
        value
        for file in part_files
        for value in pq.read_table(file)[column].to_pylist()
    ]


def test_crashed_run_resumes_without_rewriting_completed_bundles(
    spark, awkward_dir, tmp_path
):
    def crash_in_digest(job, report):
        if job == "broker_digest_job":
            stop()

    output_dir = str(tmp_path)
    with pytest.raises(SimulatedCrash):
        run_reports(spark, awkward_dir, output_dir, RUN_DATE, progress=crash_in_digest)
    assert set(
        collect_column(count_report_rows(spark, output_dir, RUN_DATE), "job")
    ) == {"book_audit_job"}
    audit_mtimes = get_file_mtimes(tmp_path / "book_audit_job")

    run_reports(spark, awkward_dir, output_dir, RUN_DATE)
    assert get_file_mtimes(tmp_path / "book_audit_job") == audit_mtimes
    expected = expected_table(awkward_dir, "report_run_restart")
    assert_tables_equal(count_report_rows(spark, output_dir, RUN_DATE), expected)


def test_audit_output_is_sorted_and_has_all_instrument_columns(
    spark, awkward_dir, tmp_path
):
    bundle_dir = run_book_audit(spark, awkward_dir, str(tmp_path), RUN_DATE)
    dates = read_written_column(f"{bundle_dir}/ActiveCAT", "inception_date")
    assert dates == sorted(dates, key=lambda day: day or date.min)
    assert spark.read.parquet(f"{bundle_dir}/MissingCUSIP").columns == list(
        COLUMN_TYPES["instruments"]
    )


def test_audit_writes_nothing_when_required_column_is_missing(spark, tmp_path):
    input_dir = write_tables(tmp_path / "tables", {})
    feed_path = f"{input_dir}/quotes_bloomberg.parquet"
    pq.write_table(pq.read_table(feed_path).drop_columns("floating_spread"), feed_path)
    with pytest.raises(SchemaError, match="quotes_bloomberg lacks floating_spread"):
        run_book_audit(spark, input_dir, str(tmp_path / "output"), RUN_DATE)
    assert not (tmp_path / "output").exists()


def test_digest_preserves_feed_columns_and_sorts_by_date_descending(
    spark, sample_dir, tmp_path
):
    bundle_dir = run_broker_digest(spark, sample_dir, str(tmp_path), RUN_DATE)
    for feed in BROKER_FEEDS:
        assert spark.read.parquet(f"{bundle_dir}/{feed}").columns == [
            "rank_id",
            *COLUMN_TYPES[feed],
        ]
        dates = read_written_column(f"{bundle_dir}/{feed}", "indication_date")
        assert dates == sorted(dates, reverse=True)


def test_weekly_bundle_includes_chart_series(spark, sample_dir, tmp_path):
    run_weekly_change(spark, sample_dir, str(tmp_path), RUN_DATE, fmt="csv")
    series_df = ReportArchive(spark, str(tmp_path)).read(RUN_DATE)["series"]
    assert collect_row_counts(series_df) == collect_row_counts(
        price_change_series(spark, sample_dir)
    )


def test_backfill_overwrites_weeks_in_range_and_preserves_later_weeks(spark, tmp_path):
    week1, week2, week3 = (RUN_DATE - timedelta(weeks=n) for n in (2, 1, 0))

    def backfill(prices, until):
        quotes = zip("AAA", (week1, week2, week3), prices, strict=True)
        quotes_df = make_df_from_tuples(
            spark, "quotes_swissre", "cusip indication_date mid_price", *quotes
        )
        table = backfill_weekly_changes(quotes_df, str(tmp_path), until)
        return sorted(collect_column(table.read(), "run_date"))

    assert backfill([100, 50, 20], until=week3) == [week1, week2, week3]
    assert backfill([100, 100, 20], until=week2) == [week1, week3]


def test_sheet_ingestion_is_idempotent_after_crash(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "sheet_lines")
    failing_ingest = SheetIngestResult(spark, str(tmp_path))
    failing_ingest.quarantine.append = stop
    with pytest.raises(SimulatedCrash):
        failing_ingest.load(lines_df.filter("file_name < 'sheet_2'"))

    ingest = SheetIngestResult(spark, str(tmp_path))
    ingest.load(lines_df)
    ingest.load(lines_df)
    assert_tables_equal(
        ingest.outcomes(), expected_table(awkward_dir, "price_sheet_load")
    )
    assert (
        ingest.quarantine.read().select(*lines_df.columns).subtract(lines_df).isEmpty()
    )


def test_sheet_upsert_is_idempotent_and_preserves_other_partitions(
    spark, awkward_dir, tmp_path
):
    history = PriceHistory(spark, str(tmp_path))
    history.start_from(read_table(spark, awkward_dir, "quotes_swissre"))
    unaffected_dates = [date(2024, 6, 21)]
    files_before = history.table.read(unaffected_dates).inputFiles()

    lines_df = read_table(spark, awkward_dir, "sheet_lines")
    for batch_df in (lines_df.filter("file_name < 'sheet_2'"), lines_df, lines_df):
        history.merge(batch_df)
    assert_tables_equal(
        history.table.read(), expected_table(awkward_dir, "price_sheet_upsert")
    )
    assert history.table.read(unaffected_dates).inputFiles() == files_before != []


def test_repeated_compaction_accounts_for_every_input_row(spark, awkward_dir, tmp_path):
    quotes_df = read_table(spark, awkward_dir, "quotes_swissre")
    compacted = CompactedQuotes(spark, str(tmp_path))
    compacted.rebuild(quotes_df)
    compacted.rebuild(quotes_df)

    accepted_count = sum(collect_column(compacted.history.read(), "row_count"))
    assert accepted_count + compacted.quarantine.read().count() == quotes_df.count()
    (partition_file,) = compacted.history.read([RUN_DATE]).inputFiles()
    assert "indication_date=2024-06-28" in partition_file


def test_incremental_digest_rejects_gap_in_load_sequence(spark, tmp_path):
    quotes_df = make_df_from_tuples(
        spark, "quotes_ak", "cusip indication_date", ("A", RUN_DATE)
    )
    digest = IncrementalDigest(spark, str(tmp_path))
    digest.merge(quotes_df, load=1)
    with pytest.raises(ValueError, match="load 2 is due"):
        digest.merge(quotes_df, load=3)
    assert collect_row_counts(digest.read(), "cusip_key", "row_count") == Counter(
        [("A", 1)]
    )


def test_edit_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, tmp_path
):
    store = InstrumentStore(spark, str(tmp_path))
    store.start_from(read_table(spark, awkward_dir, "instruments"))
    edits_df = read_table(spark, awkward_dir, "instrument_edits")
    for predicate in ("edit_id >= 20000", "edit_id < 20000", "edit_id < 50000"):
        store.merge(edits_df.filter(predicate))
    assert_tables_equal(
        store.table.read(), expected_table(awkward_dir, "instrument_edit_merge")
    )

"""Command-line interface with one subcommand per job."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bondrecon.catalog import TOPICS, get_all_queries, get_topic_queries
from bondrecon.functions.dates import resolve_run_date
from bondrecon.jobs.book_audit import run_audit_as_of
from bondrecon.jobs.extract import extract_tables
from bondrecon.jobs.instrument_log import InstrumentStore
from bondrecon.jobs.price_history import CompactedQuotes, PriceHistory
from bondrecon.jobs.report_run import REPORT_JOBS, run_reports
from bondrecon.jobs.running_digest import IncrementalDigest
from bondrecon.jobs.sheet_intake import SheetIngestResult
from bondrecon.jobs.terms_correction import run_terms_correction
from bondrecon.jobs.weekly_change import backfill_weekly_changes
from bondrecon.plans.book.active import Book
from bondrecon.plans.weekly.changes import SHEET_VALUE_COLUMNS
from bondrecon.session import create_session
from bondrecon.sources.schemas import ALL_FEEDS, BOOK_TABLES, COLUMN_TYPES
from bondrecon.sources.source import Source, open_source
from bondrecon.sources.sql_text import run_sql
from bondrecon.storage.archive import ReportArchive
from bondrecon.storage.formats import FORMATS, write_dataset
from bondrecon.storage.table import Table
from bondrecon.streaming.arrivals import FeedArrivals
from bondrecon.streaming.bars import PriceBars
from bondrecon.streaming.crosscheck import BrokerCrosscheck
from bondrecon.streaming.digest import LiveDigest
from bondrecon.streaming.ingest import QuoteIngest
from bondrecon.streaming.job import StreamJob, read_parquet_stream
from bondrecon.streaming.price_alerts import PriceAlerts
from bondrecon.streaming.principal_alerts import PrincipalAlerts
from bondrecon.streaming.worklist import MissingCusipWorklist

logger = logging.getLogger("bondrecon")

Handler = Callable[[SparkSession, Source, Namespace], None]

STREAMS: dict[str, Callable[[SparkSession, str, Source], StreamJob]] = {
    "ingest": lambda spark, output_dir, _: QuoteIngest(spark, output_dir),
    "digest": lambda spark, output_dir, _: LiveDigest(spark, output_dir),
    "bars": lambda spark, output_dir, _: PriceBars(spark, output_dir),
    "arrivals": lambda spark, output_dir, _: FeedArrivals(spark, output_dir),
    "price-alerts": lambda spark, output_dir, _: PriceAlerts(spark, output_dir),
    "principal-alerts": lambda spark, output_dir, source: PrincipalAlerts(
        spark, output_dir, Book(*map(source.read, BOOK_TABLES))
    ),
    "missing-cusip": lambda spark, output_dir, source: MissingCusipWorklist(
        spark, output_dir, source.read("instruments")
    ),
    "crosscheck": lambda spark, output_dir, _: BrokerCrosscheck(spark, output_dir),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success, or log the exception and return 1 on failure."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        spark = create_session()
        properties = _read_json(args.jdbc_properties)
        renames = _read_json(args.renames)
        source = open_source(spark, args.input, args.input_format, properties, renames)
        args.handler(spark, source, args)
    except Exception:
        logger.exception("%s failed", args.command)
        return 1
    return 0


def _read_json(path: Path | None) -> dict:
    return json.loads(path.read_text(encoding="utf-8")) if path else {}


def _list_queries() -> None:
    for topic in TOPICS:
        print(f"\n{topic}")
        for name, query in get_topic_queries(topic).items():
            print(f"  {name:28}{inspect.getdoc(query).splitlines()[0]}")


def _run_reports(spark: SparkSession, source: Source, args: Namespace) -> None:
    """Write the book audit, broker digest and weekly changes, resuming any interrupted run."""
    locations = run_reports(
        spark,
        source,
        args.output,
        args.run_date,
        jobs=args.jobs,
        rerun=args.rerun,
        fmt=args.format,
    )
    print(*locations.values(), sep="\n")


def _run_audit_as_of(spark: SparkSession, source: Source, args: Namespace) -> None:
    """Write a point-in-time book audit using the instrument change log."""
    archive = run_audit_as_of(spark, source, args.output, args.moment, fmt=args.format)
    print(archive.location(args.moment.date()))


def _correct_terms(spark: SparkSession, source: Source, args: Namespace) -> None:
    """Write a copy of the terms with the principals and spreads confirmed by the feeds."""
    print(run_terms_correction(spark, source, args.output).path)


def _run_backfill(spark: SparkSession, source: Source, args: Namespace) -> None:
    """Backfill the weekly changes for every week up to the run date."""
    sheets = source.read("quotes_swissre", needs=SHEET_VALUE_COLUMNS)
    print(
        backfill_weekly_changes(
            sheets, args.output, resolve_run_date(args.run_date)
        ).path
    )


def _extract_tables(spark: SparkSession, source: Source, args: Namespace) -> None:
    """Extract tables from a database or an export into typed Parquet."""
    print(*extract_tables(source, args.tables, args.output).values(), sep="\n")


def _load_sheets(spark: SparkSession, source: Source, args: Namespace) -> None:
    """Parse pending price sheets into quotes and quarantine invalid lines."""
    SheetIngestResult(spark, args.output).load(source.read("sheet_lines"))
    print(args.output)


def _merge_sheets(spark: SparkSession, source: Source, args: Namespace) -> None:
    """Upsert pending price sheets into the price history table."""
    history = PriceHistory(spark, args.output)
    if not history.table.exists():
        history.start_from(
            source.read("quotes_swissre", needs=["mid_price", "received_at"])
        )
    history.merge(source.read("sheet_lines"))
    print(args.output)


def _merge_edits(spark: SparkSession, source: Source, args: Namespace) -> None:
    """Merge the change log into the stored instruments table."""
    store = InstrumentStore(spark, args.output)
    if not store.table.exists():
        store.start_from(source.read("instruments"))
    store.merge(source.read("instrument_edits"))
    print(args.output)


def _merge_quotes(spark: SparkSession, source: Source, args: Namespace) -> None:
    """Merge one numbered batch of quotes into the stored digest."""
    quotes = source.read(args.feed, needs=["mid_price", "received_at"])
    IncrementalDigest(spark, args.output).merge(quotes, args.load)
    print(args.output)


def _compact(spark: SparkSession, source: Source, args: Namespace) -> None:
    """Deduplicate the primary broker's quotes and rewrite them partitioned by date."""
    sheets = source.read("quotes_swissre", needs=COLUMN_TYPES["quotes_swissre"])
    CompactedQuotes(spark, args.output).rebuild(sheets)
    print(args.output)


def _run_stream(spark: SparkSession, source: Source, args: Namespace) -> None:
    """Run a streaming job on the files under LANDING/<table>."""
    job = STREAMS[args.job](spark, args.output, source)
    streams = {
        name: read_parquet_stream(
            spark, f"{args.landing}/{name}", name, args.max_batch_bytes
        )
        for name in job.inputs
    }
    if args.every:
        job.start(streams, args.every).awaitTermination()
    else:
        job.catch_up(streams)
    print(args.output)


def _run_query(spark: SparkSession, source: Source, args: Namespace) -> None:
    """Run a built-in query."""
    query = get_all_queries()[args.name]
    run_date = resolve_run_date(args.run_date)
    date_args = {"as_of": run_date, "moment": datetime.combine(run_date, time.max)}
    accepted_params = date_args.keys() & inspect.signature(query).parameters.keys()
    _output_result(
        query(spark, source, **{name: date_args[name] for name in accepted_params}),
        args,
    )


def _run_sql(spark: SparkSession, source: Source, args: Namespace) -> None:
    """Run a Spark SQL file with named parameters."""
    tables = {name: source.read(name) for name in args.tables}
    _output_result(run_sql(spark, tables, args.file.read_text(), args.parameters), args)


def _read_table(spark: SparkSession, source: Source, args: Namespace) -> None:
    """Show or export the current rows of a table maintained by a batch or streaming job."""
    _output_result(Table(spark, args.input).read(), args)


def _list_superseded(spark: SparkSession, source: Source, args: Namespace) -> None:
    """List the superseded revisions of a table or report archive, which are safe to delete."""
    archive = ReportArchive(spark, args.input)
    bundle_paths = (
        path for day in archive.run_dates() for path in archive.superseded(day)
    )
    for path in (*Table(spark, args.input).superseded(), *bundle_paths):
        print(path)


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_dataset(df, args.output, args.format)
        print(args.output)
    else:
        df.show(truncate=40)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        "bondrecon", description="Reconcile a CAT bond book with its feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    shared_options = {
        "--run-date": {
            "type": date.fromisoformat,
            "help": "yyyy-mm-dd; today by default",
        },
        "--format": {
            "choices": FORMATS,
            "default": "parquet",
            "help": "format of the output",
        },
        "--tables": {
            "nargs": "+",
            "choices": COLUMN_TYPES,
            "default": (*BOOK_TABLES, *ALL_FEEDS),
        },
    }

    def add_command(
        name: str, handler: Handler, *options: str, output_required: bool = True
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        command.add_argument(
            "--input", required=True, help="folder of tables, or a JDBC URL"
        )
        command.add_argument("--input-format", choices=FORMATS, default="parquet")
        command.add_argument(
            "--jdbc-properties", type=Path, help="JSON file, e.g. with the login"
        )
        command.add_argument(
            "--renames", type=Path, help="JSON file: table -> their name -> ours"
        )
        command.add_argument(
            "--output", required=output_required, help="folder to write to"
        )
        for option in options:
            command.add_argument(option, **shared_options[option])
        return command

    reports = add_command("reports", _run_reports, "--run-date", "--format")
    reports.add_argument(
        "--jobs", nargs="+", choices=REPORT_JOBS, default=tuple(REPORT_JOBS)
    )
    reports.add_argument(
        "--rerun", action="store_true", help="replace complete bundles too"
    )

    audit = add_command("audit-as-of", _run_audit_as_of, "--format")
    audit.add_argument(
        "moment", type=datetime.fromisoformat, help="yyyy-mm-ddThh:mm:ss"
    )

    add_command("correct-terms", _correct_terms)
    add_command("backfill", _run_backfill, "--run-date")
    add_command("extract", _extract_tables, "--tables")
    add_command("load-sheets", _load_sheets)
    add_command("merge-sheets", _merge_sheets)
    add_command("merge-edits", _merge_edits)
    add_command("compact", _compact)
    add_command("read-table", _read_table, "--format", output_required=False)
    add_command("superseded", _list_superseded, output_required=False)

    merge_quotes = add_command("merge-quotes", _merge_quotes)
    merge_quotes.add_argument(
        "--load", type=int, required=True, help="its number, from 1"
    )
    merge_quotes.add_argument("--feed", choices=ALL_FEEDS, default="quotes_ak")

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--landing", required=True, help="folder in which new files arrive"
    )
    stream.add_argument(
        "--every", help="keep running with a batch every e.g. '1 minute'"
    )
    stream.add_argument(
        "--max-batch-bytes", type=int, help="divide a backlog into such batches"
    )

    query = add_command(
        "query", _run_query, "--run-date", "--format", output_required=False
    )
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")

    sql = add_command("sql", _run_sql, "--tables", "--format", output_required=False)
    sql.add_argument("file", type=Path)
    sql.add_argument(
        "--parameters", type=json.loads, help='JSON, e.g. {"vendor": "AIR"}'
    )
    return parser

"""Broker digest job: each broker's latest quote per bond within the lookback window."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from bondrecon.defaults import RECENT_DAYS
from bondrecon.functions.dates import resolve_run_date
from bondrecon.operators.stacking import transform_feeds
from bondrecon.plans.feeds.recency import recent_quotes
from bondrecon.session import run_concurrently
from bondrecon.sources.schemas import BROKER_FEEDS
from bondrecon.sources.source import Source, open_source
from bondrecon.storage.archive import ProgressCallback, ReportArchive


def run_broker_digest(
    spark: SparkSession,
    source: Source | str,
    output: str,
    run_date: date | None = None,
    *,
    feeds: Sequence[str] = BROKER_FEEDS,
    days: int = RECENT_DAYS,
    fmt: str = "parquet",
    progress: ProgressCallback | None = None,
) -> str:
    """Write one dataset per feed as the bundle for ``run_date`` and return its path.

    Only ``cusip`` and ``indication_date`` are required; other columns are passed through.
    """
    run_date, data_source = resolve_run_date(run_date), open_source(spark, source)
    quotes = dict(
        zip(
            feeds,
            run_concurrently(
                spark, (partial(data_source.read, name) for name in feeds)
            ),
        )
    )
    digests = transform_feeds(quotes, lambda feed: recent_quotes(feed, run_date, days))
    return ReportArchive(spark, output).publish(run_date, digests, fmt, progress)

"""Test streaming jobs against crashes, micro-batch boundary cases and out-of-order data."""

from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bondrecon.plans.book.active import Book
from bondrecon.sources.folder import read_table
from bondrecon.storage.table import Table
from bondrecon.streaming import crosscheck, price_alerts
from bondrecon.streaming.arrivals import FeedArrivals
from bondrecon.streaming.bars import PriceBars
from bondrecon.streaming.crosscheck import BrokerCrosscheck
from bondrecon.streaming.digest import LiveDigest
from bondrecon.streaming.ingest import QuoteIngest
from bondrecon.streaming.job import read_parquet_stream
from bondrecon.streaming.price_alerts import PriceAlerts
from bondrecon.streaming.principal_alerts import PrincipalAlerts
from bondrecon.streaming.worklist import MissingCusipWorklist
from tests.support import (
    RUN_DATE,
    make_arrow_table,
    assert_tables_equal,
    collect_column,
    expected_table,
    collect_row_counts,
    stop,
)


class LandingZone:
    """Writes Parquet input files for a streaming job, one batch at a time."""

    def __init__(self, base_dir: Path):
        self.folder = base_dir
        self.deliveries = 0

    def drop(self, tables):
        self.deliveries += 1
        for name, table in tables.items():
            (self.folder / name).mkdir(parents=True, exist_ok=True)
            pq.write_table(table, self.folder / name / f"{self.deliveries}.parquet")

    def deliver(self, job, tables):
        self.drop(tables)
        self.run(job)

    def deliver_quotes(self, job, **feeds):
        """Write (arrival time, price) quotes for a single bond and date, then run the job."""
        tables = {}
        for feed in job.inputs:
            quotes = (
                {
                    "cusip": "A",
                    "indication_date": RUN_DATE,
                    "received_at": f"2024-{arrival_time}",
                }
                | dict.fromkeys(("mid_price", "bid_price", "ask_price"), price)
                for arrival_time, price in feeds.get(feed.removeprefix("quotes_"), [])
            )
            tables[feed] = make_arrow_table(feed, quotes)
        self.deliver(job, tables)

    def run(self, job):
        job.catch_up(self.streams(job))

    def streams(self, job):
        return {
            name: read_parquet_stream(job.spark, str(self.folder / name), name)
            for name in job.inputs
        }


@pytest.fixture
def landing(tmp_path):
    return LandingZone(tmp_path / "landing")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def uncommit_last_batch(job):
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.lstrip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


def create(name, spark, output_dir, data_dir):
    job_cls, *args = {
        "stream_quote_ingest": [QuoteIngest],
        "stream_broker_digest": [LiveDigest, RUN_DATE],
        "stream_price_bars": [PriceBars],
        "stream_missing_cusip": [
            MissingCusipWorklist,
            read_table(spark, data_dir, "instruments"),
        ],
        "stream_principal_alerts": [PrincipalAlerts, Book.read(spark, data_dir)],
        "stream_price_alerts": [PriceAlerts],
        "stream_feed_arrivals": [FeedArrivals],
        "stream_broker_crosscheck": [BrokerCrosscheck],
    }[name]
    return job_cls(spark, output_dir, *args)


def test_quotes_with_same_timestamp_are_deduplicated_across_batches(
    spark, landing, output
):
    job = PriceAlerts(spark, output)
    landing.deliver_quotes(job, swissre=[("06-28 09:00", 100), ("06-28 10:00", 90)])
    assert collect_column(job.read(), "curr_mid_price") == [90]

    landing.deliver_quotes(job, swissre=[("06-28 10:00", 101), ("06-28 11:00", 50)])
    assert list(
        collect_row_counts(job.read(), "prev_mid_price", "curr_mid_price").elements()
    ) == [(101, 50)]


@pytest.mark.parametrize("name", ["stream_price_alerts", "stream_price_bars"])
def test_incremental_batches_after_bulk_load_match_sql_spec(
    spark, sample_dir, landing, output, name
):
    job = create(name, spark, output, sample_dir)
    quotes = pq.read_table(f"{sample_dir}/quotes_swissre.parquet").sort_by(
        "received_at"
    )
    for start, end in pairwise([0, -40, -25, -10, None]):
        landing.deliver(job, {"quotes_swissre": quotes[start:end]})
    assert_tables_equal(job.read(), expected_table(sample_dir, name))


def test_price_alerts_recover_from_crash_between_alert_and_state_writes(
    spark, landing, output
):
    landing.deliver_quotes(PriceAlerts(spark, output), swissre=[("06-28 09:00", 100)])
    failing_job = PriceAlerts(spark, output)
    failing_job.last_prices.replace = stop
    with pytest.raises(StreamingQueryException):
        landing.deliver_quotes(
            failing_job, swissre=[("06-28 10:00", 90), ("06-28 11:00", 80)]
        )

    job = PriceAlerts(spark, output)
    landing.run(job)
    assert sorted(collect_column(job.read(), "curr_mid_price")) == [80, 90]


def test_price_alerts_cache_only_observations_to_be_written(
    spark, landing, output, monkeypatch
):
    cached_prices = []
    original_cached = price_alerts.cached

    def spy_cached(df):
        if "is_newest" in df.columns:
            cached_prices.extend(collect_column(df, "curr_mid_price"))
        return original_cached(df)

    monkeypatch.setattr(price_alerts, "cached", spy_cached)
    job = PriceAlerts(spark, output)
    prices = [100, 101, 102, 90, 91, 92]
    landing.deliver_quotes(
        job, swissre=[(f"06-28 1{i}:00", p) for i, p in enumerate(prices)]
    )
    assert sorted(cached_prices) == [90, 92]
    assert collect_row_counts(
        job.last_prices.read(), "prev_mid_price", "curr_mid_price"
    ) == {(91, 92): 1}


def test_price_alerts_ignore_incomplete_duplicate_and_late_quotes(
    spark, landing, output
):
    def make_quote(hour, price):
        received_at = f"2024-06-28 {hour}:00"
        return {
            "cusip": "A",
            "indication_date": RUN_DATE,
            "received_at": received_at,
            "mid_price": price,
        }

    invalid_overrides = [
        {"cusip": None},
        {"cusip": " "},
        {"indication_date": None},
        {"mid_price": None},
    ]
    null_timestamp_quote = make_quote(10, 5) | {"cusip": "B", "received_at": None}
    job = PriceAlerts(spark, output)
    for rows in (
        [],
        [make_quote(10, 100), make_quote(12, 101), null_timestamp_quote] * 2,
        [make_quote(13, 5) | override for override in invalid_overrides],
        [make_quote(11, 50), make_quote(14, 90), make_quote(14, 90)],
    ):
        landing.deliver(
            job, {"quotes_swissre": make_arrow_table("quotes_swissre", rows)}
        )
    assert collect_row_counts(job.read(), "prev_mid_price", "curr_mid_price") == {
        (101, 90): 1
    }
    assert collect_row_counts(
        job.last_prices.read(), "cusip_key", "curr_mid_price"
    ) == {("A", 90): 1}


def test_alert_is_written_in_the_batch_that_triggers_it(spark, landing, output):
    job = PriceAlerts(spark, output)
    landing.deliver_quotes(job, swissre=[("06-28 09:00", 100), ("06-28 10:00", 50)])
    assert collect_column(
        Table(spark, f"{output}/alerts").read(), "curr_mid_price"
    ) == [50]


def test_crosscheck_joins_quotes_within_24_hours_regardless_of_lateness(
    spark, landing, output
):
    job = BrokerCrosscheck(spark, output)
    landing.deliver_quotes(job, ak=[("06-30 09:00", 90), ("06-30 08:59:59.999999", 80)])
    landing.deliver_quotes(job, ak=[("12-31 09:00", 100)], rbc=[("12-31 09:00", 100)])
    landing.deliver_quotes(
        BrokerCrosscheck(spark, output), rbc=[("07-01 09:00", 100)] * 2
    )
    assert collect_column(job.read(), "mid_price") == [90, 90]


@pytest.mark.parametrize("name", ["stream_broker_crosscheck", "stream_price_alerts"])
def test_micro_batch_is_read_once(spark, tiny_dir, landing, output, name):
    job = create(name, spark, output, tiny_dir)
    tables = {feed: pq.read_table(f"{tiny_dir}/{feed}.parquet") for feed in job.inputs}
    landing.drop(tables)
    query = job.start(landing.streams(job))
    query.awaitTermination()
    rows_read = sum(progress.numInputRows for progress in query.recentProgress)
    assert rows_read == sum(map(len, tables.values()))


def test_crosscheck_joins_only_quotes_with_new_price_conflicts(
    spark, landing, output, monkeypatch
):
    def make_quotes(cusip, *prices):
        base_quote = {
            "cusip": cusip,
            "indication_date": RUN_DATE,
            "received_at": "2024-06-28 09:00",
        }
        return [
            base_quote | {"mid_price": p, "bid_price": p - 1, "ask_price": p + 1}
            for p in prices
        ]

    def run_batch(ak_quotes, rbc_quotes):
        feeds = {"quotes_ak": ak_quotes, "quotes_rbc": rbc_quotes}
        landing.deliver(
            job, {name: make_arrow_table(name, rows) for name, rows in feeds.items()}
        )

    join_inputs = []
    original_join = crosscheck.less_than_join

    def spy_join(mid_df, bid_ask_df, *args):
        join_inputs.append(set(collect_row_counts(mid_df, "cusip_key", "mid_price")))
        join_inputs.append(
            set(collect_row_counts(bid_ask_df, "cusip_key", "bid_price"))
        )
        return original_join(mid_df, bid_ask_df, *args)

    job = BrokerCrosscheck(spark, output)
    run_batch(
        make_quotes("OLD", 90) + make_quotes("LOW", 90),
        make_quotes("OLD", 100) + make_quotes("HIGH", 100),
    )
    monkeypatch.setattr(crosscheck, "less_than_join", spy_join)
    run_batch(
        make_quotes("HIGH", 101, 110)
        + make_quotes("AGREED", 99, 101)
        + make_quotes("ALONE", 50),
        make_quotes("LOW", 91, 100) + make_quotes("AGREED", 100),
    )
    assert join_inputs == [{("LOW", 90), ("HIGH", 110)}, {("LOW", 99), ("HIGH", 99)}]
    assert sorted(collect_column(job.read(), "cusip_key")) == ["HIGH", "LOW", "OLD"]


def test_crosscheck_skips_incomplete_quotes_and_fans_out_duplicates(
    spark, landing, output
):
    quote = {
        "cusip": "A",
        "indication_date": RUN_DATE,
        "received_at": "2024-06-28 09:00",
    }
    quote |= {"mid_price": 90, "bid_price": 99, "ask_price": 101}
    invalid_overrides = [
        {"cusip": " "},
        *({name: None} for name in ("cusip", "indication_date", "received_at")),
    ]
    invalid_overrides.append({"mid_price": None, "ask_price": None})
    job = BrokerCrosscheck(spark, output)
    for rows in (
        [],
        [quote, quote],
        [quote | override for override in invalid_overrides],
        [quote],
    ):
        landing.deliver(
            job, {feed: make_arrow_table(feed, rows) for feed in job.inputs}
        )
    assert collect_row_counts(job.read(), "cusip_key", "mid_price", "bid_price") == {
        ("A", 90, 99): 9
    }


def test_crosscheck_handles_join_key_skew_in_later_batch(spark, landing, output):
    job = BrokerCrosscheck(spark, output)
    landing.deliver_quotes(job, ak=[("06-28 09:00", 95)] * 3)
    hot_key_quotes = [
        {
            "cusip": "A",
            "indication_date": RUN_DATE,
            "received_at": f"2024-06-28 10:00:00.{i:06}",
        }
        | {
            "bid_price": f"90.{i:06}",
            "mid_price": f"100.{i:06}",
            "ask_price": f"110.{i:06}",
        }
        for i in range(100_000)
    ]
    narrow_spread_quote = {
        **hot_key_quotes[0],
        "bid_price": 99,
        "ask_price": "100.099998",
    }
    feeds = {
        "quotes_ak": hot_key_quotes,
        "quotes_rbc": [*hot_key_quotes, narrow_spread_quote, narrow_spread_quote],
    }
    landing.deliver(
        job, {name: make_arrow_table(name, rows) for name, rows in feeds.items()}
    )
    assert Counter(map(float, collect_column(job.read(), "mid_price"))) == {
        95: 6,
        100.099999: 2,
    }


def test_crosscheck_avoids_join_explosion_for_quotes_just_over_24_hours_apart(
    spark, landing, output
):
    def make_quote_burst(timestamp, start_micros, **prices):
        base_quote = {"cusip": "A", "indication_date": RUN_DATE} | prices
        return [
            base_quote | {"received_at": f"{timestamp}.{start_micros + i:06}"}
            for i in range(50_000)
        ]

    # Five billion pairs conflict in price, but only one on each side falls in the join window
    # (exactly 24 hours apart).
    earlier_quotes = make_quote_burst("2024-06-27 10:00:00", 1, mid_price=80)
    bid_ask_quotes = make_quote_burst(
        "2024-06-28 10:00:00", 50_000, bid_price=90, ask_price=110
    )
    later_quotes = make_quote_burst("2024-06-29 10:00:00", 99_999, mid_price=120)
    job = BrokerCrosscheck(spark, output)
    feeds = {"quotes_ak": earlier_quotes + later_quotes, "quotes_rbc": bid_ask_quotes}
    landing.deliver(
        job, {name: make_arrow_table(name, rows) for name, rows in feeds.items()}
    )
    assert sorted(collect_column(job.read(), "mid_price")) == [80, 120]


def test_far_future_timestamp_does_not_drop_subsequent_batches(spark, landing, output):
    job = FeedArrivals(spark, output)
    sentinel_rows = [{"received_at": "9999-12-31"}]
    landing.deliver(
        job, {feed: make_arrow_table(feed, sentinel_rows) for feed in job.inputs}
    )
    for _ in range(2):
        landing.deliver_quotes(job, ak=[("01-01 09:00", 100)])
    assert sorted(collect_column(job.read().select("row_count"), "row_count")) == [
        1,
        1,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_broker_digest", "newest"),
        ("stream_price_bars", "bars"),
        ("stream_price_alerts", "alerts"),
        ("stream_principal_alerts", "alerts"),
        ("stream_missing_cusip", "worklist"),
    ],
)
def test_single_row_batch_accesses_one_partition_and_writes_flat_table(
    spark, tiny_dir, landing, output, monkeypatch, name, table
):
    job = create(name, spark, output, tiny_dir)
    history = {feed: pq.read_table(f"{tiny_dir}/{feed}.parquet") for feed in job.inputs}
    landing.deliver(job, history)

    accessed_partitions = []
    original_read = Table.read
    original_replace = Table.replace

    def spy_read(self, partitions=None, like=None):
        accessed_partitions.append(partitions)
        return original_read(self, partitions, like)

    def spy_replace(self, df, partitions=None, load=None):
        accessed_partitions.append(partitions)
        original_replace(self, df, partitions, load)

    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        patch.setattr(Table, "replace", spy_replace)
        landing.deliver(job, {job.inputs[0]: history[job.inputs[0]][-1:]})
    assert max(map(len, accessed_partitions)) == 1

    stored_df = Table(spark, f"{output}/{table}").read()
    if name == "stream_broker_digest":
        stored_df = stored_df.filter("indication_date >= '2024-03-21'")
    assert collect_row_counts(stored_df, *job.read().columns) == collect_row_counts(
        job.read()
    )
    assert not any(dtype.startswith("struct") for _, dtype in stored_df.dtypes)

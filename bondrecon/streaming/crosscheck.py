"""Cross-check one broker's streaming mid prices against another's bid/ask quotes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    timestamp_diff,
    trunc,
)

from bondrecon.functions.prices import is_two_sided
from bondrecon.operators.inequality import less_than_join
from bondrecon.operators.skew import repeat_rows, skew_join
from bondrecon.plans.feeds.daily import (
    BOND_DAY_KEY,
    get_keyed_quotes,
    get_priced_quotes,
)
from bondrecon.storage.scratch import cached
from bondrecon.storage.table import BucketedTable, Table
from bondrecon.streaming.job import StreamJob, Streams

_PARTITION_COLUMN = "received_week"
_PRICE_COLUMNS = ("mid_price", "bid_price", "ask_price")

# Prices have a scale of 6 and a precision of at most 18.
_UNITS_PER_POINT, _UNIT_LIMIT = 10**6, 10**18
_MICROSECONDS_PER_DAY = 24 * 60 * 60 * 10**6


class BrokerCrosscheck(StreamJob):
    """Flags mid prices outside a bid/ask spread for the same bond and date received within 24 hours.

    Each batch, however late, is joined to stored quotes received on the same or adjacent days.
    Duplicates are collapsed into counts, and quotes are paired only when their arrival times are
    close and their prices conflict, so frequently requoted bonds do not cause a join explosion.
    """

    inputs = ("quotes_ak", "quotes_rbc")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.flagged = BucketedTable(spark, f"{folder}/flagged", ["cusip_key"])
        self.quotes = Table(spark, f"{folder}/quotes", _PARTITION_COLUMN)

    def prepare(self, streams: Streams) -> DataFrame:
        bid_ask_quotes = get_keyed_quotes(streams["quotes_rbc"]).filter(is_two_sided())
        quotes = get_priced_quotes(streams["quotes_ak"]).unionByName(
            bid_ask_quotes, allowMissingColumns=True
        )
        week = trunc(_arrival_date(), "week").alias(_PARTITION_COLUMN)
        return quotes.select(*BOND_DAY_KEY, "received_at", *_PRICE_COLUMNS, week)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Flag conflicting pairs that involve this batch, and only then store its quotes."""
        with cached(
            batch.groupBy(*batch.columns).agg(count("*").alias("copies"))
        ) as new_quotes:
            with (
                cached(self._stored_around(new_quotes)) as stored_quotes,
                cached(_find_conflicting_quotes(new_quotes, stored_quotes)) as quotes,
                cached(_find_new_conflicts(quotes)) as conflicts,
            ):
                self.flagged.append(repeat_rows(conflicts, "copies"), batch_id)
            self.quotes.append(new_quotes, batch_id)

    def read(self) -> DataFrame:
        return self.flagged.read()

    def _stored_around(self, batch: DataFrame) -> DataFrame:
        """Read the stored quotes received within a day of the batch's arrival dates.

        Only one date range per calendar week is collected, regardless of the batch size.
        """
        days = _explode_day_offsets(batch).select(
            (_arrival_date() + col("shift")).alias("day")
        )
        date_ranges = (
            days.groupBy(trunc("day", "week"))
            .agg(F.min("day"), F.max("day") + 1)
            .collect()
        )
        received_at = col("received_at")
        in_range = lit(False)
        for _, start, end in date_ranges:
            in_range |= (received_at >= lit(start)) & (received_at < lit(end))
        return self.quotes.read([week for week, *_ in date_ranges], like=batch).filter(
            in_range
        )


def _find_conflicting_quotes(new_quotes: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return quotes that have a price conflict within their bond and date, with an ``is_new`` flag.

    Min/max prices prefilter the quotes ahead of the pairwise join, which needs several rows per
    quote. Bond-date groups without a new quote have already been processed and are skipped.
    """
    quotes = new_quotes.withColumn("is_new", lit(True)).unionByName(
        earlier.withColumn("is_new", lit(False))
    )
    price_bounds = (
        quotes.groupBy(*BOND_DAY_KEY)
        .agg(
            F.min("mid_price").alias("lowest_mid"),
            F.max("mid_price").alias("highest_mid"),
            F.max("bid_price").alias("highest_bid"),
            F.min("ask_price").alias("lowest_ask"),
            bool_or("is_new").alias("has_new"),
        )
        .filter("has_new AND (lowest_mid < highest_bid OR highest_mid > lowest_ask)")
    )
    # Both sides grow with the batch, so use a sort-merge join instead of a broadcast.
    return (
        skew_join(quotes, price_bounds.hint("merge"), BOND_DAY_KEY)
        .filter(
            "mid_price < highest_bid OR mid_price > lowest_ask"
            " OR bid_price > lowest_mid OR ask_price < highest_mid"
        )
        .select(*quotes.columns)
    )


def _clamped_arrival_time() -> Column:
    """Return the arrival time, clamping extreme sentinel timestamps to a safe range."""
    min_ts, max_ts = (
        expr(f"TIMESTAMP_NTZ '{day}'") for day in ("1900-01-01", "9999-01-01")
    )
    return least(greatest("received_at", min_ts), max_ts)


def _arrival_date() -> Column:
    return _clamped_arrival_time().cast("date")


def _explode_day_offsets(quotes: DataFrame) -> DataFrame:
    """Explode quotes by ``shift``, the day offset from a mid's arrival to a bid/ask's arrival."""
    return quotes.withColumn("shift", explode(lit([-1, 0, 1])))


def _oriented_time_of_day() -> Column:
    """Encode the time of day so a pair is within 24 hours when the mid's value <= the bid/ask's."""
    elapsed = timestamp_diff(
        "MICROSECOND", _arrival_date().cast("timestamp_ntz"), _clamped_arrival_time()
    )
    return _MICROSECONDS_PER_DAY - col("shift") * elapsed


def _explode_bid_ask_sides(bid_col: str, ask_col: str, name: str) -> Column:
    """Explode into one row per side, encoding ``mid < bid`` and ``mid > ask`` as less-than tests."""
    bid_units, ask_units = (
        (col(c) * _UNITS_PER_POINT).cast("long") for c in (bid_col, ask_col)
    )
    return posexplode(array(bid_units, _UNIT_LIMIT - ask_units)).alias("side", name)


def _find_new_conflicts(quotes: DataFrame) -> DataFrame:
    """Return conflicting pairs that include a new quote, with each pair's count in ``copies``."""
    mid_quotes = (
        _explode_day_offsets(quotes.filter(isnotnull("mid_price")))
        .select("*", _explode_bid_ask_sides("mid_price", "mid_price", "low"))
        .withColumns(
            {"day": _arrival_date() + col("shift"), "clock": _oriented_time_of_day()}
        )
        .withColumn("is_new", explode(array_distinct(array(lit(True), ~col("is_new")))))
        .drop("bid_price", "ask_price", _PARTITION_COLUMN)
        .withColumnsRenamed({"received_at": "ak_received_at", "copies": "ak_copies"})
    )
    bid_ask_quotes = (
        _explode_day_offsets(quotes.filter(isnull("mid_price")))
        .select("*", _explode_bid_ask_sides("bid_price", "ask_price", "high"))
        .withColumns({"day": _arrival_date(), "deadline": _oriented_time_of_day() + 1})
        .drop("mid_price", _PARTITION_COLUMN)
        .withColumnRenamed("received_at", "rbc_received_at")
    )
    join_keys = [*BOND_DAY_KEY, "day", "shift", "is_new", "side"]
    pairs = less_than_join(
        mid_quotes, bid_ask_quotes, join_keys, ("clock", "deadline"), ("low", "high")
    )
    # Only pairs with clamped sentinel timestamps can still be more than 24 hours apart.
    return pairs.filter(
        "abs(ak_received_at - rbc_received_at) <= INTERVAL 24 HOURS"
    ).select(
        *BOND_DAY_KEY,
        "ak_received_at",
        "rbc_received_at",
        *_PRICE_COLUMNS,
        (col("ak_copies") * col("copies")).alias("copies"),
    )

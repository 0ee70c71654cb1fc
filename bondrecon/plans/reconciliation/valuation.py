"""Mark-to-market valuation of active bonds using broker prices."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    min_by,
    when,
    zeroifnull,
)

from bondrecon.functions.prices import PAR, implied_spread_pct
from bondrecon.functions.slips import rescale_to_max_price
from bondrecon.functions.text import normalize_text
from bondrecon.operators.latest import greatest_per_key
from bondrecon.operators.neighbours import POINT_COLUMNS, find_nearest_neighbours
from bondrecon.operators.skew import skew_join
from bondrecon.operators.snapshots import get_latest_snapshot
from bondrecon.operators.stacking import union_with_label
from bondrecon.plans.book.active import Book
from bondrecon.plans.feeds.daily import (
    bond_history_window,
    get_daily_closes,
    is_current,
    get_priced_quotes,
)
from bondrecon.plans.reconciliation.coverage import join_by_cusip
from bondrecon.sources.schemas import MONEY_TOTAL_TYPE
from bondrecon.storage.scratch import materialize

DAYS_PER_YEAR = 365

# Percentages have six decimal places, so scaling to integers makes distance ties exact.
_UNITS_PER_PERCENT = 1_000_000


def compute_market_values(
    book: Book, feeds: Mapping[str, DataFrame], as_of: date
) -> DataFrame:
    """Value each active bond at its latest non-stale price, using ``feeds`` in priority order."""
    priority = -array_position(array(*map(lit, feeds)), col("feed"))
    prices = greatest_per_key(
        get_priced_quotes(union_with_label(feeds))
        .filter(is_current(as_of))
        .withColumn("preference", priority),
        ["cusip_key"],
        ["preference", "indication_date", "received_at", "mid_price", "feed"],
    )
    market_value = (col("principal_amount") * col("mid_price")).cast("double") / PAR
    return join_by_cusip(book.bonds(), prices).select(
        "instrument_id",
        "principal_amount",
        "feed",
        "indication_date",
        "mid_price",
        market_value.alias("market_value"),
    )


def compute_implied_spreads(book: Book, feed: DataFrame) -> DataFrame:
    """Compute each unexpired, unambiguous bond's implied spread from the latest sheet's price."""
    years_to_maturity = datediff("expiration_date", "indication_date") / DAYS_PER_YEAR
    bonds = (
        join_by_cusip(
            book.unambiguous_bonds(),
            get_daily_closes(get_latest_snapshot(feed)),
            "inner",
        )
        .filter((col("annual_spread_pct") > 0) & (years_to_maturity > 0))
        .select(
            "instrument_id",
            "annual_spread_pct",
            col("close_price").alias("mid_price"),
            years_to_maturity.alias("years_left"),
        )
    )
    inputs = (
        col(c).cast("double") for c in ("mid_price", "annual_spread_pct", "years_left")
    )
    return bonds.withColumn("implied_spread_pct", implied_spread_pct(*inputs))


def estimate_prices_from_comparables(
    book: Book, feed: DataFrame, num_peers: int = 5
) -> DataFrame:
    """For each bond off the latest sheet, the mean price of its most similar bonds on it.

    Similar bonds cover the same peril and are closest in expected loss plus spread.
    """
    bonds = materialize(
        join_by_cusip(
            book.unambiguous_bonds(), get_daily_closes(get_latest_snapshot(feed))
        )
        .select(
            col("instrument_id").alias("id"),
            normalize_text("peril").alias("group"),
            (col("expected_loss_pct") * _UNITS_PER_PERCENT).cast("long").alias("x"),
            (col("annual_spread_pct") * _UNITS_PER_PERCENT).cast("long").alias("y"),
            "close_price",
        )
        .dropna(subset=POINT_COLUMNS)
    )
    unpriced = bonds.filter(isnull("close_price"))
    estimates = (
        find_nearest_neighbours(
            unpriced, bonds.filter(isnotnull("close_price")), num_peers
        )
        .groupBy(*POINT_COLUMNS)
        .agg(
            count("*").cast("int").alias("peer_count"),
            min_by("id", "place").alias("nearest_instrument_id"),
            (F.sum("close_price").cast("double") / count("*")).alias("estimated_price"),
        )
    )
    return skew_join(unpriced, estimates, POINT_COLUMNS, "left").select(
        col("id").alias("instrument_id"),
        zeroifnull("peer_count").alias("peer_count"),
        "nearest_instrument_id",
        "estimated_price",
    )


def compute_catastrophe_losses(
    book: Book, feed: DataFrame, drop_threshold: Decimal = Decimal("0.1")
) -> DataFrame:
    """Aggregate active bonds' losses from sustained price drops, by sheet and peril.

    A drop is measured from the lower of the two previous closes to the higher of the current and
    next closes, and must exceed the fraction ``drop_threshold``. This ignores a single mistyped
    price and requires two earlier closes. A drop on a bond's latest close could still be a data
    entry error, so it is reported separately as unconfirmed.

    To keep data errors from masking a drop, impossible prices are rescaled and a close far below
    both later ones is skipped. Booked bonds are deduplicated by CUSIP.
    """
    window = bond_history_window()
    price = rescale_to_max_price(col("close_price"))
    lag2, lag1, lead1 = (lag(price, offset).over(window) for offset in (2, 1, -1))
    price_after = greatest(price, lead1)
    price_before = when(lag2 < price_after / 3, lag1).when(
        lag2.isNotNull(), least(lag2, lag1)
    )
    price_drops = (
        get_daily_closes(feed)
        .withColumns(
            {
                "earlier": price_before,
                "later": price_after,
                "confirmed": lead1.isNotNull(),
            }
        )
        .filter(F.round(col("later") / col("earlier"), 12) < float(1 - drop_threshold))
    )
    principal = col("principal_amount")
    is_confirmed = col("confirmed")
    loss = principal.cast("double") * (col("earlier") - col("later")) / PAR
    return (
        price_drops.join(book.securities().filter(principal > 0), "cusip_key")
        .groupBy("indication_date", "peril")
        .agg(
            count_if(is_confirmed).alias("bonds"),
            F.sum(when(is_confirmed, principal).otherwise(0))
            .cast(MONEY_TOTAL_TYPE)
            .alias("principal"),
            F.sum(when(is_confirmed, loss).otherwise(0)).alias("value_lost"),
            count_if(~is_confirmed).alias("unconfirmed_bonds"),
            F.sum(when(~is_confirmed, loss).otherwise(0)).alias("unconfirmed_loss"),
        )
    )

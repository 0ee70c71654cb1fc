"""Attribution of the weekly change in the market value of active bonds."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    greatest,
    isnotnull,
    isnull,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from bondrecon.functions.prices import PAR
from bondrecon.functions.slips import normalize_amount_units, correct_decimal_shift
from bondrecon.operators.latest import greatest_per_key
from bondrecon.operators.snapshots import get_snapshot_dates
from bondrecon.plans.book.active import Book
from bondrecon.plans.feeds.daily import BOND_DAY_KEY, get_priced_quotes
from bondrecon.plans.weekly.changes import get_sheet_bounds

# A bond's baseline is computed from the two compared sheets plus this many days of prior history.
_LOOKBACK_DAYS = 28


def compute_value_attribution(book: Book, feed: DataFrame, as_of: date) -> DataFrame:
    """Break down the week-over-week change in the value of quoted active bonds, by peril.

    A bond is valued using the outstanding notional and price of the last received row that has
    both. Booked bonds are deduplicated by CUSIP. Opening and closing values use the raw quotes.
    The components of the change are computed after correcting prices that are off by a factor of
    ten and notionals in thousands or millions; ``data_errors`` is the net effect of those errors.

    The price effect uses last week's notional and the notional effect uses this week's price, so
    the components, including ``joined`` and ``dropped`` bonds, leave no residual.
    """
    bonds = book.securities().join(_get_marks(feed, as_of), "cusip_key")
    reference_notional = greatest("largest_notional", "principal_amount")
    for side, other_side in (("prev", "curr"), ("curr", "prev")):
        price = correct_decimal_shift(
            col(side)["mid_price"],
            col("usual_price"),
            witness=col(other_side)["mid_price"],
        )
        notional = normalize_amount_units(
            col(side)["notional_outstanding"], reference_notional
        )
        bonds = bonds.withColumns(
            {f"{side}_price": price, f"{side}_notional": notional}
        )

    def raw_value(side: str) -> Column:
        notional = col(side)["notional_outstanding"].cast("double")
        return zeroifnull(notional * col(side)["mid_price"])

    def clean_value(notional_side: str, price_side: str) -> Column:
        return col(f"{notional_side}_notional") * col(f"{price_side}_price")

    opening = clean_value("prev", "prev")
    repriced = clean_value("prev", "curr")
    closing = clean_value("curr", "curr")
    data_errors = (raw_value("curr") - zeroifnull(closing)) - (
        raw_value("prev") - zeroifnull(opening)
    )
    components = {
        "opening_value": raw_value("prev"),
        "price_effect": repriced - opening,
        "notional_effect": closing - repriced,
        "joined": when(isnull("prev"), closing),
        "dropped": when(isnull("curr"), -opening),
        "data_errors": data_errors,
        "closing_value": raw_value("curr"),
    }
    totals = (
        (zeroifnull(F.sum(expr)) / PAR).alias(name) for name, expr in components.items()
    )
    return bonds.groupBy("peril").agg(*totals)


def _get_marks(feed: DataFrame, as_of: date) -> DataFrame:
    """Return ``prev`` and ``curr`` quotes, with the recent median price and maximum notional, for
    each bond on either sheet."""
    snapshot_dates = get_snapshot_dates(feed, get_sheet_bounds(as_of))
    date_literals = {
        side: lit(day).cast("date") for side, day in snapshot_dates.items()
    }
    quote_date = col("indication_date")
    start_date = coalesce(*date_literals.values()) - _LOOKBACK_DAYS
    quotes = get_priced_quotes(feed).filter(
        quote_date.between(start_date, date_literals["curr"])
    )
    sort_cols = ["received_at", "mid_price", "notional_outstanding"]
    daily_quotes = greatest_per_key(
        quotes.filter(isnotnull("notional_outstanding")), BOND_DAY_KEY, sort_cols
    )
    bonds = daily_quotes.groupBy("cusip_key").agg(
        *(
            F.max(when(quote_date == day, struct(*sort_cols))).alias(side)
            for side, day in date_literals.items()
        ),
        collect_list("mid_price").alias("prices"),
        F.max("notional_outstanding").alias("largest_notional"),
    )
    # Take the median, appending par as a tiebreaker when the number of prices is even.
    num_prices = size("prices")
    padded_prices = when(
        num_prices % 2 == 0, array_append("prices", lit(PAR))
    ).otherwise(col("prices"))
    median_price = sort_array(padded_prices)[shiftright(num_prices, 1)]
    quoted_bonds = bonds.filter("prev IS NOT NULL OR curr IS NOT NULL")
    return quoted_bonds.withColumn("usual_price", median_price)

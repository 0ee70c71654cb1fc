"""Per-bond price time series analysis."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    datediff,
    explode,
    isnotnull,
    lag,
    last_day,
    lead,
    lit,
    row_number,
    sequence,
    stddev_samp,
    trunc,
    when,
)

from bondrecon.defaults import RECENT_DAYS
from bondrecon.functions.prices import price_change
from bondrecon.operators.latest import greatest_per_key
from bondrecon.operators.medians import with_median_deviation
from bondrecon.operators.runs import collapse_runs
from bondrecon.operators.snapshots import get_max_date
from bondrecon.plans.feeds.daily import (
    BOND_DAY_KEY,
    bond_history_window,
    get_daily_closes,
    get_keyed_quotes,
    get_priced_quotes,
)

_MIN_DAYS_PER_MONTH = 28


def find_stale_price_runs(feed: DataFrame, min_run_length: int = 4) -> DataFrame:
    """Find runs of at least ``min_run_length`` identical closes.

    A run is ``ongoing`` if it extends to the latest snapshot.
    """
    runs = collapse_runs(get_daily_closes(feed), "cusip_key", "close_price")
    return runs.filter(col("dates") >= min_run_length).select(
        "cusip_key",
        "first_date",
        "last_date",
        "close_price",
        col("dates").alias("quote_dates"),
        (col("last_date") == get_max_date(get_priced_quotes(feed)).scalar()).alias(
            "ongoing"
        ),
    )


def compute_price_volatility(feed: DataFrame, window_size: int = 13) -> DataFrame:
    """Return each close with its price change, rolling volatility and drawdown from peak.

    Volatility is the sample standard deviation of the last ``window_size`` price changes.
    """
    bond_window = bond_history_window()
    price_changes = (
        get_daily_closes(feed)
        .withColumn("previous", lag("close_price").over(bond_window))
        .select(*BOND_DAY_KEY, "close_price", price_change("close_price", "previous"))
    )
    stddev = stddev_samp(col("price_change").cast("double"))
    has_full_window = row_number().over(bond_window) > window_size
    return price_changes.withColumns(
        {
            "volatility": when(
                has_full_window,
                stddev.over(bond_window.rowsBetween(1 - window_size, 0)),
            ),
            "drawdown": F.max("close_price").over(bond_window) - col("close_price"),
        }
    )


def get_month_end_prices(
    feed: DataFrame, as_of: date, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Return each bond's latest close at every month end through the ``as_of`` month.

    Each month's last close is forward-filled until it is superseded or ``lookback_days`` old.
    """
    final_month_end = last_day(lit(as_of))
    quotes = get_priced_quotes(feed).filter(col("indication_date") <= final_month_end)
    last_closes = greatest_per_key(
        quotes.withColumn("month", trunc("indication_date", "month")),
        ["cusip_key", "month"],
        ["indication_date", "received_at", "mid_price"],
    )
    months_ahead = explode(sequence(lit(0), lit(lookback_days // _MIN_DAYS_PER_MONTH)))
    month_end = last_day(add_months("month", "months_ahead"))
    replaced_on = coalesce(
        lead("indication_date").over(bond_history_window()), final_month_end + 1
    )
    return (
        last_closes.withColumn("replaced_on", replaced_on)
        .withColumn("months_ahead", months_ahead)
        .filter(month_end < col("replaced_on"))
        .select(
            "cusip_key",
            month_end.alias("month_end"),
            "indication_date",
            col("mid_price").alias("close_price"),
            datediff(month_end, "indication_date").alias("age_days"),
        )
        .filter(col("age_days") < lookback_days)
    )


def find_price_outliers(
    feed: DataFrame, mad_threshold: int = 10, min_points: Decimal = Decimal(3)
) -> DataFrame:
    """Find quotes that are outliers relative to the bond's quarterly median price.

    The deviation must exceed both ``mad_threshold`` median absolute deviations and ``min_points``.
    """
    columns = [*BOND_DAY_KEY, "received_at", "mid_price"]
    quotes = get_keyed_quotes(feed).filter(isnotnull("mid_price"))
    quotes = quotes.select(
        *columns, trunc("indication_date", "quarter").alias("quarter")
    )
    return (
        with_median_deviation(
            quotes, ["cusip_key", "quarter"], "mid_price", beyond=min_points
        )
        .filter(col("deviation") > col("median_deviation") * mad_threshold)
        .select(
            *columns,
            col("median").cast("double").alias("median_price"),
            col("median_deviation").cast("double"),
        )
    )

"""Estimate the current book's value at risk by historical simulation of weekly price moves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    isnotnull,
    lag,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from bondrecon.functions.cusip import cusip_key
from bondrecon.functions.prices import PAR
from bondrecon.functions.text import normalize_text
from bondrecon.operators.skew import skew_join
from bondrecon.operators.snapshots import with_sheet_no
from bondrecon.plans.book.active import Book
from bondrecon.plans.feeds.daily import (
    bond_history_window,
    get_keyed_quotes,
    get_last_daily_values,
)
from bondrecon.storage.scratch import materialize

_GROUP_COLUMNS = ("grain", "peril")


def value_at_risk(book: Book, feed: DataFrame, return_period: int = 20) -> DataFrame:
    """Compute active bonds' ``value_at_risk`` and ``expected_shortfall``, by peril and overall.

    Each pair of consecutive sheets is a scenario, and the tail is the worst ``1 / return_period``
    of the scenarios, rounded up. Value at risk is the minimum tail loss and expected shortfall is
    the mean; both are null if there are no scenarios. A bond contributes zero loss to a scenario
    if either of its prices is missing.
    """
    sheets = feed.filter(isnotnull("indication_date"))
    num_scenarios = max(sheets.select("indication_date").distinct().count() - 1, 0)
    tail_size = -(-num_scenarios // return_period)
    positions = materialize(
        book.bonds()
        .filter("principal_amount > 0")
        .groupBy(cusip_key(), normalize_text("peril").alias("peril"))
        .agg(
            count("*").alias("bonds"),
            F.sum("principal_amount").cast("double").alias("amount"),
        )
    )

    exposures = skew_join(positions, _compute_price_drops(sheets), ["cusip_key"])
    losses = _explode_grains(exposures).groupBy(*_GROUP_COLUMNS, "sheet_no")
    losses = losses.agg(F.sum(col("amount") * col("fall") / PAR).alias("loss"))
    # The collected arrays are bounded: each group has at most one loss per sheet date.
    loss_arrays = losses.groupBy(*_GROUP_COLUMNS).agg(
        collect_list("loss").alias("losses")
    )
    groups = (
        _explode_grains(positions)
        .unionByName(loss_arrays, allowMissingColumns=True)
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.sum("bonds").alias("bonds"),
            flatten(collect_list("losses")).alias("losses"),
        )
    )

    zero_losses = array_repeat(lit(0.0), num_scenarios - size("losses"))
    tail_losses = F.slice(
        sort_array(concat("losses", zero_losses), asc=False), 1, tail_size
    )
    tail_sum = aggregate(tail_losses, lit(0.0), lambda acc, loss: acc + loss)
    return groups.select(
        *_GROUP_COLUMNS,
        "bonds",
        array_min(tail_losses).alias("value_at_risk"),
        try_divide(tail_sum, lit(tail_size)).alias("expected_shortfall"),
    )


def _explode_grains(df: DataFrame) -> DataFrame:
    """Explode each row into a peril-level row and a total-level row with a null peril."""
    exploded = df.withColumn("grain", explode(lit(["peril", "total"])))
    return exploded.withColumn("peril", when(col("grain") == "peril", col("peril")))


def _compute_price_drops(sheets: DataFrame) -> DataFrame:
    """Compute each bond's price drop (``fall``) since the previous sheet. Closes are smoothed with
    a centred three-point rolling median so that a mistyped quote does not distort a scenario.
    """
    window = bond_history_window()
    closes = with_sheet_no(
        get_last_daily_values(get_keyed_quotes(sheets), "mid_price"), sheets
    )
    window_prices = sort_array(
        collect_list("mid_price").over(window.rowsBetween(-1, 1))
    )
    prices = closes.withColumn(
        "price", when(size(window_prices) == 3, get(window_prices, 1))
    )
    is_consecutive = lag("sheet_no").over(window) == col("sheet_no") - 1
    price_drop = when(is_consecutive, lag("price").over(window) - col("price")).alias(
        "fall"
    )
    return prices.select("cusip_key", "sheet_no", price_drop).filter("fall != 0")

"""Market-wide price statistics per snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    percentile_approx,
    product,
    row_number,
    when,
)

from bondrecon.functions.prices import PAR, price_change
from bondrecon.operators.snapshots import with_sheet_no
from bondrecon.plans.feeds.daily import (
    BOND_DAY_KEY,
    bond_history_window,
    get_daily_closes,
    get_priced_quotes,
)

_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def get_closes_with_previous(feed: DataFrame) -> DataFrame:
    """Return each close with the bond's close in the previous snapshot (null if absent)."""
    bond_window = bond_history_window()
    in_previous_snapshot = lag("sheet_no").over(bond_window) == col("sheet_no") - 1
    return with_sheet_no(get_daily_closes(feed), sheets=get_priced_quotes(feed)).select(
        *BOND_DAY_KEY,
        when(in_previous_snapshot, lag("close_price").over(bond_window)).alias(
            "prev_mid_price"
        ),
        col("close_price").alias("curr_mid_price"),
    )


def top_price_movers(feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each snapshot's ``top_n`` price increases and decreases since the previous one."""
    change = col("price_change")
    # Spark applies the top-N limit within each task before the shuffle.
    rank_window = Window.partitionBy("indication_date", "direction").orderBy(
        F.abs(change).desc(), "cusip_key"
    )
    price_columns = ["prev_mid_price", "curr_mid_price", "price_change"]
    return (
        get_closes_with_previous(feed)
        .select("*", price_change("curr_mid_price", "prev_mid_price"))
        .filter(change != 0)
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("indication_date", "direction", "place", "cusip_key", *price_columns)
    )


def market_price_index(feed: DataFrame) -> DataFrame:
    """Compute a chain-linked price index.

    Each link uses only bonds present in both snapshots, so constituent turnover has no effect.
    """
    constituent_price = when(isnotnull("prev_mid_price"), col("curr_mid_price"))
    ratio = F.sum(constituent_price).cast("double") / F.sum("prev_mid_price")
    link_ratios = (
        get_closes_with_previous(feed)
        .groupBy("indication_date")
        .agg(
            count("prev_mid_price").alias("bonds"),
            coalesce(ratio, lit(1.0)).alias("link_ratio"),
        )
    )
    # The unpartitioned window is safe because there is only one row per snapshot date.
    cumulative_ratio = product("link_ratio").over(Window.orderBy("indication_date"))
    return link_ratios.withColumn("index_level", PAR * cumulative_ratio)


def approx_price_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate price quantiles per snapshot. The lower tail indicates market stress.

    Spark's mergeable quantile sketch stores doubles, and up to 128 18-digit prices map to the same
    double. A second pass counts prices around each estimate so every quantile is a quoted price.
    """
    quotes = feed.select("indication_date", "mid_price").dropna()
    price = col("mid_price")
    price_as_double = col("mid_price").cast("double")
    probabilities = list(_QUANTILES.values())
    percentiles = percentile_approx(
        price_as_double, probabilities, _QUANTILE_ACCURACY
    ).alias("estimates")
    # Safe to broadcast: at most one row per calendar day, regardless of quote volume.
    estimates = broadcast(quotes.groupBy("indication_date").agg(percentiles))

    bucket_index = sum(
        (price_as_double >= col("estimates")[i]).cast("int")
        for i in range(len(probabilities))
    )
    candidate = when(array_contains("estimates", price_as_double), price).alias(
        "candidate"
    )
    bucket_counts = (
        quotes.join(estimates, "indication_date")
        .groupBy("indication_date", bucket_index, candidate)
        .agg(count("*").alias("rows"), F.min(price).alias("lowest"))
    )
    snapshot_window = Window.partitionBy("indication_date")
    cumulative_share = F.sum("rows").over(snapshot_window.orderBy("lowest")) / F.sum(
        "rows"
    ).over(snapshot_window)
    rank_tolerance = 2 / _QUANTILE_ACCURACY + 1 / F.sum("rows").over(snapshot_window)
    quantiles = (
        F.min(when(col("reach") > probability, col("candidate"))).alias(name)
        for name, probability in _QUANTILES.items()
    )
    grouped = bucket_counts.withColumn(
        "reach", cumulative_share + rank_tolerance
    ).groupBy("indication_date")
    return grouped.agg(F.sum("rows").alias("row_count"), *quantiles)

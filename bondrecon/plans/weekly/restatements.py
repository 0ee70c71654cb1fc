"""Detect restatements of sent weekly reports caused by late-arriving or corrected quotes."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from bondrecon.defaults import PRICE_TOLERANCE
from bondrecon.functions.prices import price_change
from bondrecon.operators.snapshots import SNAPSHOT_COLUMN
from bondrecon.plans.weekly.changes import (
    WEEK_DAYS,
    compare_weeks,
    next_run_date,
    compute_weekly_change_history,
)


def find_report_restatements(
    feed: DataFrame, end_date: date, tolerance: Decimal = PRICE_TOLERANCE
) -> DataFrame:
    """Find bonds whose ``sent_`` and ``final_`` status or price change differ, per ``run_date``.

    The sent report uses only quotes received by the end of its run date; the final report uses all
    quotes. A report's columns are null if it does not include the bond.
    """
    sent, final = (
        report.select(
            "run_date",
            "cusip_key",
            struct("status", price_change("curr_mid_price", "prev_mid_price")).alias(
                name
            ),
        )
        for name, report in (
            ("sent", _reconstruct_sent_reports(feed, end_date, tolerance)),
            ("final", compute_weekly_change_history(feed, end_date, tolerance)),
        )
    )
    restated = sent.join(final, ["run_date", "cusip_key"], "full").filter(
        "sent IS DISTINCT FROM final"
    )
    output_cols = (
        col(side)[field].alias(f"{side}_{field}")
        for field in ("status", "price_change")
        for side in ("sent", "final")
    )
    return restated.select("run_date", "cusip_key", *output_cols)


def _reconstruct_sent_reports(
    feed: DataFrame, end_date: date, tolerance: Decimal
) -> DataFrame:
    """Rebuild each weekly report as of its run date.

    The earliest arrival for each sheet date is enough to determine which two sheets a run compared.
    """
    quote_date = col("indication_date")
    arrival_date = col("received_at").cast("date")
    quotes = feed.filter(
        (quote_date <= lit(end_date)) & (arrival_date <= lit(end_date))
    )
    sheets = quotes.groupBy(quote_date).agg(F.min(arrival_date).alias("known_from"))
    day_offsets = create_map(*map(lit, ("curr", 0, "prev", WEEK_DAYS)))
    first_run_date = next_run_date(
        greatest(quote_date + col("wait"), "known_from"), end_date
    )
    sheet_sides = sheets.select("*", explode(day_offsets).alias("side", "wait"))
    eligible_sheets = sheet_sides.withColumn("run_date", first_run_date).dropna()

    cumulative_window = Window.orderBy("run_date")
    latest_dates = (
        F.max(when(col("side") == side, quote_date)).over(cumulative_window).alias(side)
        for side in ("prev", "curr")
    )
    runs = (
        eligible_sheets.select("run_date", *latest_dates)
        .distinct()
        .filter("prev IS DISTINCT FROM curr")
    )
    run_lookup = runs.unpivot(
        "run_date", ["prev", "curr"], SNAPSHOT_COLUMN, "indication_date"
    ).dropna()
    # Safe to broadcast: at most two rows per calendar week, regardless of quote volume.
    available_quotes = quotes.join(broadcast(run_lookup), "indication_date").filter(
        arrival_date <= col("run_date")
    )
    return compare_weeks(available_quotes, tolerance)

"""Principal exposure reports for the active book, deduplicated to count each bond once."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc,
    col,
    count,
    desc,
    get,
    greatest,
    grouping_id,
    inline,
    last_day,
    lit,
    struct,
    when,
    zeroifnull,
)

from bondrecon.functions.text import normalize_text
from bondrecon.operators.graphs import find_roots
from bondrecon.operators.latest import greatest_per_key
from bondrecon.operators.skew import skew_join
from bondrecon.operators.windows import SlicedWindow, slice_by_range
from bondrecon.plans.book.active import Book
from bondrecon.sources.schemas import MONEY_TOTAL_TYPE


def compute_exposure_rollup(book: Book) -> DataFrame:
    """Aggregate bond count, principal and principal-weighted spread by peril and trigger.

    Includes subtotals. ``grain`` distinguishes them from groups with a null peril or trigger.
    """
    layers = book.counted_layers().filter(col("principal_amount") > 0)
    bonds = book.bonds(
        greatest_per_key(
            layers, ["instrument_id"], ["principal_amount", "annual_spread_pct"]
        )
    )
    principal = col("principal_amount")
    spread = col("annual_spread_pct")
    total_weight = F.sum(when(spread.isNotNull(), principal))
    grain_labels = array(*map(lit, ("both", "peril", "trigger", "total")))
    totals = (
        bonds.withColumns(
            {
                "peril": normalize_text("peril"),
                "trigger_type": normalize_text("trigger_type"),
            }
        )
        .cube("peril", "trigger_type")
        .agg(
            get(grain_labels, grouping_id().cast("int")).alias("grain"),
            count("*").alias("bonds"),
            _sum_money(principal).alias("principal"),
            (F.sum(principal.cast("double") * spread) / total_weight).alias(
                "weighted_spread"
            ),
        )
    )
    return totals.select(
        "grain", "peril", "trigger_type", "bonds", "principal", "weighted_spread"
    )


def compute_sponsor_concentration(book: Book) -> DataFrame:
    """Rank sponsors by descending principal, with individual and cumulative shares of the book."""
    sponsors = (
        book.bonds()
        .filter(col("principal_amount") > 0)
        .groupBy("sponsor_id")
        .agg(
            count("*").alias("bonds"), _sum_money("principal_amount").alias("principal")
        )
    )
    sort_order = [desc("principal"), asc("sponsor_id")]
    sliced = slice_by_range(sponsors, *sort_order)
    ranked = SlicedWindow([], sort_order).running_sums(
        sliced, place=lit(1), cumulative=col("principal")
    )
    total_principal = sliced.agg(F.sum("principal").cast("double")).scalar()
    return ranked.select(
        *sponsors.columns,
        "place",
        (col("principal") / total_principal).alias("principal_share"),
        (col("cumulative") / total_principal).alias("cumulative_share"),
    )


def compute_principal_runoff(book: Book, as_of: date, months: int = 60) -> DataFrame:
    """Project month-end bond count and principal for the ``as_of`` month and the next ``months``.

    Each bond is added in its inception month and subtracted in its expiration month, so the
    running total only needs the monthly net changes.
    """
    layers = book.counted_layers().filter(
        (col("principal_amount") > 0) & (col("inception_date") < col("expiration_date"))
    )
    order_columns = ["principal_amount", "expiration_date", "inception_date"]
    bonds = book.bonds(greatest_per_key(layers, ["instrument_id"], order_columns))

    def month_end(month_offset: Column | int) -> Column:
        return last_day(add_months(lit(as_of), month_offset))

    def build_delta(date_column: str, sign: int) -> Column:
        principal = col("principal_amount")
        is_maturing = lit(sign < 0) & (last_day(date_column) >= month_end(0))
        return struct(
            greatest(last_day(date_column), month_end(0)).alias("month_end"),
            lit(sign).alias("bonds"),
            (principal * sign).alias("principal"),
            when(is_maturing, principal).alias("maturing"),
        )

    deltas = bonds.select(
        inline(
            array(build_delta("inception_date", 1), build_delta("expiration_date", -1))
        )
    )
    calendar = bonds.sparkSession.range(months + 1, numPartitions=1).select(
        month_end(col("id").cast("int")).alias("month_end")
    )
    monthly_deltas = (
        deltas.filter(col("month_end") <= month_end(months))
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("month_end")
        .agg(
            *(zeroifnull(F.sum(c)).alias(c) for c in ("bonds", "principal", "maturing"))
        )
    )
    cumulative_window = Window.orderBy("month_end")
    return monthly_deltas.select(
        "month_end",
        F.sum("bonds").over(cumulative_window).alias("bonds"),
        F.sum("principal")
        .over(cumulative_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("principal"),
        col("maturing").cast(MONEY_TOTAL_TYPE).alias("maturing_principal"),
    )


def compute_sponsor_group_exposure(book: Book) -> DataFrame:
    """Return each sponsor's ultimate parent, own principal and total group principal.

    A sponsor whose ownership chain contains a cycle has no ultimate parent and therefore no group.
    """
    sponsor_totals = (
        book.bonds()
        .groupBy("sponsor_id")
        .agg(_sum_money("principal_amount").alias("principal"))
    )
    sponsors = (
        find_roots(book.sponsors, "sponsor_id", "parent_sponsor_id")
        .join(sponsor_totals, "sponsor_id", "left")
        .select(
            "sponsor_id",
            col("root").alias("root_sponsor_id"),
            col("hops").cast("int"),
            zeroifnull("principal").alias("own_principal"),
        )
    )
    group_totals = sponsors.groupBy("root_sponsor_id").agg(
        _sum_money("own_principal").alias("group_principal")
    )
    joined = skew_join(sponsors, group_totals, ["root_sponsor_id"], "left")
    return joined.select(*sponsors.columns, "group_principal")


def _sum_money(amount: Column | str) -> Column:
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)

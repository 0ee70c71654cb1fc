"""Track when mismatches opened and closed by comparing the current book to past snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    when,
)

from bondrecon.functions.cusip import cusip_key
from bondrecon.operators.runs import collapse_runs
from bondrecon.operators.skew import skew_join
from bondrecon.plans.book.active import Book
from bondrecon.plans.feeds.daily import BOND_DAY_KEY, get_keyed_quotes
from bondrecon.plans.reconciliation.mismatches import (
    ReconciliationCheck,
    compute_booked_ranges,
    booked_values,
    largest_gap,
    quoted_range_aggs,
)
from bondrecon.sources.schemas import MONEY_TOTAL_TYPE
from bondrecon.storage.scratch import materialize


def build_daily_comparisons(
    value_counts: DataFrame, feed: DataFrame, check: ReconciliationCheck
) -> DataFrame:
    """Compare ``booked_values`` to the feed for each bond and date with a value on both sides.

    Each row holds the number of book and feed row combinations (``pairs``), their maximum
    difference (``gap``) and a mismatch flag (``differs``).
    """
    quoted = (
        get_keyed_quotes(feed)
        .filter(isnotnull(check.quoted))
        .groupBy(*BOND_DAY_KEY)
        .agg(count("*").alias("quoted_values"), *quoted_range_aggs(check))
    )
    booked = compute_booked_ranges(value_counts, check).filter(col("booked_values") > 0)
    gap = largest_gap()
    return skew_join(booked, quoted, ["cusip_key"]).select(
        "instrument_id",
        "indication_date",
        (col("booked_values") * col("quoted_values")).alias("pairs"),
        gap.alias("gap"),
        (gap > 0).alias("differs"),
    )


def compute_mismatch_history(
    book: Book, feed: DataFrame, check: ReconciliationCheck
) -> DataFrame:
    """Return compared and mismatched bond counts and the maximum difference for each feed date.

    Mismatched pairs are counted as total pairs minus equal pairs, so pairs are never materialized.
    """
    value_counts = materialize(booked_values(book, check))
    daily_stats = (
        build_daily_comparisons(value_counts, feed, check)
        .groupBy("indication_date")
        .agg(
            count("*").alias("compared_bonds"),
            count_if("differs").alias("mismatched_bonds"),
            F.sum("pairs").alias("pairs"),
            F.max("gap").cast(MONEY_TOTAL_TYPE).alias("largest_gap"),
        )
    )
    history = _count_equal_pairs_per_date(value_counts, feed, check).join(
        daily_stats, "indication_date", "left"
    )
    return history.fillna(
        0, ["compared_bonds", "mismatched_bonds", "pairs", "equal_pairs"]
    ).select(
        "indication_date",
        "compared_bonds",
        "mismatched_bonds",
        (col("pairs") - col("equal_pairs")).alias("mismatch_rows"),
        "largest_gap",
    )


def compute_mismatch_delta(
    book: Book, feed: DataFrame, check: ReconciliationCheck
) -> DataFrame:
    """Label mismatches in the last two snapshots as persisting, opened, resolved or unchecked."""
    quote_date = col("indication_date")
    last_two_dates = (
        feed.select(quote_date)
        .distinct()
        .orderBy(quote_date.desc_nulls_last())
        .limit(2)
    )
    quotes = feed.filter(quote_date >= last_two_dates.agg(F.min(quote_date)).scalar())
    is_current = col("is_current")
    bonds = (
        build_daily_comparisons(booked_values(book, check), quotes, check)
        .withColumn(
            "is_current", quote_date == last_two_dates.agg(F.max(quote_date)).scalar()
        )
        .groupBy("instrument_id")
        .agg(
            F.max(when(is_current, col("differs"))).alias("now"),
            F.max(when(~is_current, col("differs"))).alias("before"),
        )
    )
    is_mismatched = col("now")
    was_mismatched = col("before")
    outcome = (
        when(is_mismatched & was_mismatched, "persisting")
        .when(is_mismatched, "opened")
        .when(~is_mismatched, "resolved")
        .otherwise("unchecked")
    )
    return bonds.filter(is_mismatched | was_mismatched).select(
        "instrument_id", outcome.alias("outcome")
    )


def build_mismatch_cases(
    book: Book, feed: DataFrame, check: ReconciliationCheck, as_of: date
) -> DataFrame:
    """Group each bond's consecutive mismatches into cases. Open cases are aged up to ``as_of``."""
    comparisons = build_daily_comparisons(booked_values(book, check), feed, check)
    runs = collapse_runs(comparisons, "instrument_id", "differs")
    return runs.filter("differs").select(
        "instrument_id",
        col("first_date").alias("opened_on"),
        col("next_date").alias("closed_on"),
        col("dates").alias("snapshots"),
        datediff(coalesce("next_date", lit(as_of)), "first_date").alias("age_days"),
    )


def _count_equal_pairs_per_date(
    value_counts: DataFrame, feed: DataFrame, check: ReconciliationCheck
) -> DataFrame:
    book_counts = value_counts.groupBy(
        "cusip_key", col(check.booked).alias(check.quoted)
    ).agg(F.sum("book_rows").alias("book_rows"))
    dated_quotes = feed.filter(isnotnull("indication_date"))
    quote_counts = dated_quotes.groupBy(
        cusip_key(), "indication_date", check.quoted
    ).count()
    return (
        skew_join(quote_counts, book_counts, ["cusip_key", check.quoted], "left")
        .groupBy("indication_date")
        .agg(F.sum(col("book_rows") * col("count")).alias("equal_pairs"))
    )

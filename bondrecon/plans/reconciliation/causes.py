"""Classify mismatches by likely root cause so they can be routed to the right owner."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least, lit, when

from bondrecon.functions.cusip import cusip_key
from bondrecon.operators.skew import skew_join
from bondrecon.operators.snapshots import get_latest_snapshot
from bondrecon.plans.feeds.daily import get_keyed_quotes
from bondrecon.plans.reconciliation.mismatches import ReconciliationCheck

# Scale factors for basis points vs. percent and for amounts in thousands or millions.
UNIT_FACTORS = (100, 1_000, 1_000_000)
# Differences within this tolerance are treated as rounding in the last reported digit.
ROUNDING_TOLERANCE = Decimal("0.01")

_VALUE_TYPE = "decimal(21,6)"


def classify_mismatches(
    counted_rows: DataFrame, feed: DataFrame, check: ReconciliationCheck
) -> DataFrame:
    """Return distinct mismatches between the book and latest snapshot, with a likely ``cause``.

    Causes in order of precedence: ``conflicting_quotes`` (the snapshot also has the booked value),
    ``precision``, ``units``, ``stale_book`` (the feed had the booked value until ``last_agreed``),
    and otherwise ``unexplained``.
    """
    booked_value = col("booked_value")
    quoted_value = col("quoted_value")
    booked_expr = col(check.booked).cast(_VALUE_TYPE).alias("booked_value")
    booked = counted_rows.select(cusip_key(), "instrument_id", booked_expr).distinct()
    quoted_expr = col(check.quoted).cast(_VALUE_TYPE)
    snapshot = (
        get_keyed_quotes(get_latest_snapshot(feed))
        .select("cusip_key", "indication_date", quoted_expr.alias("quoted_value"))
        .distinct()
    )
    last_dates_by_value = (
        get_keyed_quotes(feed)
        .groupBy("cusip_key", quoted_expr.alias("booked_value"))
        .agg(F.max("indication_date").alias("last_agreed"))
    )

    cause = (
        when(col("last_agreed") == col("indication_date"), "conflicting_quotes")
        .when(
            F.abs(booked_value - quoted_value) <= lit(ROUNDING_TOLERANCE), "precision"
        )
        .when(_is_unit_mismatch(booked_value, quoted_value), "units")
        .when(isnotnull("last_agreed"), "stale_book")
        .otherwise("unexplained")
    )
    mismatches = skew_join(booked, snapshot, ["cusip_key"]).filter(
        booked_value != quoted_value
    )
    return skew_join(
        mismatches, last_dates_by_value, ["cusip_key", "booked_value"], "left"
    ).select(
        "instrument_id", booked_value, quoted_value, "last_agreed", cause.alias("cause")
    )


def _is_unit_mismatch(left: Column, right: Column) -> Column:
    smaller = least(left, right)
    larger = greatest(left, right)
    factor_matches = [
        F.abs(larger - smaller * factor) <= lit(ROUNDING_TOLERANCE * factor)
        for factor in UNIT_FACTORS
    ]
    return (smaller > 0) & greatest(*factor_matches)

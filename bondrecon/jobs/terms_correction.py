"""Resolve audit mismatches by updating booked terms with values confirmed by a feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from bondrecon.operators.skew import skew_join
from bondrecon.plans.book.active import ANALYSIS_KEY, Book
from bondrecon.plans.book.rules import DEFAULT_RULES, BookRules
from bondrecon.plans.feeds.daily import get_keyed_quotes
from bondrecon.plans.reconciliation.coverage import join_by_cusip
from bondrecon.plans.reconciliation.mismatches import (
    PRINCIPAL_CHECK,
    SPREAD_CHECK,
    ReconciliationCheck,
)
from bondrecon.sources.schemas import BOOK_TABLES
from bondrecon.sources.source import Source, open_source
from bondrecon.storage.table import Table

# Maps each check to the column that stores the value before correction.
OLD_VALUE_COLUMNS = {
    PRINCIPAL_CHECK: "old_principal_amount",
    SPREAD_CHECK: "old_spread_pct",
}


def run_terms_correction(
    spark: SparkSession,
    source: Source | str,
    output_path: str,
    rules: BookRules = DEFAULT_RULES,
) -> Table:
    """Write the corrected terms to a new table at ``output_path`` without modifying the source."""
    tables = open_source(spark, source)
    book = Book(*map(tables.read, BOOK_TABLES), rules=rules)
    sheets = tables.read("quotes_swissre", needs=[PRINCIPAL_CHECK.quoted])
    market_data = tables.read("quotes_bloomberg", needs=[SPREAD_CHECK.quoted])
    output_table = Table(spark, output_path)
    output_table.replace(correct_terms(book, sheets, market_data))
    return output_table


def correct_terms(book: Book, sheets: DataFrame, market_data: DataFrame) -> DataFrame:
    """Return all terms rows, updating active ones with the confirmed principal and spread.

    Nulls are not filled and units are not converted. When a value changes, the previous value is
    stored in the matching ``OLD_VALUE_COLUMNS`` column. Rerunning on the result makes no further
    corrections.
    """
    confirmed = get_confirmed_values(sheets, PRINCIPAL_CHECK).join(
        get_confirmed_values(market_data, SPREAD_CHECK), "cusip_key", "full"
    )
    analyses = (
        book.analyses.filter(book.rules.is_default_analysis())
        .select(ANALYSIS_KEY)
        .distinct()
    )
    corrections = (
        join_by_cusip(book.sponsored_instruments(), confirmed, "inner")
        .join(analyses, "instrument_id")
        .select(*ANALYSIS_KEY, PRINCIPAL_CHECK.quoted, SPREAD_CHECK.quoted)
    )
    terms = skew_join(book.terms, corrections, ANALYSIS_KEY, "left")
    for check, old_col in OLD_VALUE_COLUMNS.items():
        booked, quoted = map(col, check)
        mismatch = book.rules.is_first_layer() & (booked != quoted)
        updates = {check.booked: when(mismatch, quoted).otherwise(booked)}
        terms = terms.withColumns({**updates, old_col: when(mismatch, booked)}).drop(
            check.quoted
        )
    return terms


def get_confirmed_values(feed: DataFrame, check: ReconciliationCheck) -> DataFrame:
    """Return the confirmed value for each ``cusip_key`` that has one.

    A value is confirmed if it is the bond's only non-null value in both of the latest two
    snapshots.
    """
    day = col("indication_date")
    value = col(check.quoted)
    latest_dates = feed.select(day).distinct().orderBy(day.desc_nulls_last()).limit(2)
    quotes = get_keyed_quotes(feed).filter(
        (day >= latest_dates.agg(F.min(day)).scalar()) & value.isNotNull()
    )
    is_confirmed = (F.min(day) < F.max(day)) & (F.min(value) == F.max(value))
    bonds = quotes.groupBy("cusip_key").agg(
        when(is_confirmed, F.max(value)).alias(check.quoted)
    )
    return bonds.dropna()

"""Data quality checks on the book's tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from bondrecon.functions.cusip import cusip_key, has_cusip
from bondrecon.operators.counts import value_counts
from bondrecon.operators.sampling import stratified_sample
from bondrecon.operators.skew import skew_join
from bondrecon.operators.stacking import union_with_label
from bondrecon.plans.book.active import ANALYSIS_KEY, Book
from bondrecon.plans.book.rules import DEFAULT_RULES, BookRules


def count_code_values(book: Book) -> DataFrame:
    """Count rows per raw value of each code the rules use; unexpected values silently drop bonds."""
    tables = {
        "status": book.instruments,
        "security_type": book.instruments,
        "inuring_seq": book.terms,
        "vendor": book.analyses,
    }
    codes = {
        name: df.select(col(name).alias("code_value")) for name, df in tables.items()
    }
    return value_counts(
        union_with_label(codes, "column_name"), "code_value", "column_name"
    )


def get_exclusion_reasons(book: Book) -> DataFrame:
    """Return each instrument's first failed rule, or its ``book_rows`` if it is active."""
    sponsors = book.sponsors.withColumn("has_sponsor", lit(True))
    layers = (
        book.counted_layers("left")
        .groupBy("instrument_id")
        .agg(F.sum(zeroifnull("book_rows")).alias("book_rows"))
    )
    checks = {
        **book.rules.instrument_tests(),
        "no_sponsor": col("has_sponsor"),
        **book.rules.sponsor_tests(),
        "no_first_layer": isnotnull("book_rows"),
        "no_default_analysis": col("book_rows") > 0,
    }
    failures = (
        when(~condition.eqNullSafe(True), reason)
        for reason, condition in checks.items()
    )
    book_rows = when(col("reason") == "active", col("book_rows")).otherwise(0)
    return (
        book.instruments.join(sponsors, "sponsor_id", "left")
        .join(layers, "instrument_id", "left")
        .withColumn("reason", coalesce(*failures, lit("active")))
        .select("instrument_id", "reason", book_rows.alias("book_rows"))
    )


def check_integrity(book: Book) -> DataFrame:
    """Count orphaned, duplicate and invalid rows per finding, instrument and analysis.

    Soft-deleted rows are included. Terms and analyses are aggregated to one row per
    ``ANALYSIS_KEY`` before the join, so duplicates cause no fan-out.
    """
    terms = book.terms.groupBy(*ANALYSIS_KEY).agg(
        count("*").alias("terms"),
        count_if(col("expiration_date") < col("inception_date")).alias(
            "dates_reversed"
        ),
        count_if(zeroifnull("principal_amount") <= 0).alias("bad_principal"),
    )
    analyses = book.analyses.groupBy(*ANALYSIS_KEY).agg(count("*").alias("analyses"))
    instruments = book.instruments.select(
        "instrument_id", lit(True).alias("instrument")
    )
    counts = skew_join(
        terms.join(analyses, ANALYSIS_KEY, "full"),
        instruments,
        ["instrument_id"],
        "left",
    )

    def count_violations(count_column: str, is_violation: Column) -> Column:
        return when(is_violation, col(count_column))

    findings = [
        count_violations("terms", isnull("instrument")).alias(
            "terms_without_instrument"
        ),
        count_violations("terms", isnull("analyses")).alias("terms_without_analysis"),
        col("dates_reversed"),
        col("bad_principal"),
        count_violations("analyses", isnull("instrument")).alias(
            "analysis_without_instrument"
        ),
        count_violations("analyses", col("analyses") > 1).alias("repeated_analysis"),
    ]
    unknown_sponsors = book.instruments.join(
        book.sponsors, "sponsor_id", "anti"
    ).select(
        lit("unknown_sponsor").alias("finding"),
        "instrument_id",
        lit(1).alias("row_count"),
    )
    return (
        counts.select(*ANALYSIS_KEY, *findings)
        .unpivot(ANALYSIS_KEY, None, "finding", "row_count")
        .filter(col("row_count") > 0)
        .unionByName(unknown_sponsors, allowMissingColumns=True)
        .select("finding", *ANALYSIS_KEY, "row_count")
    )


def find_shared_cusips(instruments: DataFrame) -> DataFrame:
    """Return non-deleted instruments that share a CUSIP, each with summary statistics for it."""
    eligible = instruments.filter(~col("instrument_deleted") & has_cusip()).select(
        "instrument_id", cusip_key(), "sponsor_id"
    )
    cusip_stats = eligible.groupBy("cusip_key").agg(
        count("*").alias("instrument_count"),
        count_distinct("sponsor_id").alias("sponsor_count"),
        F.min("instrument_id").alias("first_instrument_id"),
    )
    shared = cusip_stats.filter(col("instrument_count") > 1)
    return skew_join(eligible, shared, ["cusip_key"]).select(
        "instrument_id", *shared.columns
    )


def draw_audit_sample(
    instruments: DataFrame,
    one_in: int = 50,
    seed: int = 1,
    rules: BookRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a reproducible random sample of CAT bonds, stratified by peril, for manual review."""
    bonds = instruments.filter(rules.is_live_bond())
    return stratified_sample(bonds, "peril", "instrument_id", one_in, seed)

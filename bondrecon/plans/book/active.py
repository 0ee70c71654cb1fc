"""The active book, the base dataset for most other reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, struct

from bondrecon.functions.cusip import cusip_key
from bondrecon.functions.text import normalize_text
from bondrecon.operators.skew import repeat_rows, skew_join
from bondrecon.operators.windows import sort_balanced
from bondrecon.plans.book.rules import DEFAULT_RULES, BookRules, passes_all
from bondrecon.sources.folder import read_tables
from bondrecon.sources.schemas import BOOK_TABLES

ANALYSIS_KEY = ["instrument_id", "analysis_id"]
TERM_COLUMNS = [
    "inception_date",
    "expiration_date",
    "principal_amount",
    "annual_spread_pct",
]
BOOK_COLUMNS = [
    "sponsor_id",
    "sponsor_name",
    "instrument_id",
    "instrument_name",
    *TERM_COLUMNS,
]

# Analysis result columns. The audit itself does not need them, so they are optional in the source.
_RESULT_COLUMNS = ("expected_loss_pct",)


@dataclass(frozen=True, eq=False)
class Book:
    """The four master tables and the rules that select the active bonds from them.

    A book row is an active instrument joined to its sponsor, a first-layer terms row and a default
    analysis of those terms. Duplicate terms or analyses fan out into multiple rows per bond.
    """

    sponsors: DataFrame
    instruments: DataFrame
    terms: DataFrame
    analyses: DataFrame
    rules: BookRules = DEFAULT_RULES

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Book:
        """Read the book from a directory of Parquet tables."""
        return cls(**read_tables(spark, data_dir, BOOK_TABLES))

    def sponsored_instruments(self) -> DataFrame:
        """Join instruments to their sponsors, keeping rows where both pass their rules."""
        instruments = self.instruments.filter(passes_all(self.rules.instrument_tests()))
        sponsors = self.sponsors.filter(passes_all(self.rules.sponsor_tests()))
        return instruments.join(
            sponsors.select("sponsor_id", "sponsor_name"), "sponsor_id"
        )

    def counted_layers(self, how: str = "inner") -> DataFrame:
        """Return the distinct first-layer terms, with their row count in ``book_rows``.

        Duplicates are counted before the join to avoid fan-out, which keeps the cost linear.
        With ``how="left"``, terms without a default analysis are kept, with a null count.
        """
        terms = (
            self.terms.filter(self.rules.is_first_layer())
            .groupBy(*ANALYSIS_KEY, *TERM_COLUMNS)
            .agg(count("*").alias("terms"))
        )
        result_aggs = (
            F.max(name).alias(name)
            for name in self.analyses.columns
            if name in _RESULT_COLUMNS
        )
        analyses = (
            self.analyses.filter(self.rules.is_default_analysis())
            .groupBy(*ANALYSIS_KEY)
            .agg(count("*").alias("analyses"), *result_aggs)
        )
        return (
            skew_join(terms, analyses, ANALYSIS_KEY, how)
            .withColumn("book_rows", col("terms") * col("analyses"))
            .drop("terms", "analyses")
        )

    def counted_rows(self, *extra_columns: str) -> DataFrame:
        """Return ``BOOK_COLUMNS``, ``extra_columns``, ``cusip`` and the row count ``book_rows``."""
        joined = self.sponsored_instruments().join(
            self.counted_layers(), "instrument_id"
        )
        return joined.select(*BOOK_COLUMNS, *extra_columns, "cusip", "book_rows")

    def bonds(self, summary: DataFrame | None = None) -> DataFrame:
        """Return one row per active bond, joined to a ``summary`` of its ``counted_layers``.

        The default summary has the bond's total ``book_rows`` and the maximum of each term.
        """
        if summary is None:
            layers = self.counted_layers()
            summary = layers.groupBy("instrument_id").agg(
                F.sum("book_rows").alias("book_rows"),
                *(
                    F.max(c).alias(c)
                    for c in (*TERM_COLUMNS, *_RESULT_COLUMNS)
                    if c in layers.columns
                ),
            )
        return self.sponsored_instruments().join(summary, "instrument_id")

    def securities(self) -> DataFrame:
        """Return the ``peril`` and principal of the lowest-ID active bond per ``cusip_key``."""
        bond = struct(
            "instrument_id", normalize_text("peril").alias("peril"), "principal_amount"
        )
        first_per_cusip = (
            self.bonds().groupBy(cusip_key()).agg(F.min(bond).alias("first"))
        )
        return first_per_cusip.select("cusip_key", "first.*")

    def unambiguous_bonds(self) -> DataFrame:
        """Return the active bonds with exactly one book row, and therefore one set of terms."""
        return self.bonds().filter(col("book_rows") == 1)


def active_bonds(counted_rows: DataFrame) -> DataFrame:
    """Return all book rows, including duplicates, sorted by inception date with nulls first."""
    rows = repeat_rows(counted_rows.drop("cusip"), "book_rows")
    return sort_balanced(rows, asc_nulls_first("inception_date"))


def missing_cusip(
    instruments: DataFrame, rules: BookRules = DEFAULT_RULES
) -> DataFrame:
    """Return CAT bonds with no CUSIP to match against a feed, regardless of status or sponsor."""
    return instruments.filter(rules.lacks_cusip())

"""Entry points for running the book reports on a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bondrecon.defaults import REPORT_DATE
from bondrecon.functions.labels import bond_label, wrap_label
from bondrecon.plans.book import active, checks, exposure
from bondrecon.plans.book.active import Book
from bondrecon.sources.folder import read_table


def active_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active CAT bonds with sponsor and first-layer terms, sorted by inception date."""
    return active.active_bonds(Book.read(spark, data_dir).counted_rows())


def missing_cusip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CAT bonds without a CUSIP, which cannot be reconciled against any feed."""
    return active.missing_cusip(read_table(spark, data_dir, "instruments"))


def wrapped_bond_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a word-wrapped chart label from each instrument's name and status."""
    label = wrap_label(bond_label("instrument_name", "status"))
    return read_table(spark, data_dir, "instruments").select(
        "instrument_id", label.alias("label")
    )


def code_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each raw status, type, layer and vendor code."""
    return checks.count_code_values(Book.read(spark, data_dir))


def book_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's exclusion reason, or its row count in the active book."""
    return checks.get_exclusion_reasons(Book.read(spark, data_dir))


def book_integrity_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned, duplicate and invalid rows in the four book tables."""
    return checks.check_integrity(Book.read(spark, data_dir))


def shared_cusips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments that share a CUSIP and would be reconciled more than once."""
    return checks.find_shared_cusips(read_table(spark, data_dir, "instruments"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 2% sample of CAT bonds, stratified by peril, for manual review."""
    return checks.draw_audit_sample(read_table(spark, data_dir, "instruments"))


def exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate principal and weighted spread by peril and trigger, with subtotals."""
    return exposure.compute_exposure_rollup(Book.read(spark, data_dir))


def sponsor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sponsors by their share of the active principal."""
    return exposure.compute_sponsor_concentration(Book.read(spark, data_dir))


def principal_runoff(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Project the outstanding principal at each month end over the next five years."""
    return exposure.compute_principal_runoff(Book.read(spark, data_dir), as_of)


def sponsor_group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sponsor's ultimate parent and the active principal of its ownership group."""
    return exposure.compute_sponsor_group_exposure(Book.read(spark, data_dir))

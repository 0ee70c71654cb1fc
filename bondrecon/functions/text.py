"""String comparisons that ignore case and trailing spaces, like the book database's collation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lower, regexp_replace, rtrim, upper


def normalize_text(text: Column | str) -> Column:
    """Uppercase and right-trim text for comparison. Leading spaces and accents are preserved."""
    return upper(rtrim(text))


def is_one_of(
    column: str, values: Iterable[str], case_sensitive: bool = False
) -> Column:
    """Check whether the column equals one of ``values``; null for null input.

    ``case_sensitive`` uses an exact match, which Spark can push down to Parquet and JDBC scans.
    """
    if case_sensitive:
        return col(column).isin(*values)
    return normalize_text(column).isin(*(value.rstrip(" ").upper() for value in values))


def contains_none(
    column: str, substrings: Iterable[str], case_sensitive: bool = False
) -> Column:
    """Check whether the column is non-null and contains none of ``substrings``."""
    text = col(column) if case_sensitive else lower(column)
    condition = isnotnull(column)
    for substring in substrings:
        condition &= ~text.contains(substring if case_sensitive else substring.lower())
    return condition


def normalize_name(name: Column | str) -> Column:
    """Reduce a name to uppercase ASCII letters and digits to standardize it across brokers."""
    return upper(regexp_replace(name, "[^A-Za-z0-9]+", ""))


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"

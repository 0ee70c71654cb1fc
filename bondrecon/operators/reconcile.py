"""Reconciliation of book values against an external source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull

from bondrecon.functions.text import normalize_text
from bondrecon.operators.skew import repeat_rows, skew_join


def reconcile(
    book: DataFrame,
    snapshot: DataFrame,
    book_column: str,
    snapshot_column: str,
    key: str = "cusip",
    copies: str | None = None,
) -> DataFrame:
    """Return one row per pair of book and snapshot rows with the same ``key`` and unequal values.

    The result has the book's columns and ``snapshot_column``. Key comparison ignores case and
    trailing spaces. Values are compared exactly, and a null on either side is not a mismatch. If
    the book's duplicates are pre-aggregated, ``copies`` names the count column.

    The snapshot is first aggregated to distinct values per key. A book row matches at most one of
    those, so cost scales with output size even if a key is hot on both sides.
    """
    snapshot_values = (
        snapshot.filter(isnotnull(key) & isnotnull(snapshot_column))
        .groupBy(normalize_text(key).alias("_key"), snapshot_column)
        .agg(count("*").alias("_pairs"))
    )
    pairs = skew_join(
        book.withColumn("_key", normalize_text(key)), snapshot_values, ["_key"]
    ).drop("_key")
    if copies:
        pairs = pairs.withColumn("_pairs", col("_pairs") * col(copies)).drop(copies)
    return repeat_rows(pairs.filter(col(book_column) != col(snapshot_column)), "_pairs")

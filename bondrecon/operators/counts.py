"""Frequency tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, isnotnull


def value_counts(df: DataFrame, column: str, *group_columns: str) -> DataFrame:
    """Return the ``row_count`` of each distinct non-null value of ``column``, most frequent first.

    If ``group_columns`` are given, values are counted and ordered within each group.
    """
    return (
        df.filter(isnotnull(column))
        .groupBy(*group_columns, column)
        .agg(count("*").alias("row_count"))
        .orderBy(*group_columns, desc("row_count"), column)
    )

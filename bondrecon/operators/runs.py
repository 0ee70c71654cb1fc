"""Runs of equal values in a daily series (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead


def collapse_runs(
    daily: DataFrame, key: str, value: str, date_column: str = "indication_date"
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null ``value`` into one row per run.

    Each run has its ``first_date``, ``last_date``, number of ``dates``, the ``previous_value`` and
    the ``next_date`` on which the following run starts. ``daily`` must have one row per key and
    date, so window size is bounded by the number of dates. All steps share one shuffle on the key.
    """
    by_date = Window.partitionBy(key).orderBy(date_column)
    by_start = Window.partitionBy(key).orderBy("first_date")
    return (
        daily.withColumn("_changed", col(value) != lag(value).over(by_date))
        .withColumn("_run", count_if("_changed").over(by_date))
        .groupBy(key, "_run", value)
        .agg(
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
            count("*").alias("dates"),
        )
        .withColumns(
            {
                "previous_value": lag(value).over(by_start),
                "next_date": lead("first_date").over(by_start),
            }
        )
        .drop("_run")
    )

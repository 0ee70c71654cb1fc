"""Ad hoc SQL over the book and feed tables."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register each of ``tables`` as a temporary view under its name and run ``sql``.

    ``:name`` markers are bound to ``parameters`` as typed values, never interpolated into the SQL.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(parameters or {}))

"""A common interface for file-based and database sources."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from bondrecon.sources.database import Database
from bondrecon.sources.database_names import DATABASE_COLUMNS
from bondrecon.sources.folder import ExportFolder


class Source(Protocol):
    """A source of book and feed tables with canonical column names and types."""

    def read(self, table: str, needs: Iterable[str] = ()) -> DataFrame:
        """Read ``table``, validating that it has its required columns and those in ``needs``."""

    def snapshots(
        self, table: str, bounds: Mapping[str, date | None], needs: Iterable[str] = ()
    ) -> DataFrame:
        """Return a feed's rows for the latest date on or before each bound (the latest overall
        for ``None``), with the bound's name in a leading ``snapshot`` column."""


def open_source(
    spark: SparkSession,
    location: Source | str,
    fmt: str = "parquet",
    properties: Mapping[str, str] | None = None,
    renames: Mapping[str, Mapping[str, str]] | None = None,
) -> Source:
    """Open a JDBC URL or a directory of ``fmt`` tables. An existing source is returned as is.

    ``renames`` holds additional source-to-canonical column name mappings for each table.
    """
    if not isinstance(location, str):
        return location
    merged_renames = dict(DATABASE_COLUMNS)
    for table, table_renames in (renames or {}).items():
        merged_renames[table] = {**merged_renames.get(table, {}), **table_renames}
    if location.startswith("jdbc:"):
        return Database(spark, location, properties or {}, renames=merged_renames)
    return ExportFolder(spark, location, fmt, merged_renames)

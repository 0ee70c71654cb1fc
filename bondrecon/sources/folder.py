"""File-based data source with one dataset per table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from bondrecon.operators.snapshots import get_named_snapshots
from bondrecon.session import run_concurrently
from bondrecon.sources.database_names import DATABASE_COLUMNS
from bondrecon.sources.schemas import COLUMN_TYPES, INDICATED_AT, conform_to_schema
from bondrecon.storage.formats import dataset_reader

if TYPE_CHECKING:
    from bondrecon.sources.source import Source


def read_table(spark: SparkSession, source: Source | str, table: str) -> DataFrame:
    """Read the declared columns of ``table`` from a source or a directory of Parquet tables.

    A missing required column raises immediately. A missing optional column raises an error naming
    the column only when a query uses it.
    """
    df = (ExportFolder(spark, source) if isinstance(source, str) else source).read(
        table
    )
    expected_schema = COLUMN_TYPES[table]
    actual_cols = df.columns
    if actual_cols == list(expected_schema):
        return df
    missing_cols = {
        name: raise_error(f"{table} lacks {name}").cast(data_type)
        for name, data_type in expected_schema.items()
        if name not in actual_cols
    }
    return df.withColumns(missing_cols).select(
        *expected_schema, *({INDICATED_AT} & set(actual_cols))
    )


def read_tables(
    spark: SparkSession, source: Source | str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Read ``tables`` into a dict keyed by name, in input order, fetching schemas concurrently."""
    loaders = (partial(read_table, spark, source, table) for table in tables)
    return dict(zip(tables, run_concurrently(spark, loaders)))


@dataclass(frozen=True)
class ExportFolder:
    """Source for exports at ``path/<table>.<fmt>`` that validates, renames and casts columns."""

    spark: SparkSession
    path: str
    fmt: str = "parquet"
    renames: Mapping[str, Mapping[str, str]] = field(
        default_factory=DATABASE_COLUMNS.copy
    )

    def read(self, table: str, needs: Iterable[str] = ()) -> DataFrame:
        """Read ``table`` with canonical column names.

        Raises an error if a required column or one listed in ``needs`` is missing.
        """
        reader = dataset_reader(self.spark, self.fmt, foreign=True)
        raw_df = reader.load(f"{self.path}/{table}.{self.fmt}")
        return conform_to_schema(raw_df, table, self.renames.get(table), needs)

    def snapshots(
        self, table: str, bounds: Mapping[str, date | None], needs: Iterable[str] = ()
    ) -> DataFrame:
        """Return the feed's snapshot as of each date in ``bounds``, labelled with its key."""
        return get_named_snapshots(self.read(table, needs), bounds)

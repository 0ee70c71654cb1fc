"""Test helpers for building small tables and comparing Spark results against DuckDB."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bondrecon.plans.book.active import Book
from bondrecon.sources.schemas import BOOK_TABLES, COLUMN_TYPES, MONEY_TYPE, RATE_TYPE
from bondrecon.specs import load_spec_sql

RUN_DATE = date(2024, 6, 28)

# Default column values for all four book tables. These pass every validation rule.
VALID_BOND = {
    "sponsor_name": "Oak Mutual",
    "sponsor_deleted": False,
    "instrument_name": "Oak Re",
    "status": "Bound",
    "security_type": "CAT Bond",
    "instrument_deleted": False,
    "analysis_id": 1,
    "inuring_seq": "1",
    "principal_amount": 100,
    "is_default": True,
    "analysis_type": 12,
    "vendor": "AIR",
}

_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "boolean": (pa.bool_(), bool),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    MONEY_TYPE: (pa.decimal128(19, 4), lambda value: Decimal(str(value))),
    RATE_TYPE: (pa.decimal128(18, 6), lambda value: Decimal(str(value))),
}


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


def stop(*args: object, **kwargs: object) -> None:
    """Raise ``SimulatedCrash``. Patch this over any function to inject a failure."""
    raise SimulatedCrash


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table_name``. Omitted values are null, except ``received_at``."""
    rows = [{"received_at": "2024-06-28 18:00", **row} for row in rows]
    columns = {}
    for name, spark_type in COLUMN_TYPES[table_name].items():
        arrow_type, convert = _TYPES[spark_type]
        values = [None if row.get(name) is None else convert(row[name]) for row in rows]
        columns[name] = pa.array(values, arrow_type)
    return pa.table(columns)


def make_df_from_tuples(
    spark: SparkSession, table_name: str, columns: str, *rows: tuple
) -> DataFrame:
    """Build a DataFrame for ``table_name`` from tuples matching the space-separated ``columns``."""
    return make_df_from_dicts(
        spark,
        table_name,
        (dict(zip(columns.split(), row, strict=True)) for row in rows),
    )


def make_df_from_dicts(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame for ``table_name`` from dictionaries."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_book(spark, *overrides):
    """Build a book where bond n has valid defaults plus the nth (table, values) override."""

    def generate_rows(table_name):
        for n, (target_table, values, *_) in enumerate(overrides):
            row_overrides = values if target_table == table_name else {}
            yield {**VALID_BOND, "sponsor_id": n, "instrument_id": n, **row_overrides}

    return Book(
        *(
            make_df_from_dicts(spark, table_name, generate_rows(table_name))
            for table_name in BOOK_TABLES
        )
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in COLUMN_TYPES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column's values, preserving row order."""
    return [row[column] for row in df.collect()]


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return each file's modification time, so tests can verify that nothing was modified."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def expected_table(data_dir: str, spec_name: str) -> pa.Table:
    """Run the library's reference SQL for ``spec_name`` and return the result."""
    return run_duckdb_query(data_dir, load_spec_sql(spec_name))


def expected_rows(data_dir: str, spec_name: str) -> list[tuple]:
    """Return the rows of ``expected_table`` as tuples."""
    return [
        tuple(row.values()) for row in expected_table(data_dir, spec_name).to_pylist()
    ]


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Only doubles use a tolerance."""
    actual_table = actual.toArrow()
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pylist()


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs

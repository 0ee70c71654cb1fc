"""Read and write datasets as Parquet or lossless CSV."""

from collections.abc import Mapping
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from bondrecon.session import run_concurrently

FORMATS = ("parquet", "csv")

# The dialect that spreadsheets expect: quotes are escaped by doubling and backslashes are literal.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LINE_END = "\n"
_CSV_WRITE_OPTIONS = {
    "lineSep": _LINE_END,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    # Keep each file small enough for one worksheet and one task: multi-line CSV is not splittable.
    "maxRecordsPerFile": 1_000_000,
}


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to the new directory ``path``, preserving its columns even if it is empty."""
    options = {**_CSV_DIALECT, **_CSV_WRITE_OPTIONS} if fmt == "csv" else {}
    df.write.format(fmt).options(**options).save(path)


def write_concurrently(datasets: Mapping[str, DataFrame], fmt: str = "parquet") -> None:
    """Write each DataFrame to its path concurrently."""
    if datasets:
        writes = (
            partial(write_dataset, df, path, fmt) for path, df in datasets.items()
        )
        run_concurrently(next(iter(datasets.values())).sparkSession, writes)


def dataset_reader(
    spark: SparkSession, fmt: str, foreign: bool = False
) -> DataFrameReader:
    """Return a reader for ``write_dataset`` output.

    Set ``foreign`` to read externally produced files with any line ending.
    """
    reader = spark.read.format(fmt)
    if fmt != "csv":
        return reader
    if not foreign:
        # Set the separator explicitly: auto-detection also normalizes line endings inside values.
        reader = reader.option("lineSep", _LINE_END)
    # An unquoted empty field is always null. A quoted one stays an empty string only if nullValue
    # is non-empty, so use a random sentinel that will not appear in any file.
    return reader.options(
        **_CSV_DIALECT, multiLine=True, mode="FAILFAST", nullValue=uuid4().hex
    )

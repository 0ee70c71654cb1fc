"""Read tables from a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "quality"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``data_dir/<table>.parquet``, raising if a required one is missing."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    if missing := [name for name in REQUIRED_COLUMNS[table] if name not in df.columns]:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")
    return df

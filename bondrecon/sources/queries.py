"""Ad hoc extracts, run on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from bondrecon.sources.folder import read_tables
from bondrecon.sources.sql_text import run_sql

ANALYSED_TERMS_SQL = """
    SELECT instrument_id, analysis_id, inception_date, expiration_date,
           principal_amount, annual_spread_pct, expected_loss_pct
    FROM terms JOIN analyses USING (instrument_id, analysis_id)
    WHERE is_default
      AND analysis_type = :analysis_type
      AND upper(rtrim(vendor)) = upper(rtrim(:vendor))
      AND upper(rtrim(inuring_seq)) = upper(rtrim(:layer))
"""


def sql_query_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join first-layer terms to their default analysis using a parameterized SQL query."""
    tables = read_tables(spark, data_dir, ("terms", "analyses"))
    parameters = {"analysis_type": 12, "vendor": "AIR", "layer": "1"}
    return run_sql(spark, tables, ANALYSED_TERMS_SQL, parameters)

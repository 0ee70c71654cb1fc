from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from bondrecon.jobs.book_audit import run_book_audit
from bondrecon.jobs.broker_digest import run_broker_digest
from bondrecon.sources.database_names import DATABASE_COLUMNS, DATABASE_TABLES
from bondrecon.sources.folder import ExportFolder, read_table
from bondrecon.sources.price_sheets import SHEET_COLUMNS, parse_sheet_lines
from bondrecon.sources.schemas import BOOK_TABLES, SchemaError, conform_to_schema
from bondrecon.sources.sql_text import run_sql
from bondrecon.storage.archive import ReportArchive
from tests.support import (
    RUN_DATE,
    collect_column,
    make_df_from_tuples,
    collect_row_counts,
)


@pytest.fixture
def database_url(spark):
    """Return the JDBC URL of a new in-memory Derby database in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:test{uuid4().hex};create=true"


def count_rows_per_partition(df):
    return sorted(
        Counter(
            collect_column(df.select(spark_partition_id().alias("t")), "t")
        ).values()
    )


def test_conform_renames_case_insensitively_casts_flags_and_keeps_extra_columns(spark):
    rows = [(1, " Oak ", 0, "x"), (2, "", 1, None), (3, None, None, "")]
    export_df = spark.createDataFrame(
        rows, "SPONSORID int, sponsor string, IsSponsorDeleted int, `Reg.No` string"
    )
    sponsors = conform_to_schema(export_df, "sponsors", DATABASE_COLUMNS["sponsors"])
    assert sponsors.dtypes == [
        ("sponsor_id", "bigint"),
        ("sponsor_name", "string"),
        ("sponsor_deleted", "boolean"),
        ("Reg.No", "string"),
    ]
    assert collect_row_counts(sponsors) == Counter(rows)


def test_conform_reports_missing_and_ambiguous_columns(spark):
    column_mapping = DATABASE_COLUMNS["sponsors"]
    export_df = spark.createDataFrame([], "SponsorID int, Sponsor string")
    with pytest.raises(
        SchemaError, match=r"sponsors lacks sponsor_deleted \(IsSponsorDeleted\)"
    ):
        conform_to_schema(export_df, "sponsors", column_mapping)
    with pytest.raises(SchemaError, match="several columns for sponsor_id"):
        conform_to_schema(
            export_df.withColumn("sponsor_id", lit(1)), "sponsors", column_mapping
        )


def test_csv_export_is_read_with_schema_types(spark, tmp_path):
    lines = ["SponsorID,Sponsor,IsSponsorDeleted", '1,"Oak, Ltd.",0', '2,"",1', "3,,"]
    (tmp_path / "sponsors.csv").write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    sponsors = ExportFolder(spark, str(tmp_path), "csv").read("sponsors")
    assert collect_row_counts(sponsors) == Counter(
        [(1, "Oak, Ltd.", False), (2, "", True), (3, None, None)]
    )


def test_digest_keeps_latest_intraday_quote(spark, tmp_path):
    quotes = [
        ("A", datetime(2024, 6, 28, 9), 100),
        ("A", datetime(2024, 6, 28, 17), 60),
    ]
    schema = "CUSIP string, DateOfIndication timestamp_ntz, mid_price int"
    spark.createDataFrame(quotes, schema).write.parquet(f"{tmp_path}/quotes_ak.parquet")
    output_dir = f"{tmp_path}/out"
    bundle_path = run_broker_digest(
        spark, str(tmp_path), output_dir, RUN_DATE, feeds=["quotes_ak"]
    )
    digest = spark.read.parquet(f"{bundle_path}/quotes_ak")
    assert digest.select("cusip", "indicated_at", "mid_price").collect() == quotes[1:]


def test_audit_results_match_for_jdbc_and_file_sources(
    spark, tiny_dir, database_url, tmp_path
):
    for table in (*BOOK_TABLES, "quotes_swissre", "quotes_bloomberg"):
        db_columns = (
            col(name).alias(db_name)
            for db_name, name in DATABASE_COLUMNS[table].items()
        )
        df = read_table(spark, tiny_dir, table).select(*db_columns)
        df.write.jdbc(database_url, DATABASE_TABLES[table])

    def run_audit(source, output_dir):
        run_book_audit(spark, source, str(output_dir), RUN_DATE)
        reports = ReportArchive(spark, str(output_dir)).read(RUN_DATE)
        file_only_columns = ("peril", "trigger_type", "notes")
        return {
            name: collect_row_counts(report.drop(*file_only_columns))
            for name, report in reports.items()
        }

    assert run_audit(database_url, tmp_path / "database") == run_audit(
        tiny_dir, tmp_path / "files"
    )


def test_parameter_binding_prevents_sql_injection(spark):
    # The second vendor is a synthetic SQL injection attempt.
    vendors = ["AIR", "' OR ''='"]
    tables = {
        "analyses": make_df_from_tuples(spark, "analyses", "vendor", *zip(vendors))
    }
    for vendor in vendors:
        result_df = run_sql(
            spark, tables, "FROM analyses SELECT * WHERE vendor = :v", {"v": vendor}
        )
        assert collect_column(result_df, "vendor") == [vendor]


# Synthetic price sheet lines, most deliberately malformed, and their expected parse outcomes.
SHEET_CASES = {
    "A,2024-02-29,,,,": "loaded",
    "   ": "blank",
    "\t": "bad_shape",
    "A,2024-06-28,Oak,1,1": "bad_shape",
    "A,2024-06-28,Oak,1,1,1,": "bad_shape",
    'A,2024-06-28,Oak "Re",1,1,1': "bad_shape",
    'A,2024-06-28, "Oak",1,1,1': "bad_shape",
    '"' + 'x""' * 100_000: "bad_shape",
    " n/a ,never,Oak,x,1,1": "no_cusip",
    "A,2023-02-29,Oak,x,1,1": "bad_date",
    "A,28/06/2024,Oak,1,1,1": "bad_date",
    "A,2024-6-28,Oak,1,1,1": "bad_date",
    "A,,Oak,1,1,1": "bad_date",
    "A,2024-06-28,Oak,#VALUE!,1,1": "bad_number",
    "A,2024-06-28,Oak,1,1.23456,1": "bad_number",
    "A,2024-06-28,Oak,1,1,1e2": "bad_number",
    "A,2024-06-28,Oak,1,1,N/A": "bad_number",
}


def parse_lines(spark, *lines):
    lines_df = make_df_from_tuples(
        spark, "sheet_lines", "line_no line_text", *enumerate(["header", *lines], 1)
    )
    return parse_sheet_lines(lines_df)


def test_sheet_parser_assigns_first_matching_outcome(spark):
    assert (
        dict(parse_lines(spark, *SHEET_CASES).select("line_text", "outcome").collect())
        == SHEET_CASES
    )


def test_sheet_parser_unquotes_trims_and_casts_fields(spark):
    line = ' zb1 ,06/28/2024," The ""Big"", Re ","1,000,000.5",n/a,-5.25%'
    expected = (
        "zb1",
        RUN_DATE,
        'The "Big", Re',
        Decimal("1000000.5"),
        None,
        Decimal("-5.25"),
    )
    assert collect_row_counts(parse_lines(spark, line), *SHEET_COLUMNS) == Counter(
        [expected]
    )

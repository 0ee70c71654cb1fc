import shutil
from datetime import date
from pathlib import Path

import pytest

from bondrecon.catalog import get_all_queries
from bondrecon.cli import STREAMS, main
from bondrecon.sources.database_names import DATABASE_COLUMNS
from bondrecon.sources.folder import read_table
from bondrecon.sources.schemas import ALL_FEEDS
from bondrecon.storage.archive import ReportArchive
from tests.support import RUN_DATE, collect_column, get_file_mtimes, collect_row_counts


@pytest.fixture
def run(spark, tiny_dir, tmp_path, capsys):
    """Run a command on the tiny dataset, writing to ``tmp_path/out``, and return stdout lines."""

    def run_command(*args):
        assert (
            main([*args, "--input", tiny_dir, "--output", str(tmp_path / "out")]) == 0
        )
        return capsys.readouterr().out.splitlines()

    return run_command


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    listed = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[:1] == " "
    ]
    assert sorted(listed) == sorted(get_all_queries())


def test_reports_default_to_today_and_are_replaced_only_on_rerun(spark, run, tmp_path):
    digest_args = ["reports", "--jobs", "broker_digest_job", "--format", "csv"]
    start_date = date.today()
    (first_path,) = run(*digest_args)
    (run_date,) = ReportArchive(spark, f"{tmp_path}/out/broker_digest_job").run_dates()
    assert start_date <= run_date <= date.today()
    assert list(Path(first_path).glob("quotes_ak/*.csv"))

    assert run(*digest_args, "--run-date", str(run_date)) == [first_path]
    assert run(*digest_args, "--run-date", str(run_date), "--rerun") != [first_path]


def test_weekly_report_reads_csv_with_column_renames(spark, tmp_path, capsys):
    (tmp_path / "quotes_swissre.csv").write_text(
        "CUSIP,DateofIndication,Bond,Mid,Coupon\nA,2024-06-21,Oak,100,5\nA,2024-06-28,Oak,90,5\n"
    )
    renames_path = tmp_path / "renames.json"
    renames_path.write_text(
        '{"quotes_swissre": {"Bond": "bond_name", "Mid": "mid_price"}}'
    )
    command = "reports --jobs weekly_change_job --run-date 2024-06-28 --input-format csv".split()
    path_args = [
        f"--input={tmp_path}",
        f"--renames={renames_path}",
        f"--output={tmp_path}/out",
    ]
    assert main(command + path_args) == 0
    changes_df = spark.read.parquet(f"{capsys.readouterr().out.strip()}/changes")
    assert collect_column(changes_df, "status") == ["Price Changed"]


def test_failure_is_logged_and_returns_nonzero_exit_code(spark, tmp_path, caplog):
    assert (
        main(["reports", "--input", f"{tmp_path}/nowhere", "--output", str(tmp_path)])
        == 1
    )
    assert "reports failed" in caplog.text
    assert "nowhere" in caplog.text


@pytest.mark.parametrize(
    ("arguments", "table"),
    [
        (["backfill", "--run-date", "2023-03-31"], ""),
        (["load-sheets"], "quotes"),
        (["merge-sheets"], ""),
        (["merge-edits"], ""),
        (["merge-quotes", "--load", "1"], ""),
        (["compact"], "history"),
        (["correct-terms"], ""),
    ],
)
def test_maintenance_commands_populate_tables(spark, run, tmp_path, arguments, table):
    (output_dir,) = run(*arguments)
    export_dir = f"{tmp_path}/export"
    assert (
        main(["read-table", "--input", f"{output_dir}/{table}", "--output", export_dir])
        == 0
    )
    assert not spark.read.parquet(export_dir).isEmpty()


def test_audit_as_of_preserves_output_for_other_timestamps(run, tmp_path):
    (noon_path,) = run("audit-as-of", "2024-07-12T12:00")
    mtimes_before = get_file_mtimes(tmp_path)
    (evening_path,) = run("audit-as-of", "2024-07-12T18:00")
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert Path(noon_path).parent != Path(evening_path).parent
    assert len(list(Path(evening_path).iterdir())) == 4


def test_extract_copies_requested_tables(spark, run, tiny_dir):
    (path,) = run("extract", "--tables", "terms")
    assert collect_row_counts(spark.read.parquet(path)) == collect_row_counts(
        read_table(spark, tiny_dir, "terms")
    )


def test_query_accepts_run_date(spark, run):
    (output_dir,) = run("query", "snapshot_as_of", "--run-date", "2023-05-01")
    assert set(collect_column(spark.read.parquet(output_dir), "indication_date")) == {
        date(2023, 3, 23)
    }


def test_query_run_date_defaults_to_today(spark, run):
    start_date = date.today()
    (output_dir,) = run("query", "lapsed_quotes")
    row = spark.read.parquet(output_dir).first()
    assert start_date.toordinal() <= row.indication_date.toordinal() + row.age_days


def test_query_validates_schema_and_renames_export_columns(
    spark, tiny_dir, tmp_path, caplog
):
    for table, column_map in DATABASE_COLUMNS.items():
        df = (
            read_table(spark, tiny_dir, table)
            .select(*column_map.values())
            .toDF(*column_map)
        )
        df.drop("FLT_SPREAD").write.parquet(f"{tmp_path}/{table}.parquet")

    path_args = [f"--input={tmp_path}", f"--output={tmp_path}/a"]
    assert main(["query", "principal_mismatches", *path_args]) == 0
    expected = collect_row_counts(
        get_all_queries()["principal_mismatches"](spark, tiny_dir)
    )
    assert collect_row_counts(spark.read.parquet(f"{tmp_path}/a")) == expected != {}

    assert main(["query", "spread_mismatches", f"--input={tmp_path}"]) == 1
    assert "quotes_bloomberg lacks floating_spread" in caplog.text


def test_superseded_lists_only_replaced_revisions_and_is_read_only(
    spark, tmp_path, capsys
):
    archive = ReportArchive(spark, str(tmp_path))
    superseded_path, _ = (
        archive.publish(RUN_DATE, {"report": spark.range(n)}) for n in (1, 0)
    )
    (Path(superseded_path).parent / "revision=000000001-notes").mkdir()
    mtimes_before = get_file_mtimes(tmp_path)
    assert main(["superseded", f"--input={tmp_path}"]) == 0
    assert main(["superseded", f"--input={Path(superseded_path).parent}"]) == 0
    assert capsys.readouterr().out.splitlines() == [superseded_path]
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_sql_runs_file_with_parameters(spark, run, tmp_path):
    sql_path = tmp_path / "statement.sql"
    sql_path.write_text("SELECT DISTINCT vendor FROM analyses WHERE vendor = :vendor")
    (output_dir,) = run("sql", str(sql_path), "--parameters", '{"vendor": "AIR"}')
    assert collect_column(spark.read.parquet(output_dir), "vendor") == ["AIR"]


@pytest.mark.parametrize("job", STREAMS)
def test_stream_processes_files_in_landing_dir(run, tiny_dir, tmp_path, job):
    for table in (*ALL_FEEDS, "instrument_edits"):
        (tmp_path / table).mkdir()
        shutil.copy(f"{tiny_dir}/{table}.parquet", tmp_path / table)
    (output_dir,) = run(
        "stream", job, "--landing", str(tmp_path), "--max-batch-bytes", "1000000"
    )
    assert Path(output_dir, "checkpoint", "commits", "0").exists()

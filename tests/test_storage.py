import csv
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from bondrecon.storage.archive import ReportArchive
from bondrecon.storage.formats import FORMATS
from bondrecon.storage.revisions import RevisionStore
from bondrecon.storage.scratch import materialize, get_shared_dir
from bondrecon.storage.table import BucketedTable, Table
from tests.support import RUN_DATE, collect_column, get_file_mtimes, collect_row_counts

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 6, day) for day in (24, 25, 26))


def with_failing_column(df):
    """Replace the first column of ``df`` with an expression that raises when a task evaluates it."""
    name, dtype = df.dtypes[0]
    return df.withColumn(name, raise_error("disk full").cast(dtype))


def make_dated_df(spark, *rows):
    return spark.createDataFrame(list(rows), "value int, day date")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3), load=1)
    with pytest.raises(Exception, match="disk full"):
        table.replace(with_failing_column(table.read()), load=2)
    assert sorted(collect_column(table.read(), "id")) == [0, 1, 2]
    assert table.last_load() == 1


def test_append_is_idempotent_per_load_id(spark, tmp_path):
    for load_id in (0, 1, 1, 0, 2):
        Table(spark, str(tmp_path)).append(
            spark.range(load_id, load_id + 1), load=load_id
        )
    assert sorted(collect_column(Table(spark, str(tmp_path)).read(), "id")) == [0, 1, 2]


@pytest.mark.parametrize("layout", [(Table,), (Table, "day"), (BucketedTable, ["day"])])
def test_append_compacts_files_and_preserves_rows(spark, tmp_path, monkeypatch, layout):
    monkeypatch.setattr("bondrecon.storage.table.FOLDERS_PER_COMPACTION", 2)
    table_cls, *args = layout
    table = table_cls(spark, str(tmp_path), *args)
    file_counts = []
    for load_id in range(5):
        table.append(make_dated_df(spark, (load_id // 2, MONDAY)).coalesce(1), load_id)
        file_counts.append(len(table.read().inputFiles()))

    assert file_counts == [1, 1, 2, 1, 2]
    assert collect_row_counts(table.read()) == Counter(
        (value, MONDAY) for value in (0, 0, 1, 1, 2)
    )
    assert table.last_load() == 4


def test_failed_compaction_is_retried_only_for_affected_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("bondrecon.storage.table.FOLDERS_PER_COMPACTION", 2)
    table = Table(spark, str(tmp_path), partition_by="day")
    table.append(make_dated_df(spark, (1, MONDAY), (2, TUESDAY)), load=0)
    monday_files = table.read([MONDAY]).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(table, "_scan", Mock(side_effect=OSError))
        table.append(make_dated_df(spark, (3, TUESDAY)), load=1)
    table.append(make_dated_df(spark, (3, TUESDAY)), load=1)

    assert collect_row_counts(table.read()) == Counter(
        [(1, MONDAY), (2, TUESDAY), (3, TUESDAY)]
    )
    assert len(table.read([TUESDAY]).inputFiles()) == 1
    assert table.read([MONDAY]).inputFiles() == monday_files


def test_replace_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition_by="day")
    table.replace(make_dated_df(spark, (1, MONDAY), (2, TUESDAY), (3, WEDNESDAY)))
    monday_files = table.read([MONDAY]).inputFiles()
    table.replace(make_dated_df(spark, (4, TUESDAY)), [TUESDAY, WEDNESDAY])

    assert collect_row_counts(table.read()) == Counter([(1, MONDAY), (4, TUESDAY)])
    assert table.dates() == [MONDAY, TUESDAY]
    assert table.read([MONDAY]).inputFiles() == monday_files


def test_superseded_revisions_are_listed_but_not_deleted(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    original_df = table.read()
    original_mtimes = get_file_mtimes(tmp_path)
    table.replace(spark.range(5))

    assert original_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert original_df.count() == 1
    (superseded_path,) = table.superseded()
    assert all(superseded_path in path for path in original_df.inputFiles())


def test_append_rejects_schema_mismatch(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="id:bigint"):
        table.append(make_dated_df(spark))


def test_reading_missing_table_raises_unless_schema_is_provided(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert table.read(like=make_dated_df(spark)).collect() == []
    with pytest.raises(FileNotFoundError):
        table.read()


def test_single_key_merge_rewrites_only_affected_bucket(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    def merge_batch(num_keys, load_id, num_buckets):
        table = BucketedTable(spark, str(tmp_path), ["id"], num_buckets)
        table.merge(spark.range(num_keys).withColumn("n", lit(1)), sum_by_id, load_id)
        stored_df = Table(spark, str(tmp_path)).read()
        return Counter(collect_column(stored_df, "n")), set(stored_df.inputFiles())

    _, initial_files = merge_batch(100, load_id=0, num_buckets=5)
    merge_batch(1, load_id=1, num_buckets=3)
    counts, files = merge_batch(1, load_id=1, num_buckets=3)
    assert counts == {1: 99, 2: 1}
    assert (len(files), len(files - initial_files)) == (5, 1)


def test_write_fails_if_concurrent_writer_commits_first(spark, tmp_path):
    revisions = RevisionStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError), revisions.write() as (_, slow_manifest):
        slow_manifest["writer"] = "slow"
        with revisions.write() as (_, fast_manifest):
            fast_manifest["writer"] = "fast"
    assert revisions.current() == {"writer": "fast"}


@pytest.mark.parametrize("fmt", FORMATS)
def test_rerun_overwrites_only_its_run_date_even_when_empty(spark, tmp_path, fmt):
    archive = ReportArchive(spark, str(tmp_path))
    for run_date in (MONDAY, TUESDAY):
        archive.publish(
            run_date, {"report": spark.range(2), "extra": spark.range(1)}, fmt
        )
    archive.publish(TUESDAY, {"report": spark.range(0)}, fmt)

    assert collect_row_counts(archive.history("report")) == Counter(
        [(MONDAY, 0), (MONDAY, 1)]
    )
    assert list(archive.read(TUESDAY)) == ["report"]


def test_bundle_is_published_atomically(spark, tmp_path):
    archive = ReportArchive(spark, str(tmp_path))
    archive.publish(MONDAY, {"first": spark.range(1)})
    for run_date in (MONDAY, TUESDAY):
        with pytest.raises(Exception, match="disk full"):
            archive.publish(
                run_date,
                {
                    "first": spark.range(9),
                    "second": with_failing_column(spark.range(1)),
                },
            )

    assert archive.run_dates() == [MONDAY]
    assert archive.read(MONDAY)["first"].count() == 1

    # An uncommitted bundle may have an active writer, so it is safe to delete only after a later commit.
    assert archive.superseded(MONDAY) == []
    current_path = archive.publish(MONDAY, {"first": spark.range(2)})
    assert len(archive.superseded(MONDAY)) == 2
    assert current_path not in archive.superseded(MONDAY)


@given(
    texts=st.lists(
        st.none() | st.text(' ,"\\\n\r\t#é保a\ufeff\0', max_size=6), min_size=150
    )
)
@example(texts=[None, "", '""', " ", "\r", "\r\n", "null", "\\N", "x" * 200_000])
def test_csv_strings_round_trip_with_spark_and_stdlib_readers(
    spark, tmp_path_factory, texts
):
    rows = [(text, i, text) for i, text in enumerate(texts)]
    archive = ReportArchive(spark, str(tmp_path_factory.mktemp("csv")))
    report = spark.createDataFrame(rows, "first string, n int, last string")
    bundle_path = Path(archive.publish(RUN_DATE, {"texts": report}, "csv"))
    assert collect_row_counts(archive.read(RUN_DATE)["texts"]) == Counter(rows)

    parsed_texts = {}
    for path in bundle_path.glob("texts/*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            csv.field_size_limit(1 << 20)
            parsed_texts |= {
                int(row["n"]): row["last"] for row in csv.DictReader(csv_file)
            }
    assert parsed_texts == {i: text or "" for i, text in enumerate(texts)}


def test_csv_preserves_types_and_writes_header_for_empty_report(spark, tmp_path):
    row = (
        Decimal("0.000001"),
        date(9999, 12, 31),
        datetime(2024, 6, 28, 1, 2, 3, 456789),
        True,
    )
    schema = "price decimal(18,6), day date, at timestamp_ntz, flag boolean"
    typed_df = spark.createDataFrame([row, (None,) * 4], schema)
    archive = ReportArchive(spark, str(tmp_path))
    bundle_path = Path(
        archive.publish(
            RUN_DATE, {"typed": typed_df, "empty": typed_df.limit(0)}, "csv"
        )
    )

    assert collect_row_counts(archive.read(RUN_DATE)["typed"]) == collect_row_counts(
        typed_df
    )
    assert [path.read_text() for path in bundle_path.glob("empty/*.csv")] == [
        "price,day,at,flag\n"
    ]


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    configured_session = make_cluster_session("hdfs:///shared")
    get_shared_dir(configured_session)
    configured_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session(""))

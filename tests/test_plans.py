"""Tests for physical plan properties that results and timings on small data cannot reveal."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_sub,
    floor,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from bondrecon.catalog import TOPICS, get_topic_queries
from bondrecon.operators import skew
from bondrecon.operators.skew import skew_join
from bondrecon.operators.snapshots import get_latest_snapshot
from bondrecon.plans.weekly.changes import compute_weekly_change_history
from bondrecon.sources.folder import read_table
from tests.support import RUN_DATE, collect_row_counts

REPORTS = {
    name: query
    for topic in TOPICS
    if topic.startswith("plans.")
    for name, query in get_topic_queries(topic).items()
}
PYTHON_TEXT_WRAP_REPORTS = {"wrapped_bond_labels", "price_change_series"}
CALENDAR_BROADCAST_REPORTS = {
    "snapshot_gaps",
    "top_price_movers",
    "market_price_index",
    "approx_price_quantiles",
    "book_value_at_risk",
    "weekly_report_restatements",
}


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables: no auto-broadcast, default skew handling."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cartesian_joins_and_large_broadcasts(
    large, tiny_dir, plan_of, name
):
    plan = plan_of(REPORTS[name](large, tiny_dir))
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    assert ("BroadcastExchange" in plan) == (name in CALENDAR_BROADCAST_REPORTS)
    assert ("Python" in plan) == (name in PYTHON_TEXT_WRAP_REPORTS)


@pytest.mark.parametrize(
    ("name", "shuffles", "scans"),
    [
        ("active_bonds", 10, 4),
        ("principal_mismatches", 12, 5),
        ("weekly_changes", 1, 1),
        ("principal_mismatch_history", 10, 4),
    ],
)
def test_no_redundant_shuffles_or_scans(
    large, tiny_dir, plan_of, name, shuffles, scans
):
    plan = plan_of(REPORTS[name](large, tiny_dir))
    assert (plan.count("Exchange "), plan.count("FileScan ")) == (shuffles, scans)


def test_weekly_changes_pushes_down_date_filter(large, tiny_dir, plan_of):
    plan = plan_of(REPORTS["weekly_changes"](large, tiny_dir))
    assert "In(indication_date, [2024-06-21,2024-06-28])" in plan


def make_sheets_df(df, bond_id, weeks_ago):
    return df.select(
        concat(lit("b"), bond_id).alias("cusip"),
        date_sub(lit(RUN_DATE), (7 * weeks_ago).cast("int")).alias("indication_date"),
        *(
            col("id").cast("decimal(18,6)").alias(name)
            for name in ("mid_price", "coupon")
        ),
        lit("A bond").alias("bond_name"),
    )


def test_sort_parallelism_scales_with_history_size(large, plan_of, monkeypatch):
    monkeypatch.setattr(skew, "TASK_ROWS", 1000, raising=False)
    feed_df = make_sheets_df(
        large.range(20_000), col("id") % 2000, floor(col("id") / 2000)
    )
    history_df = compute_weekly_change_history(feed_df, RUN_DATE)
    assert "SortAggregate" not in plan_of(history_df).partition("Exchange ")[2]
    partition_sizes = collect_row_counts(history_df.select(spark_partition_id()))
    assert partition_sizes.total() == 20_000
    assert max(partition_sizes.values()) < 1000


def test_skewed_cusip_is_partially_aggregated_before_shuffle(large, plan_of):
    uniform_df = make_sheets_df(large.range(20), col("id") % 10, floor(col("id") / 10))
    hot_key_df = make_sheets_df(large.range(150_000), lit(0), lit(0))
    history_df = compute_weekly_change_history(uniform_df.union(hot_key_df), RUN_DATE)
    assert "partial_max(struct" in plan_of(history_df).partition("Exchange ")[2]
    latest_week_df = history_df.filter(history_df.run_date == RUN_DATE)
    actual = latest_week_df.select("cusip_key", "prev_coupon", "curr_coupon").collect()
    assert sorted(actual) == [
        ("B0", 10, 149_999),
        *((f"B{n}", n + 10, n) for n in range(1, 10)),
    ]


def test_recent_quotes_uses_predicate_pushdown_and_partial_aggregation(
    large, tiny_dir, plan_of
):
    plan = plan_of(REPORTS["recent_quotes"](large, tiny_dir))
    assert "GreaterThanOrEqual(indication_date,2024-03-21)" in plan
    assert "partial_max" in plan
    assert "Window" not in plan


def test_mismatch_report_prunes_unused_columns(large, tiny_dir, plan_of):
    plan = plan_of(REPORTS["principal_mismatches"](large, tiny_dir))
    for unused_column in ("notes", "bond_name", "mid_price", "expected_loss_pct"):
        assert unused_column not in plan


def test_latest_snapshot_uses_partition_pruning(large, tiny_dir, tmp_path, plan_of):
    feed_df = read_table(large, tiny_dir, "quotes_bloomberg")
    feed_df.write.partitionBy("indication_date").parquet(f"{tmp_path}/feed")
    plan = plan_of(get_latest_snapshot(large.read.parquet(f"{tmp_path}/feed")))
    assert (
        "subquery"
        in plan.partition("PartitionFilters: [")[2].partition("PushedFilters")[0]
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(large, plan_of):
    key_col = when(col("id") % 3 > 0, 0).otherwise(col("id"))
    df = (
        large.range(200_000, numPartitions=8)
        .select(key_col, xxhash64("id"))
        .toDF("key", "v")
    )
    key_counts_df = df.groupBy("key").count()

    def is_skew_optimized(joined_df):
        agg_df = (
            joined_df.groupBy("key")
            .agg(F.max("v"), F.max("count").alias("n"))
            .filter("n > 1")
        )
        assert [row.n for row in agg_df.collect()] == [133_334]
        return "skew=true" in plan_of(agg_df)

    assert is_skew_optimized(skew_join(df, key_counts_df, ["key"]))
    assert not is_skew_optimized(df.join(key_counts_df, "key"))

"""Test generic operators against brute-force results, with low thresholds to cover all paths."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, groupby
from random import Random
from statistics import median

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    nullif,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from bondrecon.operators import inequality
from bondrecon.operators.counts import value_counts
from bondrecon.operators.fuzzy import find_similar_texts
from bondrecon.operators.graphs import connected_components, find_roots
from bondrecon.operators.inequality import less_than_join
from bondrecon.operators.latest import get_latest_per_key
from bondrecon.operators.medians import with_median_deviation
from bondrecon.operators.neighbours import find_nearest_neighbours
from bondrecon.operators.ranking import rank_by_recency
from bondrecon.operators.reconcile import reconcile
from bondrecon.operators.runs import collapse_runs
from bondrecon.operators.sampling import stratified_sample
from bondrecon.operators.skew import repeat_rows
from bondrecon.operators.windows import (
    SLICE_COLUMN,
    SlicedWindow,
    with_global_row_number,
    slice_by_range,
)
from bondrecon.session import setting, get_shuffle_partitions
from tests.support import collect_column, collect_row_counts

DAYS = [date(2024, 6, 1) + timedelta(days=n) for n in range(30)]


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield


def test_value_counts_are_exact_and_most_frequent_first(spark):
    df = spark.createDataFrame(
        [("a",), ("A",), ("A",), (None,), (None,), (None,)], "v string"
    )
    assert list(map(tuple, value_counts(df, "v").collect())) == [("A", 2), ("a", 1)]


def test_latest_per_key_preserves_arbitrary_columns(spark):
    rows = [
        ("a ", DAYS[1], 1, {"x": 1}),
        ("A", DAYS[1], 2, {"y": 2}),
        ("A", None, 3, None),
    ]
    schema = "cusip string, indication_date date, `px.last` int, tags map<string,int>"
    latest_df = get_latest_per_key(spark.createDataFrame(rows, schema))
    assert latest_df.columns == [
        "rank_id",
        "cusip",
        "indication_date",
        "px.last",
        "tags",
    ]
    assert list(map(tuple, latest_df.collect())) == [(1, *rows[1])]


KEYED_VALUES = st.lists(
    st.tuples(
        st.sampled_from(["A", "a ", "B", "", " ", None]), st.sampled_from([1, 2, None])
    ),
    min_size=10,
)


@given(book=KEYED_VALUES, snapshot=KEYED_VALUES)
def test_reconcile_returns_all_mismatched_pairs(spark, book, snapshot):
    expected = Counter(
        (book_key, book_value, snapshot_value)
        for book_key, book_value in book
        for snapshot_key, snapshot_value in snapshot
        if None not in (book_key, snapshot_key, book_value, snapshot_value)
        and book_key.upper().rstrip() == snapshot_key.upper().rstrip()
        and book_value != snapshot_value
    )
    left = spark.createDataFrame(book, "cusip string, ours int")
    right = spark.createDataFrame(snapshot, "cusip string, theirs int")
    assert collect_row_counts(reconcile(left, right, "ours", "theirs")) == expected


KEYED_VALUES = st.lists(
    st.tuples(st.integers(0, 1), st.integers(0, 9) | st.integers(0, 2**63 - 1)),
    min_size=20,
)


@given(lows=KEYED_VALUES, highs=KEYED_VALUES)
def test_less_than_join_emits_each_pair_once(spark, lows, highs):
    left = spark.createDataFrame(lows, "key int, low long")
    right = spark.createDataFrame(highs, "key int, high long")
    expected = [
        (key, a, b) for key, a in lows for other, b in highs if key == other and a < b
    ]
    assert collect_row_counts(
        less_than_join(left, right, ["key"], ("low", "high"))
    ) == Counter(expected)


def test_less_than_join_supports_two_conditions(spark):
    points = [
        (0, x, y) for x in (0, 1, 2, 5, 8, 2**62) for y in (0, 3, 3, 4, 2**63 - 1)
    ]
    left = spark.createDataFrame(points, "key int, a long, b long")
    joined_df = less_than_join(
        left, left.toDF("key", "c", "d"), ["key"], ("a", "c"), ("b", "d")
    )
    expected = [
        (0, a, b, c, d) for _, a, b in points for _, c, d in points if a < c and b < d
    ]
    assert collect_row_counts(joined_df) == Counter(expected)


@pytest.mark.parametrize("few_rows", [0, 5, 100])
def test_less_than_join_is_correct_for_small_and_large_groups(
    spark, monkeypatch, few_rows
):
    monkeypatch.setattr(inequality, "_FEW_ROWS", few_rows)
    values = [None, 0, 1, 1, 2, 7, 8, 2**62, 2**63 - 1]
    rows = [
        (key, value)
        for key, n in ((None, 9), (1, 9), (2, 5), (3, 6))
        for value in values[:n]
    ]
    left = spark.createDataFrame([*rows, (4, 0)], "key int, low long")
    right = spark.createDataFrame([*rows, (5, 9)], "key int, high long")
    non_null = [row for row in rows if None not in row]
    expected = [
        (key, a, b)
        for key, a in non_null
        for other, b in non_null
        if key == other and a < b
    ]
    assert collect_row_counts(
        less_than_join(left, right, ["key"], ("low", "high"))
    ) == Counter(expected)


@pytest.mark.parametrize("group_rows", [3, 40])
def test_less_than_join_does_not_broadcast_exploded_rows(spark, capsys, group_rows):
    values = explode(sequence(lit(1), lit(group_rows).cast("long"))).alias("a")
    left = spark.range(50).select("id", values).withColumn("b", col("a"))
    joined_df = less_than_join(
        left, left.toDF("id", "c", "d"), ["id"], ("a", "c"), ("b", "d")
    )
    assert len(joined_df.collect()) == 50 * group_rows * (group_rows - 1) // 2
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts = {"one": 1, "full": 10, "over": 11, "many": 1000}
    df = spark.createDataFrame(list(counts.items()), "name string, copies long")
    repeated_df = repeat_rows(df, "copies", max_rows=10).withColumn(
        "task", spark_partition_id()
    )
    assert Counter(collect_column(repeated_df, "name")) == counts
    assert len(set(collect_column(repeated_df, "task"))) == get_shuffle_partitions(
        spark
    )


def test_repeat_rows_keeps_partitions_balanced(spark):
    partitions = get_shuffle_partitions(spark)
    df = spark.range(10 * partitions, numPartitions=partitions).withColumn(
        "copies", lit(2)
    )
    partition_ids_df = repeat_rows(df, "copies").select(spark_partition_id())
    assert list(collect_row_counts(partition_ids_df).values()) == [20] * partitions


@given(values=st.lists(st.integers(0, 2), min_size=10, max_size=len(DAYS)))
def test_collapse_runs_groups_consecutive_equal_values(spark, values):
    rows = [("A", day, value) for day, value in zip(DAYS, values, strict=False)]
    df = spark.createDataFrame(rows, "key string, indication_date date, value int")
    runs_df = (
        collapse_runs(df, "key", "value").orderBy("first_date").select("value", "dates")
    )
    assert list(map(tuple, runs_df.collect())) == [
        (v, len(list(run))) for v, run in groupby(values)
    ]


@pytest.mark.parametrize("slice_width", [1, 2, 7, 1000, None])
def test_sliced_window_matches_unsliced_window(spark, many_partitions, slice_width):
    rng = Random(1)
    rows = [
        (rng.choice(["A", "A", "B", None]), i, rng.choice([1, 5, None]))
        for i in range(99)
    ]
    df = spark.createDataFrame(rows, "key string, at int, value int")
    if slice_width:
        df = df.withColumn(SLICE_COLUMN, floor(df.at / slice_width))
    else:
        df = slice_by_range(df, "key", "at")
        assert len(set(collect_column(df, SLICE_COLUMN))) > 3

    window = SlicedWindow(["key"], ["at"])
    value_col = col("value")
    df = window.running_sums(df, total=zeroifnull(value_col))
    df = window.with_next(
        window.with_previous(df, "before", value_col), "after", value_col
    )

    expected = Counter()
    for key in ("A", "B", None):
        _, positions, values = zip(*(row for row in rows if row[0] == key), strict=True)
        totals = accumulate(value or 0 for value in values)
        expected.update(
            zip(positions, totals, (None, *values), (*values[1:], None), strict=False)
        )
    assert collect_row_counts(df, "at", "total", "before", "after") == expected


def test_global_row_number_preserves_order_across_partitions_and_ties(
    spark, many_partitions
):
    df = spark.range(1000, numPartitions=6).select((col("id") % 3).alias("value"))
    numbered_df = with_global_row_number(df, "line", desc("value"))
    assert collect_column(numbered_df, "line") == list(range(1, 1001))
    assert collect_column(numbered_df, "value") == sorted(
        (n % 3 for n in range(1000)), reverse=True
    )


@pytest.mark.parametrize("max_group_rows", [3, 100])
def test_rank_by_recency_handles_skewed_keys(spark, max_group_rows):
    rng = Random(2)
    keys = ["HOT", "hot ", "HOT", None, None, "", "B"]
    rows = [
        (rng.choice(keys), rng.choice([*DAYS[:4], None]), n % 9) for n in range(500)
    ]
    df = spark.createDataFrame(rows, "cusip string, indication_date date, value int")
    ranked_rows = rank_by_recency(df, max_group_rows=max_group_rows).collect()

    assert Counter(row[1:] for row in ranked_rows) == Counter(rows)
    dates_by_key = defaultdict(list)
    for row in sorted(ranked_rows, key=lambda row: row.rank_id):
        key_dates = dates_by_key[row.cusip and row.cusip.upper().rstrip()]
        key_dates.append(row.indication_date or date.min)
        assert row.rank_id == len(key_dates)
    assert all(dates == sorted(dates, reverse=True) for dates in dates_by_key.values())


@pytest.mark.parametrize("max_group_rows", [0, 10, 1000])
def test_medians_are_exact_for_any_group_size(spark, many_partitions, max_group_rows):
    rng = Random(3)
    groups = {
        size: [Decimal(rng.randint(-size, size)) / 10**6 for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 11, 12, 200, 201)
    }
    expected = Counter()
    for key, values in groups.items():
        med = median(values)
        mad = median(abs(value - med) for value in values)
        expected.update((key, value, med, abs(value - med), mad) for value in values)

    rows = [(key, value) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "key int, value decimal(18,6)")
    deviations_df = with_median_deviation(
        df, ["key"], "value", max_group_rows=max_group_rows
    )
    assert collect_row_counts(deviations_df) == expected

    threshold = Decimal("0.000004")
    outliers_df = with_median_deviation(df, ["key"], "value", threshold, max_group_rows)
    assert collect_row_counts(outliers_df) == Counter(
        row for row in expected.elements() if row[3] > threshold
    )


def test_stratified_sample_selects_lowest_hashes_regardless_of_row_order(spark):
    df = spark.range(60_000).withColumn("stratum", nullif(col("id") % 2, lit(0)))
    sample_df = stratified_sample(df.repartition(5), "stratum", "id", one_in=7, seed=1)
    hash_ordered_df = df.filter("stratum IS NULL").orderBy(xxhash64(lit(1), "id"))
    sampled_ids = collect_column(
        sample_df.filter("stratum IS NULL").orderBy("draw_no"), "id"
    )
    assert sampled_ids == collect_column(hash_ordered_df, "id")[:4286]
    assert collect_row_counts(sample_df) != collect_row_counts(
        stratified_sample(df, "stratum", "id", one_in=7, seed=2)
    )


def test_find_roots_handles_deep_chains_and_returns_null_for_cycles(spark):
    chain = {n: n - 1 for n in range(1, 300)} | {0: None}
    cycles = {400: 400, 401: 400, 402: 403, 403: 404, 404: 402, 405: 404}
    parents = chain | cycles | {500: 999, 501: 500}
    df = spark.createDataFrame(list(parents.items()), "id long, parent long")
    expected = [(n, 0, n) for n in chain] + [(n, None, None) for n in cycles]
    expected += [(500, 500, 0), (501, 500, 1)]
    assert collect_row_counts(find_roots(df, "id", "parent")) == Counter(expected)


def test_connected_components_on_chain_star_and_cycle_graphs(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(n, 1000) for n in range(1001, 1100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *cycle, (3000, 3000), (5, None)], "a long, b long"
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(connected_components(edges_df).collect()):
        nodes_by_component[component].append(node)
    expected = [range(201), range(1000, 1100), range(2000, 2003)]
    assert sorted(nodes_by_component.values()) == [list(nodes) for nodes in expected]


def add_typos(rng, text):
    for _ in range(rng.randint(0, 3)):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", "A", "B"]) + text[pos + rng.randint(0, 1) :]
    return text


@pytest.mark.parametrize("max_block", [4, 1000])
def test_find_similar_texts_returns_pairs_within_edit_distance_two(spark, max_block):
    rng = Random(4)
    short_texts = ["".join(rng.choices("ABC", k=rng.randint(0, 20))) for _ in range(80)]
    references = {
        *short_texts,
        *(text[:5] + "SHAREDBOILERPLATE" * 6 for text in short_texts[:25]),
    }
    queries = {add_typos(rng, text) for text in sorted(references) * 2}
    expected = duckdb.execute(
        "SELECT s, k, levenshtein(s, k) AS d FROM unnest(?) a(s), unnest(?) b(k) WHERE d <= 2",
        [list(queries), list(references)],
    ).fetchall()
    dfs = (
        spark.createDataFrame(list(zip(texts)), "text string")
        for texts in (queries, references)
    )
    assert collect_row_counts(find_similar_texts(*dfs, max_block)) == Counter(expected)


@pytest.mark.parametrize("max_cell", [3, 64])
def test_neighbours_are_exact_with_clusters_ties_and_outliers(
    spark, many_partitions, max_cell
):
    rng = Random(5)

    def make_point():
        radius = rng.choice([0, 3, 3, 500, 10**5])
        return (
            rng.choice("AAAB"),
            rng.randint(-radius, radius),
            rng.randint(-radius, radius),
        )

    points = {make_point() for _ in range(150)} | {
        ("A", 10**17, -(10**17)),
        ("few", 0, 0),
        ("no", 0, 0),
    }
    candidates = [(*make_point(), n) for n in range(600)] + [
        ("few", 5, 5, 900),
        ("few", -7, 10**6, 901),
    ]
    expected = Counter()
    for group, x, y in points:
        nearest = sorted(
            (abs(x - a) + abs(y - b), n)
            for other, a, b, n in candidates
            if other == group
        )
        expected.update(
            (group, x, y, rank, n) for rank, (_, n) in enumerate(nearest[:3], 1)
        )

    schema = "group string, x long, y long"
    neighbours_df = find_nearest_neighbours(
        spark.createDataFrame(list(points), schema),
        spark.createDataFrame(candidates, f"{schema}, id long"),
        k=3,
        max_cell=max_cell,
    )
    assert collect_row_counts(neighbours_df) == expected

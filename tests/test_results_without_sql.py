"""Brute-force, full-table checks for queries with no unique result or no SQL equivalent."""

import math
import textwrap
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from statistics import median

import pyarrow.parquet as pq
import pytest

from bondrecon.plans.book.queries import audit_sample, wrapped_bond_labels
from bondrecon.plans.feeds.queries import (
    approx_quoted_bonds,
    quote_recency_ranks,
    recent_quote_log,
)
from bondrecon.plans.prices.queries import approx_price_quantiles
from bondrecon.plans.reconciliation.queries import implied_spreads
from bondrecon.plans.weekly.queries import price_change_series
from tests.support import (
    assert_tables_equal,
    expected_rows,
    expected_table,
    collect_row_counts,
)


def wrapped(rows):
    return Counter(
        (key, "<br>".join(textwrap.wrap(text, 15)), *rest) for key, text, *rest in rows
    )


def test_bond_labels_are_wrapped_for_every_instrument(spark, data_dir):
    expected = wrapped(expected_rows(data_dir, "unwrapped_bond_labels"))
    assert collect_row_counts(wrapped_bond_labels(spark, data_dir)) == expected


def test_chart_series_includes_every_price_change(spark, data_dir):
    expected = wrapped(expected_rows(data_dir, "unwrapped_price_changes"))
    assert collect_row_counts(price_change_series(spark, data_dir)) == expected


def test_recency_ranks_are_consecutive_in_descending_date_order(spark, data_dir):
    ranked_df = quote_recency_ranks(spark, data_dir)
    assert_tables_equal(
        ranked_df.drop("rank_id"), expected_table(data_dir, "sheet_rows")
    )

    histories = defaultdict(list)
    for key, rank, day in ranked_df.select(
        "cusip_key", "rank_id", "indication_date"
    ).collect():
        histories[key].append((rank, day or date.min))
    for history in histories.values():
        ranks, dates = zip(*sorted(history), strict=True)
        assert list(ranks) == list(range(1, len(history) + 1))
        assert list(dates) == sorted(dates, reverse=True)


def test_quote_log_writes_all_rows_numbered_newest_first(spark, data_dir):
    log_df = recent_quote_log(spark, data_dir)
    assert_tables_equal(
        log_df.drop("line_no"), expected_table(data_dir, "recent_sheet_rows")
    )

    rows = [
        row
        for path in sorted(log_df.inputFiles())
        for row in pq.read_table(path).to_pylist()
    ]
    assert [row["line_no"] for row in rows] == list(range(1, log_df.count() + 1))
    sort_keys = [(row["indication_date"], row["received_at"]) for row in rows]
    assert sort_keys == sorted(sort_keys, reverse=True)


def test_audit_sample_draws_two_percent_uniformly_per_peril(spark, data_dir):
    strata = expected_rows(data_dir, "audit_strata")
    sample = audit_sample(spark, data_dir).collect()
    assert {row.peril for row in sample} == {peril for peril, _ in strata}
    for peril, population in strata:
        stratum_sample = [row for row in sample if row.peril == peril]
        sample_size = math.ceil(len(population) / 50)
        assert sorted(row.draw_no for row in stratum_sample) == list(
            range(1, sample_size + 1)
        )
        assert {row.stratum_size for row in stratum_sample} == {len(population)}
        assert (
            len({row.instrument_id for row in stratum_sample} & set(population))
            == sample_size
        )
        below_median_count = sum(
            row.instrument_id < median(population) for row in stratum_sample
        )
        assert (
            abs(below_median_count - sample_size / 2)
            <= 2.5 * math.sqrt(sample_size) + 1
        )


def test_approx_bond_counts_are_within_five_percent(spark, data_dir):
    exact_counts = expected_rows(data_dir, "exact_quoted_bonds")
    rows = approx_quoted_bonds(spark, data_dir).collect()
    estimates = {(row.feed, row.month_start): row for row in rows}
    assert len(rows) == len(exact_counts)
    for feed, month, row_count, bond_count in exact_counts:
        assert estimates[feed, month].row_count == row_count
        assert estimates[feed, month].approx_bonds == pytest.approx(
            bond_count, rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    prices_by_date = dict(expected_rows(data_dir, "sorted_sheet_prices"))
    rows = approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row.indication_date for row in rows) == sorted(prices_by_date)
    for day, count, *estimates in rows:
        prices = prices_by_date[day]
        assert count == len(prices)
        assert estimates == sorted(estimates)
        for probability, estimate in zip(
            (0.01, 0.05, 0.5, 0.95), estimates, strict=True
        ):
            assert estimate in prices
            assert bisect_left(prices, estimate) <= (probability + 0.002) * count + 1
            assert bisect_right(prices, estimate) >= (probability - 0.002) * count - 1


def test_implied_spreads_reprice_every_bond(spark, data_dir):
    spreads_df = implied_spreads(spark, data_dir)
    expected_inputs = expected_table(data_dir, "implied_spread_inputs")
    assert_tables_equal(spreads_df.drop("implied_spread_pct"), expected_inputs)
    for _, spread, price, years, implied_spread_pct in spreads_df.collect():
        rate = implied_spread_pct / 100
        present_value = float(spread) * -math.expm1(
            -rate * years
        ) / rate + 100 * math.exp(-rate * years)
        assert present_value == pytest.approx(float(price), rel=1e-10)

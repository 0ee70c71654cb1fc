"""Tests for the valuation and bond identity reports, using hand-calculated expected values."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest

from bondrecon.jobs.terms_correction import correct_terms
from bondrecon.plans.feeds.history import resolve_bond_identities
from bondrecon.plans.feeds.recency import lapsed_quotes
from bondrecon.plans.prices.market import approx_price_quantiles
from bondrecon.plans.reconciliation.coverage import find_superseded_cusips
from bondrecon.plans.reconciliation.risk import value_at_risk
from bondrecon.plans.reconciliation.valuation import compute_catastrophe_losses
from bondrecon.plans.weekly.attribution import compute_value_attribution
from bondrecon.plans.weekly.restatements import find_report_restatements
from tests.support import RUN_DATE, make_book, make_df_from_tuples, collect_row_counts

MILLION = 1_000_000


def make_book_from_cusips(spark, *cusips):
    """Build a book with one bond of principal 100 per CUSIP, using the CUSIP as its peril."""
    return make_book(
        spark, *(("instruments", {"cusip": cusip, "peril": cusip}) for cusip in cusips)
    )


def make_weekly_sheets(spark, columns, histories):
    """Build weekly quotes ending on the run date from each bond's history, skipping None entries."""
    rows = [
        (
            cusip,
            RUN_DATE - timedelta(weeks=weeks_ago),
            *(quote if type(quote) is tuple else [quote]),
        )
        for cusip, history in histories.items()
        for weeks_ago, quote in enumerate(reversed(history))
        if quote is not None
    ]
    return make_df_from_tuples(
        spark, "quotes_swissre", f"cusip indication_date {columns}", *rows
    )


def test_price_and_notional_effects_ignore_scale_errors_and_duplicate_bookings(spark):
    full, reduced = 100 * MILLION, 60 * MILLION
    # CUSIP -> (price and notional history, expected attribution), where the attribution is
    # (price effect, notional effect, data errors) in millions.
    cases = {
        "CLEAN": ([(100, full), (95, reduced)], (-5, -38, 0)),
        "TWICE": ([(100, full), (95, reduced)], (-5, -38, 0)),
        "HIGH NOW": ([(100, full), (950, reduced)], (-5, -38, 513)),
        "LOW NOW": ([(100, full), ("9.5", reduced)], (-5, -38, -51.3)),
        "HIGH BEFORE": ([(1000, full), (95, reduced)], (-5, -38, -900)),
        "LOW BEFORE": ([(10, full), (95, reduced)], (-5, -38, 90)),
        "MILLIONS NOW": ([(100, full), (95, 60)], (-5, -38, -56.999943)),
        "MILLIONS BEFORE": ([(100, 100), (95, reduced)], (-5, -38, 99.9999)),
        "CRASH": ([(100, full), (25, 0)], (-75, -25, 0)),
        "CRASH AND SLIP": ([(100, full), (500, full)], (-50, 0, 450)),
        "DISTRESSED": ([(8, full), (8, full), (90, full)], (1, 0, 81)),
        "FELL EARLIER": ([*[(100, full)] * 3, (10, full), (11, full)], (1, 0, 0)),
        "JOINED": ([(100, full)], (0, 0, 0)),
        "DROPPED": ([(100, full), None], (0, 0, 0)),
    }
    histories = {cusip: history for cusip, (history, _) in cases.items()}
    quotes_df = make_weekly_sheets(spark, "mid_price notional_outstanding", histories)
    attribution_rows = compute_value_attribution(
        make_book_from_cusips(spark, *cases, "TWICE"), quotes_df, RUN_DATE
    ).collect()
    assert len(attribution_rows) == len(cases)
    for row in attribution_rows:
        effects = [
            row[column] / MILLION
            for column in ("price_effect", "notional_effect", "data_errors")
        ]
        assert effects == pytest.approx(cases[row.peril][1]), row.peril
        assert sum(row[1:-1]) == pytest.approx(row.closing_value, abs=1e-3)


def test_only_sustained_price_drops_are_confirmed_losses(spark):
    # CUSIP -> (closing prices, expected (confirmed, unconfirmed) loss on a principal of 100).
    cases = {
        "LASTING": ([100, 100, 50, 50], (50, 0)),
        "TWICE": ([100, 100, 50, 50], (50, 0)),
        "FIRST HIGH": ([1000, 100, 50, 50], (50, 0)),
        "FIRST LOW": ([10, 100, 50, 50], (50, 0)),
        "LAST HIGH": ([100, 100, 50, 500], (50, 0)),
        "NEWEST": ([100, 100, 100, 10], (0, 90)),
        "OPENING SLIP": ([1000, 100, 100, 100], None),
        "INNER SLIPS": ([100, 100, 10, 100, 1000, 100, 100], None),
        "TEN PERCENT": ([100, 100, 90, 90], None),
    }
    quotes_df = make_weekly_sheets(
        spark, "mid_price", {cusip: prices for cusip, (prices, _) in cases.items()}
    )
    losses_df = compute_catastrophe_losses(
        make_book_from_cusips(spark, *cases, "TWICE"), quotes_df
    )
    assert set(
        collect_row_counts(
            losses_df, "peril", "value_lost", "unconfirmed_loss"
        ).elements()
    ) == {
        (cusip, *expected_losses)
        for cusip, (_, expected_losses) in cases.items()
        if expected_losses
    }


def test_cusip_is_superseded_only_if_bond_is_still_quoted_under_another_cusip(spark):
    name_histories = {
        "OAK000001": ["Oak Re", None, None],
        "OAK000002": ["Oak Re", None],
        "OAK000003": ["Oak Re"],
        "ELM000001": ["Elm Re", None],
        "ASH000001": ["Ash Re", "Ash Re"],
    }
    quotes_df = make_weekly_sheets(spark, "bond_name", name_histories)
    identities_df = resolve_bond_identities({"quotes_swissre": quotes_df})
    book = make_book_from_cusips(spark, "OAK000001", "ELM000001", "ASH000001")
    assert find_superseded_cusips(book, quotes_df, identities_df).collect() == [
        (0, "OAK000001", "OAK000003", 1)
    ]


def test_quote_lapses_at_100_days_unless_newer_quote_exists(spark):
    quotes = [
        ("A", 100, 91),
        ("a ", 150, 92),
        ("B", 99, 93),
        ("C", 200, 94),
        ("C", 1, 95),
    ]
    rows = [
        (cusip, RUN_DATE - timedelta(days=age_days), price)
        for cusip, age_days, price in quotes
    ]
    quotes_df = make_df_from_tuples(
        spark, "quotes_ak", "cusip indication_date mid_price", *rows
    )
    lapsed_df = lapsed_quotes({"quotes_ak": quotes_df}, RUN_DATE)
    assert lapsed_df.select("cusip_key", "age_days", "mid_price").collect() == [
        ("A", 100, 91)
    ]


def test_quantiles_distinguish_prices_beyond_double_precision(spark):
    prices = [
        Decimal("123456789012.345600") + Decimal(step) / MILLION for step in range(1000)
    ]
    quotes = [(RUN_DATE, price) for price in prices]
    quotes_df = make_df_from_tuples(
        spark, "quotes_swissre", "indication_date mid_price", *quotes
    )
    _, count, *quantiles = approx_price_quantiles(quotes_df).first()
    assert count == 1000
    assert [prices.index(price) for price in quantiles] == pytest.approx(
        [9, 49, 499, 949], abs=3
    )


def test_value_at_risk_is_second_worst_loss_in_22_weeks_and_ignores_scale_error(spark):
    closing_prices = {
        "WIND": [*[100] * 5, 10, *[100] * 5, *[70] * 6, *[60] * 6],
        "QUAKE": [90, 95, 99, 99],
    }
    risk_df = value_at_risk(
        make_book_from_cusips(spark, *closing_prices),
        make_weekly_sheets(spark, "mid_price", closing_prices),
    )
    assert set(risk_df.collect()) == {
        ("peril", "WIND", 1, 10, 20),
        ("peril", "QUAKE", 1, 0, 0),
        ("total", None, 2, 10, 20),
    }


def test_late_arriving_quotes_restate_expiry_and_price_change(spark):
    quotes = [
        *(
            (cusip, "2024-06-21", "2024-06-21", 100)
            for cusip in ("LATE", "FIXED", "ON TIME")
        ),
        ("LATE", "2024-06-28", "2024-06-29 00:00", 100),
        ("FIXED", "2024-06-28", "2024-06-28 09:00", 9),
        ("FIXED", "2024-06-28", "2024-07-01 09:00", 90),
        ("ON TIME", "2024-06-28", "2024-06-28 23:59", 50),
    ]
    quotes_df = make_df_from_tuples(
        spark, "quotes_swissre", "cusip indication_date received_at mid_price", *quotes
    )
    assert set(find_report_restatements(quotes_df, RUN_DATE).collect()) == {
        (RUN_DATE, "LATE", "Expired", None, None, None),
        (RUN_DATE, "FIXED", "Price Changed", "Price Changed", -91, -10),
    }


def test_terms_correction_requires_two_matching_snapshots_and_is_applied_once(spark):
    notionals = {"CONFIRMED": [100, 60, 60], "ONCE": [100, 60], "GAP": [60, None, 60]}
    book = make_book_from_cusips(spark, *notionals)
    quotes_df = make_weekly_sheets(spark, "notional_outstanding", notionals)
    empty_spreads_df = make_df_from_tuples(spark, "quotes_bloomberg", "")
    principal_columns = ["principal_amount", "old_principal_amount"]
    first_run_df = correct_terms(book, quotes_df, empty_spreads_df)
    second_run_df = correct_terms(
        replace(book, terms=first_run_df), quotes_df, empty_spreads_df
    )
    assert collect_row_counts(first_run_df, *principal_columns) == {
        (60, 100): 1,
        (100, None): 2,
    }
    assert collect_row_counts(second_run_df, *principal_columns) == {
        (60, None): 1,
        (100, None): 2,
    }

"""Test the business rules of the three scheduled reports with hand-written cases."""

from collections import Counter
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bondrecon.functions.dates import is_recent
from bondrecon.operators.latest import get_latest_per_key
from bondrecon.plans.book import queries as book_queries
from bondrecon.plans.book.active import active_bonds, missing_cusip
from bondrecon.plans.book.checks import get_exclusion_reasons
from bondrecon.plans.book.rules import BookRules
from bondrecon.plans.feeds.recency import recent_quotes
from bondrecon.plans.reconciliation.causes import classify_mismatches
from bondrecon.plans.reconciliation.mismatches import PRINCIPAL_CHECK, find_mismatches
from bondrecon.plans.weekly.changes import (
    count_changes_by_status,
    compute_weekly_change_history,
    weekly_changes,
)
from bondrecon.sources.folder import read_table
from tests.support import (
    RUN_DATE,
    make_book,
    collect_column,
    make_df_from_tuples,
    collect_row_counts,
)

THIS_WEEK = "2024-06-28"
LAST_WEEK = "2024-06-21"
NEXT_WEEK = "2024-07-05"

# Each case modifies a valid bond without a CUSIP:
# (table, overrides, expected exclusion reason, expected in the missing-CUSIP report).
BOOK_CASES = [
    ("instruments", {}, "active", True),
    ("instruments", {"cusip": ""}, "active", False),
    ("instruments", {"status": "On Hold"}, "active", True),
    ("instruments", {"status": "BOUND "}, "active", True),
    ("instruments", {"status": "Declined"}, "status", True),
    ("instruments", {"security_type": "Reinsurance"}, "security_type", False),
    ("instruments", {"instrument_name": "Demo Re"}, "active", True),
    ("instruments", {"instrument_name": "TEST Re"}, "instrument_name", False),
    ("instruments", {"instrument_name": None}, "instrument_name", False),
    ("instruments", {"instrument_deleted": True}, "deleted", False),
    ("instruments", {"instrument_deleted": None}, "deleted", False),
    ("instruments", {"sponsor_id": None}, "no_sponsor", True),
    ("sponsors", {"sponsor_name": "Demo Mutual"}, "sponsor_name", True),
    ("sponsors", {"sponsor_name": "Greatest Mutual"}, "sponsor_name", True),
    ("sponsors", {"sponsor_deleted": True}, "sponsor_deleted", True),
    ("terms", {"inuring_seq": "01"}, "no_first_layer", True),
    ("terms", {"expiration_date": "2000-01-01"}, "active", True),
    ("analyses", {"analysis_id": 999}, "no_default_analysis", True),
    ("analyses", {"instrument_id": 999}, "no_default_analysis", True),
    ("analyses", {"is_default": False}, "no_default_analysis", True),
    ("analyses", {"analysis_type": 11}, "no_default_analysis", True),
    ("analyses", {"vendor": "OTHER"}, "no_default_analysis", True),
]


def test_book_exclusion_rules(spark):
    book = make_book(spark, *BOOK_CASES)
    cases = list(enumerate(BOOK_CASES))
    reasons = dict(
        get_exclusion_reasons(book).select("instrument_id", "reason").collect()
    )
    assert reasons == {i: reason for i, (_, _, reason, _) in cases}

    active_ids = collect_column(active_bonds(book.counted_rows()), "instrument_id")
    assert sorted(active_ids) == [
        i for i, (_, _, reason, _) in cases if reason == "active"
    ]

    missing_cusip_ids = collect_column(missing_cusip(book.instruments), "instrument_id")
    assert sorted(missing_cusip_ids) == [
        i for i, (*_, is_reported) in cases if is_reported
    ]


def test_duplicate_terms_and_analyses_fan_out_book_rows(spark):
    book = make_book(spark, ("terms", {}))
    analyses = book.analyses.union(book.analyses).union(book.analyses)
    book_with_duplicates = replace(
        book, terms=book.terms.union(book.terms), analyses=analyses
    )
    assert active_bonds(book_with_duplicates.counted_rows()).count() == 6


def test_custom_rules_match_vendor_case_sensitively(spark):
    book = make_book(
        spark, *(("analyses", {"vendor": name}) for name in ("AIR", "Other", "OTHER"))
    )
    case_sensitive_book = replace(
        book, rules=BookRules(vendor="Other", case_sensitive=True)
    )
    assert collect_column(case_sensitive_book.bonds(), "instrument_id") == [1]


def test_reports_use_documented_sort_order(spark, awkward_dir):
    dates = collect_column(
        book_queries.active_bonds(spark, awkward_dir), "inception_date"
    )
    assert dates[0] is None
    assert dates == sorted(dates, key=lambda day: day or date.min)

    counts = book_queries.code_value_counts(spark, awkward_dir).collect()
    assert counts == sorted(counts, key=lambda row: (row.column_name, -row.row_count))


@pytest.mark.parametrize(
    ("quotes", "expected"),
    [
        pytest.param(
            [("A", THIS_WEEK, 100), ("A", LAST_WEEK, 90)], 0, id="differed earlier"
        ),
        pytest.param([("A", THIS_WEEK, "100.0001")], 1, id="tiny difference"),
        pytest.param([("A", THIS_WEEK, None)], 0, id="no value"),
        pytest.param(
            [("A", LAST_WEEK, 90), ("B", THIS_WEEK, 90)], 0, id="off the latest sheet"
        ),
        pytest.param([("A", THIS_WEEK, 90)] * 2, 2, id="repeated quote"),
        pytest.param([("a ", THIS_WEEK, 90)], 1, id="other spelling"),
        pytest.param(
            [("A", THIS_WEEK, 100), ("A", NEXT_WEEK, 90)], 1, id="future sheet"
        ),
    ],
)
def test_mismatches_with_a_booked_principal_of_100(spark, quotes, expected):
    book = make_book(spark, ("instruments", {"cusip": "A"}))
    feed = make_df_from_tuples(
        spark, "quotes_swissre", "cusip indication_date notional_outstanding", *quotes
    )
    assert (
        find_mismatches(book.counted_rows(), feed, PRINCIPAL_CHECK).count() == expected
    )


def test_classifies_each_mismatch_cause(spark):
    histories = {
        "conflicting_quotes": [(THIS_WEEK, 100), (THIS_WEEK, 90)],
        "precision": [(THIS_WEEK, "100.01")],
        "units": [(THIS_WEEK, 100_000)],
        "stale_book": [(LAST_WEEK, 100), (THIS_WEEK, 60)],
        "unexplained": [(THIS_WEEK, 60)],
    }
    book = make_book(spark, *(("instruments", {"cusip": cause}) for cause in histories))
    quotes = [
        (cause, *quote) for cause, history in histories.items() for quote in history
    ]
    feed = make_df_from_tuples(
        spark, "quotes_swissre", "cusip indication_date notional_outstanding", *quotes
    )
    mismatches = classify_mismatches(
        book.counted_rows(), feed, PRINCIPAL_CHECK
    ).orderBy("instrument_id")
    assert collect_column(mismatches, "cause") == list(histories)


@pytest.mark.parametrize(
    ("quotes", "expected"),
    [
        pytest.param(
            [("A", "2024-06-01"), ("A", LAST_WEEK), ("B", THIS_WEEK)],
            [2, 1],
            id="order",
        ),
        pytest.param(
            [("A", "2024-03-21"), ("B", "2024-03-20")], [0], id="99 and 100 days"
        ),
        pytest.param([("A", NEXT_WEEK), ("A", THIS_WEEK)], [0], id="future date"),
        pytest.param([("A", THIS_WEEK), ("A", THIS_WEEK)], [1], id="tie"),
        pytest.param(
            [(None, THIS_WEEK), (None, LAST_WEEK), (" ", LAST_WEEK)],
            [0, 2],
            id="no key",
        ),
        pytest.param([("A", None), ("A", LAST_WEEK), ("B", None)], [1], id="no date"),
    ],
)
def test_recent_quotes_selects_latest_per_key_within_lookback(spark, quotes, expected):
    indexed_quotes = [(*quote, i) for i, quote in enumerate(quotes)]
    feed = make_df_from_tuples(
        spark, "quotes_ak", "cusip indication_date mid_price", *indexed_quotes
    )
    assert collect_column(recent_quotes(feed, RUN_DATE), "mid_price") == expected


@given(
    quotes=st.lists(
        st.tuples(
            st.sampled_from(["A", "a ", "B", "C", "", None]),
            st.none() | st.dates(date(2024, 3, 18), date(2024, 3, 22)),
            st.none() | st.integers(1, 2),
        ),
        min_size=8,
    )
)
def test_recent_quotes_are_independent_of_row_order_and_filter_order(spark, quotes):
    original_df, reversed_df = (
        make_df_from_tuples(
            spark, "quotes_ak", "cusip indication_date mid_price", *rows
        )
        for rows in (quotes, quotes[::-1])
    )
    post_filtered_df = get_latest_per_key(reversed_df).filter(
        is_recent("indication_date", RUN_DATE)
    )
    assert collect_row_counts(
        recent_quotes(original_df, RUN_DATE)
    ) == collect_row_counts(post_filtered_df)


# Last week's (price, coupon), this week's (price, coupon), and the expected status.
WEEKLY_CASES = [
    (None, (100, 5), "New"),
    (None, (None, None), "New"),
    ((100, 5), None, "Expired"),
    ((100, 5), (100, 5), None),
    ((100, 5), (103, 5), None),
    ((100, 5), ("103.01", 5), "Price Changed"),
    ((50, 5), (48, 5), "Price Changed"),
    ((0, 5), (1, 5), "Price Changed"),
    ((100, None), (90, 5), "Price Changed"),
    ((100, 5), (100, "5.5"), "Coupon Changed"),
    ((100, 5), (90, "5.5"), "Coupon Changed"),
    ((None, 5), (90, 6), "Coupon Changed"),
    ((100, 5), (None, None), None),
]


@pytest.fixture
def two_sheets(spark):
    quotes = [
        (i, day, *values)
        for i, case in enumerate(WEEKLY_CASES)
        for day, values in zip((LAST_WEEK, THIS_WEEK), case[:2], strict=True)
        if values
    ]
    return make_df_from_tuples(
        spark, "quotes_swissre", "cusip indication_date mid_price coupon", *quotes
    )


def test_weekly_changes_assigns_expected_statuses(two_sheets):
    changes = weekly_changes(two_sheets, RUN_DATE)
    expected = {str(i): status for i, (*_, status) in enumerate(WEEKLY_CASES) if status}
    assert dict(changes.select("cusip_key", "status").collect()) == expected
    assert tuple(count_changes_by_status(changes).first()) == (3, 4, 2, 1)


def test_lower_tolerance_detects_more_price_changes(two_sheets):
    changes = weekly_changes(two_sheets, RUN_DATE, tolerance=Decimal("0.02"))
    assert count_changes_by_status(changes).first().price_changed == 5


def test_week_without_price_sheet_has_no_changes(two_sheets):
    changes = weekly_changes(two_sheets, RUN_DATE + timedelta(weeks=1))
    assert tuple(count_changes_by_status(changes).first()) == (0, 0, 0, 0)


def test_all_bonds_on_first_price_sheet_are_new(two_sheets):
    changes = weekly_changes(two_sheets, RUN_DATE - timedelta(weeks=1))
    assert Counter(collect_column(changes, "status")) == {"New": 11}


@pytest.mark.parametrize(
    "run_date", [date(2024, 5, 31), date(2024, 5, 24), date(2024, 3, 22)]
)
def test_backfill_matches_single_week_run(spark, awkward_dir, run_date):
    feed = read_table(spark, awkward_dir, "quotes_swissre")
    history = compute_weekly_change_history(feed, RUN_DATE)
    backfilled_df = history.filter(history.run_date == run_date).drop("run_date")
    assert collect_row_counts(backfilled_df) == collect_row_counts(
        weekly_changes(feed, run_date)
    )

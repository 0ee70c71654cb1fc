import math
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import array, array_compact, col

from bondrecon.functions.cusip import validate_cusip
from bondrecon.functions.dates import (
    age_in_days,
    hour_start,
    is_recent,
    epoch_minutes,
    resolve_run_date,
)
from bondrecon.functions.labels import bond_label, wrap_label
from bondrecon.functions.prices import array_median, has_moved, implied_spread_pct
from bondrecon.functions.text import contains_none, is_one_of, normalize_name
from bondrecon.session import setting
from tests.support import RUN_DATE


@pytest.fixture
def assert_maps(spark):
    """Check an expression against a dictionary of input -> expected value."""

    def check(schema, expression, cases):
        inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
        results = spark.createDataFrame(inputs, schema).select(expression).collect()
        assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases

    return check


def test_is_one_of_ignores_only_case_and_trailing_spaces(assert_maps):
    cases = {
        "bound  ": True,
        " Bound": False,
        "Bound\t": False,
        "Boünd": False,
        None: None,
    }
    assert_maps("code string", is_one_of("code", ["Bound"]), cases)


def test_is_one_of_requires_exact_match_when_case_sensitive(assert_maps):
    cases = {"Bound": True, "bound": False, "Bound ": False}
    assert_maps("code string", is_one_of("code", ["Bound"], case_sensitive=True), cases)


def test_contains_none_matches_literal_substrings(assert_maps):
    cases = {"Oak": True, "GREATEST": False, "5% Re": False, "5 Re": True, None: False}
    assert_maps("name string", contains_none("name", ["test", "5%"]), cases)


def test_normalize_name_strips_non_ascii_before_uppercasing(assert_maps):
    cases = {"Côte Re, 2024-1": "CTERE20241", "Straße": "STRAE", " - ": "", None: None}
    assert_maps("name string", normalize_name("name"), cases)


def test_validate_cusip_returns_validation_status(assert_maps):
    # These CUSIPs are synthetic, with check digits calculated by hand.
    cases = {
        "123456782": "valid",
        "AB12CD348": "valid",
        "12345*@#7": "valid",
        "123456783": "bad_check_digit",
        "12345678A": "bad_check_digit",
        "1234567É2": "bad_character",
        "12345678\n": "bad_character",
        "12345678": "bad_length",
        "": "blank",
        None: "missing",
    }
    assert_maps("key string", validate_cusip(col("key")), cases)


def test_age_in_days_counts_calendar_days(assert_maps):
    cases = {datetime(2024, 6, 27, 23, 59): 1, datetime(2024, 6, 29): -1, None: None}
    assert_maps("at timestamp_ntz", age_in_days("at", RUN_DATE), cases)


def test_is_recent_requires_age_under_100_calendar_days(assert_maps):
    cases = {
        datetime(2024, 3, 21): True,
        datetime(2024, 3, 20, 23, 59): False,
        datetime(2025, 1, 1): True,
        None: None,
    }
    assert_maps("at timestamp_ntz", is_recent("at", RUN_DATE), cases)


def test_run_date_defaults_to_today():
    assert resolve_run_date(RUN_DATE) == RUN_DATE
    assert date.today() <= resolve_run_date() <= date.today()


def test_time_bucketing_ignores_session_dst_transitions(spark, assert_maps):
    dst_gap = datetime(2024, 3, 10, 2, 30, 0, 123456)
    dst_overlap = datetime(2023, 11, 5, 1, 30)
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        hour_cases = {
            dst_gap: datetime(2024, 3, 10, 2),
            dst_overlap: datetime(2023, 11, 5, 1),
        }
        assert_maps("at timestamp_ntz", hour_start("at"), hour_cases)
        minute_cases = {
            dst_gap: 1710037800 // 60,
            datetime(1969, 12, 31, 23, 59, 1): -1,
        }
        assert_maps("at timestamp_ntz", epoch_minutes("at"), minute_cases)


def test_has_moved_requires_change_above_three_percent(assert_maps):
    raw_cases = {
        ("103", "100"): False,
        ("103.000001", "100"): True,
        ("97", "100"): False,
        ("-102", "-100"): False,
        ("0.000001", "0"): True,
    }
    cases = {
        tuple(map(Decimal, prices)): expected for prices, expected in raw_cases.items()
    }
    assert_maps("now decimal(18,6), was decimal(18,6)", has_moved("now", "was"), cases)


def test_array_median(assert_maps):
    cases = {
        (None, None, None): None,
        (4, None, None): 4,
        (4, 1, None): 2.5,
        (9, 1, 2): 2,
    }
    values = array_compact(array("a", "b", "c"))
    assert_maps("a int, b int, c int", array_median(values), cases)


def test_labels_wrap_at_spaces_and_hyphens_and_inside_long_words(assert_maps):
    cases = {
        ("Oak Re", "New"): "Oak Re     New",
        (
            "Harbor Re 2024-1 Class A",
            "Expired",
        ): "Harbor Re<br>2024-1 Class A<br>Expired",
        ("Alpha North-Atlantic Re", "New"): "Alpha North-<br>Atlantic Re<br>New",
        (
            "Re Intercontinentalwind",
            "Expired",
        ): "Re Intercontine<br>ntalwind<br>Expired",
        ("Oak\tRe\nII", None): "Oak     Re II",
        (None, "New"): "New",
        (None, None): "",
    }
    assert_maps(
        "name string, status string", wrap_label(bond_label("name", "status")), cases
    )


def test_implied_spread_converges_for_extreme_inputs(spark):
    magnitudes = [1e-6, 0.5, 5.0, 99.0, 100.0, 105.0, 1e3, 1e12]
    bonds = product(magnitudes, magnitudes, [1 / 365, 1.0, 8000.0])
    df = spark.createDataFrame(list(bonds), "price double, spread double, years double")
    result_df = df.withColumn("pct", implied_spread_pct(df.price, df.spread, df.years))
    for price, spread, years, pct in result_df.collect():
        exponent = pct / 100 * years
        annuity = -math.expm1(-exponent) / exponent if exponent else 1
        assert spread * years * annuity + 100 * math.exp(-exponent) == pytest.approx(
            price, 1e-10
        )

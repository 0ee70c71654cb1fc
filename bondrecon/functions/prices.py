"""Price arithmetic. Prices are exact decimals, in points per 100 of principal."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    expm1,
    get,
    lit,
    log,
    sequence,
    shiftright,
    sort_array,
    when,
)

from bondrecon.defaults import PRICE_TOLERANCE

PAR = 100

# Enough iterations to converge for the most extreme price, spread and term the column types allow.
_NEWTON_STEPS = 32
# Below this exponent the closed-form annuity loses precision, so its Taylor series is used.
_NEAR_ZERO = 1e-5


def price_change(current: str, previous: str) -> Column:
    """Return the signed change in points (not percent), or null if either price is null."""
    return (col(current) - col(previous)).alias("price_change")


def has_moved(
    current: str, previous: str, tolerance: Decimal = PRICE_TOLERANCE
) -> Column:
    """Check whether the change relative to the previous price exceeds ``tolerance``.

    Multiplying instead of dividing keeps the threshold exact and flags any change from zero.
    """
    return F.abs(col(current) - col(previous)) > F.abs(previous) * lit(tolerance)


def is_two_sided() -> Column:
    """Check whether a quote has a positive ``bid_price`` and an ``ask_price`` at or above it."""
    return (col("bid_price") > 0) & (col("bid_price") <= col("ask_price"))


def mid_price() -> Column:
    """Return the exact mean of ``bid_price`` and ``ask_price``."""
    return (col("bid_price") + col("ask_price")) * lit(Decimal("0.5"))


def array_median(values: Column) -> Column:
    """Return the median of a small array of non-null values, or null if it is empty."""
    sorted_values = sort_array(values)
    size = F.size(values)
    lower, upper = (get(sorted_values, shiftright(end, 1)) for end in (size - 1, size))
    return (lower + upper) / 2


def implied_spread_pct(price: Column, spread_pct: Column, years: Column) -> Column:
    """Solve for the annual rate, in percent, that discounts the remaining cash flows to ``price``.

    The bond pays ``spread_pct`` continuously for ``years`` and redeems at par. All three arguments
    must be positive doubles. The log of the present value is convex and decreasing in rate times
    years, so Newton's method on the log converges from any initial guess.
    """
    total_coupons = spread_pct * years

    def newton_step(exponent: Column, _: Column) -> Column:
        near_zero = F.abs(exponent) < _NEAR_ZERO
        discount = exp(-exponent)
        annuity = when(near_zero, 1 - exponent / 2 + exponent * exponent / 6).otherwise(
            -expm1(-exponent) / exponent
        )
        neg_annuity_derivative = when(near_zero, 0.5).otherwise(
            (annuity - discount) / exponent
        )
        present_value = total_coupons * annuity + PAR * discount
        neg_pv_derivative = total_coupons * neg_annuity_derivative + PAR * discount
        return exponent + log(present_value / price) * present_value / neg_pv_derivative

    zero_coupon_guess = log(PAR / price)
    steps = sequence(lit(1), lit(_NEWTON_STEPS))
    return aggregate(steps, zero_coupon_guess, newton_step) / years * 100

"""Correct common decimal-shift and unit errors in the feeds. Results are doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    floor,
    greatest,
    ifnull,
    lit,
    log10,
    try_divide,
    when,
)

from bondrecon.functions.prices import PAR

# No bond trades above this, so a higher price is a scaling error regardless of other quotes.
MAX_PRICE = 2 * PAR

# In log10 units: max distance from an exact power-of-ten shift, and from a corroborating quote.
_SLIP_TOLERANCE, _WITNESS_TOLERANCE = 0.1, 0.5


def correct_decimal_shift(
    price: Column, reference_price: Column, witness: Column
) -> Column:
    """Rescale a positive ``price`` that is off from ``reference_price`` by about a power of ten.

    A price up to ``MAX_PRICE`` is left unchanged if it is close to ``witness``, another quote for
    the same bond.
    """
    price = price.cast("double")
    log_ratio = log10(price / reference_price)
    is_confirmed = ifnull(
        F.abs(log10(price / witness)) < _WITNESS_TOLERANCE, lit(False)
    )
    is_shifted = (
        F.abs(log_ratio - F.round(log_ratio)) < _SLIP_TOLERANCE
    ) & ~is_confirmed
    return rescale_to_max_price(
        price / F.pow(10, when(is_shifted, F.round(log_ratio)).otherwise(0))
    )


def rescale_to_max_price(price: Column) -> Column:
    """Divide a positive ``price`` by ten until it is at most ``MAX_PRICE``."""
    price = price.cast("double")
    return price / F.pow(10, greatest(ceil(log10(price / MAX_PRICE)), lit(0)))


def normalize_amount_units(amount: Column, reference_amount: Column) -> Column:
    """Scale ``amount`` up by a power of 1000 if it is below 1/500 of ``reference_amount``.

    Such amounts are assumed to be reported in thousands or a larger unit.
    """
    amount = amount.cast("double")
    scale_exponent = floor(log10(2 * try_divide(reference_amount, amount)) / 3)
    return amount * F.pow(1000, greatest(scale_exponent, lit(0)))

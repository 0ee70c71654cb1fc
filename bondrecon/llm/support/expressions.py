"""Building blocks for per-row array expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, lit, split, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression that is merely mentioned inside a lambda is computed anew for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def literal_array(values: Iterable[int]) -> Column:
    """A literal array of integers, sent to the JVM as one string instead of one call each."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")


def total(values: Column, term: Callable[[Column], Column]) -> Column:
    """The sum of an integer ``term`` over an array."""
    return aggregate(
        values, lit(0).cast("long"), lambda so_far, value: so_far + term(value)
    )

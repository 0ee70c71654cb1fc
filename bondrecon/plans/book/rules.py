"""Filter rules that determine whether a bond is active."""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull

from bondrecon.functions.text import contains_none, is_one_of


@dataclass(frozen=True)
class BookRules:
    """Filter criteria for the active book. Nulls fail every predicate, and dates are ignored.

    Text comparisons ignore case and trailing spaces unless ``case_sensitive`` is set. The barred
    words exclude test records by substring match, so they also exclude "Greatest Mutual".
    """

    security_type: str = "CAT Bond"
    statuses: tuple[str, ...] = ("Bound", "On Hold")
    barred_instrument_words: tuple[str, ...] = ("test",)
    barred_sponsor_words: tuple[str, ...] = ("demo", "test")
    first_layer: str = "1"
    analysis_type: int = 12
    vendor: str = "AIR"
    case_sensitive: bool = False

    def instrument_tests(self) -> dict[str, Column]:
        """Return the ordered predicates an instrument must satisfy, keyed by exclusion reason."""
        return {
            "deleted": ~col("instrument_deleted"),
            "security_type": self._is("security_type", self.security_type),
            "status": self._is("status", *self.statuses),
            "instrument_name": self._has_real_name(),
        }

    def sponsor_tests(self) -> dict[str, Column]:
        """Return the ordered predicates a sponsor must satisfy, keyed by exclusion reason."""
        excluded_words = self.barred_sponsor_words
        return {
            "sponsor_deleted": ~col("sponsor_deleted"),
            "sponsor_name": contains_none(
                "sponsor_name", excluded_words, self.case_sensitive
            ),
        }

    def is_first_layer(self) -> Column:
        """Return whether a terms row is the first layer in the inuring sequence."""
        return self._is("inuring_seq", self.first_layer)

    def is_default_analysis(self) -> Column:
        """Return whether an analysis is the default run of the configured type and vendor."""
        matches_analysis_type = col("analysis_type") == self.analysis_type
        return (
            col("is_default") & matches_analysis_type & self._is("vendor", self.vendor)
        )

    def is_live_bond(self) -> Column:
        """Return whether an instrument is a non-deleted CAT bond, regardless of status."""
        return ~col("instrument_deleted") & self._is(
            "security_type", self.security_type
        )

    def lacks_cusip(self) -> Column:
        """Return whether a row is a non-deleted, non-test bond with a null (not blank) CUSIP."""
        return isnull("cusip") & self.is_live_bond() & self._has_real_name()

    def _is(self, column: str, *values: str) -> Column:
        return is_one_of(column, values, self.case_sensitive)

    def _has_real_name(self) -> Column:
        return contains_none(
            "instrument_name", self.barred_instrument_words, self.case_sensitive
        )


DEFAULT_RULES = BookRules()


def passes_all(predicates: Mapping[str, Column]) -> Column:
    """Return whether a row satisfies all ``predicates``."""
    return reduce(operator.and_, predicates.values())

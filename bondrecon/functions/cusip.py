"""Column expressions for CUSIPs, the nine-character security IDs that join the book to feeds."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    isnotnull,
    length,
    lit,
    pmod,
    rtrim,
    substring,
    translate,
    when,
)

from bondrecon.functions.text import normalize_text

CUSIP_LENGTH = 9

# Valid CUSIP characters. A character's zero-based index is its value in the checksum.
ALPHABET = string.digits + string.ascii_uppercase + "*@#"


def cusip_key() -> Column:
    """Normalize the ``cusip`` column for use as a join and grouping key."""
    return normalize_text("cusip").alias("cusip_key")


def has_cusip() -> Column:
    """Check whether ``cusip`` is neither null nor blank. The result is never null."""
    return isnotnull("cusip") & (rtrim("cusip") != "")


def has_full_cusip() -> Column:
    """Check whether ``cusip`` has nine characters, to exclude placeholders and truncated codes."""
    return length(normalize_text("cusip")) == CUSIP_LENGTH


def compute_check_digit(key: Column) -> Column:
    """Compute the check digit from the first eight characters (double-add-double, mod 10)."""
    total = lit(0)
    for position in range(1, CUSIP_LENGTH):
        char_value = F.position(substring(key, position, 1), lit(ALPHABET)) - 1
        if position % 2 == 0:
            char_value *= 2
        total += floor(char_value / 10) + char_value % 10
    return pmod(-total, lit(10)).cast("string")


def validate_cusip(key: Column) -> Column:
    """Return the first validation error for ``key``, or ``valid`` if all checks pass."""
    return (
        when(key.isNull(), "missing")
        .when(key == "", "blank")
        .when(length(key) != CUSIP_LENGTH, "bad_length")
        .when(translate(key, ALPHABET, "") != "", "bad_character")
        .when(~key.endswith(compute_check_digit(key)), "bad_check_digit")
        .otherwise("valid")
    )

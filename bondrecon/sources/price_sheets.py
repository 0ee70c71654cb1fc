"""Parse and validate the broker's raw CSV price sheets line by line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

from bondrecon.sources.schemas import MONEY_TYPE, RATE_TYPE

LOADED = "loaded"
LINE_KEY = ["file_name", "line_no"]

_NUMERIC_COLUMN_TYPES = {
    "notional_outstanding": MONEY_TYPE,
    "mid_price": RATE_TYPE,
    "coupon": RATE_TYPE,
}
SHEET_COLUMNS = ("cusip", "indication_date", "bond_name", *_NUMERIC_COLUMN_TYPES)

_HEADER_LINE = 1
_NULL_VALUES = ("", "n/a")

# Spark's CSV parser accepts malformed quoting, which must be rejected here. The quantifiers are
# possessive, so a line of any length is matched without backtracking or recursion.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = r"\A" + ",".join([_FIELD_PATTERN] * len(SHEET_COLUMNS)) + r"\z"
_US_DATE_PATTERN = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_PATTERN = r"\A-?[0-9]{1,12}(\.[0-9]{1,4})?%?\z"


def parse_sheet_lines(lines: DataFrame) -> DataFrame:
    """Parse non-header lines, adding an ``outcome`` and the typed ``SHEET_COLUMNS``.

    The outcome is the first of ``blank``, ``bad_shape``, ``no_cusip``, ``bad_date`` and
    ``bad_number`` that applies, else ``loaded``. Dates may be yyyy-MM-dd or MM/dd/yyyy, and
    numbers may have thousands separators and a percent sign. Invalid lines never raise an
    error; their parsed columns are null.
    """
    text = col("line_text")
    fields = regexp_extract_all(concat(text, lit(",")), lit(_FIELD_PATTERN + ","))
    split_df = (
        lines.filter(col("line_no") != _HEADER_LINE)
        .withColumn("_fields", when(text.rlike(_LINE_PATTERN), fields))
        .withColumns(
            {
                f"_{name}": _parse_field(get("_fields", i))
                for i, name in enumerate(SHEET_COLUMNS)
            }
        )
    )
    typed_df = split_df.withColumns(
        {
            "cusip": col("_cusip"),
            "indication_date": _date(col("_indication_date")),
            "bond_name": col("_bond_name"),
            **{
                name: _parse_number(col(f"_{name}"), dtype)
                for name, dtype in _NUMERIC_COLUMN_TYPES.items()
            },
        }
    )

    outcome = (
        when(trim(text) == "", "blank")
        .when(isnull("_fields"), "bad_shape")
        .when(isnull("cusip"), "no_cusip")
        .when(isnull("indication_date"), "bad_date")
    )
    for name in _NUMERIC_COLUMN_TYPES:
        outcome = outcome.when(isnotnull(f"_{name}") & isnull(name), "bad_number")

    is_loaded = col("outcome") == LOADED
    parsed_columns = (when(is_loaded, col(name)).alias(name) for name in SHEET_COLUMNS)
    return typed_df.withColumn("outcome", outcome.otherwise(LOADED)).select(
        *lines.columns, "outcome", *parsed_columns
    )


def _parse_field(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    value = trim(when(field.startswith('"'), unquoted).otherwise(field))
    return when(~value.isin(*_NULL_VALUES), value)


def _date(value: Column) -> Column:
    iso_date = regexp_replace(value, _US_DATE_PATTERN, "$3-$1-$2")
    return when(iso_date.rlike(_ISO_DATE_PATTERN), iso_date.try_cast("date"))


def _parse_number(value: Column, dtype: str) -> Column:
    cleaned = replace(value, lit(","))
    return when(
        cleaned.rlike(_NUMBER_PATTERN), replace(cleaned, lit("%")).try_cast(dtype)
    )

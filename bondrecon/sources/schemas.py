"""Source table schemas, with validation and type casting for external data."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

MONEY_TYPE = "decimal(19,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"
RATE_TYPE = "decimal(18,6)"

BOOK_TABLES = ("sponsors", "instruments", "terms", "analyses")
BROKER_FEEDS = ("quotes_ak", "quotes_swissre", "quotes_rbc")
ALL_FEEDS = (*BROKER_FEEDS, "quotes_bloomberg")

# The full indication timestamp, for sources whose indication date may include a time of day.
INDICATED_AT = "indicated_at"

_INSTRUMENT_COLUMN_TYPES = {
    "instrument_id": "bigint",
    "sponsor_id": "bigint",
    "instrument_name": "string",
    "status": "string",
    "security_type": "string",
    "cusip": "string",
    "instrument_deleted": "boolean",
}


def _build_feed_schema(**column_types: str) -> dict[str, str]:
    return {
        "cusip": "string",
        "indication_date": "date",
        **column_types,
        "received_at": "timestamp_ntz",
    }


COLUMN_TYPES: dict[str, dict[str, str]] = {
    "sponsors": {
        "sponsor_id": "bigint",
        "sponsor_name": "string",
        "sponsor_deleted": "boolean",
        "parent_sponsor_id": "bigint",
    },
    "instruments": {
        **_INSTRUMENT_COLUMN_TYPES,
        "peril": "string",
        "trigger_type": "string",
        "notes": "string",
    },
    "terms": {
        "instrument_id": "bigint",
        "analysis_id": "bigint",
        "inuring_seq": "string",
        "inception_date": "date",
        "expiration_date": "date",
        "principal_amount": MONEY_TYPE,
        "annual_spread_pct": RATE_TYPE,
    },
    "analyses": {
        "instrument_id": "bigint",
        "analysis_id": "bigint",
        "is_default": "boolean",
        "analysis_type": "int",
        "vendor": "string",
        "expected_loss_pct": RATE_TYPE,
    },
    "instrument_edits": {
        "edit_id": "bigint",
        "edited_at": "timestamp_ntz",
        **_INSTRUMENT_COLUMN_TYPES,
    },
    "quotes_ak": _build_feed_schema(bond_name="string", mid_price=RATE_TYPE),
    "quotes_swissre": _build_feed_schema(
        bond_name="string",
        notional_outstanding=MONEY_TYPE,
        mid_price=RATE_TYPE,
        coupon=RATE_TYPE,
    ),
    "quotes_rbc": _build_feed_schema(bid_price=RATE_TYPE, ask_price=RATE_TYPE),
    "quotes_bloomberg": _build_feed_schema(floating_spread=RATE_TYPE),
    "sheet_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
        "received_at": "timestamp_ntz",
    },
}

# The minimum columns for each table. Jobs must request any additional columns they read.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "sponsors": ("sponsor_id", "sponsor_name", "sponsor_deleted"),
    "instruments": tuple(_INSTRUMENT_COLUMN_TYPES),
    "terms": tuple(COLUMN_TYPES["terms"]),
    "analyses": (
        "instrument_id",
        "analysis_id",
        "is_default",
        "analysis_type",
        "vendor",
    ),
    "instrument_edits": tuple(COLUMN_TYPES["instrument_edits"]),
    "sheet_lines": tuple(COLUMN_TYPES["sheet_lines"]),
    **dict.fromkeys(ALL_FEEDS, ("cusip", "indication_date")),
}


class SchemaError(ValueError):
    """Raised when a table has missing or duplicate columns."""


def schema_ddl(table: str) -> str:
    """Return the schema of ``table`` as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMN_TYPES[table].items())


def conform_to_schema(
    df: DataFrame,
    table: str,
    renames: Mapping[str, str] | None = None,
    needs: Iterable[str] = (),
) -> DataFrame:
    """Rename and cast columns to match the schema of ``table``; other columns pass through.

    Columns are matched case-insensitively by name or by a key of ``renames``. Casting turns 0/1
    flags into booleans and floating-point amounts into exact decimals. An indication date given
    as a timestamp or string is also preserved as a timestamp in ``INDICATED_AT``. Raises
    ``SchemaError`` on duplicate columns, or if a required column or one in ``needs`` is missing.
    """
    types, renames = COLUMN_TYPES[table], renames or {}
    name_map = {name: name for name in types} | {
        old.lower(): new for old, new in renames.items()
    }
    names = [name_map.get(name.lower(), name) for name in df.columns]

    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise SchemaError(f"{table} has several columns for {', '.join(duplicates)}")
    if missing := [
        name for name in (*REQUIRED_COLUMNS[table], *needs) if name not in names
    ]:
        labels = {new: f"{new} ({old})" for old, new in renames.items()}
        raise SchemaError(
            f"{table} lacks {', '.join(labels.get(m, m) for m in missing)}"
        )

    if df.dtypes == list(types.items()):
        return df
    renamed_df = df.toDF(*names)
    columns_to_cast = [
        name for name, dtype in renamed_df.dtypes if types.get(name, dtype) != dtype
    ]
    if "indication_date" in columns_to_cast and INDICATED_AT not in names:
        renamed_df = renamed_df.withColumn(
            INDICATED_AT, col("indication_date").cast("timestamp_ntz")
        )
    return renamed_df.withColumns(
        {name: col(name).cast(types[name]) for name in columns_to_cast}
    )

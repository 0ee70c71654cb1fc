"""Date and timestamp arithmetic relative to a run date."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    hour,
    lit,
    make_dt_interval,
    minute,
    unix_date,
)

from bondrecon.defaults import RECENT_DAYS


def resolve_run_date(run_date: date | None = None) -> date:
    """Return ``run_date``, defaulting to today.

    Call once per job so that a run spanning midnight uses a single date.
    """
    return run_date or date.today()


def age_in_days(date_col: Column | str, as_of: date) -> Column:
    """Return the calendar days from ``date_col`` to ``as_of``; negative for future dates."""
    return datediff(lit(as_of), date_col)


def is_recent(column: str, as_of: date, days: int = RECENT_DAYS) -> Column:
    """Check whether the date is under ``days`` calendar days old. Future dates pass; nulls do not.

    The column is compared directly with a literal to allow predicate pushdown.
    """
    return col(column) >= lit(as_of - timedelta(days=days - 1))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def hour_start(column: str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would use the session time zone."""
    day_start = col(column).cast("date").cast("timestamp_ntz")
    return day_start + make_dt_interval(hours=hour(column))


def epoch_minutes(column: str) -> Column:
    """Convert a ``timestamp_ntz`` to Unix epoch minutes, regardless of the session time zone."""
    hours = unix_date(col(column).cast("date")).cast("long") * 24 + hour(column)
    return hours * 60 + minute(column)

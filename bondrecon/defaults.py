"""Business defaults shared across reports. Each can be overridden at the call site."""

from datetime import date, datetime
from decimal import Decimal

# Default as-of date and change log timestamp for built-in queries called from Python.
# Jobs and the CLI default to today instead.
REPORT_DATE = date(2024, 6, 28)
REPORT_MOMENT = datetime(2024, 7, 12, 12)

# A quote is recent if it is less than this many calendar days old.
RECENT_DAYS = 100

# A change counts as a price move if it exceeds this fraction of the previous price.
PRICE_TOLERANCE = Decimal("0.03")

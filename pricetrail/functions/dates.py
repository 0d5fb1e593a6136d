"""Date and time helpers. Parsers require a full match on a valid date with a four-digit year."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.functions.text import ColumnOrName, first_match

_YEAR_PATTERN = r"(?!0000)\d{4}"


def parse_quote_date(text: ColumnOrName) -> Column:
    """Parse a day.month.year date such as 1.3.2021 or 01.03.2021. Return null if invalid."""
    return F.try_to_date(
        first_match(text, rf"^\d\d?\.\d\d?\.{_YEAR_PATTERN}\z"), "d.M.yyyy"
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a year-month-day date such as 2021-3-1 or 2021-03-01. Return null if invalid."""
    return first_match(text, rf"^{_YEAR_PATTERN}-\d\d?-\d\d?\z").try_cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `lit` would shift the value by the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")

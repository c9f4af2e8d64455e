"""Column expressions for dates, durations and numbers read from text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivered dates: month/day/four-digit year, one or two digits for month and
# day; anything after the first space (such as a time of day) is ignored.
US_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
US_DATE_FORMAT = "M/d/yyyy"

# Decimal text: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

INFINITY = float("inf")


def parse_us_date(col: Column) -> Column:
    """``M/D/YYYY`` text to a date; blank or impossible dates become NULL."""
    head = F.substring_index(col, " ", 1)
    return F.when(head.rlike(US_DATE_PATTERN), F.try_to_date(head, US_DATE_FORMAT))


def parse_decimal(col: Column, to: str = "double") -> Column:
    """Decimal text to a number; blank or unparsable text becomes NULL."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast(to))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``; NULL if either is NULL."""
    return F.datediff(later, earlier)


def days_or_infinity(later: Column, earlier: Column) -> Column:
    """Days between two dates as a double; +Infinity when either is missing."""
    return F.coalesce(F.datediff(later, earlier).cast("double"), F.lit(INFINITY))

"""Aggregates over money columns.

Amounts usually carry at most two decimals.  Summing those as decimals makes a
total exact, so it does not depend on how rows are partitioned or in which order
partial sums are combined.  Amounts that a decimal would change, because they are
very large or have more decimals, are summed as doubles and added.  NULL, NaN and
infinite amounts contribute nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMAL = "decimal(18,2)"


def _column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money_parts(col: Column | str) -> tuple[Column, Column]:
    """The sum of the amounts that are exact as decimals, and that of all others as a double."""
    amount = _column(col).cast("double")
    cents = amount.try_cast(MONEY_DECIMAL)
    exact = F.coalesce(cents.cast("double") == amount, F.lit(False))
    finite = F.abs(amount) < float("inf")
    return F.sum(F.when(exact, cents)), F.sum(F.when(~exact & finite, amount))


def money_sum(col: Column | str) -> Column:
    """Sum of a money column, as a double; NULL without any amount."""
    return join_parts(*money_parts(col))


def join_parts(exact: Column, other: Column) -> Column:
    """The sum whose parts :func:`money_parts` gives."""
    return F.when(other.isNull(), exact.cast("double")).otherwise(F.coalesce(exact.cast("double"), F.lit(0.0)) + other)


def money_total(col: Column | str) -> Column:
    """Sum truncated toward zero to a long."""
    exact, other = money_parts(col)
    return F.when(other.isNull(), exact.cast("long")).otherwise((F.coalesce(exact.cast("double"), F.lit(0.0)) + other).cast("long"))


def round_half_up(col: Column, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round``)."""
    return F.round(col, scale)

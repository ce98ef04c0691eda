"""Ratios and relative changes that return null instead of raising an error on division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if either operand is null or the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def relative_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return ``(current - previous) / previous``, subtracting in the input type to keep the difference exact."""
    previous = as_column(previous)
    return safe_divide(as_column(current) - previous, previous)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the relative change as a percentage."""
    return relative_change(current, previous) * 100

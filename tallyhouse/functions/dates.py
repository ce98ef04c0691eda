"""Date parsing and month arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# Matches exactly yyyy-MM-dd, excluding the invalid year 0000.
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for malformed or invalid dates.

    A plain cast would also accept padding, a time of day or a missing day, which would create spurious periods.
    """
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def month_index(day: ColumnOrName) -> Column:
    """Return the number of months since January of year 0, so that consecutive months differ by one."""
    day = as_column(day)
    return F.year(day) * 12 + F.month(day) - 1


def end_of_month(index: ColumnOrName) -> Column:
    """Return the month-end date for a ``month_index``."""
    index = as_column(index)
    return F.last_day(
        F.make_date(F.floor(index / 12).cast("int"), F.pmod(index, 12) + 1, F.lit(1))
    )


def shift_month_end(day: ColumnOrName, months: Column | int) -> Column:
    """Add ``months`` to a date and return the last day of the resulting month."""
    return F.last_day(F.add_months(day, months))


def utc_day_number(instant: ColumnOrName) -> Column:
    """Return a timestamp's UTC date as days since 1970-01-01, regardless of the session time zone."""
    return F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")


def to_utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(utc_day_number(instant))

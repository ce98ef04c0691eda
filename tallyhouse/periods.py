"""Date arithmetic for job parameters. See ``tallyhouse.functions.dates`` for the column equivalents."""

from __future__ import annotations

import calendar
from datetime import date, datetime, timedelta

DateLike = date | str

TRAILING_YEAR_DAYS = 365


def as_date(value: DateLike) -> date:
    """Convert a date, datetime or ``yyyy-MM-dd`` string to a date."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    parsed = date.fromisoformat(value)
    if parsed.isoformat() != value:
        raise ValueError(f"expected a date written yyyy-MM-dd, got {value!r}")
    return parsed


def month_number(value: DateLike) -> int:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    parsed = as_date(value)
    return parsed.year * 12 + parsed.month - 1


def month_end(value: DateLike, months_later: int = 0) -> date:
    """Return the last day of the date's month, optionally shifted by ``months_later`` months."""
    year, month = divmod(month_number(value) + months_later, 12)
    return date(year, month + 1, calendar.monthrange(year, month + 1)[1])


def month_ends(first: DateLike, last: DateLike) -> list[date]:
    """Return the month-end date of every month from ``first`` to ``last`` inclusive."""
    return [
        month_end(first, offset)
        for offset in range(month_number(last) - month_number(first) + 1)
    ]


def trailing_year_start(as_of: date, calendar_months: bool = False) -> date:
    """Return the date 365 days before ``as_of``, or the month-end twelve months earlier if ``calendar_months`` is set.

    The two differ across a leap day, where 365 days fall one day short of last year's month-end.
    """
    return (
        month_end(as_of, -12)
        if calendar_months
        else as_of - timedelta(days=TRAILING_YEAR_DAYS)
    )

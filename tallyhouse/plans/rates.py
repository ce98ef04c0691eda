"""Exchange rate timelines for month-end and point-in-time lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index, utc_day_number
from tallyhouse.operators.as_of import VALID_FROM, Timeline
from tallyhouse.operators.ranking import greatest_per_key


def build_month_end_rates(quotes: DataFrame) -> Timeline:
    """Build a month-end ``usd_rate`` timeline per currency.

    Each month-end uses the latest revision of the most recent quote dated on or before it.
    """
    return _build_rate_timeline(quotes.withColumn(VALID_FROM, F.last_day("rate_dt")))


def build_point_in_time_rates(quotes: DataFrame) -> Timeline:
    """Build a timeline of each currency's latest published ``usd_rate`` as of any timestamp."""
    return _build_rate_timeline(
        quotes.withColumn(VALID_FROM, F.col("published_ts")), by_day=True
    )


def effective_usd_rate(currency: Column) -> Column:
    """Return the USD value of one currency unit: 1.0 for USD, otherwise the row's joined ``usd_rate``."""
    return F.when(currency == "USD", 1.0).otherwise(F.col("usd_rate"))


def _build_rate_timeline(quotes: DataFrame, by_day: bool = False) -> Timeline:
    valid_quotes = quotes.filter("usd_rate > 0")
    latest_quotes = greatest_per_key(
        valid_quotes, ["ccy", VALID_FROM], ["rate_dt", "published_ts", "usd_rate"]
    )
    return Timeline(
        latest_quotes.select("ccy", VALID_FROM, "usd_rate"),
        "ccy",
        utc_day_number if by_day else month_index,
    )

"""Late-arriving postings and the completeness of incoming volume after month-end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_utc_date
from tallyhouse.functions.money import columns_from_cents, to_cents
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.plans.ledger import filter_incoming_postings
from tallyhouse.sources.tables import read_table


def compute_booking_delays(postings: DataFrame) -> DataFrame:
    """Aggregate deduplicated credits by value-date month and days booked after month-end (``days_late``).

    Day 0 covers everything booked by month-end. ``known_share`` is the cumulative fraction of the month's final
    volume booked by that day. Late reversals can push it above 1.
    """
    month_end = F.last_day("value_dt")
    days_late = F.greatest(F.datediff(to_utc_date("posted_ts"), month_end), F.lit(0))
    daily = (
        filter_incoming_postings(postings)
        .select(
            "posting_id",
            month_end.alias("month_end"),
            days_late.alias("days_late"),
            "amount",
        )
        .distinct()
        .groupBy("month_end", "days_late")
        .agg(
            F.count("*").alias("posting_cnt"),
            F.zeroifnull(F.sum(to_cents("amount"))).alias("volume"),
        )
    )
    window = Window.partitionBy("month_end")
    known_share = safe_divide(
        F.sum("volume").over(window.orderBy("days_late")), F.sum("volume").over(window)
    )
    return daily.select(
        "month_end",
        "days_late",
        "posting_cnt",
        *columns_from_cents("volume"),
        known_share.alias("known_share"),
    )


def incoming_volume_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of incoming volume booked by each day after month-end, to help schedule the close."""
    return compute_booking_delays(read_table(spark, data_dir, "postings"))

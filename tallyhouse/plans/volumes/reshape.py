"""Pivot postings into wide monthly columns, and unpivot those columns into monthly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import end_of_month, month_index
from tallyhouse.functions.money import to_cents, from_cents
from tallyhouse.operators.series import MONTH, filter_date_range, fill_months
from tallyhouse.plans.accounts import PERIOD, drop_null_customers
from tallyhouse.plans.ledger import (
    WIDE_MONTHS,
    filter_incoming_postings,
    month_column,
    read_volume_history,
)
from tallyhouse.sources.tables import read_table


def pivot_postings(postings: DataFrame) -> DataFrame:
    """Pivot postings into one wide row per customer and month, from the customer's first credit to the last.

    Redelivered postings are deduplicated. Months without credits are 0, and months before the first credit are null.
    """
    monthly = (
        filter_incoming_postings(postings)
        .select(
            "posting_id",
            "uen",
            month_index("value_dt").alias(MONTH),
            to_cents("amount").alias("amount"),
        )
        .distinct()
        .groupBy("uen", MONTH)
        .agg(F.sum("amount").alias("amount"))
    )
    series = fill_months(monthly, "uen").withColumn(
        "amount", from_cents(F.zeroifnull("amount"))
    )
    window = Window.partitionBy("uen").orderBy(MONTH)
    lag_columns = [
        F.lag("amount", number - 1).over(window).alias(month_column(number))
        for number in WIDE_MONTHS
    ]
    return series.select("uen", end_of_month(MONTH).alias(PERIOD), *lag_columns)


def build_volume_reports(volumes: DataFrame) -> DataFrame:
    """Build one report per customer and calendar ``month``, with a ``volumes`` array of wide column sums in cents."""
    return (
        filter_date_range(drop_null_customers(volumes), PERIOD)
        .groupBy("uen", month_index(PERIOD).alias(MONTH))
        .agg(
            F.array(
                *(F.sum(to_cents(month_column(number))) for number in WIDE_MONTHS)
            ).alias("volumes")
        )
    )


def unpivot_reports(volumes: DataFrame) -> DataFrame:
    """Unpivot reports into one row per customer and reported month, with the first and last reported volume.

    Up to eighteen reports cover the same month, and later reports may revise its volume.
    """
    # Repartition before exploding: shuffling one report per customer and month is cheaper than shuffling each value.
    exploded = (
        build_volume_reports(volumes)
        .repartition("uen")
        .select(
            "uen",
            F.col(MONTH).alias("report"),
            F.posexplode("volumes").alias("age", "volume"),
        )
        .filter("volume IS NOT NULL")
    )
    return (
        exploded.groupBy("uen", (F.col("report") - F.col("age")).alias(MONTH))
        .agg(
            F.count("*").cast("int").alias("report_cnt"),
            from_cents(F.min_by("volume", "report")).alias("first_volume"),
            from_cents(F.max_by("volume", "report")).alias("last_volume"),
            end_of_month(F.max("report")).alias("last_report_end"),
        )
        .withColumn(MONTH, end_of_month(MONTH))
        .withColumnRenamed(MONTH, "month_end")
    )


def build_wide_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ledger postings into the table of eighteen monthly credit sums that the volume jobs read."""
    return pivot_postings(read_table(spark, data_dir, "postings"))


def unpivot_wide_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot overlapping wide rows into one monthly series per customer, showing revisions."""
    return unpivot_reports(read_volume_history(spark, data_dir))

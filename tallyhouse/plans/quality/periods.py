"""Detect periods that date filters would miss: unparseable date strings and months with no data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import end_of_month, parse_iso_date, month_index
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.series import MONTH, get_reported_months
from tallyhouse.operators.unions import union_all
from tallyhouse.plans.accounts import (
    EXTRACT_PERIOD,
    PERIOD,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import materialize

# Maps each monthly source that stores its period as a string to its period column.
TEXT_PERIODS = {
    "borrower_balances": EXTRACT_PERIOD,
    "op_acct_txn": PERIOD,
    "op_acct_txn_archive": PERIOD,
    "term_loans": PERIOD,
}


def count_periods_by_status(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows with missing, malformed, off-cycle and month-end periods in each ``(uen, period string)`` source."""
    combined = union_all(
        *(
            df.toDF("uen", "text").withColumn("table_name", F.lit(name))
            for name, df in sources.items()
        )
    )
    parsed_date = F.col("day")
    status = (
        F.when(F.col("text").isNull() | (F.trim("text") == ""), "missing")
        .when(parsed_date.isNull(), "malformed")
        .when(parsed_date == F.last_day(parsed_date), "month_end")
        .otherwise("off_cycle")
    )
    return (
        combined.withColumn("day", parse_iso_date("text"))
        .groupBy("table_name", status.alias("status"))
        .agg(
            F.count("*").alias("row_cnt"),
            F.count_distinct("uen").alias("customer_cnt"),
            F.min(parsed_date).alias("first_dt"),
            F.max(parsed_date).alias("last_dt"),
        )
    )


def find_reporting_gaps(accounts: DataFrame) -> DataFrame:
    """Return one row per gap of consecutive missing months between two of a customer's reported months.

    Gaps are identified first, so accounts are counted only for the few months adjacent to a gap.
    """
    account_months = drop_null_customers(accounts).select(
        "uen", month_index(PERIOD).alias(MONTH), "acct_id"
    )
    before, after = F.col("before"), F.col("after")
    gaps = (
        get_reported_months(account_months, "uen")
        .select("uen", F.col(MONTH).alias("before"), after)
        .filter(after > before + 1)
    )
    gap_boundaries = materialize(
        gaps.withColumn(MONTH, F.explode(F.array(before, after)))
    )
    account_counts = (
        lookup_join(account_months, gap_boundaries, ["uen", MONTH], "inner")
        .distinct()
        .groupBy("uen", before, after)
        .agg(
            *(
                F.count_if(F.col(MONTH) == F.col(side)).alias(f"accounts_{side}")
                for side in ("before", "after")
            )
        )
    )
    return account_counts.select(
        "uen",
        end_of_month(before + 1).alias("gap_start"),
        end_of_month(after - 1).alias("gap_end"),
        (after - before - 1).alias("month_cnt"),
        "accounts_before",
        "accounts_after",
    )


def period_text_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows of each monthly source the date filters would silently drop."""
    return count_periods_by_status(
        {
            name: read_table(spark, data_dir, name).select("uen", column)
            for name, column in TEXT_PERIODS.items()
        }
    )


def missing_period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a customer has no data, since they distort trailing sums."""
    return find_reporting_gaps(read_accounts(spark, data_dir))

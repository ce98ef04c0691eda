"""Customer lifecycle: acquisition, retention, churn and reactivation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import end_of_month, month_index
from tallyhouse.operators.series import (
    MONTH,
    get_date_bounds,
    build_month_calendar,
    get_reported_months,
)
from tallyhouse.plans.accounts import PERIOD, read_accounts, drop_null_customers

# Statuses included in each output count. A lapsed customer is "paused" if it later returns, otherwise "lost".
_STATUSES_BY_COUNT_COLUMN = {
    "active_cnt": ("new", "continuing", "returning"),
    "new_cnt": ("new",),
    "continuing_cnt": ("continuing",),
    "returning_cnt": ("returning",),
    "lapsed_cnt": ("paused", "lost"),
    "lost_cnt": ("lost",),
}


def compute_lifecycle_counts(accounts: DataFrame) -> DataFrame:
    """Count active and lapsed customers by lifecycle status for each month in the input's date range."""
    active_months = get_reported_months(
        drop_null_customers(accounts).withColumn(MONTH, month_index(PERIOD)), "uen"
    )
    month = F.col(MONTH)
    prev_month = F.col("before")
    next_month = F.col("after")
    active_status = (
        F.when(prev_month.isNull(), "new")
        .when(prev_month == month - 1, "continuing")
        .otherwise("returning")
    )
    lapsed_status = F.when(next_month.isNull(), "lost").when(
        next_month > month + 1, "paused"
    )
    counts = (
        active_months.select(
            F.stack(F.lit(2), month, active_status, month + 1, lapsed_status).alias(
                MONTH, "event"
            )
        )
        .groupBy(MONTH)
        .agg(
            *(
                F.count_if(F.col("event").isin(*statuses)).alias(name)
                for name, statuses in _STATUSES_BY_COUNT_COLUMN.items()
            )
        )
    )
    calendar = build_month_calendar(
        accounts.sparkSession, *get_date_bounds(accounts, PERIOD)
    )
    return (
        calendar.join(counts, MONTH, "left")
        .select(end_of_month(MONTH).alias(PERIOD), *_STATUSES_BY_COUNT_COLUMN)
        .fillna(0)
    )


def customer_lifecycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and lapsed customers per month."""
    return compute_lifecycle_counts(read_accounts(spark, data_dir))

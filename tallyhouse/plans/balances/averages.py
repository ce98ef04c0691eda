"""Trailing twelve-month average balances for a like-for-like year-over-year comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index
from tallyhouse.functions.money import columns_from_cents
from tallyhouse.functions.ratios import safe_divide, relative_change
from tallyhouse.operators.series import MONTH, trailing_months_window
from tallyhouse.plans.accounts import (
    LABELS,
    PERIOD,
    category_totals,
    read_accounts,
    drop_null_customers,
)


def compute_trailing_averages(accounts: DataFrame) -> DataFrame:
    """Average balances over the trailing twelve months and the twelve before, per customer and reported month.

    Unreported months are excluded from the average rather than treated as zero.
    """
    monthly = (
        drop_null_customers(accounts)
        .groupBy("uen", PERIOD)
        .agg(*category_totals())
        .withColumn(MONTH, month_index(PERIOD))
    )
    averages = {}
    for suffix, window in {
        "": trailing_months_window(["uen"], MONTH, 11, 0),
        "_prev": trailing_months_window(["uen"], MONTH, 23, 12),
    }.items():
        month_count = F.count("*").over(window)
        averages[f"month_cnt{suffix}"] = month_count.cast("int")
        for kind in LABELS:
            averages[f"{kind}_avg{suffix}"] = safe_divide(
                F.sum(f"{kind}_bal").over(window), month_count
            )
    columns = []
    for kind in LABELS:
        avg_cols = f"{kind}_avg", f"{kind}_avg_prev"
        columns += [
            *columns_from_cents(*avg_cols),
            relative_change(*avg_cols).alias(f"{kind}_yoy"),
        ]
    return monthly.withColumns(averages).select("uen", PERIOD, "month_cnt", *columns)


def trailing_average_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's twelve-month average deposit and credit balances with the prior twelve months."""
    return compute_trailing_averages(read_accounts(spark, data_dir))

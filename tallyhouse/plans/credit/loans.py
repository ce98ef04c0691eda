"""Loan accounts by remaining term and by risk class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import end_of_month, month_index
from tallyhouse.functions.money import to_cents, from_cents
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.operators.series import MONTH, get_date_bounds, pair_months
from tallyhouse.plans.accounts import (
    PERIOD,
    days_to_maturity,
    is_category,
    read_accounts,
)

# Inclusive upper bound, in days, of each remaining-term band.
TERM_BANDS = {"overdue": -1, "to_3m": 90, "to_1y": 365, "to_5y": 1825}


def build_maturity_ladder(accounts: DataFrame) -> DataFrame:
    """Aggregate loan account counts and balances by period, currency, rate type and remaining-term band."""
    remaining_days = days_to_maturity()
    band = F.when(remaining_days.isNull(), "undated")
    for name, max_days in TERM_BANDS.items():
        band = band.when(remaining_days <= max_days, name)
    return (
        accounts.filter(is_category("crd"))
        .groupBy(PERIOD, "ccy", "int_rate_tp", band.otherwise("over_5y").alias("band"))
        .agg(
            F.count_distinct("acct_id").alias("account_cnt"),
            from_cents(F.sum(to_cents("balance"))).alias("balance_total"),
        )
    )


def compute_risk_transitions(accounts: DataFrame, months: int = 12) -> DataFrame:
    """Compute loan risk class transitions for each period followed by at least ``months`` months of data.

    Accounts are deduplicated by keeping the worst class and highest balance. Accounts with a null class are
    labeled ``unrated``, and those that are no longer loans are labeled ``gone``.
    """
    loans = accounts.filter(is_category("crd")).select(
        "acct_id",
        month_index(PERIOD).alias(MONTH),
        "rsk_tp_id",
        to_cents("balance").alias("balance"),
    )
    is_later = F.col("is_later")
    transitions = (
        pair_months(loans, months, *get_date_bounds(accounts, PERIOD))
        .groupBy("acct_id", MONTH)
        .agg(
            F.bool_or(~is_later).alias("started"),
            F.bool_or(is_later).alias("stayed"),
            F.max(F.when(~is_later, F.col("rsk_tp_id"))).alias("before"),
            F.max(F.when(is_later, F.col("rsk_tp_id"))).alias("after"),
            F.zeroifnull(F.max(F.when(~is_later, F.col("balance")))).alias("balance"),
        )
        .filter("started")
    )
    transition_matrix = transitions.groupBy(
        end_of_month(MONTH).alias("start_period"),
        _class_label("before").alias("from_class"),
        F.when(F.col("stayed"), _class_label("after"))
        .otherwise("gone")
        .alias("to_class"),
    ).agg(
        F.count("*").alias("account_cnt"),
        from_cents(F.sum("balance")).alias("start_balance"),
    )
    cohort_size = F.sum("account_cnt").over(
        Window.partitionBy("start_period", "from_class")
    )
    return transition_matrix.withColumn(
        "share", safe_divide("account_cnt", cohort_size)
    )


def _class_label(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("unrated"))


def loan_maturity_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loan balances by remaining-term band, with separate bands for overdue and undated loans."""
    return build_maturity_ladder(read_accounts(spark, data_dir))


def risk_class_migration(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Build transition matrices of loan accounts between risk classes for every starting period."""
    return compute_risk_transitions(read_accounts(spark, data_dir), months)

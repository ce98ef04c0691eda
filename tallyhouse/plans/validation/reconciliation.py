"""Reconciliation checks that compute a metric in two ways and compare the results to the cent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.columns import sum_columns, sum_if
from tallyhouse.functions.money import columns_from_cents, to_cents
from tallyhouse.operators.series import filter_date_range
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import (
    PERIOD,
    TERM_LOAN_ACCOUNT_TYPE,
    has_deposit_type,
    is_category,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.plans.ledger import month_column, read_volumes
from tallyhouse.plans.volumes.wide import RECENT_MONTHS
from tallyhouse.sources.tables import read_table


def find_deposit_breaks(accounts: DataFrame) -> DataFrame:
    """Return the customer periods where deposit totals by product label and by account type differ."""
    matches_label, matches_type = (
        F.coalesce(cond, F.lit(False))
        for cond in (is_category("dep"), has_deposit_type())
    )
    balance = to_cents("balance")
    return (
        drop_null_customers(accounts)
        .filter(is_category("dep") | has_deposit_type())
        .groupBy("uen", PERIOD)
        .agg(
            F.zeroifnull(sum_if(matches_label, balance)).alias("by_label"),
            F.zeroifnull(sum_if(matches_type, balance)).alias("by_type"),
            F.count_if(~matches_type).alias("label_only_cnt"),
            F.count_if(~matches_label).alias("type_only_cnt"),
        )
        .withColumn("difference", F.col("by_label") - F.col("by_type"))
        .filter("difference != 0")
        .select(
            "uen",
            PERIOD,
            *columns_from_cents("by_label", "by_type", "difference"),
            "label_only_cnt",
            "type_only_cnt",
        )
    )


def term_loan_agreement(accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """Compare snapshot and loan system term-loan balances for each customer and month in either source.

    The loan system contains duplicate balances, so only distinct balances are summed per customer and month.
    """
    account_totals = (
        drop_null_customers(accounts)
        .filter(F.col("ac_tp_cd") == TERM_LOAN_ACCOUNT_TYPE)
        .groupBy("uen", PERIOD)
        .agg(
            F.sum(to_cents("balance")).alias("account_bal"),
            F.lit(True).alias("in_accounts"),
        )
    )
    loan_totals = (
        filter_date_range(drop_null_customers(loans), PERIOD)
        .groupBy("uen", F.last_day(PERIOD).alias(PERIOD))
        .agg(
            F.sum_distinct(to_cents("balance_new_1")).alias("loan_bal"),
            F.lit(True).alias("in_loans"),
        )
    )
    status = (
        F.when(F.col("in_loans").isNull(), "accounts_only")
        .when(F.col("in_accounts").isNull(), "loans_only")
        .when(F.col("difference").isNull(), "no_amount")
        .when(F.col("difference") == 0, "match")
        .otherwise("mismatch")
    )
    return (
        account_totals.join(loan_totals, ["uen", PERIOD], "full")
        .withColumn("difference", F.col("account_bal") - F.col("loan_bal"))
        .select(
            "uen",
            PERIOD,
            *columns_from_cents("account_bal", "loan_bal", "difference"),
            status.alias("status"),
        )
    )


def reconcile_volumes(volumes: DataFrame, as_of: DateLike) -> DataFrame:
    """Compare twelve-month volume from the wide columns and the monthly rows per customer reporting at ``as_of``."""
    as_of = month_end(as_of)
    is_current = F.col(PERIOD) == as_of
    monthly_cents = [
        F.zeroifnull(to_cents(month_column(number))) for number in RECENT_MONTHS
    ]
    # Count distinct months with a bitmask to avoid the extra shuffle of a distinct count.
    month_bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1), F.month(PERIOD)))
    status = (
        F.when(F.col("difference") == 0, "match")
        .when(F.col("month_cnt") < len(RECENT_MONTHS), "months_missing")
        .otherwise("mismatch")
    )
    return (
        filter_date_range(
            drop_null_customers(volumes),
            PERIOD,
            month_end(as_of, -11).replace(day=1),
            as_of,
        )
        .groupBy("uen")
        .agg(
            sum_if(is_current, sum_columns(monthly_cents)).alias("wide_total"),
            F.sum(monthly_cents[0]).alias("monthly_total"),
            F.bit_count(month_bitmask).alias("month_cnt"),
        )
        .filter("wide_total IS NOT NULL")
        .withColumn("difference", F.col("wide_total") - F.col("monthly_total"))
        .select(
            "uen",
            *columns_from_cents("wide_total", "monthly_total", "difference"),
            "month_cnt",
            status.alias("status"),
        )
    )


def reconcile_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between deposits by product label (rollups) and by account type (validation)."""
    return find_deposit_breaks(read_accounts(spark, data_dir))


def reconcile_term_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loan system's term-loan balances with the account snapshots."""
    return term_loan_agreement(
        read_accounts(spark, data_dir), read_table(spark, data_dir, "term_loans")
    )


def reconcile_incoming_volume(
    spark: SparkSession, data_dir: str, *, as_of: DateLike = AS_OF
) -> DataFrame:
    """Reconcile twelve months of incoming volume between the wide columns and the monthly rows."""
    return reconcile_volumes(read_volumes(spark, data_dir), as_of)

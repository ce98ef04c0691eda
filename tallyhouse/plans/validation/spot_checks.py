"""Spot checks that recompute each metric family, for all customers or a single one.

The checks use account types and the loan system's own records instead of the rollups' product labels, so that
an error in the rollups is not repeated here.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import VALIDATION_END, VALIDATION_START
from tallyhouse.functions.money import columns_from_cents, to_cents, from_cents
from tallyhouse.operators.running import with_running_total
from tallyhouse.operators.series import filter_date_range, filter_on_dates
from tallyhouse.periods import DateLike
from tallyhouse.plans.accounts import (
    PERIOD,
    has_deposit_type,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.plans.ledger import EXTERNAL_CREDITS, read_volumes
from tallyhouse.sources.tables import read_table


def filter_by_customer(df: DataFrame, uen: str | None) -> DataFrame:
    """Filter to one customer, or to all rows with a non-null customer key if ``uen`` is None."""
    return drop_null_customers(df) if uen is None else df.filter(F.col("uen") == uen)


def sum_deposits_by_type(
    accounts: DataFrame, dates: Iterable[DateLike], uen: str | None = None
) -> DataFrame:
    """Sum demand, savings and term deposit balances per customer and date, without currency conversion."""
    return (
        filter_on_dates(
            filter_by_customer(accounts, uen).filter(has_deposit_type()), PERIOD, dates
        )
        .groupBy("uen", PERIOD)
        .agg(from_cents(F.sum(to_cents("balance"))).alias("agg_balance"))
        .select("uen", "agg_balance", PERIOD)
    )


def get_distinct_values(
    df: DataFrame, column: str, dates: Iterable[DateLike], uen: str | None = None
) -> DataFrame:
    """Return the distinct values of ``column`` per customer and date, including null."""
    return (
        filter_on_dates(filter_by_customer(df, uen), PERIOD, dates)
        .select("uen", column, PERIOD)
        .distinct()
    )


def compute_running_credits(
    volumes: DataFrame, start: DateLike, end: DateLike, uen: str | None = None
) -> DataFrame:
    """Return external credits from ``start`` through ``end`` with a running sum per customer, ordered by date.

    Ties on date are broken by ascending amount, which makes the running sums deterministic.
    """
    credits_df = filter_date_range(
        filter_by_customer(volumes, uen), PERIOD, start, end
    ).select("uen", PERIOD, to_cents(EXTERNAL_CREDITS).alias(EXTERNAL_CREDITS))
    running_totals = with_running_total(
        credits_df, "uen", [PERIOD, EXTERNAL_CREDITS], EXTERNAL_CREDITS, "running_sum"
    )
    # Use the partition ID as the last sort key so large groups of identical rows can be split across partitions.
    return (
        running_totals.withColumn("task", F.spark_partition_id())
        .orderBy(PERIOD, "uen", EXTERNAL_CREDITS, "running_sum", "task")
        .select(
            "uen",
            *columns_from_cents(EXTERNAL_CREDITS),
            PERIOD,
            *columns_from_cents("running_sum"),
        )
    )


def validate_deposit_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = VALIDATION_START,
    end: DateLike = VALIDATION_END,
    uen: str | None = None,
) -> DataFrame:
    """Recompute deposit balances from account types on two dates."""
    return sum_deposits_by_type(read_accounts(spark, data_dir), [start, end], uen)


def validate_term_loan_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = VALIDATION_START,
    end: DateLike = VALIDATION_END,
    uen: str | None = None,
) -> DataFrame:
    """List the loan system's distinct term-loan balances on two dates."""
    return get_distinct_values(
        read_table(spark, data_dir, "term_loans"), "balance_new_1", [start, end], uen
    )


def validate_products_held(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = VALIDATION_START,
    end: DateLike = VALIDATION_END,
    uen: str | None = None,
) -> DataFrame:
    """List the level 3 products that each customer held on two dates."""
    return get_distinct_values(
        read_accounts(spark, data_dir), "lvl3_prod_dsc", [start, end], uen
    )


def validate_transaction_running_sum(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = VALIDATION_START,
    end: DateLike = VALIDATION_END,
    uen: str | None = None,
) -> DataFrame:
    """List external credits between two dates with each customer's running sum."""
    return compute_running_credits(read_volumes(spark, data_dir), start, end, uen)

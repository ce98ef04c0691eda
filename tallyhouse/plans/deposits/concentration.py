"""Deposit concentration across customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.money import columns_from_cents, to_cents, from_cents
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.operators.quantiles import quantile_buckets
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.series import filter_on_dates
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import (
    PERIOD,
    is_category,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.sources.workspace import materialize


def get_funded_depositors(accounts: DataFrame) -> DataFrame:
    """Return ``dep_bal`` in cents per customer and period, keeping only positive totals."""
    return (
        drop_null_customers(accounts)
        .filter(is_category("dep"))
        .groupBy(PERIOD, "uen")
        .agg(F.sum(to_cents("balance")).alias("dep_bal"))
        .filter("dep_bal > 0")
    )


def get_top_depositors(accounts: DataFrame, count: int = 20) -> DataFrame:
    """Return each period's largest depositors and their share of total deposits. Ties go to the smaller ``uen``."""
    depositors = get_funded_depositors(accounts)
    totals = depositors.groupBy(PERIOD).agg(F.sum("dep_bal").alias("total"))
    top_ranked = top_k(
        depositors, [PERIOD], [F.desc("dep_bal"), "uen"], count, "position"
    )
    return (
        top_ranked.withColumn(
            "so_far",
            F.sum("dep_bal").over(Window.partitionBy(PERIOD).orderBy("position")),
        )
        .join(totals, PERIOD)
        .select(
            PERIOD,
            "position",
            "uen",
            *columns_from_cents("dep_bal"),
            safe_divide("dep_bal", "total").alias("share"),
            safe_divide("so_far", "total").alias("cumulative_share"),
        )
    )


def compute_decile_migration(accounts: DataFrame, as_of: DateLike) -> DataFrame:
    """Aggregate customer counts and balances by their exact deposit deciles at ``as_of`` and a year earlier.

    Equal balances share a decile. A customer without deposit rows on a date has a null decile for that date.
    """
    period_ends = {"prev": month_end(as_of, -12), "curr": month_end(as_of)}
    balance = F.zeroifnull(to_cents("balance"))
    depositors = materialize(
        filter_on_dates(
            drop_null_customers(accounts).filter(is_category("dep")),
            PERIOD,
            period_ends.values(),
        )
        .groupBy("uen")
        .agg(
            *(
                sum_if(F.col(PERIOD) == period_end, balance).alias(label)
                for label, period_end in period_ends.items()
            )
        )
        .drop("uen")
    )
    deciles = quantile_buckets(depositors, list(period_ends), 10)
    return depositors.groupBy(
        *(decile.alias(f"{label}_decile") for label, decile in deciles.items())
    ).agg(
        F.count("*").alias("customer_cnt"),
        *(
            from_cents(F.zeroifnull(F.sum(label))).alias(f"{label}_total")
            for label in period_ends
        ),
    )


def top_depositors(spark: SparkSession, data_dir: str, *, count: int = 20) -> DataFrame:
    """Rank the largest depositors in each period and report their share of total deposits."""
    return get_top_depositors(read_accounts(spark, data_dir), count)


def deposit_decile_migration(
    spark: SparkSession, data_dir: str, *, as_of: DateLike = AS_OF
) -> DataFrame:
    """Count depositor transitions between balance deciles over a year."""
    return compute_decile_migration(read_accounts(spark, data_dir), as_of)

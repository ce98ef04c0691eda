"""Customer rollup as of each customer's latest reporting date, including customers that stopped reporting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import indicator, sum_if
from tallyhouse.functions.lists import flatten_distinct
from tallyhouse.functions.money import columns_from_cents
from tallyhouse.functions.ratios import relative_change
from tallyhouse.periods import TRAILING_YEAR_DAYS
from tallyhouse.plans.accounts import BALANCES, PERIOD
from tallyhouse.plans.balances.summaries import (
    aggregate_customer_months,
    read_customer_months,
)
from tallyhouse.sources.sinks import overwrite_table

LAST_PERIOD = "last_rpt_prd_end_dt"


def data_availability_indicator() -> Column:
    """Return 1 if either the USD deposit balance or the USD credit balance is positive, else 0."""
    return indicator(F.greatest("dep_bal_usd", "crd_bal_usd") > 0).alias(
        "data_availability_indicator"
    )


def at_last_report(accounts: DataFrame) -> DataFrame:
    """Return one row per customer, comparing its latest balances with totals for the 365 days ending on that date.

    All-null balances stay null, as do the metrics of a customer without a valid date. Rows are pre-aggregated by
    period, so the window that finds the latest date processes one row per month even for millions of accounts.
    """
    return last_report_of_months(aggregate_customer_months(accounts))


def last_report_of_months(monthly: DataFrame) -> DataFrame:
    """Compute ``at_last_report`` from the output of ``aggregate_customer_months``."""
    age_days = F.datediff(LAST_PERIOD, PERIOD)
    is_latest = age_days == 0
    in_trailing_year = age_days < TRAILING_YEAR_DAYS
    totals = (
        monthly.withColumn(LAST_PERIOD, F.max(PERIOD).over(Window.partitionBy("uen")))
        .filter(in_trailing_year | F.col(LAST_PERIOD).isNull())
        .groupBy("uen")
        .agg(
            *(sum_if(is_latest, name).alias(name) for name in BALANCES),
            *(
                sum_if(in_trailing_year, name).alias(f"rolling_{name}")
                for name in BALANCES
            ),
            flatten_distinct(
                F.collect_list(F.when(in_trailing_year, F.col("products")))
            ).alias("rolling_prd_list"),
            F.max(PERIOD).alias(LAST_PERIOD),
        )
    )
    return totals.select(
        "uen",
        *columns_from_cents(*BALANCES, *(f"rolling_{name}" for name in BALANCES)),
        "rolling_prd_list",
        LAST_PERIOD,
        relative_change("dep_bal_usd", "rolling_dep_bal_usd").alias("dep_bal_yoy"),
        relative_change("crd_bal_usd", "rolling_crd_bal_usd").alias("crd_bal_yoy"),
        data_availability_indicator(),
    )


def last_report_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    summaries: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each customer's balances and trailing-year totals as of its latest reporting date.

    If a ``summaries`` folder is given, only the months that changed since the last run are read from the snapshots.
    """
    return overwrite_table(
        last_report_of_months(read_customer_months(spark, data_dir, summaries)), output
    )

"""Validation sheets and scorecards that combine the four metric families from their three source tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.defaults import VALIDATION_CUSTOMER, VALIDATION_END, VALIDATION_START
from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.dates import end_of_month
from tallyhouse.functions.lists import collect_distinct
from tallyhouse.functions.money import columns_from_cents, to_cents, from_cents
from tallyhouse.functions.ratios import relative_change
from tallyhouse.operators.series import MONTH, filter_on_dates, build_month_calendar
from tallyhouse.operators.unions import union_all
from tallyhouse.periods import DateLike, as_date, month_ends
from tallyhouse.plans.accounts import PERIOD, has_deposit_type, read_accounts
from tallyhouse.plans.ledger import EXTERNAL_CREDITS, read_volumes
from tallyhouse.plans.validation.spot_checks import filter_by_customer
from tallyhouse.sources.tables import read_table


class Sources(NamedTuple):
    """Source tables for validation: account snapshots, loan system balances and monthly incoming volumes."""

    accounts: DataFrame
    loans: DataFrame
    volumes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Sources:
        """Read the three source tables from ``data_dir``."""
        loans = read_table(spark, data_dir, "term_loans")
        return cls(read_accounts(spark, data_dir), loans, read_volumes(spark, data_dir))

    def facts(self, dates: Sequence[date], uen: str | None = None) -> DataFrame:
        """Union the sources as ``(uen, period, dep, prd, loan, txn)`` so they can be aggregated without a join.

        The loan system contains duplicate balances, so they are deduplicated per customer and date.
        """
        accounts, loans, volumes = (
            filter_on_dates(filter_by_customer(table, uen), PERIOD, dates)
            for table in self
        )
        deposit = F.when(has_deposit_type(), to_cents("balance"))
        return union_all(
            accounts.select(
                "uen", PERIOD, deposit.alias("dep"), F.col("lvl3_prod_dsc").alias("prd")
            ),
            loans.select(
                "uen", PERIOD, to_cents("balance_new_1").alias("loan")
            ).distinct(),
            volumes.select("uen", PERIOD, to_cents(EXTERNAL_CREDITS).alias("txn")),
        )


def build_validation_sheet(
    sources: Sources, uen: str, start: DateLike, end: DateLike
) -> DataFrame:
    """Return one customer's metrics for each month-end from ``start`` through ``end``, including empty months."""
    calendar = build_month_calendar(sources.accounts.sparkSession, start, end)
    date_spine = calendar.select(
        F.lit(uen).alias("uen"), end_of_month(MONTH).alias(PERIOD)
    )
    monthly = (
        union_all(sources.facts(month_ends(start, end), uen), date_spine)
        .groupBy("uen", PERIOD)
        .agg(
            *(F.sum(name).alias(name) for name in ("dep", "loan", "txn")),
            collect_distinct("prd").alias("products"),
        )
    )
    return monthly.select(
        PERIOD,
        from_cents("dep").alias("deposit_balance"),
        from_cents("loan").alias("term_loan_balance"),
        from_cents("txn").alias("external_credits"),
        from_cents(F.sum("txn").over(Window.partitionBy("uen").orderBy(PERIOD))).alias(
            "running_credits"
        ),
        "products",
    )


def build_scorecard(sources: Sources, start: DateLike, end: DateLike) -> DataFrame:
    """Return each metric family's values at ``start`` and ``end`` and their relative change.

    The result has one row per customer present in any source on either date.
    """
    dates = {"curr": as_date(end), "prev": as_date(start)}
    agg_exprs = []
    for period, period_date in dates.items():
        in_period = F.col(PERIOD) == period_date
        agg_exprs += [
            sum_if(in_period, family).alias(f"{family}_{period}")
            for family in ("dep", "loan", "txn")
        ]
        agg_exprs.append(
            F.size(F.collect_set(F.when(in_period, F.col("prd")))).alias(
                f"prd_{period}"
            )
        )
    columns = []
    for family in ("dep", "loan", "txn", "prd"):
        period_columns = [f"{family}_{period}" for period in dates]
        columns += (
            period_columns if family == "prd" else columns_from_cents(*period_columns)
        )
        columns.append(relative_change(*period_columns).alias(f"{family}_yoy"))
    return (
        sources.facts(list(dates.values()))
        .groupBy("uen")
        .agg(*agg_exprs)
        .select("uen", *columns)
    )


def customer_validation_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    uen: str = VALIDATION_CUSTOMER,
    start: DateLike = VALIDATION_START,
    end: DateLike = VALIDATION_END,
) -> DataFrame:
    """Return one customer's deposits, term loans, incoming volume and products by month."""
    return build_validation_sheet(Sources.read(spark, data_dir), uen, start, end)


def customer_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    start: DateLike = VALIDATION_START,
    end: DateLike = VALIDATION_END,
) -> DataFrame:
    """Summarize deposits, loans, incoming volume and products per customer, with year-over-year changes."""
    return build_scorecard(Sources.read(spark, data_dir), start, end)

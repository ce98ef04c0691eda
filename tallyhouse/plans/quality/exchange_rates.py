"""Audit the exchange rates on account rows against the published rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    columns_from_cents,
    sum_cents,
    to_cents,
    convert_currency,
    convert_currency_total,
    from_cents,
)
from tallyhouse.functions.text import normalize_currency_code
from tallyhouse.plans.accounts import (
    CATEGORY,
    LABELS,
    PERIOD,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.plans.rates import build_month_end_rates, effective_usd_rate
from tallyhouse.sources.tables import read_table


def audit_exchange_rates(accounts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Aggregate row counts and USD values by period and rate status: missing, non-positive, unquoted, match or mismatch.

    ``usd_reported`` uses the row-level rates and ``usd_expected`` uses the published CAD rate. Rows are
    pre-aggregated by rate, so only a few per period are joined to the quotes.
    """
    row_rate = F.col("exg_rate_val")
    published_rate = F.col("usd_rate")
    totals_by_rate = accounts.groupBy(PERIOD, row_rate).agg(
        F.count("*").alias("rows"), sum_cents("balance").alias("balance")
    )
    status = (
        F.when(row_rate.isNull(), "missing")
        .when(row_rate <= 0, "not_positive")
        .when(published_rate.isNull(), "no_quote")
        .when(row_rate == published_rate, "agrees")
        .otherwise("differs")
    )
    return (
        build_month_end_rates(quotes.filter("ccy = 'CAD'"))
        .attach(totals_by_rate, F.lit("CAD"), F.col(PERIOD))
        .groupBy(PERIOD, status.alias("status"), published_rate.alias("published_rate"))
        .agg(
            F.sum("rows").alias("row_cnt"),
            from_cents(F.sum(F.col("balance") * row_rate)).alias("usd_reported"),
            from_cents(F.sum(F.col("balance") * published_rate)).alias("usd_expected"),
        )
    )


def compute_currency_misstatements(accounts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the USD misstatement per period and currency caused by the rollups treating every balance as CAD.

    Covers the rows that the rollups convert: customer deposit and credit rows with a non-null balance and rate.
    ``usd_published`` converts the same rows at their actual currency's rate, and is null if there is no quote.
    """
    currency = normalize_currency_code("ccy")
    totals = (
        drop_null_customers(accounts)
        .filter(F.col(CATEGORY).isin(*LABELS.values()))
        .dropna(subset=["balance", "exg_rate_val"])
        .groupBy(PERIOD, currency.alias("ccy"))
        .agg(
            F.count("*").alias("row_cnt"),
            sum_cents("balance").alias("balance_total"),
            F.sum(convert_currency(to_cents("balance"), "exg_rate_val")).alias(
                "usd_reported"
            ),
        )
    )
    usd_published = convert_currency_total(
        "balance_total", effective_usd_rate(F.col("ccy"))
    )
    return (
        build_month_end_rates(quotes.withColumn("ccy", currency))
        .attach(totals, F.col("ccy"), F.col(PERIOD))
        .withColumns(
            {
                "usd_published": usd_published,
                "overstatement": F.col("usd_reported") - usd_published,
            }
        )
        .select(
            PERIOD,
            "ccy",
            "row_cnt",
            *columns_from_cents(
                "balance_total", "usd_reported", "usd_published", "overstatement"
            ),
        )
    )


def exchange_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify the impact of missing or incorrect row-level exchange rates on the USD totals."""
    return audit_exchange_rates(
        read_accounts(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )


def currency_assumption_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify the error caused by treating USD and other foreign currency balances as CAD."""
    return compute_currency_misstatements(
        read_accounts(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )

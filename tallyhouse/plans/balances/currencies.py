"""Balance conversion based on each account's native currency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.money import to_cents, from_cents
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.functions.text import normalize_currency_code
from tallyhouse.operators.series import filter_on_dates
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import (
    CATEGORY,
    LABELS,
    PERIOD,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.plans.rates import build_month_end_rates, effective_usd_rate
from tallyhouse.sources.schemas import DATE_OR_TEXT, NUMBER, TEXT, require_columns
from tallyhouse.sources.tables import read_table

# Level 2 products whose name contains this word (case-insensitive) are excluded from current balances.
REVOLVING = "revolving"

CURRENT_BALANCE_COLUMNS = {
    "uen": TEXT,
    PERIOD: DATE_OR_TEXT,
    CATEGORY: TEXT,
    "lvl2_prod_dsc": TEXT,
    "ccy": TEXT,
    "balance": NUMBER,
    "exg_rate_val": NUMBER,
}


def non_revolving_balances(accounts: DataFrame, as_of: DateLike) -> DataFrame:
    """Sum each customer's non-revolving CAD and USD deposits and credit at ``as_of``, in both currencies.

    Categories match by substring, so brokered deposits and syndicated loans are included. Rows with a null
    level 2 product do not contribute, nor do rows missing a rate needed for conversion. Rows with a null customer
    form one group, so the totals stay complete.
    """
    require_columns(accounts, CURRENT_BALANCE_COLUMNS)
    balance = to_cents("balance")
    rate = F.col("exg_rate_val")
    is_usd = F.col("ccy") == "USD"
    is_cad = F.col("ccy") == "CAD"
    amounts = {
        "usd": F.when(is_usd, balance).when(is_cad, balance * rate),
        "cad": F.when(is_cad, balance).when(is_usd, safe_divide(balance, rate)),
    }
    is_non_revolving = ~F.lower("lvl2_prod_dsc").contains(REVOLVING)
    measures = []
    for kind, label in LABELS.items():
        is_included = F.col(CATEGORY).contains(label) & is_non_revolving
        measures += [
            from_cents(sum_if(is_included, amount)).alias(f"curr_{kind}_bal_{currency}")
            for currency, amount in amounts.items()
        ]
    return (
        filter_on_dates(accounts, PERIOD, [month_end(as_of)])
        .groupBy("uen")
        .agg(*measures)
    )


def convert_at_published_rates(accounts: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert balances at each period's latest published rates and sum them per customer, period and category.

    Currency codes ignore case and padding. ``unconverted_cnt`` counts balances excluded because of a missing rate.
    """
    currency = normalize_currency_code("ccy")
    period = F.col(PERIOD)
    month_end_rates = build_month_end_rates(fx_rates.withColumn("ccy", currency))
    rate = effective_usd_rate(currency)
    totals = (
        month_end_rates.attach(drop_null_customers(accounts), currency, period)
        .groupBy("uen", PERIOD, CATEGORY)
        .agg(
            from_cents(F.sum(to_cents("balance") * rate)).alias("bal_usd"),
            F.count(F.when(rate.isNull(), F.col("balance"))).alias("unconverted_cnt"),
        )
    )
    return month_end_rates.attach(totals, F.lit("CAD"), period).select(
        "uen",
        PERIOD,
        CATEGORY,
        "bal_usd",
        safe_divide("bal_usd", "usd_rate").alias("bal_cad"),
        "unconverted_cnt",
    )


def current_balances_by_currency(
    spark: SparkSession, data_dir: str, *, as_of: DateLike = AS_OF
) -> DataFrame:
    """Return each customer's current non-revolving deposit and credit balances in both USD and CAD."""
    return non_revolving_balances(read_accounts(spark, data_dir), as_of)


def all_currency_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer balances across all currencies and product categories, converted at published rates."""
    return convert_at_published_rates(
        read_accounts(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )

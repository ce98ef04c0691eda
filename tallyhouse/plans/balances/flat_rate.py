"""Per-currency reports at a flat FX rate: year-over-year by customer, and by account against assumed prior values.

Non-USD balances are converted to USD by multiplying by the rate. Non-CAD balances are converted to CAD by
dividing by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import FLAT_RATE, PRODUCT_TOTAL
from tallyhouse.functions.columns import count_non_null, alias_columns, sum_if
from tallyhouse.functions.dates import month_index
from tallyhouse.functions.money import columns_from_cents, to_cents, from_cents
from tallyhouse.functions.ratios import percent_change
from tallyhouse.operators.joins import with_group_totals
from tallyhouse.operators.series import filter_date_range, trailing_months_window
from tallyhouse.plans.accounts import (
    LABELS,
    PERIOD,
    PRODUCT_LEVELS,
    is_category,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.sources.schemas import DATE_OR_TEXT, NUMBER, TEXT, require_columns
from tallyhouse.sources.sinks import overwrite_table

CURRENCIES = ("usd", "cad")

# Prior-year values assumed by the account report, as fractions of the current value.
ASSUMED_PRIOR_DEPOSIT = 0.9
ASSUMED_PRIOR_CREDIT = 0.8
ASSUMED_PRIOR_VOLUME = 0.85

MAPPED_COLUMNS = {
    "uen": TEXT,
    PERIOD: DATE_OR_TEXT,
    "ccy": TEXT,
    "balance": NUMBER,
    "txn_vol": NUMBER,
    **dict.fromkeys(PRODUCT_LEVELS, TEXT),
}


def compute_yoy_by_currency(
    accounts: DataFrame, rate: float = FLAT_RATE, product_total: int = PRODUCT_TOTAL
) -> DataFrame:
    """Return one row per customer and period, with percent changes from the same month a year earlier.

    Incoming volume is not converted: each currency's column covers only accounts denominated in that currency.
    ``prod_cnt`` is the sum of the distinct counts of the four product levels.
    """
    require_columns(accounts, MAPPED_COLUMNS)
    balance = to_cents("balance")
    volume = to_cents("txn_vol")
    measures = {}
    for currency in CURRENCIES:
        is_native = _is_denominated_in(currency)
        measures[f"inc_txn_vol_curr_{currency}"] = sum_if(is_native, volume)
        for category in LABELS:
            # Sum before converting so that the total does not depend on row order.
            amount = F.when(is_category(category), balance)
            native = sum_if(is_native, amount)
            foreign = _convert_to_currency(currency, sum_if(~is_native, amount), rate)
            measures[f"{category}_bal_curr_{currency}"] = F.coalesce(
                native + foreign, native, foreign
            )
    level_counts = [F.size(F.collect_set(level)) for level in PRODUCT_LEVELS]
    monthly = (
        filter_date_range(drop_null_customers(accounts), PERIOD)
        .groupBy("uen", PERIOD)
        .agg(*alias_columns(measures), sum(level_counts).alias("prod_cnt"))
        .withColumn("month", month_index(PERIOD))
    )
    prior_year_window = trailing_months_window(["uen"], "month", 12, 12)
    with_prior_year = monthly.withColumns(
        {
            name.replace("_curr_", "_prev_"): F.max(name).over(prior_year_window)
            for name in measures
        }
    )

    columns = []
    for metric in ("dep_bal", "crd_bal", "inc_txn_vol"):
        columns += columns_from_cents(
            *(
                f"{metric}_{period}_{currency}"
                for period in ("curr", "prev")
                for currency in CURRENCIES
            )
        )
        for currency in CURRENCIES:
            change = percent_change(
                f"{metric}_curr_{currency}", f"{metric}_prev_{currency}"
            )
            columns.append(change.alias(f"{metric}_yoy_change_{currency}"))
    return with_prior_year.select(
        "uen",
        PERIOD,
        *columns,
        "prod_cnt",
        (F.col("prod_cnt") / product_total).alias("prod_pen"),
    )


def compute_account_metrics(
    accounts: DataFrame,
    rate: float = FLAT_RATE,
    product_total: int = PRODUCT_TOTAL,
    *,
    prior_deposit: float = ASSUMED_PRIOR_DEPOSIT,
    prior_credit: float = ASSUMED_PRIOR_CREDIT,
    prior_volume: float = ASSUMED_PRIOR_VOLUME,
    count_empty_levels: bool = False,
) -> DataFrame:
    """Return 16 columns with display names for each snapshot row, for sources that have no history yet.

    Prior-year values are assumed to be fixed fractions of the row's unconverted amounts, and every balance is
    reported as both a deposit and a credit balance. Incoming volume is the customer's total across all its rows.
    """
    require_columns(accounts, MAPPED_COLUMNS)
    volume_aggs = {
        currency: from_cents(sum_if(_is_denominated_in(currency), to_cents("txn_vol")))
        for currency in CURRENCIES
    }
    with_volumes = with_group_totals(
        accounts.select(*MAPPED_COLUMNS), "uen", **volume_aggs
    )
    balance = F.col("balance")
    balances = {
        c: F.when(_is_denominated_in(c), balance).otherwise(
            _convert_to_currency(c, balance, rate)
        )
        for c in CURRENCIES
    }
    customer_volumes = {currency: F.col(currency) for currency in CURRENCIES}
    sections = (
        ("Deposit Balance", "Deposit", balances, balance * prior_deposit),
        ("Credit Balance", "Credit", balances, balance * prior_credit),
        (
            "Incoming Transaction Volume",
            "Transaction Volume",
            customer_volumes,
            F.col("txn_vol") * prior_volume,
        ),
    )
    report_columns = {
        "Unique Identifier": F.col("uen"),
        "Report Period End Date": F.col(PERIOD),
    }
    for value_label, change_label, values, prior in sections:
        for currency, value in values.items():
            report_columns[f"{value_label} in {currency.upper()}"] = value
        for currency, value in values.items():
            report_columns[
                f"Year-over-Year {change_label} Change in {currency.upper()}"
            ] = percent_change(value, prior)
    product_count = (
        F.lit(len(PRODUCT_LEVELS))
        if count_empty_levels
        else count_non_null(PRODUCT_LEVELS)
    )
    report_columns["Current Product Count"] = product_count
    report_columns["Product Penetration"] = product_count / product_total
    return with_volumes.select(*alias_columns(report_columns))


def _is_denominated_in(currency: str) -> Column:
    return F.col("ccy").eqNullSafe(currency.upper())


def _convert_to_currency(currency: str, foreign_amount: Column, rate: float) -> Column:
    return foreign_amount * rate if currency == "usd" else foreign_amount / rate


def customer_yoy_by_currency(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = FLAT_RATE,
    product_total: int = PRODUCT_TOTAL,
) -> DataFrame:
    """Build the 22-column customer table of year-over-year balances and incoming volume per currency."""
    return compute_yoy_by_currency(read_accounts(spark, data_dir), rate, product_total)


def account_metrics_report(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = FLAT_RATE,
    product_total: int = PRODUCT_TOTAL,
    count_empty_levels: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write the account-level report of converted balances, customer volumes and product penetration."""
    report = compute_account_metrics(
        read_accounts(spark, data_dir),
        rate,
        product_total,
        count_empty_levels=count_empty_levels,
    )
    return overwrite_table(report, output)

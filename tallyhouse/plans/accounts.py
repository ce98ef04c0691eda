"""Shared definitions for the account snapshots: key columns, labels and derived balance measures."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_cents, convert_currency
from tallyhouse.sources.schemas import DATE_OR_TEXT, NUMBER, TEXT
from tallyhouse.sources.tables import read_table

PERIOD = "rpt_prd_end_dt"

PRODUCT_LEVELS = ("lvl1_prod_dsc", "lvl2_prod_dsc", "lvl3_prod_dsc", "lvl4_prod_dsc")
CATEGORY = PRODUCT_LEVELS[0]

# Deposit and credit category labels in the snapshots and in the legacy borrower extract.
LABELS = {"dep": "deposits", "crd": "loans"}
EXTRACT_LABELS = {"dep": "deposit", "crd": "loan"}

# Period, category and exchange rate column names in the legacy borrower extract.
EXTRACT_PERIOD = "rpt_prd_end_date"
EXTRACT_CATEGORY = "level_1_product_description"
EXTRACT_RATE = "cad_to_us_exchange_rate"

# Account type codes: D for demand or savings accounts, T for term deposits, L for term loans.
DEMAND_ACCOUNT_TYPE = "D"
DEPOSIT_ACCOUNT_TYPES = (DEMAND_ACCOUNT_TYPE, "T")
TERM_LOAN_ACCOUNT_TYPE = "L"

BALANCES = ("dep_bal_usd", "dep_bal_cad", "crd_bal_usd", "crd_bal_cad")

# Snapshot columns required by the customer rollups.
ROLLUP_COLUMNS = {
    "uen": TEXT,
    PERIOD: DATE_OR_TEXT,
    CATEGORY: TEXT,
    "prod_nm": TEXT,
    "balance": NUMBER,
    "exg_rate_val": NUMBER,
}


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the month-end snapshots. The expected grain is one row per account and period."""
    return read_table(spark, data_dir, "account_universe")


def drop_null_customers(df: DataFrame) -> DataFrame:
    """Drop rows with a null customer ID (``uen``)."""
    return df.filter("uen IS NOT NULL")


def is_category(kind: str) -> Column:
    """Check whether a snapshot row's category exactly matches the deposit (``dep``) or credit (``crd``) label."""
    return F.col(CATEGORY) == LABELS[kind]


def has_deposit_type() -> Column:
    """Check whether a snapshot row has a deposit account type, regardless of its category label."""
    return F.col("ac_tp_cd").isin(*DEPOSIT_ACCOUNT_TYPES)


def days_to_maturity() -> Column:
    """Return the days from the period end to the account's maturity date, falling back to the facility's."""
    return F.datediff(F.coalesce("ac_maturity_dt", "maturity_dt"), PERIOD)


def balance_contributions(
    category_col: str = CATEGORY,
    rate_col: str = "exg_rate_val",
    labels: Mapping[str, str] = LABELS,
) -> dict[str, Column]:
    """Return each row's contribution in cents to the four ``BALANCES``, or null where it does not contribute.

    The balance is treated as CAD regardless of the account's currency, and converted at the row's own rate.
    """
    cad = to_cents("balance")
    usd = convert_currency(cad, rate_col)
    contributions = {}
    for kind, label in labels.items():
        matches_category = F.col(category_col) == label
        contributions[f"{kind}_bal_usd"] = F.when(matches_category, usd)
        contributions[f"{kind}_bal_cad"] = F.when(matches_category, cad)
    return contributions


def category_totals() -> list[Column]:
    """Return the ``dep_bal`` and ``crd_bal`` aggregates in unconverted cents, defaulting to 0."""
    balance = to_cents("balance")
    return [
        F.zeroifnull(F.sum(F.when(is_category(kind), balance))).alias(f"{kind}_bal")
        for kind in LABELS
    ]

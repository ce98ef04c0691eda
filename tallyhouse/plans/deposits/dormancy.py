"""Dormant deposit accounts: those with a positive balance but no recent customer activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.dates import to_utc_date
from tallyhouse.functions.money import columns_from_cents, to_cents
from tallyhouse.operators.series import filter_on_dates
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import DEMAND_ACCOUNT_TYPE, PERIOD, read_accounts
from tallyhouse.plans.ledger import CREDIT, DEBIT
from tallyhouse.sources.tables import read_table


def find_dormant_accounts(
    accounts: DataFrame, postings: DataFrame, as_of: DateLike, months: int = 12
) -> DataFrame:
    """Return funded demand and savings accounts at ``as_of`` with no credit or debit in the last ``months`` months.

    Fees and interest are bank-initiated and do not count as activity. Accounts opened within the lookback window
    are too new to classify. Accounts are deduplicated by keeping the highest balance and smallest customer key.
    """
    as_of, dormancy_cutoff = month_end(as_of), month_end(as_of, -months)
    funded_accounts = (
        filter_on_dates(
            accounts.filter(F.col("ac_tp_cd") == DEMAND_ACCOUNT_TYPE), PERIOD, [as_of]
        )
        .groupBy("acct_id")
        .agg(
            F.min("uen").alias("uen"),
            to_cents(F.max("balance")).alias("balance"),
            F.min("ac_open_dt").alias("opened"),
        )
        .filter(F.col("balance") > 0)
    )
    posting_date = to_utc_date("posted_ts")
    last_activity = (
        postings.filter(F.col("txn_tp").isin(CREDIT, DEBIT) & (posting_date <= as_of))
        .groupBy("acct_id")
        .agg(F.max(posting_date).alias("last_used_dt"))
    )
    inactive_since = F.greatest("last_used_dt", "opened")
    return (
        funded_accounts.join(last_activity, "acct_id", "left")
        .filter(inactive_since.isNull() | (inactive_since <= dormancy_cutoff))
        .select(
            "acct_id",
            "uen",
            *columns_from_cents("balance"),
            "last_used_dt",
            F.datediff(F.lit(as_of), "last_used_dt").alias("idle_days"),
        )
    )


def dormant_deposit_accounts(
    spark: SparkSession, data_dir: str, *, as_of: DateLike = AS_OF, months: int = 12
) -> DataFrame:
    """List funded demand and savings accounts with no recent activity (one year by default)."""
    return find_dormant_accounts(
        read_accounts(spark, data_dir),
        read_table(spark, data_dir, "postings"),
        as_of,
        months,
    )

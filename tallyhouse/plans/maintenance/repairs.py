"""Repair data quality issues in the snapshots and measure the impact on reported figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.text import trim_spaces_and_tabs
from tallyhouse.operators.differences import compare_columns
from tallyhouse.operators.joins import lookup_join
from tallyhouse.periods import DateLike
from tallyhouse.plans.accounts import CATEGORY, PERIOD, read_accounts
from tallyhouse.plans.balances.rolling import rolling_rollup
from tallyhouse.plans.quality.labels import find_inconsistent_labels
from tallyhouse.plans.rates import build_month_end_rates
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import materialize

_TEXT_COLUMNS = ("uen", CATEGORY, "lvl2_prod_dsc", "prod_nm", "ccy")
_VALUE_COLUMNS = ("balance", *_TEXT_COLUMNS, "exg_rate_val", "txn_vol")


def repair_snapshots(accounts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one clean row per account and period for the balance reports, listing the changes in ``repaired``.

    - Rows are deduplicated by account and period, keeping the highest balance. The retained row is flagged ``copy``
      if its duplicates matched it on all returned columns, and ``conflict`` otherwise.
    - Text is trimmed and empty strings become null. Categories are lowercased and currencies are uppercased.
    - Product names are normalized to the canonical spelling from ``find_inconsistent_labels``.
    - A missing customer ID is forward-filled from the account's earlier months, or else backward-filled.
    - The exchange rate is set to the period's published CAD rate, falling back to the row's own rate if positive.
    """
    row_values = F.struct(*_VALUE_COLUMNS)
    duplicate_type = F.when(F.min(row_values) != F.max(row_values), "conflict").when(
        F.count("*") > 1, "copy"
    )
    deduplicated = accounts.groupBy("acct_id", PERIOD).agg(
        F.max(row_values).alias("kept"), duplicate_type.alias("dropped")
    )
    inconsistent_labels = find_inconsistent_labels(accounts, ["prod_nm"])
    spelling_lookup = materialize(
        inconsistent_labels.select(F.col("spelling").alias("prod_nm"), "usual_spelling")
    )
    deduplicated = lookup_join(
        deduplicated.select("acct_id", PERIOD, "kept.*", "dropped"),
        spelling_lookup,
        ["prod_nm"],
    )
    with_rates = build_month_end_rates(quotes.filter("ccy = 'CAD'")).attach(
        deduplicated, F.lit("CAD"), F.col(PERIOD)
    )
    trimmed_cols = {
        name: F.nullif(trim_spaces_and_tabs(name), F.lit("")) for name in _TEXT_COLUMNS
    }
    running_window = (
        Window.partitionBy("acct_id")
        .orderBy(PERIOD)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_customer = F.last(trimmed_cols["uen"], ignorenulls=True).over(running_window)
    first_customer = F.first(trimmed_cols["uen"], ignorenulls=True).over(
        unbounded_window
    )
    clean_cols = {
        "uen": F.coalesce(last_customer, first_customer),
        CATEGORY: F.lower(trimmed_cols[CATEGORY]),
        "lvl2_prod_dsc": trimmed_cols["lvl2_prod_dsc"],
        "prod_nm": F.nullif(F.coalesce("usual_spelling", "prod_nm"), F.lit("")),
        "ccy": F.upper(trimmed_cols["ccy"]),
        "exg_rate_val": F.coalesce(
            "usd_rate", F.when(F.col("exg_rate_val") > 0, F.col("exg_rate_val"))
        ),
    }
    changes = F.array(
        "dropped",
        *(
            F.when(~F.col("clean")[name].eqNullSafe(F.col(name)), name)
            for name in clean_cols
        ),
    )
    return with_rates.withColumn("clean", F.struct(*alias_columns(clean_cols))).select(
        "acct_id",
        PERIOD,
        "clean.*",
        "balance",
        "txn_vol",
        F.array_compact(changes).alias("repaired"),
    )


def compute_repair_impact(
    accounts: DataFrame, quotes: DataFrame, as_of: DateLike
) -> DataFrame:
    """For each customer rollup column, count the customers whose value changes after the snapshots are repaired."""
    published, repaired = (
        rolling_rollup(df, as_of)
        for df in (accounts, repair_snapshots(accounts, quotes))
    )
    return compare_columns(published, repaired, ["uen"])


def repaired_account_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the snapshots and fix inconsistent labels, missing customer IDs and incorrect exchange rates."""
    return repair_snapshots(
        read_accounts(spark, data_dir), read_table(spark, data_dir, "fx_rates")
    )


def rollup_repair_impact(
    spark: SparkSession, data_dir: str, *, as_of: DateLike = AS_OF
) -> DataFrame:
    """Count the customers whose published figures would change if the snapshots were repaired."""
    return compute_repair_impact(
        read_accounts(spark, data_dir), read_table(spark, data_dir, "fx_rates"), as_of
    )

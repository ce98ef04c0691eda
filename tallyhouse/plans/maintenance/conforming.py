"""Conform source data to a common schema and standardize its values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.text import parse_yes_no
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.series import filter_date_range
from tallyhouse.plans.accounts import (
    CATEGORY,
    EXTRACT_CATEGORY,
    EXTRACT_LABELS,
    EXTRACT_PERIOD,
    EXTRACT_RATE,
    LABELS,
    PERIOD,
    days_to_maturity,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.sources.tables import read_table

# Maps each normalized flag to its text column in the source system.
TEXT_FLAGS = {
    "is_revolving": "rlvr_ind",
    "is_amortizing": "amortizing_ind",
    "is_redeemed": "rdm_ind_mech",
    "is_renewed": "renew_ind_mech",
    "is_new": "new_ind_ips",
}

_SHARED_COLUMNS = ("uen", PERIOD, CATEGORY, "prod_nm", "balance", "exg_rate_val")


def conform_to_snapshot_schema(extract: DataFrame) -> DataFrame:
    """Map the legacy extract to the snapshot column names, month-end dates and labels, dropping undated rows."""
    renamed = extract.withColumnsRenamed(
        {
            EXTRACT_PERIOD: PERIOD,
            EXTRACT_CATEGORY: CATEGORY,
            EXTRACT_RATE: "exg_rate_val",
        }
    )
    return (
        filter_date_range(renamed, PERIOD)
        .withColumn(PERIOD, F.last_day(PERIOD))
        .replace(
            {EXTRACT_LABELS[category]: label for category, label in LABELS.items()},
            subset=CATEGORY,
        )
        .select(*_SHARED_COLUMNS)
    )


def merge_sources(accounts: DataFrame, extract: DataFrame) -> DataFrame:
    """Union the snapshots with legacy extract rows for the customer months missing from the snapshots.

    The result has the columns required by the customer rollups and can be passed to them directly.
    """
    snapshots = drop_null_customers(accounts).select(*_SHARED_COLUMNS)
    snapshot_keys = snapshots.select("uen", PERIOD).distinct()
    legacy_only = skew_join(
        conform_to_snapshot_schema(drop_null_customers(extract)),
        snapshot_keys,
        ["uen", PERIOD],
        "left_anti",
    )
    return snapshots.withColumn("origin", F.lit("current")).unionByName(
        legacy_only.withColumn("origin", F.lit("older"))
    )


def derive_flags_and_durations(accounts: DataFrame) -> DataFrame:
    """Normalize each row's flags to 0 or 1, detect conflicting revolving flags, and derive age and remaining term."""
    flags = {name: parse_yes_no(source_col) for name, source_col in TEXT_FLAGS.items()}
    return accounts.select(
        "acct_id",
        PERIOD,
        *alias_columns(flags),
        F.coalesce(flags["is_revolving"] != F.col("rvlvr_ind"), F.lit(False)).alias(
            "revolving_conflict"
        ),
        F.datediff(PERIOD, "ac_open_dt").alias("age_days"),
        days_to_maturity().alias("days_to_maturity"),
    )


def unify_source_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill customer months missing from the snapshots with legacy extract rows, using a common schema."""
    return merge_sources(
        read_accounts(spark, data_dir), read_table(spark, data_dir, "borrower_balances")
    )


def clean_flags_and_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the mixed yes/no flags to 0 and 1, and derive account age and remaining term."""
    return derive_flags_and_durations(read_accounts(spark, data_dir))

"""Detect duplicate account and period keys in the snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import fingerprint
from tallyhouse.functions.money import to_cents, from_cents
from tallyhouse.operators.joins import lookup_join
from tallyhouse.plans.accounts import PERIOD, read_accounts
from tallyhouse.sources.workspace import materialize


def find_duplicate_keys(accounts: DataFrame) -> DataFrame:
    """Return one row per duplicated account and period, classified as exact copies or conflicting versions.

    Duplicate keys are found by reading only three columns. The rows for those keys are then compared by a
    fingerprint of all columns, which avoids shuffling the wide rows.
    """
    key_columns = ["acct_id", PERIOD]
    totals = accounts.groupBy(*key_columns).agg(
        F.count("*").alias("row_cnt"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
        from_cents(F.sum(to_cents("balance"))).alias("balance_sum"),
    )
    duplicates = materialize(totals.filter("row_cnt > 1"))
    fingerprints = accounts.select(*key_columns, *fingerprint(accounts.columns)).toDF(
        *key_columns, "high", "low"
    )
    version_counts = (
        lookup_join(fingerprints, duplicates.select(*key_columns), key_columns, "inner")
        .groupBy(*key_columns)
        .agg(F.count_distinct("high", "low").alias("version_cnt"))
    )
    duplicate_type = (
        F.when(F.col("version_cnt") == 1, "copy").otherwise("conflict").alias("kind")
    )
    return duplicates.join(version_counts, key_columns).select(
        *key_columns,
        "row_cnt",
        "version_cnt",
        duplicate_type,
        "min_balance",
        "max_balance",
        "balance_sum",
    )


def repeated_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate account and period keys that would inflate balances."""
    return find_duplicate_keys(read_accounts(spark, data_dir))

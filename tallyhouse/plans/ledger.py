"""Shared constants and helpers for incoming volume: ledger postings and their monthly aggregate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.series import filter_date_range
from tallyhouse.operators.unions import union_all
from tallyhouse.plans.accounts import drop_null_customers
from tallyhouse.sources.tables import read_table

CREDIT, DEBIT = "CREDIT", "DEBIT"

# Each wide-format row holds credit totals for its own month (1) and the preceding months (2-18).
WIDE_MONTHS = range(1, 19)

EXTERNAL_CREDITS = "sum_credit_trans_ext1"


def month_column(month_number: int) -> str:
    """Return the wide-format column name for credits ``month_number - 1`` months before the row's month."""
    return f"sum_credit_trans{month_number}"


def read_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly incoming volumes in the current 18-month schema."""
    return read_table(spark, data_dir, "op_acct_txn")


def read_volume_layouts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the current volume table and the archive, which uses the legacy 12-month schema."""
    return read_volumes(spark, data_dir), read_table(
        spark, data_dir, "op_acct_txn_archive"
    )


def read_volume_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and archived volumes, filling columns missing from the archive with nulls."""
    return union_all(*read_volume_layouts(spark, data_dir))


def filter_incoming_postings(postings: DataFrame) -> DataFrame:
    """Return the credit postings that count as a customer's incoming volume, with ``value_dt`` parsed as a date."""
    return filter_date_range(
        drop_null_customers(postings).filter(F.col("txn_tp") == CREDIT), "value_dt"
    )

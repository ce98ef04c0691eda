"""Detect case and whitespace inconsistencies in keys and labels that jobs compare by exact match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_cents, from_cents
from tallyhouse.functions.text import trim_spaces_and_tabs
from tallyhouse.plans.accounts import CATEGORY, read_accounts

MATCHED_COLUMNS = ("uen", CATEGORY, "prod_nm", "ac_tp_cd", "ccy")


def find_inconsistent_labels(
    accounts: DataFrame, columns: Sequence[str] = MATCHED_COLUMNS
) -> DataFrame:
    """Find values that are padded with spaces or tabs, or differ from their canonical spelling only in case.

    The canonical spelling is the most frequent unpadded variant, with ties broken in ascending order. If all variants
    are padded, it is the most frequent one after trimming, with a row count of 0. ``balance_total`` is the variant's
    unconverted balance, which is missing from the canonical spelling's totals.
    """
    spellings = (
        accounts.unpivot("balance", list(columns), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(
            F.count("*").alias("row_cnt"),
            from_cents(sum_cents("balance")).alias("balance_total"),
        )
    )
    trimmed = trim_spaces_and_tabs("spelling")
    unpadded_count = F.when(trimmed == F.col("spelling"), F.col("row_cnt")).otherwise(0)
    variant_window = Window.partitionBy("column_name", F.lower(trimmed))
    ranking_window = variant_window.orderBy(
        unpadded_count.desc(), F.desc("row_cnt"), "spelling"
    )
    canonical_columns = {
        "usual_spelling": F.first(trimmed).over(ranking_window),
        "usual_row_cnt": F.first(unpadded_count).over(ranking_window),
    }
    return spellings.withColumns(canonical_columns).filter("spelling != usual_spelling")


def label_spelling_audit(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = MATCHED_COLUMNS
) -> DataFrame:
    """Report keys and labels that fail exact matching due to padding or case, with the affected balances."""
    return find_inconsistent_labels(read_accounts(spark, data_dir), columns)

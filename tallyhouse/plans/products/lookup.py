"""Apply and audit the manually maintained lookup table that maps product levels to reporting attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_cents, from_cents
from tallyhouse.functions.text import KEY_SEPARATOR, NULL_PLACEHOLDER
from tallyhouse.operators.joins import JOIN_KEY, normalized_join, with_join_key
from tallyhouse.plans.accounts import PERIOD, PRODUCT_LEVELS, read_accounts
from tallyhouse.sources.tables import read_table

_ACCOUNT_COLUMNS = ("acct_id", PERIOD, "uen", "balance")
_ATTRIBUTES = ("map_id", "prod_family", "report_line")


def compute_lookup_coverage(
    accounts: DataFrame, product_map: DataFrame, columns: Sequence[str] = PRODUCT_LEVELS
) -> DataFrame:
    """Classify each normalized join key on either side as unused, unmapped, mapped or ambiguous, with its totals.

    Both sides are aggregated before the join, so an ambiguous key cannot fan out and inflate its balance.
    """
    account_totals = (
        with_join_key(accounts, columns)
        .groupBy(JOIN_KEY)
        .agg(
            F.count("*").alias("row_cnt"),
            F.count_distinct("acct_id").alias("account_cnt"),
            from_cents(F.sum(to_cents("balance"))).alias("balance_total"),
        )
    )
    mapping_counts = (
        with_join_key(product_map, columns)
        .groupBy(JOIN_KEY)
        .agg(F.count("*").alias("map_cnt"))
    )
    status = (
        F.when(F.col("row_cnt") == 0, "unused")
        .when(F.col("map_cnt") == 0, "unmapped")
        .when(F.col("map_cnt") == 1, "mapped")
        .otherwise("ambiguous")
    )
    count_columns = ["map_cnt", "row_cnt", "account_cnt"]
    joined = account_totals.join(mapping_counts, JOIN_KEY, "full").fillna(
        0, count_columns
    )
    return joined.select(
        JOIN_KEY, status.alias("status"), *count_columns, "balance_total"
    )


def normalized_product_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = PRODUCT_LEVELS,
    null_stand_in: str = NULL_PLACEHOLDER,
    separator: str = KEY_SEPARATOR,
) -> DataFrame:
    """Enrich account rows with the attributes of every matching product map entry, ignoring case and padding."""
    product_map = read_table(spark, data_dir, "product_map").select(
        *columns, *_ATTRIBUTES
    )
    enriched = normalized_join(
        read_accounts(spark, data_dir), product_map, columns, null_stand_in, separator
    )
    return enriched.select(*_ACCOUNT_COLUMNS, *columns, JOIN_KEY, *_ATTRIBUTES)


def product_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keys are missing, duplicated or unused in the product map."""
    return compute_lookup_coverage(
        read_accounts(spark, data_dir), read_table(spark, data_dir, "product_map")
    )

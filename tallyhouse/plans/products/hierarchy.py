"""The four-level product hierarchy, derived from the account snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.lists import collect_distinct, flatten_distinct
from tallyhouse.functions.money import columns_from_cents, to_cents
from tallyhouse.functions.paths import from_path, to_path
from tallyhouse.plans.accounts import PERIOD, PRODUCT_LEVELS, read_accounts
from tallyhouse.sources.sinks import overwrite_table

_DISTINCT_COUNT_COLUMNS = {"account_cnt": "acct_id", "customer_cnt": "uen"}


def compute_hierarchy_totals(accounts: DataFrame) -> DataFrame:
    """Compute account counts, customer counts and balances per period and node, with the grand total at depth 0.

    ``depth`` distinguishes a subtotal from a null level in the data. A rollup with distinct counts would expand
    each row 15 times. Instead, holders are pre-aggregated by their set of leaf nodes, and this small result is
    rolled up once to each distinct ancestor of the set. A single scan serves all three groupings: by account,
    by customer and, for balances, by leaf.

    Collecting the sets requires each task to sort one copy of every row per grouping. To keep that sort small,
    each copy carries only the values its grouping needs and encodes the leaf once, as a path.
    """
    measures = F.explode(F.lit([*_DISTINCT_COUNT_COLUMNS, "balances"])).alias("measure")
    grouping_keys = {**_DISTINCT_COUNT_COLUMNS, "balances": "leaf"}
    key_columns = {
        name: F.when(F.col("measure") == name, F.col(key))
        for name, key in grouping_keys.items()
    }
    is_balance_row = F.col("measure") == "balances"
    value_columns = {
        "leaf": F.when(~is_balance_row, F.col("leaf")),
        "cents": F.when(is_balance_row, to_cents("balance")),
        "rate": F.when(is_balance_row, F.col("exg_rate_val")),
    }
    leaf_sets = (
        accounts.withColumn("leaf", to_path(PRODUCT_LEVELS))
        .select("*", measures)
        .select(PERIOD, *alias_columns(key_columns), *alias_columns(value_columns))
        .groupBy(*grouping_keys, PERIOD)
        .agg(
            collect_distinct(F.coalesce("leaf", "balances")).alias("leaves"),
            F.sum("cents").cast("decimal(28,0)").alias("bal_cad"),
            F.sum(F.col("cents") * F.col("rate")).alias("bal_usd"),
        )
    )
    leaves = F.transform("leaves", lambda path: from_path(path, len(PRODUCT_LEVELS)))
    balance_sums = [F.sum(name).alias(name) for name in ("bal_cad", "bal_usd")]
    totals = (
        leaf_sets.groupBy(PERIOD, "leaves")
        .agg(
            *(F.count(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS),
            *balance_sums,
        )
        .withColumn(
            "node", F.explode(flatten_distinct(F.transform(leaves, _path_prefixes)))
        )
        .groupBy(PERIOD, "node")
        .agg(
            *(F.sum(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS),
            *balance_sums,
        )
    )
    levels = [
        F.get("node", index).alias(level) for index, level in enumerate(PRODUCT_LEVELS)
    ]
    return totals.select(
        PERIOD,
        F.size("node").alias("depth"),
        *levels,
        *_DISTINCT_COUNT_COLUMNS,
        *columns_from_cents("bal_cad", "bal_usd"),
    )


def _path_prefixes(leaf: Column) -> Column:
    return F.array(
        *(F.slice(leaf, 1, depth) for depth in range(len(PRODUCT_LEVELS) + 1))
    )


def distinct_product_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = PRODUCT_LEVELS,
    output: str | None = None,
) -> DataFrame:
    """Write the distinct combinations of the given snapshot columns (the product levels by default)."""
    return overwrite_table(
        read_accounts(spark, data_dir).select(*columns).distinct(), output
    )


def product_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report balances, account counts and customer counts for every product hierarchy node, including subtotals."""
    return compute_hierarchy_totals(read_accounts(spark, data_dir))

"""Stratified sampling of customers for manual validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.series import filter_on_dates
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import (
    PERIOD,
    is_category,
    read_accounts,
    drop_null_customers,
)


def draw_stratified_sample(
    accounts: DataFrame, as_of: DateLike, seed: int, per_stratum: int = 25
) -> DataFrame:
    """Sample up to ``per_stratum`` customers per relationship type and add their sampling weights.

    Customers are ranked by a seeded hash of their key. Selection probability is independent of the number of
    accounts, and the sample is deterministic regardless of row order, partitioning or task retries.
    """
    has_deposits = F.bool_or(is_category("dep"))
    has_loans = F.bool_or(is_category("crd"))
    stratum = (
        F.when(has_deposits & has_loans, "both")
        .when(has_deposits, "deposits_only")
        .when(has_loans, "loans_only")
        .otherwise("neither")
    )
    snapshot = filter_on_dates(
        drop_null_customers(accounts), PERIOD, [month_end(as_of)]
    )
    population = snapshot.groupBy("uen").agg(stratum.alias("stratum"))
    sizes = population.groupBy("stratum").agg(F.count("*").alias("stratum_size"))
    sample = top_k(
        population,
        ["stratum"],
        [F.xxhash64(F.lit(seed), "uen"), "uen"],
        per_stratum,
        "draw_no",
    )
    weight = safe_divide("stratum_size", F.least("stratum_size", F.lit(per_stratum)))
    return sample.join(sizes, "stratum").select(
        "stratum", "draw_no", "uen", "stratum_size", weight.alias("weight")
    )


def validation_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: DateLike = AS_OF,
    seed: int = 0,
    per_stratum: int = 25,
) -> DataFrame:
    """Draw a reproducible random sample of customers, stratified by relationship type."""
    return draw_stratified_sample(
        read_accounts(spark, data_dir), as_of, seed, per_stratum
    )

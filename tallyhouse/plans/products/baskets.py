"""Market basket analysis. A basket is the set of distinct products that a customer holds."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.lists import collect_distinct
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.operators.series import filter_on_dates
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import PERIOD, read_accounts, drop_null_customers
from tallyhouse.plans.products.holdings import filter_valid_holdings
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import materialize_with_metrics


def compute_pair_affinity(accounts: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, confidence and lift per period and ordered pair of products held together.

    Avoids a self-join on accounts or customers. Identical baskets are aggregated first and product pairs are
    generated within each distinct basket, so only pairs that actually co-occur are produced.
    """
    baskets = (
        filter_valid_holdings(accounts)
        .groupBy(PERIOD, "uen")
        .agg(collect_distinct("prod_nm").alias("basket"))
        .groupBy(PERIOD, "basket")
        .count()
    )
    # Self-pairs give each product's holder count. The self-pair at position 0 counts each basket exactly once.
    is_self_pair = F.col("prod_a") == F.col("prod_b")
    pairs = (
        baskets.select(
            PERIOD, "count", "basket", F.posexplode("basket").alias("place", "prod_a")
        )
        .withColumn("prod_b", F.explode("basket"))
        .groupBy(PERIOD, "prod_a", "prod_b")
        .agg(
            F.sum("count").alias("both_cnt"),
            sum_if(is_self_pair & (F.col("place") == 0), "count").alias("baskets"),
        )
    )
    holder_count = sum_if(is_self_pair, "both_cnt")
    with_marginals = pairs.withColumns(
        {
            "customers": F.sum("baskets").over(Window.partitionBy(PERIOD)),
            "holders_a": holder_count.over(Window.partitionBy(PERIOD, "prod_a")),
            "holders_b": holder_count.over(Window.partitionBy(PERIOD, "prod_b")),
        }
    )
    confidence = safe_divide("both_cnt", "holders_a")
    lift = confidence * safe_divide("customers", "holders_b")
    return with_marginals.filter(~is_self_pair).select(
        PERIOD,
        "prod_a",
        "prod_b",
        "both_cnt",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )


def find_frequent_bundles(
    accounts: DataFrame, as_of: DateLike, min_holders: int = 3, min_percent: float = 1.0
) -> DataFrame:
    """Find level-3 product itemsets of any size that meet both minimum support thresholds at ``as_of``.

    Uses parallel FP-growth to avoid enumerating the subsets of each basket.
    """
    snapshot = filter_on_dates(
        drop_null_customers(accounts), PERIOD, [month_end(as_of)]
    ).filter("lvl3_prod_dsc IS NOT NULL")
    baskets = (
        snapshot.groupBy("uen")
        .agg(F.collect_set("lvl3_prod_dsc").alias("items"))
        .drop("uen")
    )
    baskets, metrics = materialize_with_metrics(baskets, customers=F.count("*"))
    customer_count = metrics["customers"]
    min_count = max(min_holders, ceil(customer_count * min_percent / 100), 1)
    if min_count > customer_count:
        bundles = baskets.limit(0).withColumn("freq", F.lit(0).cast("long"))
    else:
        # FPGrowth converts minSupport to a count by rounding up. Subtract 0.5 so floating-point error cannot raise it.
        fp_growth = FPGrowth(
            minSupport=(min_count - 0.5) / customer_count,
            numPartitions=get_shuffle_partitions(accounts.sparkSession),
        )
        bundles = fp_growth.fit(baskets).freqItemsets
    return bundles.select(
        F.sort_array("items").alias("products"),
        F.size("items").alias("product_cnt"),
        F.col("freq").alias("holder_cnt"),
        safe_divide("freq", F.lit(customer_count)).alias("support"),
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report co-occurrence, confidence and lift per product pair and period, for cross-selling."""
    return compute_pair_affinity(read_accounts(spark, data_dir))


def frequent_product_bundles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: DateLike = AS_OF,
    min_holders: int = 3,
    min_percent: float = 1.0,
) -> DataFrame:
    """Find the product combinations that customers frequently hold together."""
    return find_frequent_bundles(
        read_accounts(spark, data_dir), as_of, min_holders, min_percent
    )

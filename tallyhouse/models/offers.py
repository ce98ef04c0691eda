"""Next-best-product recommendations for each customer.

A candidate's score is its popularity in the customer's industry, boosted by its co-occurrence lift with the
products the customer has held. There are no pairwise customer comparisons. Customers with the same industry
and products share a profile, and each profile is scored once against a weight table whose size depends only
on the product catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.lists import collect_distinct
from tallyhouse.operators.joins import lookup_join, skew_join
from tallyhouse.operators.ranking import top_k
from tallyhouse.operators.series import filter_date_range
from tallyhouse.operators.unions import union_all
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import PERIOD, read_accounts
from tallyhouse.plans.products.adoption import with_industry
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import materialize, materialize_with_metrics

CUTOFF = "2023-12-31"
HORIZON_MONTHS = 12

# Prior weight, in holdings. Above this count, an industry's product mix outweighs the bank-wide mix.
_INDUSTRY_PRIOR = 20

# Smoothing added to a pair's expected count, so chance co-occurrences of rare products do not inflate its lift.
_PAIR_PRIOR = 2

# Lifts are summed as fixed-point integers at this scale, so rankings do not depend on summation order.
_LIFT_SCALE = 1_000_000


def rank_offers(
    accounts: DataFrame, entities: DataFrame, cutoff: DateLike, count: int = 3
) -> DataFrame:
    """Return, for each customer at the cutoff, the top ``count`` products it has never held.

    ``is_taken`` indicates whether the customer holds the product at any point in the next twelve months.
    """
    cutoff = month_end(cutoff)
    histories = (
        filter_date_range(accounts, PERIOD, last=cutoff)
        .groupBy("uen")
        .agg(
            collect_distinct("prod_id").alias("held"),
            (F.max(PERIOD) == cutoff).alias("is_current"),
        )
    )
    profile_key = F.to_json(F.struct("industry", "held"))
    histories = materialize(
        with_industry(histories, entities).withColumn("profile", profile_key)
    )
    profiles = histories.groupBy("profile", "industry", "held").agg(
        F.count("*").alias("customers")
    )
    customers = histories.filter("is_current AND uen IS NOT NULL").select(
        "uen", "profile"
    )
    offers = skew_join(
        customers, _rank_candidates(profiles, count), ["profile"], "inner"
    )

    outcome_accounts = filter_date_range(
        accounts, PERIOD, month_end(cutoff, 1), month_end(cutoff, HORIZON_MONTHS)
    )
    future_holdings = outcome_accounts.select(
        "uen", "prod_id", F.lit(True).alias("is_taken")
    ).distinct()
    return (
        offers.join(future_holdings, ["uen", "prod_id"], "left")
        .select("uen", "position", "prod_id", "is_taken")
        .fillna(False)
    )


def _rank_candidates(profiles: DataFrame, count: int) -> DataFrame:
    """Compute weights for each feature (industry or held product) and rank each profile's candidates."""
    profiles, metrics = materialize_with_metrics(
        profiles, holdings=F.sum(F.size("held") * F.col("customers"))
    )
    holdings = profiles.withColumn("prod_id", F.explode("held"))
    popularity = holdings.groupBy("prod_id").agg(
        (F.sum("customers") / metrics["holdings"]).alias("overall")
    )
    weights = materialize(
        union_all(
            _compute_industry_shares(profiles, holdings, popularity),
            _compute_product_lifts(holdings, popularity),
        )
    )

    features = F.array_append(
        F.transform("held", _product_feature), _industry_feature()
    )
    # Set the partition count explicitly: Spark would size tasks for the few profiles, not their many candidates.
    repartitioned = profiles.repartition(
        get_shuffle_partitions(profiles.sparkSession), "profile"
    )
    scores = (
        lookup_join(
            repartitioned.select("profile", "held", F.explode(features).alias("trait")),
            weights,
            ["trait"],
            "inner",
        )
        .filter(~F.array_contains("held", F.col("prod_id")))
        .groupBy("profile", "prod_id")
        .agg(
            (F.max("share") * (1 + F.zeroifnull(F.sum("lift")) / _LIFT_SCALE)).alias(
                "score"
            )
        )
    )
    return top_k(scores, ["profile"], [F.desc("score"), "prod_id"], count, "position")


def _compute_industry_shares(
    profiles: DataFrame, holdings: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Compute each product's share of holdings per industry, smoothed toward its overall share."""
    holder_counts = holdings.groupBy("industry", "prod_id").agg(
        F.sum("customers").alias("holders")
    )
    product_catalog = popularity.agg(
        F.collect_list(F.struct("prod_id", "overall"))
    ).scalar()
    share = (F.zeroifnull("holders") + _INDUSTRY_PRIOR * F.col("overall")) / (
        F.col("holdings") + _INDUSTRY_PRIOR
    )
    return (
        profiles.groupBy("industry")
        .agg(F.sum(F.size("held") * F.col("customers")).alias("holdings"))
        .withColumn("products", product_catalog)
        .select("industry", "holdings", F.inline("products"))
        .join(holder_counts, ["industry", "prod_id"], "left")
        .select(_industry_feature().alias("trait"), "prod_id", share.alias("share"))
    )


def _compute_product_lifts(holdings: DataFrame, popularity: DataFrame) -> DataFrame:
    """Compute the smoothed lift (observed over expected co-occurrences) for each product pair."""
    pair_counts = (
        holdings.withColumn("own", F.explode("held"))
        .filter("own != prod_id")
        .groupBy("own", "prod_id")
        .agg(F.sum("customers").alias("holders"))
    )
    expected = F.sum("holders").over(Window.partitionBy("own")) * F.col("overall")
    lift = F.floor(F.col("holders") / (expected + _PAIR_PRIOR) * _LIFT_SCALE)
    return pair_counts.join(popularity, "prod_id").select(
        _product_feature(F.col("own")).alias("trait"), "prod_id", lift.alias("lift")
    )


def _industry_feature() -> Column:
    return F.concat(F.lit("industry "), "industry")


def _product_feature(prod_id: Column) -> Column:
    return F.concat(F.lit("product "), prod_id.cast("string"))


def next_product_offers(
    spark: SparkSession, data_dir: str, *, cutoff: DateLike = CUTOFF, count: int = 3
) -> DataFrame:
    """Recommend products based on similar customers and flag those that were later adopted."""
    return rank_offers(
        read_accounts(spark, data_dir),
        read_table(spark, data_dir, "legal_entities"),
        cutoff,
        count,
    )

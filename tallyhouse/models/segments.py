"""K-means customer segmentation by relationship size and product breadth."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.defaults import AS_OF
from tallyhouse.functions.money import columns_from_cents, to_cents
from tallyhouse.models.features import log_scale
from tallyhouse.operators.series import filter_on_dates
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import (
    PERIOD,
    category_totals,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.sources.workspace import materialize_with_metrics

MEASURES = ("dep_bal", "crd_bal", "txn_vol", "prod_cnt")

# K-means can converge to a poor local optimum, so run it this many times and keep the lowest-cost model.
_NUM_KMEANS_RUNS = 2


def segment_customers(
    accounts: DataFrame, as_of: DateLike, segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return the four measures and zero-based k-means ``segment`` for each customer at ``as_of``.

    Measures are log-scaled and standardized so that neither dollar amounts nor the largest customers dominate
    the clustering. Segments are numbered by the sum of their centroid coordinates, smallest first.
    """
    totals = (
        filter_on_dates(drop_null_customers(accounts), PERIOD, [month_end(as_of)])
        .groupBy("uen")
        .agg(
            *category_totals(),
            F.zeroifnull(F.sum(to_cents("txn_vol"))).alias("txn_vol"),
            F.size(F.collect_set("prod_nm")).alias("prod_cnt"),
        )
        .select("uen", *columns_from_cents("dep_bal", "crd_bal", "txn_vol"), "prod_cnt")
    )
    log_measures = [log_scale(name) for name in MEASURES]
    customers, metrics = materialize_with_metrics(
        totals,
        rows=F.count("*"),
        means=F.array(*map(F.avg, log_measures)),
        spreads=F.array(*map(F.stddev_pop, log_measures)),
    )
    if not metrics["rows"]:
        return customers.withColumn("segment", F.lit(0))
    standardized = [
        (value - mean) / stddev if stddev > 1e-9 else F.lit(0.0)
        for value, mean, stddev in zip(
            log_measures, metrics["means"], metrics["spreads"]
        )
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    model = _fit_best_kmeans(features_df, segments, seed)
    centers = model.clusterCenters()
    cluster_order = sorted(
        range(len(centers)), key=lambda cluster: centers[cluster].sum()
    )
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(features_df).select(
        "uen", *MEASURES, segment.cast("int").alias("segment")
    )


def _fit_best_kmeans(features_df: DataFrame, segments: int, seed: int) -> KMeansModel:
    estimators = [
        KMeans(k=segments, seed=seed * _NUM_KMEANS_RUNS + run, maxIter=100, tol=5e-3)
        for run in range(_NUM_KMEANS_RUNS)
    ]
    models = run_concurrently(
        features_df.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: DateLike = AS_OF,
    segments: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers by deposits, credit, incoming volume and product count."""
    return segment_customers(read_accounts(spark, data_dir), as_of, segments, seed)

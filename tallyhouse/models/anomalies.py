"""Multivariate anomaly detection on monthly changes in customer metrics.

A balance jump is normal when a product is added. The same jump without a new product, or volume that rises in
one source and falls in the other, suggests a faulty load. Customer months are therefore grouped into nine
situations, by whether the deposit and credit product counts fell, stayed the same or rose. The model fits the
mean and covariance of the movements per situation, and scores each month by its Mahalanobis distance from that mean.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_columns, typed_literal
from tallyhouse.functions.dates import end_of_month, month_index
from tallyhouse.functions.money import to_cents
from tallyhouse.operators.running import with_running_total
from tallyhouse.operators.series import MONTH
from tallyhouse.plans.accounts import (
    LABELS,
    PERIOD,
    category_totals,
    is_category,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.plans.ledger import read_volumes
from tallyhouse.plans.volumes.monthly import aggregate_monthly_volumes
from tallyhouse.sources.workspace import materialize

METRICS = ("dep_bal", "crd_bal", "txn_vol", "volume")
MOVEMENT_COLUMNS = [f"{metric}_move" for metric in METRICS]
NUM_SITUATIONS = 9

# Smoothing term that dampens relative changes between amounts below $1,000.
_SMALL_AMOUNT_CENTS = 100_000

# Shrink each covariance toward a wide, uncorrelated prior weighted as this many months. This prevents false
# positives in rare situations and keeps every covariance matrix invertible.
_PRIOR_MONTHS = 2
_PRIOR_VARIANCE = 0.25


def compute_monthly_movements(accounts: DataFrame, volumes: DataFrame) -> DataFrame:
    """Return the ``situation`` and each metric's relative change (-1 to 1) per customer month after the first.

    Each change is measured against the closer of the two previous reports, so recovery from a one-month anomaly
    is not flagged as another anomaly. Missing incoming ``volume`` is treated as unchanged.
    """
    monthly = (
        drop_null_customers(accounts)
        .groupBy("uen", month_index(PERIOD).alias(MONTH))
        .agg(
            *category_totals(),
            F.zeroifnull(F.sum(to_cents("txn_vol"))).alias("txn_vol"),
            *(
                F.size(
                    F.collect_set(F.when(is_category(category), F.col("prod_id")))
                ).alias(category)
                for category in LABELS
            ),
        )
        .join(aggregate_monthly_volumes(volumes), ["uen", MONTH], "left")
    )
    window = Window.partitionBy("uen").orderBy(MONTH)
    report = F.struct(*METRICS, *LABELS)
    lagged = monthly.withColumns(
        {
            "last": F.lag(report).over(window),
            "second_last": F.lag(report, 2).over(window),
        }
    )

    def relative_change(name: str) -> Column:
        current = F.col(name)
        lag1_change, lag2_change = (
            (current - previous)
            / (F.abs(current) + F.abs(previous) + _SMALL_AMOUNT_CENTS)
            for previous in (F.col("last")[name], F.col("second_last")[name])
        )
        return F.zeroifnull(
            F.when(F.abs(lag2_change) < F.abs(lag1_change), lag2_change).otherwise(
                lag1_change
            )
        )

    deposit_direction, credit_direction = (
        F.signum(relative_change(category)).cast("int") + 1 for category in LABELS
    )
    return lagged.filter("last IS NOT NULL").select(
        "uen",
        MONTH,
        (3 * deposit_direction + credit_direction).alias("situation"),
        *(
            relative_change(metric).alias(name)
            for metric, name in zip(METRICS, MOVEMENT_COLUMNS)
        ),
    )


def score_movements(movements: DataFrame) -> DataFrame:
    """Add the anomaly ``score`` and ``main_cause``, the metric with the largest standardized conditional residual."""
    means, precisions = _fit_movement_baseline(movements)
    mean = typed_literal(means.tolist(), "array<array<double>>")[F.col("situation")]
    precision = typed_literal(precisions.tolist(), "array<array<array<double>>>")[
        F.col("situation")
    ]
    deviations = [F.col(name) - mean[i] for i, name in enumerate(MOVEMENT_COLUMNS)]
    residuals = [
        sum_columns(precision[i][j] * dev for j, dev in enumerate(deviations))
        for i in range(len(deviations))
    ]
    squared_distance = sum_columns(
        dev * residual for dev, residual in zip(deviations, residuals)
    )
    z_scores = [
        F.struct(
            (F.abs(residual) / F.sqrt(precision[i][i])).alias("size"),
            F.lit(METRICS[i]).alias("figure"),
        )
        for i, residual in enumerate(residuals)
    ]
    return movements.withColumns(
        {
            "score": F.sqrt(F.abs(squared_distance)),
            "main_cause": F.greatest(*z_scores)["figure"],
        }
    )


def unusual_months(
    accounts: DataFrame, volumes: DataFrame, min_score: float = 0.0
) -> DataFrame:
    """Return customer months scoring at least ``min_score``, with their movements and rank within the period.

    Each period contains every customer, so ranks use a distributed running total instead of a single window.
    """
    scored = score_movements(
        materialize(compute_monthly_movements(accounts, volumes))
    ).filter(F.col("score") >= min_score)
    rank_input = scored.withColumns({"calmness": -F.col("score"), "one": F.lit(1)})
    ranked = with_running_total(
        rank_input, MONTH, ["calmness", "uen"], "one", "position"
    )
    return ranked.select(
        end_of_month(MONTH).alias(PERIOD),
        "position",
        "uen",
        "score",
        "main_cause",
        *MOVEMENT_COLUMNS,
    )


def _fit_movement_baseline(movements: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each situation's mean and inverse covariance in one aggregation that collects at most nine rows."""
    num_metrics = len(MOVEMENT_COLUMNS)
    moments = [f"avg({name})" for name in MOVEMENT_COLUMNS] + [
        f"avg({a} * {b})" for a in MOVEMENT_COLUMNS for b in MOVEMENT_COLUMNS
    ]
    prior_cov = _PRIOR_VARIANCE * np.eye(num_metrics)
    means = np.zeros((NUM_SITUATIONS, num_metrics))
    covariances = np.tile(prior_cov, (NUM_SITUATIONS, 1, 1))
    for situation, num_months, *values in (
        movements.groupBy("situation")
        .agg(F.count("*"), *map(F.expr, moments))
        .collect()
    ):
        means[situation] = values[:num_metrics]
        sample_cov = np.reshape(
            values[num_metrics:], (num_metrics, num_metrics)
        ) - np.outer(values[:num_metrics], values[:num_metrics])
        covariances[situation] = (
            num_months * sample_cov + _PRIOR_MONTHS * prior_cov
        ) / (num_months + _PRIOR_MONTHS)
    # Floating-point error depends on row order. Round to keep the ranking deterministic.
    return means.round(6), np.linalg.inv(covariances).round(6)


def unusual_customer_months(
    spark: SparkSession, data_dir: str, *, min_score: float = 0.0
) -> DataFrame:
    """Rank customer months by anomaly score for review before publishing.

    All scored months are returned unless ``min_score`` is set. Scores are distances in standard deviations.
    """
    return unusual_months(
        read_accounts(spark, data_dir), read_volumes(spark, data_dir), min_score
    )

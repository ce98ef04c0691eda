"""Depositor attrition (churn) model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import indicator, alias_columns, sum_if
from tallyhouse.functions.dates import month_index
from tallyhouse.functions.money import to_cents, from_cents
from tallyhouse.models.features import clip, log_scale
from tallyhouse.models.regression import fit_logistic
from tallyhouse.operators.series import MONTH, filter_date_range, trailing_months_window
from tallyhouse.periods import DateLike, month_end, month_number
from tallyhouse.plans.accounts import (
    PERIOD,
    is_category,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.sources.workspace import materialize

CUTOFF = "2024-06-30"

# A depositor has churned if it has no deposit rows from the fourth through the sixth month ahead.
OUTCOME_FROM, OUTCOME_THROUGH = 4, 6


def build_depositor_features(accounts: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the features and ``leaves`` label per depositor and month, along with the feature names.

    Balances and transaction volume decline before a customer churns, so most features are trends.
    """
    is_deposit = is_category("dep")
    matures_soon = F.coalesce(
        F.col("ac_maturity_dt") < F.add_months(PERIOD, OUTCOME_FROM), F.lit(False)
    )
    monthly = (
        drop_null_customers(accounts)
        .groupBy("uen", month_index(PERIOD).alias(MONTH))
        .agg(
            F.count_if(is_deposit).alias("deposit_rows"),
            log_scale(from_cents(sum_if(is_deposit, to_cents("balance")))).alias(
                "balance"
            ),
            log_scale(from_cents(F.sum(to_cents("txn_vol")))).alias("volume"),
            F.bool_and(F.when(is_deposit, matures_soon)).alias("all_maturing"),
        )
    )

    def trend(name: str, months: int) -> Column:
        trailing_avg = F.avg(name).over(
            trailing_months_window(["uen"], MONTH, months, 1)
        )
        return F.zeroifnull(clip(F.col(name) - trailing_avg, -1.0, 1.0))

    features = {
        **{
            f"{name}_trend_{months}": trend(name, months)
            for name in ("balance", "volume")
            for months in (3, 6)
        },
        "balance_size": F.zeroifnull("balance"),
        "accounts": log_scale("deposit_rows"),
        "all_maturing": indicator(F.col("all_maturing")),
    }
    future_deposit_count = F.sum("deposit_rows").over(
        trailing_months_window(["uen"], MONTH, -OUTCOME_FROM, -OUTCOME_THROUGH)
    )
    label = indicator(F.zeroifnull(future_deposit_count) == 0).alias("leaves")
    features_df = monthly.select(
        "uen", MONTH, "deposit_rows", label, *alias_columns(features)
    ).filter("deposit_rows > 0")
    return features_df, list(features)


def attrition_scores(accounts: DataFrame, cutoff: DateLike) -> DataFrame:
    """Return the churn probability (``score``) and actual outcome (``has_left``) for each depositor at the cutoff.

    The model is trained on all earlier depositor months whose outcome was known by the cutoff.
    """
    cutoff_month = month_number(cutoff)
    history, feature_cols = build_depositor_features(
        filter_date_range(accounts, PERIOD, last=month_end(cutoff))
    )
    history = materialize(history)
    model = fit_logistic(
        history.filter(F.col(MONTH) <= cutoff_month - OUTCOME_THROUGH),
        feature_cols,
        "leaves",
    )
    scores = history.filter(F.col(MONTH) == cutoff_month).select(
        "uen", model.probability().alias("score")
    )

    outcome_accounts = filter_date_range(
        accounts,
        PERIOD,
        month_end(cutoff, OUTCOME_FROM),
        month_end(cutoff, OUTCOME_THROUGH),
    )
    retained = (
        outcome_accounts.filter(is_category("dep"))
        .select("uen", F.lit(0).alias("has_left"))
        .distinct()
    )
    return (
        scores.join(retained, "uen", "left")
        .select("uen", "has_left", "score")
        .fillna({"has_left": 1})
    )


def deposit_attrition_scores(
    spark: SparkSession, data_dir: str, *, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Predict depositor churn from balance history and include the actual outcome."""
    return attrition_scores(read_accounts(spark, data_dir), cutoff)

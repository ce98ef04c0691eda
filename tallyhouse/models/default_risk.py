"""One-year probability of default (PD) model for borrowers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import indicator, alias_columns
from tallyhouse.functions.dates import month_index
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.models.features import clip
from tallyhouse.models.regression import fit_logistic
from tallyhouse.operators.series import MONTH, filter_date_range, trailing_months_window
from tallyhouse.periods import DateLike, month_end, month_number
from tallyhouse.plans.accounts import (
    PERIOD,
    is_category,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import materialize

CUTOFF = "2023-12-31"
HORIZON_MONTHS = 12

# Imputed when a value is missing: the midpoint of the risk scale and 50% utilization.
_DEFAULT_RISK_CLASS = 5
_DEFAULT_UTILIZATION = 0.5


def build_borrower_features(accounts: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the features per borrower and month (0 where missing), along with the feature names."""

    def centered_utilization(limit_col: str) -> Column:
        return clip(safe_divide("balance", limit_col), 0.0, 1.5) - _DEFAULT_UTILIZATION

    ratings = {
        "risk_class": F.avg("rsk_tp_id") - _DEFAULT_RISK_CLASS,
        "first_risk_class": F.avg("fcy_rsk_tp_id") - _DEFAULT_RISK_CLASS,
    }
    behavior_metrics = {
        "line_use": F.avg(
            F.when(F.col("rvlvr_ind") == 1, centered_utilization("original_auth_amt"))
        ),
        "card_use": F.avg(centered_utilization("tsys_corp_limit")),
        "overdrawn": F.max(indicator(is_category("dep") & (F.col("balance") < 0))),
    }
    monthly = (
        drop_null_customers(accounts)
        .groupBy("uen", month_index(PERIOD).alias(MONTH))
        .agg(
            F.bool_or(is_category("crd")).alias("borrows"),
            *alias_columns(ratings | behavior_metrics),
        )
    )
    six_month_window = trailing_months_window(["uen"], MONTH, 5, 0)
    features = {
        **{
            name: F.coalesce(name, F.avg(name).over(six_month_window), F.lit(0.0))
            for name in ratings
        },
        **{
            name: F.zeroifnull(F.avg(name).over(six_month_window))
            for name in behavior_metrics
        },
    }
    return monthly.select("uen", MONTH, "borrows", *alias_columns(features)).filter(
        "borrows"
    ), list(features)


def score_default_risk(
    accounts: DataFrame, defaults: DataFrame, cutoff: DateLike
) -> DataFrame:
    """Return the PD (``score``) and actual outcome (``has_defaulted``) for each non-defaulted borrower at the cutoff.

    The model fits the monthly hazard of a first default and compounds it over a year. This lets it train on
    every month before the cutoff, not only those with a full year of observed outcomes.
    """
    cutoff_month = month_number(cutoff)
    history, feature_cols = build_borrower_features(
        filter_date_range(accounts, PERIOD, last=month_end(cutoff))
    )
    known_defaults = _get_first_default_months(
        filter_date_range(defaults, "default_dt", last=month_end(cutoff))
    )
    months_to_default = F.col("default_month") - F.col(MONTH)
    at_risk = materialize(
        history.join(known_defaults, "uen", "left")
        .filter(months_to_default.isNull() | (months_to_default > 0))
        .select(
            "uen",
            MONTH,
            indicator(months_to_default == 1).alias("defaults_next"),
            *feature_cols,
        )
    )
    hazard = fit_logistic(
        at_risk.filter(F.col(MONTH) < cutoff_month), feature_cols, "defaults_next"
    ).probability()
    return (
        at_risk.filter(F.col(MONTH) == cutoff_month)
        .join(_get_first_default_months(defaults), "uen", "left")
        .select(
            "uen",
            indicator(months_to_default <= HORIZON_MONTHS).alias("has_defaulted"),
            (1 - (1 - hazard) ** HORIZON_MONTHS).alias("score"),
        )
    )


def _get_first_default_months(defaults: DataFrame) -> DataFrame:
    return defaults.groupBy("uen").agg(
        month_index(F.min("default_dt")).alias("default_month")
    )


def credit_default_scores(
    spark: SparkSession, data_dir: str, *, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Predict each borrower's one-year probability of default and include the actual outcome."""
    return score_default_risk(
        read_accounts(spark, data_dir),
        read_table(spark, data_dir, "credit_defaults"),
        cutoff,
    )

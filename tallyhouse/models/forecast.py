"""One-month-ahead forecast of incoming volume per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns
from tallyhouse.functions.money import from_cents
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.models.features import clip, log_scale
from tallyhouse.models.regression import fit_linear
from tallyhouse.operators.series import (
    MONTH,
    filter_date_range,
    filter_on_dates,
    trailing_months_window,
)
from tallyhouse.periods import DateLike, month_end, month_number
from tallyhouse.plans.accounts import PERIOD
from tallyhouse.plans.ledger import read_volumes
from tallyhouse.plans.volumes.monthly import aggregate_monthly_volumes
from tallyhouse.plans.volumes.reshape import build_volume_reports
from tallyhouse.sources.workspace import materialize

CUTOFF = "2024-11-30"

# Far above any realistic log volume; this cap only prevents the forecast from overflowing.
_MAX_LOG_VOLUME = 50.0


def build_volume_features(volumes: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the features per customer and month-end with a non-null volume, along with the feature names.

    ``level`` is the mean log volume over the past year's active months. The features and the ``next_change`` label
    (null if the next month is unknown) are relative to it, so one model fits customers of all sizes.
    """

    def active_mean(start: int, num_months: int) -> Column:
        active = F.filter(F.slice("logs", start, num_months), lambda x: x > 0)
        return safe_divide(
            F.aggregate(active, F.lit(0.0), lambda acc, x: acc + x), F.size(active)
        )

    level = F.col("level")
    inactive_months = F.size(F.filter("logs", lambda x: x == 0))
    features = {
        "last_month": active_mean(1, 1) - level,
        "last_quarter": active_mean(1, 3) - level,
        "season": active_mean(11, 3) - level,
        "idle_risk": safe_divide(inactive_months, F.size(F.array_compact("logs")))
        * level,
        "level": level,
    }
    next_volume = F.max("volume").over(trailing_months_window(["uen"], MONTH, -1, -1))
    features_df = (
        build_volume_reports(volumes.filter(F.col(PERIOD) == F.last_day(PERIOD)))
        .withColumn("volume", from_cents(F.col("volumes")[0]))
        .filter("volume IS NOT NULL")
        .withColumn("following", next_volume)
        .withColumn(
            "logs", F.transform("volumes", lambda volume: log_scale(from_cents(volume)))
        )
        .withColumn("level", F.zeroifnull(active_mean(1, 12)))
        .select(
            "uen",
            MONTH,
            "volume",
            (log_scale("following") - level).alias("next_change"),
            *alias_columns(
                {name: F.zeroifnull(feature) for name, feature in features.items()}
            ),
        )
    )
    return features_df, list(features)


def forecast_volumes(volumes: DataFrame, cutoff: DateLike) -> DataFrame:
    """Return ``last_volume`` and next month's ``actual`` and ``forecast`` for customers with a volume at the cutoff."""
    history, feature_cols = build_volume_features(
        filter_date_range(volumes, PERIOD, last=month_end(cutoff))
    )
    history = materialize(history)
    model = fit_linear(
        history.filter("next_change IS NOT NULL"), feature_cols, "next_change"
    )
    forecast = F.expm1(clip(F.col("level") + model.value(), 0.0, _MAX_LOG_VOLUME))
    actuals = aggregate_monthly_volumes(
        filter_on_dates(volumes, PERIOD, [month_end(cutoff, 1)])
    )
    return (
        history.filter(F.col(MONTH) == month_number(cutoff))
        .join(
            actuals.select("uen", from_cents("volume").alias("actual")), "uen", "left"
        )
        .select(
            "uen",
            F.col("volume").alias("last_volume"),
            "actual",
            forecast.alias("forecast"),
        )
    )


def incoming_volume_forecast(
    spark: SparkSession, data_dir: str, *, cutoff: DateLike = CUTOFF
) -> DataFrame:
    """Forecast each customer's incoming volume for next month and include the actual volume."""
    return forecast_volumes(read_volumes(spark, data_dir), cutoff)

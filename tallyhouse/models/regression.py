"""Regression models, fitted on the cluster by MLlib and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import log

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Ridge (L2) penalty, in equivalent rows. It stabilizes small or separable samples and weakens as the data grows.
_PRIOR_ROWS = 1.0

# Floating-point error depends on task completion order. Round coefficients to keep scores deterministic.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float] = field(default_factory=dict)

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def probability(self) -> Column:
        """Convert the linear predictor from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a logistic regression on a 0/1 label. Use the smoothed base rate if the data is empty or constant."""
    summary, varying_cols = _summarize_training_data(train_df, feature_cols, label_col)
    if not varying_cols:
        positives = summary.label_total or 0
        return LinearModel(log((positives + 0.5) / (summary.rows - positives + 0.5)))
    return _fit_glm(train_df, varying_cols, label_col, "binomial", summary.rows)


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a least-squares regression. Use the label mean if the label or all features are constant, or 0 if empty."""
    summary, varying_cols = _summarize_training_data(train_df, feature_cols, label_col)
    if not varying_cols:
        return LinearModel(
            round(summary.label_total / summary.rows, _DECIMALS)
            if summary.rows
            else 0.0
        )
    return _fit_glm(train_df, varying_cols, label_col, "gaussian", summary.rows)


def _summarize_training_data(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> tuple[Row, list[str]]:
    """Return the row count and label sum, plus the non-constant features (none if the label is constant)."""
    variation_checks = [
        f"min({name}) < max({name}) AS {name}" for name in (label_col, *feature_cols)
    ]
    summary = train_df.selectExpr(
        "count(*) AS rows", f"sum({label_col}) AS label_total", *variation_checks
    ).first()
    return summary, [
        name for name in feature_cols if summary[label_col] and summary[name]
    ]


def _fit_glm(
    train_df: DataFrame,
    feature_cols: list[str],
    label_col: str,
    family: str,
    num_rows: int,
) -> LinearModel:
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    estimator = GeneralizedLinearRegression(
        family=family, labelCol=label_col, regParam=_PRIOR_ROWS / num_rows
    )
    # Cache the training data because the estimator scans it on every iteration.
    vectors = assembler.transform(train_df).select("features", label_col).persist()
    try:
        model = estimator.fit(vectors)
    finally:
        vectors.unpersist()
    weights = {
        name: round(float(weight), _DECIMALS)
        for name, weight in zip(feature_cols, model.coefficients)
    }
    return LinearModel(round(model.intercept, _DECIMALS), weights)

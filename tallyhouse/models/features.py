"""Feature engineering helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column


def clip(value: ColumnOrName, lower: float, upper: float) -> Column:
    """Clip a value to ``[lower, upper]`` so a single outlier cannot dominate a fit. Nulls are preserved."""
    value = as_column(value)
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def log_scale(value: ColumnOrName) -> Column:
    """Return ``ln(1 + max(value, 0))`` for comparing amounts on a log scale. Nulls are preserved."""
    value = as_column(value)
    return F.log1p(F.when(value < 0, 0).otherwise(value))

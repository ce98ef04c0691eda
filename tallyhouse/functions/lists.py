"""Array aggregation helpers. The aggregates skip nulls and sort by code point, so results are deterministic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column


def collect_distinct(value: ColumnOrName) -> Column:
    """Collect distinct values into a sorted array. Aggregation state grows with cardinality, not row count."""
    return F.sort_array(F.collect_set(value))


def flatten_distinct(arrays: ColumnOrName) -> Column:
    """Flatten an array of arrays into a sorted array of distinct values."""
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def collect_value_counts(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Collect pre-aggregated value counts into a sorted array of ``(value, count)`` structs.

    Each value is stored once, so this is cheaper to shuffle than an array with duplicates.
    """
    value = as_column(value)
    pair = F.struct(value.alias("value"), as_column(count).alias("count"))
    return F.sort_array(F.collect_list(F.when(value.isNotNull(), pair)))


def expand_value_counts(value_counts: ColumnOrName) -> Column:
    """Expand the result of ``collect_value_counts`` into an array with each value repeated ``count`` times."""
    return F.flatten(
        F.transform(
            value_counts,
            lambda pair: F.array_repeat(pair["value"], pair["count"].cast("int")),
        )
    )

"""Running totals that do not require all of a key's rows to fit in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.skew import (
    find_hot_keys,
    range_partition_and_sort,
    isin_null_safe,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.workspace import materialize


def with_running_total(
    df: DataFrame, key: str, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per key, including the current row, as ``output_col``.

    Rows are ordered ascending with nulls first, ties accumulate one row at a time, and the total is null
    until the first non-null value. Regular keys use a plain window; hot keys are summed by range partition.
    """
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return df.withColumn(output_col, _running_sum(value_col, [key], order))
    is_hot = isin_null_safe(key, hot_keys)
    regular_df = df.filter(~is_hot).withColumn(
        output_col, _running_sum(value_col, [key], order)
    )
    return regular_df.unionByName(
        _running_sum_by_range_partition(
            df.filter(is_hot), key, order, value_col, output_col
        )
    )


def _running_sum_by_range_partition(
    df: DataFrame, key: str, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute running sums within range partitions, then add each key's total from the preceding partitions."""
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # Range boundaries are sampled, so materialize to keep them consistent across the two reads below.
    partitioned = materialize(
        range_partition_and_sort(df, [key, *order], num_partitions).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first key can start in an earlier partition, so there is at most one offset per partition.
    offsets = (
        partitioned.groupBy(key, "_slice")
        .agg(F.sum(value_col).alias(value_col))
        .select(
            F.struct(key, "_slice").alias("_part"),
            F.sum(value_col).over(preceding_window).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_sums = partitioned.repartitionById(num_partitions, "_slice").withColumns(
        {
            "_local": _running_sum(value_col, [key, "_slice"], order),
            "_part": F.struct(key, "_slice"),
        }
    )
    total = F.coalesce(F.col("_local") + F.col("_carried"), "_local", "_carried")
    return local_sums.join(F.broadcast(offsets), "_part", "left").select(
        *df.columns, total.alias(output_col)
    )


def _running_sum(
    value_col: str, partition_cols: Sequence[str], order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window)

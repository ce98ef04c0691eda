"""Exact quantile bucketing without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.running import with_running_total


def quantile_buckets(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> dict[str, Column]:
    """Return an expression per column that maps its values to quantile buckets 1 through ``num_buckets``.

    The columns must share a type. Given ``n`` non-null values, a value with ``s`` strictly smaller values is in
    bucket ``1 + floor(num_buckets * s / n)``, so ties share a bucket. Ranks are computed on the cluster, and only
    each bucket's lower bound is collected to the driver to build the expression.
    """
    non_null_counts = df.agg(
        *(F.count(column).alias(column) for column in columns)
    ).first()
    total_count = F.coalesce(
        *(
            F.when(F.col("column") == column, non_null_counts[column])
            for column in columns
        )
    )
    histogram = (
        df.unpivot([], list(columns), "column", "value")
        .filter("value IS NOT NULL")
        .groupBy("column", "value")
        .count()
    )
    smaller_count = F.col("through") - F.col("count")
    boundaries = (
        with_running_total(histogram, "column", ["value"], "count", "through")
        .groupBy(
            "column",
            (
                F.call_function(
                    "div", smaller_count * num_buckets, total_count.cast("long")
                )
                + 1
            ).alias("bucket"),
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    expressions = dict.fromkeys(columns, F.lit(None).cast("int"))
    for column, bucket, lower_bound in sorted(boundaries):
        expressions[column] = F.when(F.col(column) >= lower_bound, bucket).otherwise(
            expressions[column]
        )
    return expressions

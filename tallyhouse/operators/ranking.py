"""Top-k selection per group without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.session import get_shuffle_partitions


def top_k(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For a small ``k``, Spark applies the limit within each task before the shuffle. For a larger ``k``, this
    function gets the same effect by first taking the top rows from hash buckets of each group.
    """
    spark = rows.sparkSession

    def rank_and_limit(
        candidates: DataFrame, partition_cols: Sequence[ColumnOrName]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = rank_and_limit(
            rows,
            [
                *group_cols,
                F.pmod(F.xxhash64(*rows.columns), get_shuffle_partitions(spark)),
            ],
        )
    return rank_and_limit(rows, group_cols)


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest values in the ``order`` columns.

    Uses an aggregate rather than a window, so each task shuffles only one candidate per key.
    """
    other_cols = [column for column in rows.columns if column not in (*keys, *order)]
    max_rows = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_cols)).alias("_row")
    )
    return max_rows.select(
        *(column if column in keys else f"_row.{column}" for column in rows.columns)
    )

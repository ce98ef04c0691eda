"""Hot key detection and partitioning for skewed data."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from itertools import accumulate
from math import ceil
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.columns import typed_literal
from tallyhouse.operators.codebook import with_dictionary_encoding
from tallyhouse.session import HOT_KEY_MIN_ROWS, get_setting, get_shuffle_partitions
from tallyhouse.sources.workspace import materialize

# A key is hot when it has more than a quarter of an average task's rows.
_HOT_KEYS_PER_TASK = 4

# Minimum target size, to avoid tiny tasks and small output files.
_MIN_ROWS_PER_TASK = 10_000


def find_hot_keys(df: DataFrame, key: str) -> dict[Any, int]:
    """Map each value of ``key`` with too many rows for one task, including null, to the number of splits it needs."""
    return find_hot_keys_by_load(df.groupBy(key).agg(F.count("*").alias("load")), key)


def find_hot_keys_by_load(key_loads: DataFrame, key: str) -> dict[Any, int]:
    """Find the hot keys in ``(key, load)`` rows, returning at most four per shuffle partition at any data size.

    Each key maps to the number of splits needed to bring its load within the hot key threshold.
    """
    spark = key_loads.sparkSession
    max_hot_keys = _HOT_KEYS_PER_TASK * get_shuffle_partitions(spark)
    min_load = get_setting(spark, HOT_KEY_MIN_ROWS)
    observation = Observation()
    candidates = (
        key_loads.observe(observation, F.sum("load").alias("load"))
        .filter(F.col("load") > min_load)
        .orderBy(F.desc("load"))
        .take(max_hot_keys)
    )
    if not candidates:
        return {}
    threshold = max(observation.get["load"] / max_hot_keys, min_load)
    return {
        row[key]: ceil(row["load"] / threshold)
        for row in candidates
        if row["load"] > threshold
    }


def range_partition_and_sort(
    df: DataFrame, order: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Sort rows across and within partitions. Unlike ``orderBy``, this can split ties across partitions."""
    range_cols = [*order, "_origin"]
    with_tiebreaker = df.withColumn("_origin", stable_tiebreaker(df))
    partitioned = (
        with_tiebreaker.repartitionByRange(num_partitions, *range_cols)
        if num_partitions
        else with_tiebreaker.repartitionByRange(*range_cols)
    )
    return partitioned.drop("_origin").sortWithinPartitions(*order)


def cluster_by_key(
    df: DataFrame,
    partition_col: str,
    key: str,
    secondary_key: str,
    encoded_cols: Sequence[str] = (),
) -> DataFrame:
    """Repartition into balanced, sorted tasks that each cover few ``partition_col`` values, clustered by ``key``.

    Within a partition value, only hot keys are split, by ``secondary_key``. A range shuffle would do the same, but
    rescans every column to find its boundaries. ``partition_col`` must be non-null and low-cardinality, like the period.

    ``encoded_cols`` have few distinct combinations and are dictionary-encoded as one number for the shuffle and sort.
    """
    partition_value = F.col(partition_col).cast("string")
    counts = materialize(df.groupBy(partition_col, *encoded_cols).count())
    partition_sizes = dict(
        sorted(counts.groupBy(partition_value).sum("count").collect())
    )
    if not partition_sizes:
        return df
    total_rows = sum(partition_sizes.values())
    rows_per_task = max(
        ceil(total_rows / get_shuffle_partitions(df.sparkSession)), _MIN_ROWS_PER_TASK
    )
    # Each partition value gets a contiguous range of row offsets, and a key's hash selects an offset in that range.
    offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )
    offset, size = (
        typed_literal(mapping, "map<string,bigint>")[partition_value]
        for mapping in (offsets, partition_sizes)
    )
    salt = F.when(
        isin_null_safe(key, find_hot_keys(df, key)),
        F.xxhash64(stable_tiebreaker(df), secondary_key),
    )
    task_id = F.floor(
        (offset + F.pmod(F.xxhash64(key, salt), size)) / rows_per_task
    ).cast("int")

    def repartition_and_sort(assigned: DataFrame) -> DataFrame:
        repartitioned = assigned.repartitionById(
            ceil(total_rows / rows_per_task), "_task"
        )
        return repartitioned.sortWithinPartitions(partition_col, key, secondary_key)

    return with_dictionary_encoding(
        df.withColumn("_task", task_id), encoded_cols, counts, repartition_and_sort
    ).drop("_task")


def stable_tiebreaker(df: DataFrame) -> Column:
    """Return a tiebreaker for duplicate rows that, unlike a random number, is stable across task retries.

    Uses the Parquet row index, since duplicates compress so well that one task may read them all.
    Falls back to the Spark partition ID for rows from any other source.
    """
    return (
        df.metadataColumn("_metadata")["row_index"]
        if _has_row_index_metadata(df)
        else F.spark_partition_id()
    )


def isin_null_safe(key: str, values: Collection) -> Column:
    """Check whether the key is in ``values``. Unlike ``isin``, this matches null and never returns null."""
    is_match = F.col(key).isin([value for value in values if value is not None])
    return (
        F.col(key).isNull() | is_match
        if None in values
        else F.col(key).isNotNull() & is_match
    )


def _has_row_index_metadata(df: DataFrame) -> bool:
    # Deduplication keeps the row index of whichever duplicate arrives first, which can change on retry.
    if "Deduplicate" in df._jdf.queryExecution().analyzed().toString():
        return False
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return False
    return "row_index" in df.select(file_metadata).schema[0].dataType.names

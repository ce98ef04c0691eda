"""Single-pass data profiling of source tables using mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tallyhouse.functions.columns import typed_literal, batch_columns, quoted
from tallyhouse.operators.unions import union_all
from tallyhouse.plans.accounts import CATEGORY, PERIOD, read_accounts
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.tables import read_table

# 2**14 registers give distinct counts with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def profile_columns(table: DataFrame) -> DataFrame:
    """Return one row per column with its data type, exact null and blank counts, and estimated cardinality.

    Each batch of columns is scanned separately, but column pruning means columnar data is still read only once.
    """
    partial_stats = union_all(
        *(
            _compute_partial_stats(table, fields)
            for fields in batch_columns(table.schema.fields)
        )
    )
    totals = partial_stats.groupBy("column_name").agg(
        *(F.sum(name).alias(name) for name in ("row_cnt", "null_cnt", "blank_cnt")),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_est"),
    )
    column_types = typed_literal(dict(table.dtypes), "map<string,string>")
    schema_df = table.sparkSession.range(1, numPartitions=1).select(
        F.explode(column_types).alias("column_name", "data_type")
    )
    return schema_df.join(totals, "column_name", "left").fillna(0)


def _compute_partial_stats(
    table: DataFrame, fields: Sequence[StructField]
) -> DataFrame:
    """Compute counts and a sketch per column and bucket of input partitions, so no single task merges every sketch."""
    select_exprs, agg_exprs = [], []
    for index, field in enumerate(fields):
        column = quoted(field.name)
        # Hash the values so the sketch accepts any data type and counts the empty string as a distinct value.
        select_exprs.append(f"nvl2({column}, xxhash64({column}), NULL) AS hash_{index}")
        is_blank = (
            f"trim({column}) = ''"
            if isinstance(field.dataType, StringType)
            else "false"
        )
        select_exprs.append(f"{is_blank} AS blank_{index}")
        counts_sql = f"count(*) row_cnt, count(*) - count(hash_{index}) null_cnt, count_if(blank_{index}) blank_cnt"
        agg_exprs.append(
            f"struct({counts_sql}, hll_sketch_agg(hash_{index}, {HLL_LG_CONFIG_K}) sketch)"
        )
    column_names = F.lit([field.name for field in fields])
    return (
        table.selectExpr(
            f"spark_partition_id() % {get_shuffle_partitions(table.sparkSession)} AS slice",
            *select_exprs,
        )
        .groupBy("slice")
        .agg(
            F.map_from_arrays(
                column_names, F.expr(f"array({', '.join(agg_exprs)})")
            ).alias("summaries")
        )
        .select(F.explode("summaries").alias("column_name", "summary"))
        .select("column_name", "summary.*")
    )


def compute_balance_percentiles(accounts: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate percentiles of balances per period, category and currency."""
    estimates = F.percentile_approx(
        "balance", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        accounts.filter("balance IS NOT NULL")
        .groupBy(PERIOD, CATEGORY, "ccy")
        .agg(
            F.count("*").alias("row_cnt"),
            F.min("balance").alias("min_balance"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
            F.max("balance").alias("max_balance"),
        )
    )


def source_column_profile(
    spark: SparkSession, data_dir: str, *, table: str = "account_universe"
) -> DataFrame:
    """Profile every column of a source table before mapping it to a target."""
    return profile_columns(read_table(spark, data_dir, table))


def approx_balance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of account balances for every period, category and currency."""
    return compute_balance_percentiles(read_accounts(spark, data_dir))

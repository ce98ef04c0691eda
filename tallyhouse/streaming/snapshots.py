"""Incremental customer metrics over a stream of account snapshots, including late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_index
from tallyhouse.functions.money import columns_from_cents
from tallyhouse.plans.accounts import (
    BALANCES,
    PERIOD,
    balance_contributions,
    drop_null_customers,
)
from tallyhouse.plans.balances.last_report import (
    LAST_PERIOD,
    data_availability_indicator,
)
from tallyhouse.plans.products.holdings import filter_valid_holdings
from tallyhouse.sources.tables import FILES_PER_BATCH, read_stream
from tallyhouse.sources.workspace import resolve_output_folder
from tallyhouse.streaming.runner import UpsertSink


def _merge_latest_totals(partial_totals: DataFrame) -> DataFrame:
    """Sum the partial totals for each customer's latest period. Expects few rows per customer and period."""
    latest_period = F.max(LAST_PERIOD).over(Window.partitionBy("uen"))
    return (
        partial_totals.withColumn("is_latest", F.col(LAST_PERIOD) == latest_period)
        .filter("is_latest")
        .groupBy("uen", LAST_PERIOD)
        .agg(*(F.sum(name).alias(name) for name in ("row_cnt", *BALANCES)))
    )


def _get_latest_batch_totals(accounts: DataFrame) -> DataFrame:
    return _merge_latest_totals(
        accounts.groupBy("uen", F.col(PERIOD).alias(LAST_PERIOD)).agg(
            F.count("*").alias("row_cnt"),
            *(
                F.sum(expr).alias(name)
                for name, expr in balance_contributions().items()
            ),
        )
    )


def compute_holding_spans(accounts: DataFrame) -> DataFrame:
    """Compute the first and last period held, the period count and a gap flag per customer and product.

    When streaming, the state is the set of periods per holding, so a late-arriving row can fill a gap.
    """
    periods = F.collect_set(PERIOD)
    first_period = F.array_min(periods)
    last_period = F.array_max(periods)
    period_count = F.size(periods)
    return (
        filter_valid_holdings(accounts)
        .groupBy("uen", "prod_nm")
        .agg(
            first_period.alias("first_period"),
            last_period.alias("last_period"),
            period_count.alias("period_cnt"),
            (
                period_count <= month_index(last_period) - month_index(first_period)
            ).alias("has_gap"),
        )
    )


def stream_last_report_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Maintain each customer's balances as of its latest reporting date.

    The target table, stored in cents, is the only state. Rows for a customer's latest period are added to its totals,
    rows for a newer period replace them, and rows for an older period are ignored.
    """
    totals = UpsertSink(
        drop_null_customers(
            read_stream(spark, data_dir, "account_universe", files_per_batch)
        ),
        resolve_output_folder(spark, output),
        ["uen"],
        summarize=_get_latest_batch_totals,
        combine=_merge_latest_totals,
    ).run()
    return totals.select(
        "uen",
        LAST_PERIOD,
        "row_cnt",
        *columns_from_cents(*BALANCES),
        data_availability_indicator(),
    )


def stream_product_adoption(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Track when each customer first and last held each product, and in how many periods."""
    spans = compute_holding_spans(
        read_stream(spark, data_dir, "account_universe", files_per_batch)
    )
    return UpsertSink(
        spans, resolve_output_folder(spark, output), ["uen", "prod_nm"]
    ).run()

"""Snapshots aggregated by customer and month, persisted so that a month-end close reads only changed months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.lists import collect_distinct
from tallyhouse.functions.money import columns_from_cents
from tallyhouse.operators.series import filter_on_dates, parse_date_column
from tallyhouse.plans.accounts import (
    BALANCES,
    PERIOD,
    ROLLUP_COLUMNS,
    balance_contributions,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.schemas import SchemaError, require_columns
from tallyhouse.sources.tables import compute_file_versions
from tallyhouse.sources.workspace import resolve_output_folder


def aggregate_customer_months(accounts: DataFrame) -> DataFrame:
    """Return one row per customer and period, with the four balances in cents and the distinct ``products``."""
    require_columns(accounts, ROLLUP_COLUMNS)
    balance_aggs = [
        F.sum(expr).alias(name) for name, expr in balance_contributions().items()
    ]
    snapshots = parse_date_column(drop_null_customers(accounts), PERIOD)
    return snapshots.groupBy("uen", PERIOD).agg(
        *balance_aggs, collect_distinct("prod_nm").alias("products")
    )


def refresh_customer_months(accounts: DataFrame, folder: Folder) -> DataFrame:
    """Incrementally refresh the monthly customer summaries in ``folder`` from the snapshots, and return them.

    A period is recomputed only if its source files have changed, for example after a new month, late-arriving
    rows or a republished period. Change detection reads only the period column.
    """
    table = PartitionedTable(folder, aggregate_customer_months(accounts).schema, PERIOD)
    versions = compute_file_versions(parse_date_column(accounts, PERIOD), PERIOD)
    if None in versions:
        raise SchemaError(f"rows without a valid {PERIOD} cannot be stored by period")
    table.refresh(
        versions,
        lambda periods: aggregate_customer_months(
            filter_on_dates(accounts, PERIOD, periods)
        ),
    )
    return table.read()


def read_customer_months(
    spark: SparkSession, data_dir: str, summaries: str | None
) -> DataFrame:
    """Return monthly customer summaries, refreshed incrementally at ``summaries`` if given, else fully recomputed."""
    accounts = read_accounts(spark, data_dir)
    if summaries is None:
        return aggregate_customer_months(accounts)
    return refresh_customer_months(accounts, Folder(spark, summaries))


def customer_month_summaries(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain a table of each customer's monthly balances and products, recomputing only changed months."""
    monthly = refresh_customer_months(
        read_accounts(spark, data_dir), resolve_output_folder(spark, output)
    )
    return monthly.select("uen", PERIOD, *columns_from_cents(*BALANCES), "products")

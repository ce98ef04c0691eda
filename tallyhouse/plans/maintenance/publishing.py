"""Publish the snapshots partitioned by reporting period to enable partition pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import sum_cents, from_cents
from tallyhouse.operators.series import filter_on_dates
from tallyhouse.operators.skew import cluster_by_key
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import PERIOD, PRODUCT_LEVELS, read_accounts
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import require_same_schema
from tallyhouse.sources.sinks import read_or_empty, write_partitions
from tallyhouse.sources.workspace import resolve_output_folder

# Denormalized product attributes, repeated for every account that holds the product.
_PRODUCT_LABELS = (
    "src_stm_cd",
    "ac_tp_cd",
    "prod_id",
    "prod_cd",
    "prod_nm",
    "prod_tp",
    "rsk_tp_prod_tp_cd",
    "rsk_tp_prod_cd",
    "rsk_tp_prod_nm",
    "comc_fcy_prod_cd",
    "comc_prod_nm",
    *PRODUCT_LEVELS,
)


def publish_snapshots(accounts: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite the period partitions present in ``accounts``, and return the full table read back from storage.

    Within a period, a customer's rows are clustered in one file and each file is sorted by customer, so lookups can
    skip most data using Parquet statistics. Only a customer too large for one task spans multiple files.
    """
    product_cols = [name for name in _PRODUCT_LABELS if name in accounts.columns]
    write_partitions(
        cluster_by_key(accounts, PERIOD, "uen", "acct_id", product_cols),
        folder,
        [PERIOD],
    )
    if not any(name.startswith(f"{PERIOD}=") for name in folder.names()):
        return read_or_empty(folder, accounts.schema)
    published = accounts.sparkSession.read.parquet(folder.path)
    require_same_schema(accounts.schema, published.schema)
    return published


def compute_control_totals(accounts: DataFrame) -> DataFrame:
    """Compute per-period counts and sums, without currency conversion, to reconcile a copy against its source."""
    return accounts.groupBy(PERIOD).agg(
        F.count("*").alias("row_cnt"),
        F.count_distinct("uen").alias("customer_cnt"),
        F.count_distinct("acct_id").alias("account_cnt"),
        from_cents(sum_cents("balance")).alias("balance_total"),
        from_cents(sum_cents("txn_vol")).alias("txn_vol_total"),
    )


def publish_period_partitions(
    spark: SparkSession,
    data_dir: str,
    *,
    period: DateLike | None = None,
    table: str = "account_snapshots",
    in_catalog: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Publish one or all snapshot periods as a named table, and return its control totals.

    ``table`` is registered as a session-scoped temporary view or, with ``in_catalog``, as a persistent external table.
    """
    accounts = read_accounts(spark, data_dir)
    if period is not None:
        accounts = filter_on_dates(accounts, PERIOD, [month_end(period)])
    folder = resolve_output_folder(spark, output)
    published = publish_snapshots(accounts, folder)
    if in_catalog:
        if not spark.catalog.tableExists(table):
            spark.catalog.createTable(table, folder.path, "parquet")
        spark.catalog.recoverPartitions(table)
    else:
        published.createOrReplaceTempView(table)
    return compute_control_totals(spark.table(table))

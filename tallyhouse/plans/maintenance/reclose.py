"""Apply late-arriving corrections to a month that has already been closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import greatest_per_key
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import BALANCES, PERIOD, read_accounts
from tallyhouse.plans.balances.rolling import rolling_rollup
from tallyhouse.plans.maintenance.close import (
    ROLLING_ROLLUP,
    get_close_table_folder,
    is_finished,
    publish,
)
from tallyhouse.plans.maintenance.corrections import (
    CORRECTION_KEY,
    VALUE_COLUMNS,
    log_corrections,
    store_corrected,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import read_with_declared_schema
from tallyhouse.sources.workspace import materialize, resolve_output_folder


def enrich_corrections(latest_corrections: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich the latest corrections with the product name and exchange rate required by the rollup.

    ``prod_nm`` is the account's latest product name up to and including the period, and ``exg_rate_val`` is the
    period's most frequent rate. Each uses the greatest value to break ties and is null if no value is available.
    """
    account_products = accounts.filter("prod_nm IS NOT NULL").select(
        *CORRECTION_KEY, "prod_nm"
    )
    affected_accounts = lookup_join(
        account_products, latest_corrections.select("acct_id"), ["acct_id"], "left_semi"
    )
    product_names = affected_accounts.groupBy(*CORRECTION_KEY).agg(
        F.max("prod_nm").alias("prod_nm")
    )
    latest_name = F.last("prod_nm", ignorenulls=True).over(
        Window.partitionBy("acct_id").orderBy(PERIOD)
    )
    with_names = latest_corrections.join(
        product_names, list(CORRECTION_KEY), "full"
    ).withColumn("prod_nm", latest_name)

    rate_counts = (
        accounts.filter("exg_rate_val IS NOT NULL")
        .groupBy(PERIOD, "exg_rate_val")
        .count()
    )
    rate_per_period = greatest_per_key(
        rate_counts, [PERIOD], ["count", "exg_rate_val"]
    ).drop("count")
    return with_names.filter("correction_id IS NOT NULL").join(
        F.broadcast(rate_per_period), PERIOD, "left"
    )


def reclose(
    accounts: DataFrame, corrections: DataFrame, as_of: DateLike, folder: Folder
) -> DataFrame:
    """Republish a month's rollup from the corrected snapshots, and return the table read back from storage.

    ``folder`` is the output of ``month_end_close``. If the month is not yet closed, its uncorrected rollup is published
    first. Corrections are logged in ``corrections`` and the corrected rows are stored in ``snapshots``.
    """
    as_of = month_end(as_of)
    table = get_close_table_folder(folder, as_of, ROLLING_ROLLUP)
    if not is_finished(table):
        publish(rolling_rollup(accounts, as_of), table)
    latest_corrections = materialize(
        enrich_corrections(log_corrections(corrections, folder), accounts)
    )
    source = accounts.select(*CORRECTION_KEY, *VALUE_COLUMNS, "prod_nm", "exg_rate_val")
    return publish(
        rolling_rollup(
            store_corrected(source, latest_corrections, folder / "snapshots"), as_of
        ),
        table,
    )


def corrected_month_reclose(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: DateLike = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Merge late-arriving corrections into the snapshots and reclose the month, overwriting its customer rollup."""
    corrections = read_with_declared_schema(spark, data_dir, "account_corrections")
    rollup = reclose(
        read_accounts(spark, data_dir),
        corrections,
        as_of,
        resolve_output_folder(spark, output),
    )
    balance_cols = [
        f"{prefix}_{name}" for prefix in ("curr", "prev") for name in BALANCES
    ]
    return rollup.select(
        "uen", *balance_cols, "prd_curr", "prd_prev", "dep_bal_yoy", "crd_bal_yoy"
    )

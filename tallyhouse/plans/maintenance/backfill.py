"""Backfill the customer rollup history for a range of as-of months."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.dates import end_of_month, month_index
from tallyhouse.functions.money import columns_from_cents
from tallyhouse.functions.ratios import relative_change
from tallyhouse.operators.series import MONTH, filter_date_range, fill_months
from tallyhouse.periods import DateLike, month_end, month_ends, month_number
from tallyhouse.plans.accounts import BALANCES, PERIOD
from tallyhouse.plans.balances.summaries import read_customer_months
from tallyhouse.sources.files import Folder
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.workspace import materialize_by, resolve_output_folder

log = logging.getLogger(__name__)

MONTHS_PER_STEP = 3

HISTORY_COLUMNS = (
    "uen string, rpt_prd_end_dt date, "
    "curr_dep_bal_usd double, curr_dep_bal_cad double, curr_crd_bal_usd double, curr_crd_bal_cad double, "
    "prev_dep_bal_usd double, prev_dep_bal_cad double, prev_crd_bal_usd double, prev_crd_bal_cad double, "
    "prd_curr_cnt int, prd_prev_cnt int, dep_bal_yoy double, crd_bal_yoy double, prd_penetration double"
)

# Completion marker, stored inside the month's partition so that overwriting the partition also removes it.
_FINISHED = "_FINISHED"


def rollup_history(
    customer_months: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Compute current-month and prior-12-month metrics per as-of date for customers with rows in either window.

    All as-of dates are computed in one pass over ``customer_months``. The 12-month balances are the difference of two
    running totals, which is exact in cents and sums each month once rather than twelve times.
    """
    max_as_of = max(as_of_dates)
    in_range = filter_date_range(
        customer_months, PERIOD, month_end(min(as_of_dates), -12), max_as_of
    )
    customer_window = Window.partitionBy("uen").orderBy(MONTH)
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    series = fill_months(
        in_range.withColumn(MONTH, month_index(PERIOD)).drop(PERIOD),
        "uen",
        through=max_as_of,
    ).withColumns(
        {
            "so_far": F.struct(
                *(
                    F.zeroifnull(F.sum(name).over(preceding_window)).alias(name)
                    for name in BALANCES
                )
            ),
            "year_products": F.collect_list("products").over(
                customer_window.rowsBetween(-12, -1)
            ),
        }
    )
    metrics = series.withColumn(
        "year_ago", F.lag("so_far", 12).over(customer_window)
    ).select(
        "uen",
        MONTH,
        *(F.zeroifnull(name).alias(f"curr_{name}") for name in BALANCES),
        *(
            (F.col(f"so_far.{name}") - F.zeroifnull(f"year_ago.{name}")).alias(
                f"prev_{name}"
            )
            for name in BALANCES
        ),
        F.zeroifnull(F.array_size("products")).alias("prd_curr_cnt"),
        F.size(F.array_distinct(F.flatten("year_products"))).alias("prd_prev_cnt"),
        (F.col("is_reported") | (F.size("year_products") > 0)).alias("has_rows"),
    )
    return metrics.filter(
        F.col("has_rows") & F.col(MONTH).isin(*map(month_number, as_of_dates))
    ).select(
        "uen",
        end_of_month(MONTH).alias(PERIOD),
        *columns_from_cents(
            *(f"{prefix}_{name}" for prefix in ("curr", "prev") for name in BALANCES)
        ),
        "prd_curr_cnt",
        "prd_prev_cnt",
        relative_change("curr_dep_bal_usd", "prev_dep_bal_usd").alias("dep_bal_yoy"),
        relative_change("curr_crd_bal_usd", "prev_crd_bal_usd").alias("crd_bal_yoy"),
        relative_change("prd_curr_cnt", "prd_prev_cnt").alias("prd_penetration"),
    )


def backfill(
    customer_months: DataFrame,
    first: DateLike,
    last: DateLike,
    folder: Folder,
    *,
    months_per_step: int = MONTHS_PER_STEP,
    redo: bool = False,
) -> DataFrame:
    """Write the pending as-of months from ``first`` through ``last``, and return the history for that range.

    Months are written chronologically in batches of ``months_per_step``, and each gets a completion marker. The input
    is aggregated and partitioned by customer once, but every batch rereads its 12-month lookback. Smaller batches
    lose less work if interrupted, while larger batches read less data overall. With ``redo``, completed months in the
    range are overwritten too.
    """
    months = month_ends(first, last)
    if not months or months_per_step < 1:
        raise ValueError(
            "a backfill needs a first month no later than the last, and at least one month per step"
        )
    history = PartitionedTable(folder, StructType.fromDDL(HISTORY_COLUMNS), PERIOD)
    marker_paths = {
        month: f"{history.partition_name(month)}/{_FINISHED}" for month in months
    }
    pending = [
        month for month in months if redo or not folder.contains(marker_paths[month])
    ]
    if len(pending) > months_per_step:
        customer_months = materialize_by(
            filter_date_range(
                customer_months, PERIOD, month_end(pending[0], -12), pending[-1]
            ),
            "uen",
        )
    for start in range(0, len(pending), months_per_step):
        batch = pending[start : start + months_per_step]
        history.replace(batch, rollup_history(customer_months, batch))
        for month in batch:
            folder.mark(marker_paths[month])
        log.info(
            "finished %d of %d pending months, through %s",
            start + len(batch),
            len(pending),
            batch[-1],
        )
    return history.read(months)


def rollup_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    first: DateLike = month_end(AS_OF, -11),
    last: DateLike = AS_OF,
    months_per_step: int = MONTHS_PER_STEP,
    redo: bool = False,
    summaries: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the customer rollup for a range of as-of months, resuming where an earlier run stopped.

    If a ``summaries`` folder is given, batches read its monthly customer aggregates instead of the snapshots.
    """
    customer_months = read_customer_months(spark, data_dir, summaries)
    folder = resolve_output_folder(spark, output)
    return backfill(
        customer_months, first, last, folder, months_per_step=months_per_step, redo=redo
    )

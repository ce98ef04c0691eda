"""Load completeness checks for each source system, run before month-end close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import end_of_month, month_index
from tallyhouse.functions.money import columns_from_cents, sum_cents
from tallyhouse.operators.series import (
    MONTH,
    get_date_bounds,
    fill_months,
    trailing_months_window,
)
from tallyhouse.plans.accounts import PERIOD
from tallyhouse.sources.tables import read_table

SOURCE_SYSTEM = "src_stm_cd"

# Number of preceding months used as the baseline for each load.
HISTORY_MONTHS = 5

# Standard deviations of random noise to tolerate in small loads. A count's standard deviation is about its square root.
NOISE_STDDEVS = 2

# Maps each null count metric to the column it checks. The rollups cannot fully use rows with these nulls.
NULL_COUNT_COLUMNS = {
    "no_customer_cnt": "uen",
    "no_balance_cnt": "balance",
    "no_rate_cnt": "exg_rate_val",
}


def compute_load_controls(
    accounts: DataFrame, tolerance_percent: int = 10
) -> DataFrame:
    """Compute monthly control totals and a ``status`` per source system, from its first load to the table's last period.

    The status is ``missing`` if the month has no rows and ``no_history`` if there are no recent loads. It is ``too_few``
    or ``too_many`` if the row count deviates from the recent median by more than both the tolerance and the noise
    threshold, and ``ok`` otherwise. With an even number of recent loads, the lower and upper medians set the respective
    bounds, so one bad load does not cause a false positive on the next.
    """
    loads = accounts.groupBy(SOURCE_SYSTEM, month_index(PERIOD).alias(MONTH)).agg(
        F.count("*").alias("row_cnt"),
        *(
            F.count_if(F.isnull(column)).alias(name)
            for name, column in NULL_COUNT_COLUMNS.items()
        ),
        sum_cents("balance").alias("balance_total"),
    )
    history_window = trailing_months_window([SOURCE_SYSTEM], MONTH, HISTORY_MONTHS, 1)
    with_history = fill_months(
        loads, SOURCE_SYSTEM, through=get_date_bounds(accounts, PERIOD)[1]
    ).withColumn("recent", F.sort_array(F.collect_list("row_cnt").over(history_window)))
    median_low, median_high = (
        F.get("recent", F.shiftright(F.size("recent") - offset, 1)) for offset in (1, 0)
    )

    def get_max_deviation(baseline: Column) -> Column:
        return F.greatest(
            baseline * tolerance_percent / 100, NOISE_STDDEVS * F.sqrt(baseline)
        )

    status = (
        F.when(~F.col("is_reported"), "missing")
        .when(median_low.isNull(), "no_history")
        .when(median_low - F.col("row_cnt") > get_max_deviation(median_low), "too_few")
        .when(
            F.col("row_cnt") - median_high > get_max_deviation(median_high), "too_many"
        )
        .otherwise("ok")
    )
    return with_history.select(
        SOURCE_SYSTEM,
        end_of_month(MONTH).alias(PERIOD),
        status.alias("status"),
        ((median_low + median_high) / 2).alias("usual_row_cnt"),
        *(F.zeroifnull(name).alias(name) for name in ("row_cnt", *NULL_COUNT_COLUMNS)),
        *columns_from_cents("balance_total"),
    )


def source_load_controls(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "account_loads",
    tolerance_percent: int = 10,
) -> DataFrame:
    """Flag missing, truncated or duplicated monthly loads for each source system.

    Reads the raw loads by default. Set ``table`` to ``account_universe`` to check the snapshots instead.
    """
    return compute_load_controls(read_table(spark, data_dir, table), tolerance_percent)

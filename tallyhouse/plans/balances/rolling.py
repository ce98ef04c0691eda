"""The main month-end job, which compares each customer's current position with its trailing year."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.columns import indicator, sum_if
from tallyhouse.functions.lists import collect_distinct, flatten_distinct
from tallyhouse.functions.money import columns_from_cents
from tallyhouse.functions.ratios import relative_change
from tallyhouse.operators.series import parse_date_column
from tallyhouse.periods import DateLike, month_end, trailing_year_start
from tallyhouse.plans.accounts import (
    BALANCES,
    PERIOD,
    ROLLUP_COLUMNS,
    balance_contributions,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.plans.balances.summaries import read_customer_months
from tallyhouse.sources.schemas import require_columns
from tallyhouse.sources.sinks import overwrite_table


def rolling_rollup(
    accounts: DataFrame, as_of: DateLike, calendar_months: bool = False
) -> DataFrame:
    """Return one row per customer in the input, with balances and products at ``as_of`` and in the preceding year.

    The ``prev`` balances sum all month-ends in that year, so the changes, expressed as ratios, compare one month
    with a multi-month total; see ``compute_trailing_averages`` for a like-for-like comparison. Customers without
    rows in a date range get zeros and empty arrays, and can be identified by the availability indicators.

    All metrics come from a single conditional aggregation: one scan, one shuffle of partial aggregates, no join.
    """
    require_columns(accounts, ROLLUP_COLUMNS)

    def collect_products(in_range: Column) -> Column:
        return collect_distinct(F.when(in_range, F.col("prod_nm")))

    return _build_rollup(
        parse_date_column(drop_null_customers(accounts), PERIOD),
        balance_contributions(),
        collect_products,
        as_of,
        calendar_months,
    )


def rollup_of_months(
    monthly: DataFrame, as_of: DateLike, calendar_months: bool = False
) -> DataFrame:
    """Compute ``rolling_rollup`` from the output of ``aggregate_customer_months``."""

    def collect_products(in_range: Column) -> Column:
        return flatten_distinct(F.collect_list(F.when(in_range, F.col("products"))))

    return _build_rollup(
        monthly,
        {name: F.col(name) for name in BALANCES},
        collect_products,
        as_of,
        calendar_months,
    )


def _build_rollup(
    df: DataFrame,
    balance_exprs: Mapping[str, Column],
    collect_products: Callable[[Column], Column],
    as_of: DateLike,
    calendar_months: bool,
) -> DataFrame:
    as_of = month_end(as_of)
    period = F.col(PERIOD)
    period_filters = {
        "curr": period == as_of,
        "prev": (period >= trailing_year_start(as_of, calendar_months))
        & (period < as_of),
    }
    measures = []
    for label, in_range in period_filters.items():
        measures += [
            F.zeroifnull(sum_if(in_range, expr)).alias(f"{label}_{name}")
            for name, expr in balance_exprs.items()
        ]
        measures.append(collect_products(in_range).alias(f"prd_{label}"))
    totals = df.groupBy("uen").agg(*measures)
    return totals.select(
        "uen",
        *columns_from_cents(*(f"curr_{name}" for name in BALANCES)),
        _has_balance("curr").alias("curr_bal_data_availability_indicator"),
        *columns_from_cents(*(f"prev_{name}" for name in BALANCES)),
        _has_balance("prev").alias("rolling_bal_data_availability_indicator"),
        "prd_curr",
        "prd_prev",
        indicator(F.size("prd_curr") > 0).alias(
            "product_list_data_availability_indicator"
        ),
        relative_change("curr_dep_bal_usd", "prev_dep_bal_usd").alias("dep_bal_yoy"),
        relative_change("curr_crd_bal_usd", "prev_crd_bal_usd").alias("crd_bal_yoy"),
        relative_change(F.size("prd_curr"), F.size("prd_prev")).alias(
            "prd_penetration"
        ),
        F.lit(as_of).alias(PERIOD),
    )


def _has_balance(prefix: str) -> Column:
    return indicator(
        F.col(f"{prefix}_dep_bal_usd") + F.col(f"{prefix}_crd_bal_usd") > 0
    )


def customer_rolling_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: DateLike = AS_OF,
    calendar_months: bool = False,
    summaries: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write every customer's current and trailing-year deposits, credit and products.

    If a ``summaries`` folder is given, only the months that changed since the last run are read from the snapshots.
    """
    if summaries is None:
        rollup = rolling_rollup(read_accounts(spark, data_dir), as_of, calendar_months)
    else:
        rollup = rollup_of_months(
            read_customer_months(spark, data_dir, summaries), as_of, calendar_months
        )
    return overwrite_table(rollup, output)

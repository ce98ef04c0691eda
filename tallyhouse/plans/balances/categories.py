"""Month-end rollup for all product categories, not only deposits and loans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.lists import collect_distinct
from tallyhouse.functions.money import columns_from_cents, to_cents, convert_currency
from tallyhouse.functions.ratios import relative_change
from tallyhouse.functions.text import normalize_key_part
from tallyhouse.operators.series import filter_date_range
from tallyhouse.periods import DateLike, month_end, trailing_year_start
from tallyhouse.plans.accounts import (
    CATEGORY,
    PERIOD,
    ROLLUP_COLUMNS,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.sources.schemas import require_columns
from tallyhouse.sources.sinks import overwrite_table


def build_category_rollup(
    accounts: DataFrame, as_of: DateLike, categories: Sequence[str] = ()
) -> DataFrame:
    """Return one row per customer and category with data at ``as_of`` or in the preceding 365 days.

    Categories are trimmed and case-insensitive, and null becomes ``default_value``. Empty ``categories`` selects all.
    As in ``rolling_rollup``, the ``prev`` balances sum a year of month-end snapshots, and changes are ratios.
    """
    require_columns(accounts, ROLLUP_COLUMNS)
    as_of = month_end(as_of)
    category = normalize_key_part(CATEGORY)
    df = filter_date_range(
        drop_null_customers(accounts), PERIOD, trailing_year_start(as_of), as_of
    )
    if categories:
        df = df.filter(
            category.isin(*(normalize_key_part(F.lit(name)) for name in categories))
        )
    amounts = {
        "usd": convert_currency(to_cents("balance"), "exg_rate_val"),
        "cad": to_cents("balance"),
    }
    measures = []
    for prefix, is_in_range in {
        "curr": F.col(PERIOD) == as_of,
        "prev": F.col(PERIOD) < as_of,
    }.items():
        measures += [
            F.zeroifnull(sum_if(is_in_range, amount)).alias(f"{prefix}_bal_{currency}")
            for currency, amount in amounts.items()
        ]
        measures.append(
            collect_distinct(F.when(is_in_range, F.col("prod_nm"))).alias(
                f"prd_{prefix}"
            )
        )
    totals = df.groupBy("uen", category.alias("category")).agg(*measures)
    return totals.select(
        "uen",
        "category",
        F.lit(as_of).alias(PERIOD),
        *columns_from_cents(
            "curr_bal_usd", "curr_bal_cad", "prev_bal_usd", "prev_bal_cad"
        ),
        "prd_curr",
        "prd_prev",
        relative_change("curr_bal_usd", "prev_bal_usd").alias("bal_yoy"),
        relative_change(F.size("prd_curr"), F.size("prd_prev")).alias(
            "prd_penetration"
        ),
    )


def product_category_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: DateLike = AS_OF,
    categories: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Write each customer's current and trailing-year balances and products for every product category."""
    return overwrite_table(
        build_category_rollup(read_accounts(spark, data_dir), as_of, categories), output
    )

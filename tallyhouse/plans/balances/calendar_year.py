"""Compare each period of a calendar year with the full prior year, using the legacy borrower extract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.lists import (
    collect_distinct,
    expand_value_counts,
    collect_value_counts,
    flatten_distinct,
)
from tallyhouse.functions.money import from_cents
from tallyhouse.functions.ratios import relative_change
from tallyhouse.operators.series import filter_date_range
from tallyhouse.plans.accounts import (
    EXTRACT_CATEGORY,
    EXTRACT_LABELS,
    EXTRACT_PERIOD,
    EXTRACT_RATE,
    balance_contributions,
    drop_null_customers,
)
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.schemas import DATE_OR_TEXT, NUMBER, TEXT, require_columns
from tallyhouse.sources.tables import read_table, register_tables

EXTRACT = "borrower_balances"

EXTRACT_COLUMNS = {
    "uen": TEXT,
    EXTRACT_PERIOD: DATE_OR_TEXT,
    "prod_nm": TEXT,
    EXTRACT_CATEGORY: TEXT,
    "balance": NUMBER,
    EXTRACT_RATE: NUMBER,
}


def compare_calendar_years(extract: DataFrame, year: int) -> DataFrame:
    """Return one row per customer and period in ``year`` that has a deposit row, compared with prior-year totals.

    The product lists cover each full year and keep duplicates. They are shuffled as per-product counts and
    expanded only in the final projection, so no aggregate buffers all of a large customer's rows.
    """
    df = _filter_current_and_prior_year(extract, year)
    has_deposit = F.bool_or(F.col(EXTRACT_CATEGORY) == EXTRACT_LABELS["dep"]).alias(
        "has_deposit"
    )
    period_totals = _aggregate_with_prior_year(df, year, has_deposit).filter(
        _is_in_year(year) & F.col("has_deposit")
    )

    product_counts = df.groupBy(
        "uen", _is_in_year(year).alias("is_current"), "prod_nm"
    ).agg(F.count("prod_nm").alias("rows"))
    measures = []
    for prefix, is_in_range in {
        "curr": F.col("is_current"),
        "prev": ~F.col("is_current"),
    }.items():
        measures.append(
            collect_value_counts(F.when(is_in_range, F.col("prod_nm")), "rows").alias(
                f"{prefix}_tally"
            )
        )
        measures.append(
            F.zeroifnull(sum_if(is_in_range, "rows")).alias(f"{prefix}_size")
        )
    products = product_counts.groupBy("uen").agg(*measures)

    # Each output row lists two years of the customer's products, so spread its periods across partitions.
    joined = period_totals.join(products, "uen").repartition(
        get_shuffle_partitions(extract.sparkSession), "uen", EXTRACT_PERIOD
    )
    return joined.select(
        *_balance_columns(),
        expand_value_counts("curr_tally").alias("prd_curr"),
        expand_value_counts("prev_tally").alias("prd_prev"),
        relative_change("curr_size", "prev_size").alias("prd_penetration"),
    )


def build_borrower_linkage(extract: DataFrame, year: int) -> DataFrame:
    """Return one row per customer and period in ``year``, with or without deposits, compared with prior-year totals.

    The product lists are deduplicated and compare each period with the same calendar month of the prior year.
    """
    period_totals = _aggregate_with_prior_year(
        _filter_current_and_prior_year(extract, year),
        year,
        collect_distinct("prod_nm").alias("prd_curr"),
    )
    month_window = Window.partitionBy("uen", F.month(EXTRACT_PERIOD))
    prior_year_products = F.collect_list(
        F.when(_is_in_year(year - 1), F.col("prd_curr"))
    ).over(month_window)
    return (
        period_totals.withColumn("prd_prev", flatten_distinct(prior_year_products))
        .filter(_is_in_year(year))
        .select(
            *_balance_columns(),
            "prd_curr",
            "prd_prev",
            relative_change(F.size("prd_curr"), F.size("prd_prev")).alias(
                "prd_penetration"
            ),
        )
    )


def _is_in_year(year: int) -> Column:
    return F.year(EXTRACT_PERIOD) == year


def _filter_current_and_prior_year(extract: DataFrame, year: int) -> DataFrame:
    require_columns(extract, EXTRACT_COLUMNS)
    return filter_date_range(
        drop_null_customers(extract),
        EXTRACT_PERIOD,
        date(year - 1, 1, 1),
        date(year, 12, 31),
    )


def _aggregate_with_prior_year(
    df: DataFrame, year: int, extra_agg: Column
) -> DataFrame:
    """Sum balances per customer and period, and add the customer's totals for the year before ``year``."""
    contributions = balance_contributions(
        EXTRACT_CATEGORY, EXTRACT_RATE, EXTRACT_LABELS
    )
    period_totals = df.groupBy("uen", EXTRACT_PERIOD).agg(
        *(
            F.sum(amount).alias(f"curr_{name}")
            for name, amount in contributions.items()
        ),
        extra_agg,
    )
    is_prior_year = _is_in_year(year - 1)
    customer_window = Window.partitionBy("uen")
    return period_totals.withColumns(
        {
            f"prev_{name}": sum_if(is_prior_year, f"curr_{name}").over(customer_window)
            for name in contributions
        }
    )


def _balance_columns() -> list[Column | str]:
    columns: list[Column | str] = ["uen", EXTRACT_PERIOD]
    for kind in EXTRACT_LABELS:
        columns += [
            from_cents(f"{prefix}_{kind}_bal_{currency}").alias(
                f"{kind}_bal_{prefix}_{currency}"
            )
            for prefix in ("curr", "prev")
            for currency in ("usd", "cad")
        ]
        columns.append(
            relative_change(f"curr_{kind}_bal_usd", f"prev_{kind}_bal_usd").alias(
                f"{kind}_bal_yoy"
            )
        )
    return columns


def calendar_year_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = AS_OF.year,
    table: str | None = None,
) -> DataFrame:
    """Compare each depositor's balances in every period of a year with the prior year's totals.

    Reads the catalog table ``table`` if given, otherwise a view of the extract in ``data_dir``.
    """
    if table is None:
        register_tables(spark, data_dir, EXTRACT)
    return compare_calendar_years(spark.table(table or EXTRACT), year)


def borrower_linkage_target(
    spark: SparkSession, data_dir: str, *, year: int = AS_OF.year
) -> DataFrame:
    """Build the 15-column borrower table comparing period balances and products with the prior year."""
    return build_borrower_linkage(read_table(spark, data_dir, EXTRACT), year)

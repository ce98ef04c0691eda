"""Product holdings by customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.lists import collect_distinct, collect_value_counts
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.operators.series import filter_on_dates, parse_date_column
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import (
    EXTRACT_PERIOD,
    PERIOD,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.sources.schemas import DATE_OR_TEXT, TEXT, require_columns
from tallyhouse.sources.sinks import overwrite_table
from tallyhouse.sources.tables import read_table

LIST_SEPARATOR = ", "

LIST_COLUMNS = {"uen": TEXT, EXTRACT_PERIOD: DATE_OR_TEXT, "prod_nm": TEXT}


def filter_valid_holdings(accounts: DataFrame) -> DataFrame:
    """Return the snapshot rows with a non-null customer and product."""
    return drop_null_customers(accounts).filter("prod_nm IS NOT NULL")


def compute_product_counts(extract: DataFrame) -> DataFrame:
    """Count rows per customer, period and product name, including rows with null keys or invalid dates."""
    require_columns(extract, LIST_COLUMNS)
    return (
        parse_date_column(extract, EXTRACT_PERIOD)
        .groupBy(*LIST_COLUMNS)
        .agg(F.count("*").alias("row_cnt"))
    )


def product_lists(extract: DataFrame, with_counts: bool = False) -> DataFrame:
    """Concatenate the product names of all rows into a sorted, comma-separated string per customer and period.

    Rows with a null customer or no valid date form their own groups. Names are counted before being collected, so
    the aggregation buffer holds each name only once. ``with_counts`` also keeps the output compact, as in
    ``Savings (3)``, for datasets where one customer's full list would exceed the string size limit.
    """

    def format_entry(value_count: Column) -> Column:
        name = value_count["value"]
        count = value_count["count"]
        if with_counts:
            return F.format_string("%s (%d)", name, count)
        return F.concat(
            name,
            F.repeat(F.concat(F.lit(LIST_SEPARATOR), name), (count - 1).cast("int")),
        )

    product_list = F.array_join(
        F.transform(collect_value_counts("prod_nm", "row_cnt"), format_entry),
        LIST_SEPARATOR,
    )
    return (
        compute_product_counts(extract)
        .groupBy("uen", EXTRACT_PERIOD)
        .agg(product_list.alias("product_list"))
    )


def compute_product_changes(accounts: DataFrame, as_of: DateLike) -> DataFrame:
    """Return the products each customer gained, lost and retained at ``as_of`` versus the month-end a year earlier.

    ``overlap`` is the Jaccard similarity of the two product sets.
    """
    period_ends = {"before": month_end(as_of, -12), "after": month_end(as_of)}
    holdings = (
        filter_on_dates(drop_null_customers(accounts), PERIOD, period_ends.values())
        .groupBy("uen")
        .agg(
            *(
                collect_distinct(
                    F.when(F.col(PERIOD) == period_end, F.col("prod_nm"))
                ).alias(name)
                for name, period_end in period_ends.items()
            )
        )
    )
    retained = F.array_intersect("after", "before")
    return holdings.select(
        "uen",
        F.array_except("after", "before").alias("gained"),
        F.array_except("before", "after").alias("lost"),
        retained.alias("kept"),
        safe_divide(F.size(retained), F.size(F.array_union("before", "after"))).alias(
            "overlap"
        ),
    )


def product_adoption_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    with_counts: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write a comma-separated product list per customer and period."""
    return overwrite_table(
        product_lists(read_table(spark, data_dir, "borrower_balances"), with_counts),
        output,
    )


def product_adoption_counts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write row counts per customer, period and product, a format that scales to customers of any size."""
    return overwrite_table(
        compute_product_counts(read_table(spark, data_dir, "borrower_balances")), output
    )


def products_gained_and_lost(
    spark: SparkSession, data_dir: str, *, as_of: DateLike = AS_OF
) -> DataFrame:
    """List the products that each customer gained, lost and retained year over year."""
    return compute_product_changes(read_accounts(spark, data_dir), as_of)

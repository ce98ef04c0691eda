"""Product adoption metrics: penetration, cohort retention and distinct holder estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.dates import end_of_month, month_index, shift_month_end
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.operators.series import MONTH, get_date_bounds, trailing_months_window
from tallyhouse.plans.accounts import PERIOD, read_accounts, drop_null_customers
from tallyhouse.plans.products.holdings import filter_valid_holdings
from tallyhouse.sources.sinks import overwrite_table
from tallyhouse.sources.tables import read_table

UNKNOWN_INDUSTRY = "unknown"

# 2**14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def with_industry(customers: DataFrame, entities: DataFrame) -> DataFrame:
    """Add each customer's registered ``industry``, or ``unknown``, to rows already aggregated by customer."""
    return customers.join(entities.select("uen", "industry"), "uen", "left").fillna(
        {"industry": UNKNOWN_INDUSTRY}
    )


def compute_penetration_rates(accounts: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute the share of each industry's customers holding each product per period, along with the prior-year rate.

    The prior-year rate is 0 if the industry had customers but no holders, and null if it had no customers.
    """
    baskets = (
        drop_null_customers(accounts)
        .groupBy("uen", PERIOD)
        .agg(F.collect_set("prod_nm").alias("products"))
    )
    # Append a null sentinel product to every basket, so its holder count is the industry's total customer count.
    holdings = with_industry(baskets, entities).select(
        PERIOD,
        "industry",
        F.explode(F.array_append("products", F.lit(None).cast("string"))).alias(
            "prod_nm"
        ),
    )
    holder_counts = holdings.groupBy(PERIOD, "industry", "prod_nm").agg(
        F.count("*").alias("holder_cnt")
    )
    customer_count = sum_if(F.col("prod_nm").isNull(), "holder_cnt")
    with_prior_year = holder_counts.withColumn(MONTH, month_index(PERIOD)).withColumns(
        {
            "customer_cnt": customer_count.over(
                trailing_months_window(["industry"], MONTH, 0, 0)
            ),
            "customers_prev": customer_count.over(
                trailing_months_window(["industry"], MONTH, 12, 12)
            ),
            "holders_prev": F.sum("holder_cnt").over(
                trailing_months_window(["industry", "prod_nm"], MONTH, 12, 12)
            ),
        }
    )
    return with_prior_year.filter("prod_nm IS NOT NULL").select(
        PERIOD,
        "industry",
        "prod_nm",
        "holder_cnt",
        "customer_cnt",
        safe_divide("holder_cnt", "customer_cnt").alias("penetration"),
        safe_divide(F.zeroifnull("holders_prev"), "customers_prev").alias(
            "penetration_prev"
        ),
    )


def compute_cohort_retention(accounts: DataFrame) -> DataFrame:
    """Compute monthly retention for each cohort of customers who first held a product in the same month.

    Holdings present in the first period are excluded because their start month is unknown.
    """
    first_month, last_month = (
        month_index(F.lit(bound).cast("date"))
        for bound in get_date_bounds(accounts, PERIOD)
    )
    holdings = (
        filter_valid_holdings(accounts)
        .groupBy("uen", "prod_nm")
        .agg(F.collect_set(month_index(PERIOD)).alias("months"))
    )
    cohort = F.col("cohort")
    holder_counts = (
        holdings.withColumn("cohort", F.array_min("months"))
        .filter(cohort > first_month)
        .select("prod_nm", "cohort", F.explode("months").alias(MONTH))
        .groupBy("prod_nm", "cohort", (F.col(MONTH) - cohort).alias("age"))
        .count()
    )
    retention_curves = holder_counts.groupBy("prod_nm", "cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("age", "count"))).alias("by_age")
    )
    cohort_size = F.element_at("by_age", F.lit(0))
    retained_count = F.zeroifnull(F.try_element_at("by_age", "months_since"))
    return retention_curves.withColumn(
        "months_since", F.explode(F.sequence(F.lit(0), last_month - cohort))
    ).select(
        "prod_nm",
        end_of_month(cohort).alias("cohort_end"),
        "months_since",
        cohort_size.alias("cohort_size"),
        retained_count.alias("holder_cnt"),
        safe_divide(retained_count, cohort_size).alias("retention"),
    )


def build_holder_sketches(accounts: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size HyperLogLog sketch of the holders per product and period."""
    # Hash the key first: the sketch ignores empty strings, which are valid customer keys.
    sketch = F.hll_sketch_agg(F.xxhash64("uen"), HLL_LG_CONFIG_K).alias("holders")
    return filter_valid_holdings(accounts).groupBy("prod_nm", PERIOD).agg(sketch)


def estimate_trailing_holders(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and trailing 12-month distinct holder counts using only the sketches."""
    is_current_month = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(11))))
        .groupBy("prod_nm", shift_month_end(PERIOD, F.col("age")).alias(PERIOD))
        .agg(
            sum_if(is_current_month, F.hll_sketch_estimate("holders")).alias(
                "month_holders_est"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("holders")).alias("year_holders_est"),
        )
        .filter("month_holders_est IS NOT NULL")
    )


def product_penetration_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current and prior-year product penetration rates by industry."""
    return compute_penetration_rates(
        read_accounts(spark, data_dir), read_table(spark, data_dir, "legal_entities")
    )


def adoption_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product retention by monthly adoption cohort."""
    return compute_cohort_retention(read_accounts(spark, data_dir))


def approx_trailing_product_holders(
    spark: SparkSession, data_dir: str, *, summaries: str | None = None
) -> DataFrame:
    """Write monthly holder sketches to ``summaries`` and estimate monthly and trailing 12-month holders from them."""
    return estimate_trailing_holders(
        overwrite_table(
            build_holder_sketches(read_accounts(spark, data_dir)), summaries
        )
    )

"""Credit facility reports. Accounts may share a facility, whose limit and dates are repeated on each account row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.money import to_cents, from_cents
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.plans.accounts import PERIOD, read_accounts, drop_null_customers

_MILESTONES = ("bank_approved_dt", "cust_acceptance_dt", "fcy_open_dt")


def compute_limit_utilization(accounts: DataFrame) -> DataFrame:
    """Compute revolving credit limit utilization per customer and period.

    A shared limit is counted once, and accounts are deduplicated by keeping the highest balance. Headroom on
    one facility is not netted against an excess on another.
    """
    facility_keys = ["uen", PERIOD, "fcy_id"]
    facilities = (
        drop_null_customers(accounts)
        .filter("rvlvr_ind = 1 AND fcy_id IS NOT NULL")
        .groupBy(*facility_keys, "acct_id")
        .agg(
            to_cents(F.max("balance")).alias("drawn"),
            to_cents(F.max("original_auth_amt")).alias("limit"),
        )
        .groupBy(*facility_keys)
        .agg(
            F.zeroifnull(F.sum("drawn")).alias("drawn"),
            F.zeroifnull(F.max("limit")).alias("limit"),
        )
    )
    headroom = F.col("limit") - F.col("drawn")
    drawn, authorized = F.sum("drawn"), F.sum("limit")
    return facilities.groupBy("uen", PERIOD).agg(
        F.count("*").alias("facility_cnt"),
        from_cents(drawn).alias("drawn"),
        from_cents(authorized).alias("authorized"),
        from_cents(F.sum(F.greatest(headroom, F.lit(0)))).alias("undrawn"),
        F.count_if(headroom < 0).alias("over_limit_cnt"),
        safe_divide(drawn, authorized).alias("utilization"),
    )


def compute_lead_times(accounts: DataFrame) -> DataFrame:
    """Compute days from approval to acceptance and to opening, per facility product and opening year.

    Facilities with missing or out-of-order dates are counted but excluded from the lead times. Exact percentiles
    are computed from a histogram with one row per day count, which avoids sorting all rows of a large product.
    """
    facilities = (
        accounts.filter("fcy_id IS NOT NULL")
        .groupBy("fcy_id")
        .agg(*(F.min(name).alias(name) for name in (*_MILESTONES, "comc_prod_nm")))
    )
    approved, accepted, opened = map(F.col, _MILESTONES)
    is_incomplete = approved.isNull() | accepted.isNull() | opened.isNull()
    is_valid = accepted.between(approved, opened)
    histogram = facilities.groupBy(
        "comc_prod_nm",
        F.year(opened).alias("open_year"),
        F.when(is_valid, F.datediff(opened, approved)).alias("days"),
    ).agg(
        F.count_if(is_valid).alias("valid"),
        F.count_if(is_incomplete).alias("incomplete"),
        F.count_if(~is_incomplete & ~is_valid).alias("disordered"),
        sum_if(is_valid, F.datediff(accepted, approved)).alias("days_to_accept"),
    )
    window = Window.partitionBy("comc_prod_nm", "open_year")
    cumulative_histogram = histogram.withColumns(
        {
            "valid_so_far": F.sum("valid").over(window.orderBy("days")),
            "valid_in_all": F.sum("valid").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("valid_so_far") * 100 >= F.col("valid_in_all") * percent,
                F.col("days"),
            )
        )

    valid_count = F.sum("valid")
    incomplete_count = F.sum("incomplete")
    out_of_order_count = F.sum("disordered")
    return cumulative_histogram.groupBy("comc_prod_nm", "open_year").agg(
        (valid_count + incomplete_count + out_of_order_count).alias("facility_cnt"),
        incomplete_count.alias("incomplete_cnt"),
        out_of_order_count.alias("disordered_cnt"),
        safe_divide(F.sum("days_to_accept"), valid_count).alias("avg_days_to_accept"),
        percentile(50).alias("median_days_to_open"),
        percentile(90).alias("p90_days_to_open"),
    )


def revolving_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revolving credit limit utilization per customer and period."""
    return compute_limit_utilization(read_accounts(spark, data_dir))


def facility_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credit facility lead times in days from approval to acceptance and to opening."""
    return compute_lead_times(read_accounts(spark, data_dir))

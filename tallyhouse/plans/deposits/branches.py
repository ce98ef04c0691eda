"""Deposits and loans by branch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import columns_from_cents
from tallyhouse.functions.ratios import safe_divide
from tallyhouse.plans.accounts import PERIOD, category_totals, read_accounts

DEPARTMENT = "src_resp_node_dept_id"
BRANCH = "src_trnst_nbr"


def compute_branch_balances(accounts: DataFrame) -> DataFrame:
    """Compute customer counts, unconverted balances and deposit rank within the department, per period and branch."""
    branches = accounts.groupBy(PERIOD, DEPARTMENT, BRANCH).agg(
        F.count_distinct("uen").alias("customer_cnt"), *category_totals()
    )
    rank = F.rank().over(
        Window.partitionBy(PERIOD, DEPARTMENT).orderBy(F.desc("dep_bal"))
    )
    return branches.withColumn("dep_rank", rank).select(
        PERIOD,
        DEPARTMENT,
        BRANCH,
        "customer_cnt",
        *columns_from_cents("dep_bal", "crd_bal"),
        safe_divide("crd_bal", "dep_bal").alias("loan_to_deposit"),
        "dep_rank",
    )


def branch_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deposits, loans and the loan-to-deposit ratio per branch and period."""
    return compute_branch_balances(read_accounts(spark, data_dir))

"""Tests for product hierarchy totals: row size in sorts and shuffles, and edge-case handling."""

import re

from pyspark.sql import functions as F

from tallyhouse.plans.accounts import PERIOD, PRODUCT_LEVELS, read_accounts
from tallyhouse.plans.products.hierarchy import compute_hierarchy_totals
from tests.support import assert_same_rows, get_physical_plan, collect_plan_metric


def test_sorted_and_shuffled_rows_are_narrow(spark, small_dir):
    totals = compute_hierarchy_totals(read_accounts(spark, small_dir))
    sorted_columns = re.search(
        r"partial_collect_set.*\n.*Project \[(.*)", get_physical_plan(totals)
    )[1]
    assert not any(level in sorted_columns for level in PRODUCT_LEVELS)
    num_bytes, num_rows = (
        collect_plan_metric(totals, "Exchange", metric)[-1]
        for metric in ("dataSize", "shuffleRecordsWritten")
    )
    assert num_bytes / num_rows < 200


def test_totals_match_builtin_rollup_with_edge_case_labels_null_ids_and_duplicates(
    spark,
):
    # The two invalid UTF-8 labels are synthetic test values.
    labels = "array(NULL, '', '/', '%', '%2F', '%25', 'a', 'a/', '/a', 'A ', 'É', string(X'C9'), string(X'C8'))"
    base_accounts = spark.range(900).selectExpr(
        f"last_day(make_date(2024, int(id % 2) + 1, 1)) AS {PERIOD}",
        "nullif(id % 101, 0) AS acct_id",
        "nullif(string(id % 7), '0') AS uen",
        "double(nullif(id % 5, 0)) AS balance",
        "nullif(id % 3, 0) / 4 AS exg_rate_val",
        *(
            f"{labels}[pmod(hash(id, '{level}'), 13)] AS {level}"
            for level in PRODUCT_LEVELS
        ),
    )
    accounts = base_accounts.union(base_accounts.filter("acct_id < 30"))
    expected = accounts.rollup(PERIOD, *PRODUCT_LEVELS).agg(
        (len(PRODUCT_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count_distinct("acct_id").alias("account_cnt"),
        F.count_distinct("uen").alias("customer_cnt"),
        F.sum("balance").alias("bal_cad"),
        F.sum(F.col("balance") * F.col("exg_rate_val")).alias("bal_usd"),
    )
    totals = compute_hierarchy_totals(accounts)
    columns = [
        F.hex(name) if name in PRODUCT_LEVELS else name for name in totals.columns
    ]
    assert_same_rows(
        totals.select(*columns), expected.filter("depth >= 0").select(*columns)
    )

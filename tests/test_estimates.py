"""Tests that validate approximate aggregations and samples against exact results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.accounts import read_accounts
from tallyhouse.plans.products.adoption import (
    approx_trailing_product_holders,
    build_holder_sketches,
    estimate_trailing_holders,
)
from tallyhouse.plans.quality.profiling import (
    PERCENTILES,
    approx_balance_percentiles,
    source_column_profile,
)
from tallyhouse.plans.validation.sampling import (
    draw_stratified_sample,
    validation_sample,
)
from tests.support import assert_same_rows, collect_by_key, connect_duckdb


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(exact_count):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_column_profile(spark, data_dir):
    profile = collect_by_key(source_column_profile(spark, data_dir), "column_name")
    assert {name: row.data_type for name, row in profile.items()} == dict(
        read_accounts(spark, data_dir).dtypes
    )
    with connect_duckdb(data_dir) as connection:
        for name, row in profile.items():
            *counts, distinct_count = connection.sql(
                f"SELECT count(*), count(*) - count({name}), count(*) FILTER (trim({name}::VARCHAR, ' ') = ''), "
                f"count(DISTINCT {name}) FROM account_universe"
            ).fetchall()[0]
            assert list(row[2:]) == [*counts, approx_count(distinct_count)], name


def test_balance_percentiles(spark, data_dir):
    estimates = collect_by_key(
        approx_balance_percentiles(spark, data_dir),
        "rpt_prd_end_dt",
        "lvl1_prod_dsc",
        "ccy",
    )
    with connect_duckdb(data_dir) as connection:
        groups = connection.sql(
            "SELECT rpt_prd_end_dt, lvl1_prod_dsc, ccy, list(balance) FROM account_universe "
            "WHERE balance IS NOT NULL GROUP BY ALL"
        ).fetchall()
    assert len(estimates) == len(groups)
    for *key, balances in groups:
        row = estimates[tuple(key)]
        values = np.array(balances)
        assert (row.row_cnt, row.min_balance, row.max_balance) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert list(row[4:]) == sorted(row[4:])
        for name, fraction in PERCENTILES.items():
            assert row[name] in balances
            assert (values < row[name]).sum() <= (fraction + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (fraction - 0.005) * len(values) - 1


def test_trailing_product_holders(spark, data_dir, tmp_path):
    result_df = approx_trailing_product_holders(
        spark, data_dir, summaries=str(tmp_path)
    )
    estimates = collect_by_key(result_df, "prod_nm", "rpt_prd_end_dt")
    with connect_duckdb(data_dir) as connection:
        exact_counts = connection.sql("""
            WITH held AS (SELECT DISTINCT prod_nm, rpt_prd_end_dt AS dated, uen FROM account_universe WHERE uen NOTNULL)
            SELECT prod_nm, c.dated, count(DISTINCT uen) FILTER (p.dated = c.dated), count(DISTINCT uen)
            FROM (SELECT DISTINCT prod_nm, dated FROM held) c JOIN held p USING (prod_nm)
            WHERE date_diff('month', p.dated, c.dated) BETWEEN 0 AND 11 GROUP BY ALL
        """).fetchall()
    assert len(estimates) == len(exact_counts)
    for product, period, monthly_count, trailing_year_count in exact_counts:
        assert estimates[product, period][2:] == (
            approx_count(monthly_count),
            approx_count(trailing_year_count),
        )
    assert_same_rows(
        estimate_trailing_holders(spark.read.parquet(str(tmp_path))), result_df
    )


def test_holder_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    accounts_df = spark.range(600_000).selectExpr(
        "string(id % 400000) AS uen",
        "'Chequing' AS prod_nm",
        "if(id < 300000, DATE '2024-01-31', DATE '2024-12-31') AS rpt_prd_end_dt",
    )
    sketches_df = build_holder_sketches(accounts_df)
    december_row = (
        estimate_trailing_holders(sketches_df)
        .filter("month(rpt_prd_end_dt) = 12")
        .first()
    )
    assert december_row[2:] == (approx_count(300_000), approx_count(400_000))
    assert sketches_df.agg(F.max(F.length("holders"))).first()[0] < 17_000


def test_sample_has_expected_size_and_weight_per_stratum(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        product_flags = connection.sql("""
            SELECT uen, bool_or(lvl1_prod_dsc = 'deposits') IS TRUE, bool_or(lvl1_prod_dsc = 'loans') IS TRUE
            FROM account_universe WHERE uen IS NOT NULL AND rpt_prd_end_dt = '2024-12-31' GROUP BY uen
        """).fetchall()
    strata = {
        uen: ("neither", "deposits_only", "loans_only", "both")[
            has_deposits + 2 * has_loans
        ]
        for uen, has_deposits, has_loans in product_flags
    }
    sample = collect_by_key(validation_sample(spark, data_dir), "uen")
    assert all(row.stratum == strata[uen] for uen, row in sample.items())
    assert_same_rows(
        [
            (row.stratum, row.draw_no, row.stratum_size, row.weight)
            for row in sample.values()
        ],
        [
            (stratum, index + 1, size, size / min(size, 25))
            for stratum, size in Counter(strata.values()).items()
            for index in range(min(size, 25))
        ],
    )


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, small_dir):
    accounts_df = read_accounts(spark, small_dir)
    shuffled_df = accounts_df.union(accounts_df.filter("balance > 1000")).repartition(5)
    samples = [
        sorted(draw_stratified_sample(df, "2024-12-31", seed).collect())
        for df, seed in [(accounts_df, 7), (shuffled_df, 7), (accounts_df, 8)]
    ]
    assert samples[0] == samples[1] != samples[2]

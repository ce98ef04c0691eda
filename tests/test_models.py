"""Test the models for population coverage, holdout accuracy and absence of temporal data leakage."""

from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.models.anomalies import (
    MOVEMENT_COLUMNS,
    score_movements,
    unusual_customer_months,
    unusual_months,
)
from tallyhouse.models.attrition import deposit_attrition_scores
from tallyhouse.models.default_risk import credit_default_scores
from tallyhouse.models.forecast import incoming_volume_forecast
from tallyhouse.models.offers import next_product_offers
from tallyhouse.models.regression import fit_linear, fit_logistic
from tallyhouse.models.segments import MEASURES, customer_segments, segment_customers
from tallyhouse.plans.accounts import read_accounts
from tallyhouse.plans.ledger import read_volumes
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_dataframe,
    override_spark_conf,
)

# Expected rows for each model, excluding the final prediction column.
POPULATION_QUERIES = {
    deposit_attrition_scores: """
        SELECT uen, (NOT bool_or(rpt_prd_end_dt BETWEEN '2024-10-31' AND '2024-12-31'))::INT
        FROM account_universe WHERE uen IS NOT NULL AND lvl1_prod_dsc = 'deposits'
        GROUP BY uen HAVING bool_or(rpt_prd_end_dt = '2024-06-30')
    """,
    credit_default_scores: """
        SELECT DISTINCT uen, (uen IN (SELECT uen FROM credit_defaults WHERE year(default_dt) = 2024))::INT
        FROM account_universe
        WHERE uen IS NOT NULL AND lvl1_prod_dsc = 'loans' AND rpt_prd_end_dt = '2023-12-31'
            AND uen NOT IN (SELECT uen FROM credit_defaults WHERE default_dt <= '2023-12-31')
    """,
    incoming_volume_forecast: """
        SELECT uen, sum(sum_credit_trans1) FILTER (rpt_prd_end_dt = '2024-11-30') AS last_volume,
            sum(sum_credit_trans1) FILTER (rpt_prd_end_dt = '2024-12-31')
        FROM op_acct_txn WHERE uen IS NOT NULL GROUP BY uen HAVING last_volume IS NOT NULL
    """,
    customer_segments: """
        SELECT uen, coalesce(sum(balance) FILTER (lvl1_prod_dsc = 'deposits'), 0),
            coalesce(sum(balance) FILTER (lvl1_prod_dsc = 'loans'), 0), coalesce(sum(txn_vol), 0),
            count(DISTINCT prod_nm)
        FROM account_universe WHERE uen IS NOT NULL AND rpt_prd_end_dt = '2024-12-31' GROUP BY uen
    """,
}

# Popularity baseline: each customer's candidate products, ranked by holder count and flagged if later adopted.
CANDIDATES_SQL = """
    WITH customers AS (
        SELECT DISTINCT uen FROM account_universe WHERE uen IS NOT NULL AND rpt_prd_end_dt = '2023-12-31'
    ), held AS (
        SELECT DISTINCT uen, prod_id FROM account_universe WHERE prod_id IS NOT NULL AND year(rpt_prd_end_dt) < 2024
    ), later AS (
        SELECT DISTINCT uen, prod_id, true AS taken FROM account_universe WHERE year(rpt_prd_end_dt) = 2024
    ), products AS (
        SELECT prod_id, count(*) FILTER (uen IN (FROM customers)) AS holders FROM held GROUP BY prod_id
    )
    SELECT uen, prod_id, taken IS TRUE AS taken,
        row_number() OVER (PARTITION BY uen ORDER BY -holders, prod_id) AS place
    FROM (FROM customers, products) ANTI JOIN held USING (uen, prod_id) LEFT JOIN later USING (uen, prod_id)
"""


def run_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def pairwise_auc(labels, scores):
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return np.mean((score_diffs > 0) + (score_diffs == 0) / 2)


def log_scale(values):
    return np.log1p(np.maximum(values, 0))


def get_validated_offers(spark, data_dir):
    """Assert that offers are distinct candidates with correct labels, then return the offers and all candidates."""
    candidates = pd.DataFrame(
        run_query(data_dir, CANDIDATES_SQL),
        columns=["uen", "prod_id", "taken", "place"],
    )
    offers = next_product_offers(spark, data_dir).toPandas()
    matched = offers.merge(candidates, on=["uen", "prod_id"], validate="one_to_one")
    assert len(matched) == len(offers) and (matched.is_taken == matched.taken).all()
    top_candidates = candidates[candidates.place <= 3]
    assert sorted(zip(offers.uen, offers.position)) == sorted(
        zip(top_candidates.uen, top_candidates.place)
    )
    return offers, candidates


@pytest.mark.parametrize(
    ("job", "floor"), [(deposit_attrition_scores, 0.70), (credit_default_scores, 0.62)]
)
def test_scores_meet_minimum_holdout_auc_and_are_calibrated(
    spark, large_dir, job, floor
):
    predictions = job(spark, large_dir).toPandas()
    labels = predictions.iloc[:, 1]
    assert labels.sum() >= 50
    assert pairwise_auc(labels, predictions.score) >= floor
    assert 0.5 <= predictions.score.mean() / labels.mean() <= 2


def test_forecast_outperforms_naive_baseline(spark, large_dir):
    log_volumes = log_scale(
        incoming_volume_forecast(spark, large_dir).drop("uen").toPandas().dropna()
    )
    forecast_error, naive_error = (
        np.linalg.norm(log_volumes[name] - log_volumes.actual)
        for name in ("forecast", "last_volume")
    )
    assert len(log_volumes) >= 500 and forecast_error <= 0.9 * naive_error


def test_offers_outperform_popularity_baseline(spark, large_dir):
    offers, candidates = get_validated_offers(spark, large_dir)
    assert offers.is_taken.sum() >= 1.1 * candidates[candidates.place <= 3].taken.sum()


def test_offers_cover_customers_with_few_candidates_or_no_history(
    spark, awkward_dir, as_if_large
):
    offers, _ = get_validated_offers(spark, awkward_dir)
    assert offers.groupby("uen").size().min() < 3


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_segmentation_converges_to_compact_clusters(spark, request, folder):
    customers = customer_segments(spark, request.getfixturevalue(folder)).toPandas()
    features = log_scale(customers[list(MEASURES)])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert np.mean(squared_distances.argmin(axis=1) == customers.segment) >= 0.97
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.35 * (features.to_numpy() ** 2).sum()
    )


def test_customers_with_identical_features_share_a_segment(spark):
    schema = "uen string, rpt_prd_end_dt date, lvl1_prod_dsc string, prod_nm string, balance double, txn_vol double"
    rows = [{"uen": str(customer_id)} for customer_id in range(9)]
    accounts_df = create_dataframe(
        spark,
        schema,
        rows,
        rpt_prd_end_dt=date(2024, 12, 31),
        lvl1_prod_dsc="loans",
        balance=0.1,
    )
    assert [
        row.segment for row in segment_customers(accounts_df, "2024-12-31").collect()
    ] == [0] * 9


@pytest.mark.parametrize("job", POPULATION_QUERIES)
def test_predictions_cover_full_population_on_edge_case_data(spark, awkward_dir, job):
    rows = job(spark, awkward_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows], run_query(awkward_dir, POPULATION_QUERIES[job])
    )
    upper_bound = {incoming_volume_forecast: 1e30, customer_segments: 5}.get(job, 1)
    assert rows and all(0 <= row[-1] <= upper_bound for row in rows)


@pytest.mark.parametrize(
    "job", [*POPULATION_QUERIES, next_product_offers, unusual_customer_months]
)
def test_empty_tables_produce_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (deposit_attrition_scores, "2024-06-30", "has_left"),
        (credit_default_scores, "2023-12-31", "has_defaulted"),
        (next_product_offers, "2023-12-31", "is_taken"),
        (incoming_volume_forecast, "2024-11-30", "actual"),
    ],
)
def test_predictions_are_independent_of_future_data_and_row_order(
    spark, small_dir, tmp_path: Path, job, cutoff, outcome
):
    date_columns = {
        "account_universe": "rpt_prd_end_dt",
        "op_acct_txn": "rpt_prd_end_dt",
        "credit_defaults": "default_dt",
    }
    with connect_duckdb(small_dir) as connection:
        connection.table("legal_entities").write_parquet(
            str(tmp_path / "legal_entities.parquet")
        )
        for table, column in date_columns.items():
            history = connection.sql(
                f"FROM {table} WHERE {column} <= '{cutoff}' ORDER BY hash({table})"
            )
            history.write_parquet(str(tmp_path / f"{table}.parquet"))
    full_data_predictions = sorted(job(spark, small_dir).drop(outcome).collect())
    with override_spark_conf(
        spark,
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        assert (
            sorted(job(spark, str(tmp_path)).drop(outcome).collect())
            == full_data_predictions
        )


def test_injected_unit_error_ranks_high_with_correct_cause(spark, large_dir):
    stable_customers_sql = """
        SELECT uen FROM account_universe WHERE lvl1_prod_dsc = 'loans' GROUP BY uen
        HAVING count(*) = 30 AND count(DISTINCT rpt_prd_end_dt) FILTER (balance > 50000) = 30 ORDER BY uen LIMIT 3
    """
    affected_uens = [uen for (uen,) in run_query(large_dir, stable_customers_sql)]
    # Simulate a unit error: one month of these customers' loans is loaded in cents instead of dollars.
    is_affected = F.col("uen").isin(affected_uens) & F.expr(
        "rpt_prd_end_dt = '2024-03-31' AND lvl1_prod_dsc = 'loans'"
    )
    factor = F.when(is_affected, 100).otherwise(1)
    accounts_df = read_accounts(spark, large_dir).withColumn(
        "balance", F.col("balance") * factor
    )
    anomalies = (
        unusual_months(accounts_df, read_volumes(spark, large_dir))
        .where("rpt_prd_end_dt = '2024-03-31'")
        .collect()
    )
    assert sorted(row.position for row in anomalies) == list(
        range(1, len(anomalies) + 1)
    )
    top_anomalies = [row for row in anomalies if row.position <= 25]
    assert {
        row.uen: row.main_cause for row in top_anomalies if row.uen in affected_uens
    } == dict.fromkeys(affected_uens, "crd_bal")


def test_anomalies_include_all_customers_affected_by_bad_load(
    spark, large_dir, as_if_large
):
    stable_customers_sql = """
        SELECT uen FROM account_universe
        WHERE lvl1_prod_dsc IN ('loans', 'deposits') AND rpt_prd_end_dt BETWEEN '2024-01-31' AND '2024-03-31'
        GROUP BY uen
        HAVING count(*) = 3 * count(DISTINCT prod_id) AND count(*) = count(DISTINCT (prod_id, rpt_prd_end_dt))
            AND bool_and(coalesce(balance, 0) > 20000) FILTER (lvl1_prod_dsc = 'loans')
        ORDER BY uen LIMIT 100
    """
    affected_uens = {uen for (uen,) in run_query(large_dir, stable_customers_sql)}
    # Simulate a unit error: one month of these customers' loans is loaded in cents instead of dollars.
    is_affected = F.col("uen").isin(*affected_uens) & F.expr(
        "rpt_prd_end_dt = '2024-03-31' AND lvl1_prod_dsc = 'loans'"
    )
    factor = F.when(is_affected, 100).otherwise(1)
    accounts_df = read_accounts(spark, large_dir).withColumn(
        "balance", F.col("balance") * factor
    )
    anomalies_df = unusual_months(
        accounts_df, read_volumes(spark, large_dir), min_score=5
    )
    anomalies = (
        anomalies_df.where("rpt_prd_end_dt = '2024-03-31'")
        .orderBy("position")
        .collect()
    )
    assert len(affected_uens) == 100 and affected_uens <= {row.uen for row in anomalies}
    ((customer_count,),) = run_query(
        large_dir, "SELECT count(DISTINCT uen) FROM account_universe"
    )
    assert len(anomalies) - len(affected_uens) < 0.05 * customer_count
    assert [row.position for row in anomalies] == list(range(1, len(anomalies) + 1))
    assert [row.score for row in anomalies] == sorted(
        (row.score for row in anomalies), reverse=True
    )


def test_correlation_outlier_scores_higher_than_larger_correlated_movement(spark):
    rng = np.random.default_rng(0)
    movements = rng.normal(0, 0.05, (8000, len(MOVEMENT_COLUMNS)))
    movements[:, :2] += rng.normal(0, 0.3, (8000, 1))
    movements[0, :2], movements[1, :2] = (0.3, -0.3), (0.7, 0.7)
    movements_df = spark.createDataFrame(
        movements.tolist(), MOVEMENT_COLUMNS
    ).withColumn("situation", F.lit(4))
    scores = score_movements(movements_df).toPandas().score
    centered = movements - movements.mean(axis=0)
    expected = np.sqrt(
        (centered @ np.linalg.inv(np.cov(movements.T, ddof=0)) * centered).sum(axis=1)
    )
    assert scores.idxmax() == 0
    np.testing.assert_allclose(scores, expected, rtol=0.03)


def test_regressions_recover_known_weights_and_skip_constant_features(spark):
    features_df = spark.range(20_000).selectExpr(
        "randn(1) AS x", "1.0d AS constant", "rand(99) AS chance"
    )
    training_df = features_df.selectExpr(
        "*", "3 - 2 * x AS amount", "int(chance < 1 / (1 + exp(1 - x))) AS event"
    )
    linear = fit_linear(training_df, ["x", "constant"], "amount")
    logistic = fit_logistic(training_df, ["x"], "event")
    assert (linear.intercept, linear.weights) == (
        pytest.approx(3, abs=0.01),
        {"x": pytest.approx(-2, abs=0.01)},
    )
    assert (logistic.intercept, logistic.weights) == (
        pytest.approx(-1, abs=0.1),
        {"x": pytest.approx(1, abs=0.1)},
    )


def test_logistic_regression_predicts_smoothed_base_rate_for_single_class(spark):
    model = fit_logistic(
        spark.range(9).selectExpr("id AS x", "0 AS event"), ["x"], "event"
    )
    assert spark.range(1).select(model.probability()).first()[0] == pytest.approx(0.05)

"""Tests for source data quality checks against hand-computed expected results."""

from datetime import date, datetime

import pytest

from tallyhouse.periods import month_end
from tallyhouse.plans.accounts import PERIOD
from tallyhouse.plans.quality.exchange_rates import compute_currency_misstatements
from tallyhouse.plans.quality.labels import find_inconsistent_labels
from tallyhouse.plans.quality.loads import compute_load_controls, source_load_controls
from tests.support import assert_same_rows, create_dataframe


@pytest.mark.parametrize(
    ("sizes", "alarms"),
    [
        ([100, 100, 100, 200, 100, 100, 100], {3: "too_many"}),
        ([100, 200, 100, 100], {1: "too_many"}),
        (
            [100, 100, 100, 40, 40, 100, 0, 100],
            {3: "too_few", 4: "too_few", 6: "missing"},
        ),
        ([23, 25, 27, 24, 32], {}),
        ([1000, 1000, 1100, 1000, 1101], {4: "too_many"}),
    ],
)
def test_load_controls_flag_only_anomalous_row_counts(spark, sizes, alarms):
    rows = [
        {PERIOD: month_end("2024-01-31", month)}
        for month, size in enumerate(sizes)
        for _ in range(size)
    ]
    loads = create_dataframe(
        spark,
        f"src_stm_cd string, {PERIOD} date, uen string, balance double, exg_rate_val double",
        rows,
    )
    statuses = [
        row.status for row in compute_load_controls(loads).orderBy(PERIOD).collect()
    ]
    assert statuses == ["no_history"] + [
        alarms.get(month, "ok") for month in range(1, len(sizes))
    ]


def test_load_controls_flag_sample_loads_but_not_complete_snapshots(spark, small_dir):
    def get_alarm_statuses(**options):
        controls = source_load_controls(spark, small_dir, **options)
        return {row.status for row in controls.collect()} - {"ok", "no_history"}

    assert get_alarm_statuses() == {"missing", "too_few", "too_many"}
    assert get_alarm_statuses(table="account_universe") == set()


def test_whitespace_padded_labels_are_always_flagged_and_never_canonical(spark):
    names = ["Loan "] * 3 + ["Loan"] * 2 + ["LOAN", "\tCard", "Fund"]
    accounts = create_dataframe(
        spark,
        "prod_nm string, balance double",
        [{"prod_nm": name} for name in names],
        balance=1.0,
    )
    assert_same_rows(
        find_inconsistent_labels(accounts, ["prod_nm"]).drop("column_name"),
        [
            ("Loan ", 3, 3.0, "Loan", 2),
            ("LOAN", 1, 1.0, "Loan", 2),
            ("\tCard", 1, 1.0, "Card", 0),
        ],
    )


def test_portfolio_totals_avoid_long_overflow(spark):
    december = date(2024, 12, 31)
    schema = f"{PERIOD} date, uen string, lvl1_prod_dsc string, ccy string, balance double, exg_rate_val double"
    accounts = spark.createDataFrame(
        [(december, "1", "loans", "EUR ", 5e16, 0.75)] * 100, schema
    )
    fx_rates = spark.createDataFrame(
        [(december, "EUR", 1.25, datetime(2024, 12, 31))],
        "rate_dt date, ccy string, usd_rate double, published_ts timestamp",
    )
    expected = [(december, "EUR", 100, 5e18, 3.75e18, 6.25e18, -2.5e18)]
    assert_same_rows(compute_currency_misstatements(accounts, fx_rates), expected)
    assert find_inconsistent_labels(accounts, ["ccy"]).first().balance_total == 5e18

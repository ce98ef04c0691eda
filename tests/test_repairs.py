"""Tests for snapshot repairs and the table diff used to measure their impact."""

import math
from datetime import date

import pytest

from tallyhouse.operators.differences import compare_columns
from tallyhouse.plans.accounts import PERIOD, read_accounts
from tallyhouse.plans.balances.currencies import non_revolving_balances
from tallyhouse.plans.balances.rolling import rolling_rollup
from tallyhouse.plans.maintenance.repairs import (
    repair_snapshots,
    repaired_account_snapshots,
    rollup_repair_impact,
)
from tallyhouse.plans.quality.labels import find_inconsistent_labels
from tallyhouse.plans.quality.repeats import find_duplicate_keys
from tallyhouse.sources.schemas import SchemaError
from tallyhouse.sources.tables import read_table
from tests.support import assert_same_rows, collect_by_key, create_dataframe

ACCOUNTS_SCHEMA = (
    f"acct_id long, {PERIOD} date, uen string, lvl1_prod_dsc string, lvl2_prod_dsc string, prod_nm string, "
    "ccy string, balance double, exg_rate_val double, txn_vol double"
)


def test_missing_customer_is_forward_filled_then_backward_filled(spark, empty_dir):
    uen_by_year = {2020: None, 2021: " a\t", 2022: "b", 2023: " ", 2024: "c"}
    rows = [
        {PERIOD: date(year, 12, 31), "uen": uen} for year, uen in uen_by_year.items()
    ]
    repaired = repair_snapshots(
        create_dataframe(spark, ACCOUNTS_SCHEMA, rows, acct_id=1),
        read_table(spark, empty_dir, "fx_rates"),
    )
    assert [row.uen for row in repaired.orderBy(PERIOD).collect()] == [
        "a",
        "a",
        "b",
        "b",
        "c",
    ]


def test_repair_flags_deduplicated_rows_and_normalized_product_names(spark, empty_dir):
    versions = [
        (1, "Loan", 5.0),
        *[(2, "Loan", 5.0)] * 2,
        (3, "Loan", 5.0),
        (3, " LOAN", 7.0),
        (4, "loan", 1.0),
    ]
    rows = [
        dict(zip(("acct_id", "prod_nm", "balance"), version)) for version in versions
    ]
    accounts = create_dataframe(
        spark, ACCOUNTS_SCHEMA, rows, **{PERIOD: date(2024, 12, 31)}
    )
    repaired = repair_snapshots(accounts, read_table(spark, empty_dir, "fx_rates"))
    assert_same_rows(
        repaired.select("acct_id", "prod_nm", "balance", "repaired"),
        [
            (1, "Loan", 5.0, []),
            (2, "Loan", 5.0, ["copy"]),
            (3, "Loan", 7.0, ["conflict", "prod_nm"]),
            (4, "Loan", 1.0, ["prod_nm"]),
        ],
    )


def test_repair_passes_quality_checks_and_is_idempotent(spark, awkward_dir):
    repaired = repaired_account_snapshots(spark, awkward_dir)
    assert find_duplicate_keys(repaired).isEmpty()
    assert find_inconsistent_labels(
        repaired, ["uen", "lvl1_prod_dsc", "prod_nm", "ccy"]
    ).isEmpty()
    assert not non_revolving_balances(repaired, "2024-12-31").isEmpty()
    assert (
        repair_snapshots(repaired, read_table(spark, awkward_dir, "fx_rates"))
        .filter("size(repaired) > 0")
        .isEmpty()
    )


def test_compare_columns_distinguishes_changed_added_removed_and_duplicate_keys(spark):
    schema = "`the key` string, amount double, label string"
    unchanged = [("twice", 1.0, "x"), ("empty", None, None)]
    old = [
        ("rounded", 0.1 + 0.2, "x"),
        (None, 5.0, None),
        ("lost", 1.0, "x"),
        ("gone", 1.0, "x"),
        *unchanged,
    ]
    new = [
        ("rounded", 0.3, "x"),
        (None, 2.0, "y"),
        ("lost", None, "x"),
        ("twice", 9.0, "y"),
        *unchanged,
    ]
    dfs = [
        spark.createDataFrame(rows, schema)
        for rows in (old, new + [("new", 1.0, "x"), ("newer", 1.0, "x")])
    ]
    key_counts = (4, 2, 1, 1)
    assert_same_rows(
        compare_columns(*dfs, ["the key"]),
        [
            ("the key", 0, None, *key_counts),
            ("amount", 2, 3.0, *key_counts),
            ("label", 1, None, *key_counts),
        ],
    )
    with pytest.raises(SchemaError, match="label"):
        compare_columns(dfs[0], dfs[1].drop("label"), ["the key"])


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir", "empty_dir"])
def test_repair_impact_matches_per_customer_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sources = read_accounts(spark, data_dir), repaired_account_snapshots(
        spark, data_dir
    )
    rollups = [rolling_rollup(source, "2024-12-31") for source in sources]
    old, new = (collect_by_key(rollup, "uen") for rollup in rollups)
    common_keys = old.keys() & new.keys()
    key_counts = (
        len(common_keys),
        len(new) - len(common_keys),
        len(old) - len(common_keys),
        0,
    )

    def are_numbers(*values):
        return all(isinstance(value, int | float) for value in values)

    expected = []
    for column in rollups[0].columns:
        pairs = [(old[uen][column], new[uen][column]) for uen in common_keys]
        changed = [
            (a, b)
            for a, b in pairs
            if not (math.isclose(a, b, abs_tol=1e-9) if are_numbers(a, b) else a == b)
        ]
        max_abs_diff = max(
            (float(abs(a - b)) for a, b in changed if are_numbers(a, b)), default=None
        )
        expected.append((column, len(changed), max_abs_diff, *key_counts))
    assert_same_rows(rollup_repair_impact(spark, data_dir), expected)

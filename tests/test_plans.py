"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tallyhouse.plans.accounts import PERIOD, read_accounts
from tallyhouse.plans.balances.calendar_year import borrower_linkage_target
from tallyhouse.plans.balances.currencies import (
    all_currency_balances,
    non_revolving_balances,
)
from tallyhouse.plans.balances.last_report import at_last_report
from tallyhouse.plans.balances.rolling import rolling_rollup
from tallyhouse.plans.deposits.concentration import top_depositors
from tallyhouse.plans.ledger import read_volumes
from tallyhouse.plans.maintenance.backfill import rollup_backfill
from tallyhouse.plans.maintenance.close import month_end_close
from tallyhouse.plans.maintenance.publishing import publish_snapshots
from tallyhouse.plans.products.hierarchy import compute_hierarchy_totals
from tallyhouse.plans.products.lookup import normalized_product_lookup
from tallyhouse.plans.validation.spot_checks import validate_deposit_balances
from tallyhouse.plans.volumes.monthly import current_and_trailing_volume
from tallyhouse.plans.volumes.trailing import trailing_metric_running_join
from tallyhouse.plans.volumes.wide import wide_volumes
from tallyhouse.sources.files import Folder
from tests.support import get_physical_plan, plans_run, override_spark_conf


def shape(df):
    """Return the number of scans, shuffles and joins in the physical plan."""
    plan = get_physical_plan(df)
    return tuple(
        len(re.findall(operator, plan))
        for operator in ("FileScan", r"- Exchange ", r"Join ")
    )


def get_scan_detail(df, field_name):
    return re.search(
        rf"{field_name}: (.*?[]>])(,|$)", get_physical_plan(df), re.MULTILINE
    )[1]


def find_table_scans(table, plans):
    return re.findall(rf"FileScan .*/{table}\.parquet.*", "\n".join(plans))


@pytest.fixture
def accounts(spark, small_dir):
    return read_accounts(spark, small_dir)


def test_rolling_rollup_uses_one_column_pruned_scan_and_one_shuffle(accounts):
    rollup_df = rolling_rollup(accounts, "2024-12-31")
    assert shape(rollup_df) == (1, 1, 0)
    assert get_scan_detail(rollup_df, "ReadSchema").count(":") == 6


def test_last_report_avoids_self_join(accounts):
    assert shape(at_last_report(accounts)) == (1, 2, 0)


def test_product_hierarchy_scans_source_once(accounts):
    assert shape(compute_hierarchy_totals(accounts)) == (1, 3, 0)


@pytest.mark.parametrize(
    ("job", "table", "most"),
    [
        (trailing_metric_running_join, "postings", 3),
        (rollup_backfill, "account_universe", 1),
    ],
)
def test_multi_step_jobs_limit_source_scans(
    spark, small_dir, as_if_large, job, table, most
):
    with plans_run(spark) as plans:
        job(spark, small_dir)
    assert 0 < len(find_table_scans(table, plans)) <= most


@pytest.mark.parametrize("months_per_step", [3, 6, 12])
def test_backfill_shuffles_by_customer_once_across_all_steps(
    spark, small_dir, months_per_step
):
    with plans_run(spark) as plans:
        rollup_backfill(spark, small_dir, months_per_step=months_per_step)
    assert (
        len(re.findall(r"Exchange hashpartitioning\(uen#\d+, \d+\)", "".join(plans)))
        == 1
    )


def test_month_end_close_scans_snapshot_history_once(spark, small_dir):
    with plans_run(spark) as plans:
        month_end_close(spark, small_dir)
    reads_one_month = [
        f"EqualTo({PERIOD}" in scan
        for scan in find_table_scans("account_universe", plans)
    ]
    assert sorted(reads_one_month) == [False, True]


def test_wide_volumes_avoids_shuffle(spark, small_dir):
    assert shape(wide_volumes(read_volumes(spark, small_dir))) == (1, 0, 0)


def test_string_date_range_filters_are_pushed_down(spark, small_dir):
    filters = get_scan_detail(
        current_and_trailing_volume(read_volumes(spark, small_dir), "2024-12-31"),
        "PushedFilters",
    )
    assert f"GreaterThanOrEqual({PERIOD},2024-01-01)" in filters
    assert "LessThanOrEqual(rpt_prd_end_date,2024-12-31)" in get_scan_detail(
        borrower_linkage_target(spark, small_dir), "PushedFilters"
    )


def test_single_customer_spot_check_pushes_down_filters(spark, small_dir):
    filters = get_physical_plan(
        validate_deposit_balances(spark, small_dir, uen="007")
    ).partition("PushedFilters")[2]
    assert (
        "EqualTo(uen,007)" in filters
        and f"In({PERIOD}, [2023-09-30,2024-09-30])" in filters
    )


def test_month_filter_prunes_published_snapshot_partitions(spark, accounts, tmp_path):
    balances_df = non_revolving_balances(
        publish_snapshots(accounts, Folder(spark, tmp_path)), "2024-12-31"
    )
    assert "= 2024-12-31" in get_scan_detail(balances_df, "PartitionFilters")


def test_publishing_shuffles_and_sorts_once_without_product_labels(
    spark, accounts, tmp_path
):
    with override_spark_conf(
        spark, {"spark.sql.debug.maxToStringFields": 100}
    ), plans_run(spark) as plans:
        publish_snapshots(accounts, Folder(spark, tmp_path))
    (shuffle_projection,) = re.findall(r"- Exchange .*\n.*Project \[(.*)", plans[-1])
    shuffled_columns = re.findall(
        r"(\w+)#\d+L?,", re.sub("CASE WHEN .* END", "", shuffle_projection)
    )
    assert "balance" in shuffled_columns and not [
        name for name in shuffled_columns if "prod" in name
    ]
    assert plans[-1].count("- Sort ") == 1
    assert len(find_table_scans("account_universe", plans)) <= 3


@pytest.mark.parametrize(
    ("job", "shuffles"), [(normalized_product_lookup, 0), (all_currency_balances, 1)]
)
def test_small_lookups_are_broadcast_when_auto_broadcast_is_disabled(
    spark, small_dir, job, shuffles
):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert shape(job(spark, small_dir))[1] == shuffles


def test_top_depositors_applies_partial_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial",
        get_physical_plan(top_depositors(spark, small_dir)),
    )

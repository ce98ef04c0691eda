"""Tests that correction jobs keep stored tables in sync with their sources and recover from interruptions."""

from datetime import date, datetime, timezone

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.plans.accounts import PERIOD, read_accounts
from tallyhouse.plans.balances.rolling import customer_rolling_rollup
from tallyhouse.plans.maintenance import reclose, store
from tallyhouse.plans.maintenance.corrections import (
    account_snapshot_upsert,
    get_corrected_totals,
    compute_customer_totals,
    merge_corrections,
    refresh_totals,
    restated_balance_refresh,
    find_restatements,
)
from tallyhouse.plans.maintenance.reclose import corrected_month_reclose
from tallyhouse.plans.maintenance.store import MonthlyStore, monthly_store_update
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.tables import read_with_declared_schema
from tests.support import (
    assert_meets_specification,
    assert_same_rows,
    list_data_files,
    connect_duckdb,
    count_parquet_rows,
    stopping,
)


@pytest.fixture
def corrections(spark, awkward_dir):
    return read_with_declared_schema(spark, awkward_dir, "account_corrections")


def append_parquet_file(source_dir, table_name, rows):
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def test_upsert_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, corrections
):
    with stopping(PartitionedTable, "_empty"):
        account_snapshot_upsert(spark, awkward_dir, output=str(tmp_path))
    files_per_run = []
    for _ in range(2):
        result_df = account_snapshot_upsert(spark, awkward_dir, output=str(tmp_path))
        assert_meets_specification(account_snapshot_upsert, result_df, awkward_dir)
        files_per_run.append(list_data_files(tmp_path))
    assert files_per_run[0] == files_per_run[1]
    quarantined_df = spark.read.parquet(str(tmp_path / "corrections")).filter(
        "status = 'quarantined'"
    )
    invalid_df = corrections.filter("change_cd IS NULL OR change_cd NOT IN ('U', 'D')")
    assert_same_rows(
        quarantined_df.select("correction_id"),
        invalid_df.select("correction_id").distinct(),
    )


@pytest.mark.parametrize(
    ("job", "apply"),
    [
        (account_snapshot_upsert, merge_corrections),
        (
            restated_balance_refresh,
            lambda *args: find_restatements(refresh_totals(*args)),
        ),
    ],
)
def test_out_of_order_corrections_do_not_overwrite_newer_ones(
    spark, awkward_dir, tmp_path, corrections, job, apply
):
    is_latest = F.col("issued_ts") == corrections.agg(F.max("issued_ts")).first()[0]
    for batch_df in (corrections.filter(is_latest), corrections.filter(~is_latest)):
        result_df = apply(
            read_accounts(spark, awkward_dir), batch_df, Folder(spark, tmp_path)
        )
    assert_meets_specification(job, result_df, awkward_dir)


@pytest.mark.parametrize(
    "job", [account_snapshot_upsert, restated_balance_refresh, corrected_month_reclose]
)
def test_rerun_ingests_new_months_late_rows_and_new_corrections(
    spark, awkward, tmp_path, job
):
    source_dir = tmp_path / "source"
    accounts = awkward["account_universe"]
    changes = awkward["account_corrections"]
    is_new_month = pc.field(PERIOD) >= date(2024, 12, 31)
    old_months = accounts.filter(~is_new_month)
    append_parquet_file(source_dir, "account_corrections", changes.slice(0, 150))
    for table_name, rows in [
        ("account_universe", old_months.slice(200)),
        ("account_universe", accounts.filter(is_new_month)),
        ("account_universe", old_months.slice(0, 200)),
        ("account_corrections", changes.slice(150)),
    ]:
        append_parquet_file(source_dir, table_name, rows)
        assert_meets_specification(
            job,
            job(spark, str(source_dir), output=str(tmp_path / "output")),
            source_dir,
        )


def test_incremental_refresh_matches_full_rebuild_and_writes_only_affected_keys(
    spark, awkward_dir, tmp_path, corrections
):
    accounts_df = read_accounts(spark, awkward_dir)
    folder = Folder(spark, tmp_path)
    is_late = F.col(PERIOD) == "2024-09-30"
    refresh_totals(accounts_df, corrections.filter(~is_late), folder)
    files_before = list_data_files(tmp_path)
    refreshed_df = get_corrected_totals(
        refresh_totals(accounts_df, corrections, folder)
    )
    assert_same_rows(
        refreshed_df,
        compute_customer_totals(account_snapshot_upsert(spark, awkward_dir)),
    )
    assert (
        files_before <= list_data_files(tmp_path)
        and list_data_files(tmp_path / "totals") <= files_before
    )
    affected_keys_df = corrections.filter(is_late).select("acct_id", PERIOD, "uen")
    customers_df = affected_keys_df.select("uen").union(
        accounts_df.join(affected_keys_df, ["acct_id", PERIOD], "left_semi").select(
            "uen"
        )
    )
    assert (
        0
        < count_parquet_rows(list_data_files(tmp_path / "restated") - files_before)
        <= customers_df.distinct().count()
    )


def test_failed_reclose_preserves_published_uncorrected_rollup(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_while_reading(accounts_df, *_):
        return accounts_df.withColumn("balance", F.raise_error("lost").cast("double"))

    monkeypatch.setattr(reclose, "store_corrected", fail_while_reading)
    with pytest.raises(PySparkException):
        corrected_month_reclose(
            spark, awkward_dir, as_of="2024-12-02", output=str(tmp_path)
        )
    published_df = spark.read.parquet(f"{tmp_path}/2024-12-31/customer_rolling_rollup")
    assert_meets_specification(customer_rolling_rollup, published_df, awkward_dir)


class TestMonthlyStore:
    STANDING = """
        SELECT acct_id, rpt_prd_end_dt, uen, lvl1_prod_dsc, ccy, balance
        FROM (
            SELECT *, 0 AS kind, loaded_ts AS known_at, row_id AS id, 'U' AS change_cd FROM account_loads
            UNION ALL BY NAME
            SELECT *, 1 AS kind, issued_ts AS known_at, correction_id AS id FROM account_corrections
        )
        WHERE known_at < $1 AND change_cd IN ('U', 'D')
        QUALIFY change_cd = 'U'
            AND 1 = row_number() OVER (PARTITION BY acct_id, rpt_prd_end_dt ORDER BY kind DESC, known_at DESC, id DESC)
    """

    def assert_equals_a_rebuild(self, spark, output_dir, data_dir, as_of):
        monthly_store = MonthlyStore(Folder(spark, output_dir))
        with connect_duckdb(data_dir) as connection:
            as_of = datetime.fromisoformat(as_of).replace(tzinfo=timezone.utc)
            assert_same_rows(
                monthly_store.snapshots(),
                connection.execute(self.STANDING, [as_of]).fetchall(),
            )
        assert_same_rows(
            monthly_store.totals(), compute_customer_totals(monthly_store.snapshots())
        )

    def test_each_run_matches_full_rebuild_and_rerun_is_idempotent(
        self, spark, awkward_dir, tmp_path
    ):
        for cut_off, as_of in [
            ("2025-01-10",) * 2,
            ("2025-02-10",) * 2,
            ("all", "2999-01-01"),
        ]:
            monthly_store_update(
                spark, awkward_dir, cut_offs=[cut_off], output=str(tmp_path)
            )
            self.assert_equals_a_rebuild(spark, tmp_path, awkward_dir, as_of)
        files_before = list_data_files(tmp_path)
        log_df = monthly_store_update(spark, awkward_dir, output=str(tmp_path))
        assert_meets_specification(monthly_store_update, log_df, awkward_dir)
        assert (
            list_data_files(tmp_path) == files_before
            and log_df.select("run_no").distinct().count() == 3
        )

    def test_interrupted_runs_do_not_lose_or_duplicate_rows(
        self, spark, awkward_dir, tmp_path
    ):
        for interruption in stopping(
            KeyedTable, "write", after=2, once_done=True
        ), stopping(store, "publish"):
            with interruption:
                monthly_store_update(spark, awkward_dir, output=str(tmp_path))
            self.assert_equals_a_rebuild(spark, tmp_path, awkward_dir, "2025-01-10")
        log_df = monthly_store_update(spark, awkward_dir, output=str(tmp_path))
        assert_meets_specification(monthly_store_update, log_df, awkward_dir)

    def test_late_arriving_rows_are_applied_incrementally(
        self, spark, awkward, tmp_path
    ):
        source_dir = tmp_path / "source"
        output_dir = tmp_path / "output"
        changes = awkward["account_corrections"]
        append_parquet_file(source_dir, "account_loads", awkward["account_loads"])
        for batch in changes.slice(20), changes.slice(0, 20):
            files_before = list_data_files(output_dir / "snapshots")
            append_parquet_file(source_dir, "account_corrections", batch)
            log_df = monthly_store_update(
                spark, str(source_dir), cut_offs=["all"], output=str(output_dir)
            )
        self.assert_equals_a_rebuild(spark, output_dir, source_dir, "2999-01-01")
        assert (
            0
            < count_parquet_rows(
                list_data_files(output_dir / "snapshots") - files_before
            )
            <= 20
        )
        assert 0 < log_df.filter("run_no = 2").count() <= 40

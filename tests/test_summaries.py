"""Test incremental refresh of customer-month summaries and that rollups match with and without them."""

from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.accounts import PERIOD
from tallyhouse.plans.balances.last_report import last_report_rollup
from tallyhouse.plans.balances.rolling import customer_rolling_rollup
from tallyhouse.plans.balances.summaries import (
    customer_month_summaries,
    refresh_customer_months,
)
from tallyhouse.plans.maintenance.backfill import rollup_backfill
from tallyhouse.plans.maintenance.close import month_end_close
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import SchemaError
from tests.support import assert_meets_specification, list_data_files, stopping

NOVEMBER = date(2024, 11, 30)
DECEMBER = date(2024, 12, 31)


class SummaryRefreshHarness:
    """Add or overwrite snapshot files and run refreshes against a shared summaries directory."""

    def __init__(self, spark, snapshots, folder):
        self.spark, self.snapshots = spark, snapshots
        self.source = folder / "source"
        self.summaries = folder / "summaries"
        (self.source / "account_universe.parquet").mkdir(parents=True)

    def write(self, name, condition):
        pq.write_table(
            self.snapshots.filter(condition),
            self.source / "account_universe.parquet" / f"{name}.parquet",
        )

    def refresh(self):
        """Refresh and validate the summaries, then return the periods that were written."""
        files_before = list_data_files(self.summaries)
        result_df = customer_month_summaries(
            self.spark, str(self.source), output=str(self.summaries)
        )
        assert_meets_specification(customer_month_summaries, result_df, self.source)
        return {
            date.fromisoformat(path.parent.name[-10:])
            for path in list_data_files(self.summaries) - files_before
        }


@pytest.fixture
def loads(spark, awkward, tmp_path):
    return SummaryRefreshHarness(spark, awkward["account_universe"], tmp_path)


def test_refresh_recomputes_only_months_with_new_late_or_deleted_data(loads):
    period = pc.field(PERIOD)
    loads.write("history", period < DECEMBER)
    assert NOVEMBER in loads.refresh()
    assert loads.refresh() == set()
    loads.write("december", period == DECEMBER)
    assert loads.refresh() == {DECEMBER}
    loads.write("late", (period == NOVEMBER) & (pc.field("ccy") == "CAD"))
    assert loads.refresh() == {NOVEMBER}
    loads.write("december", period.is_null())
    assert loads.refresh() == {DECEMBER}
    assert loads.refresh() == set()


def test_refresh_recomputes_written_but_uncommitted_month(loads):
    loads.write("quarter", pc.field(PERIOD).isin([NOVEMBER, DECEMBER]))
    with stopping(Folder, "mark", after=1):
        loads.refresh()
    assert len(loads.refresh()) == 1


@pytest.mark.parametrize(
    "job", [customer_rolling_rollup, last_report_rollup, rollup_backfill]
)
def test_rollup_from_summaries_matches_rollup_from_snapshots(
    spark, awkward_dir, tmp_path, job
):
    assert_meets_specification(
        job, job(spark, awkward_dir, summaries=str(tmp_path)), awkward_dir
    )


def test_month_end_close_from_summaries_writes_expected_tables(
    spark, awkward_dir, tmp_path
):
    manifest_df = month_end_close(
        spark, awkward_dir, summaries=str(tmp_path / "summaries"), output=str(tmp_path)
    )
    assert_meets_specification(month_end_close, manifest_df, awkward_dir)
    for job in (customer_rolling_rollup, last_report_rollup):
        assert_meets_specification(
            job,
            spark.read.parquet(f"{tmp_path}/{DECEMBER}/{job.__name__}"),
            awkward_dir,
        )


def test_refresh_raises_schema_error_for_invalid_period(spark, awkward_dir, tmp_path):
    columns = ["uen", PERIOD, "prod_nm", "lvl1_prod_dsc", "balance", "exg_rate_val"]
    string_period_df = spark.read.parquet(
        f"{awkward_dir}/borrower_balances.parquet"
    ).toDF(*columns)
    with pytest.raises(SchemaError, match=PERIOD):
        refresh_customer_months(string_period_df, Folder(spark, tmp_path))

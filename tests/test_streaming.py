"""Test that streaming jobs match batch results with split, late or duplicate input and after restarts."""

import os
import re
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources import keyed
from tallyhouse.sources.files import Folder
from tallyhouse.streaming.corrections import stream_corrections_upsert
from tallyhouse.streaming.feed import stream_feed_validation
from tallyhouse.streaming.postings import (
    stream_daily_usd_volume,
    stream_monthly_incoming_volume,
)
from tallyhouse.streaming.runner import UpsertSink
from tallyhouse.streaming.snapshots import (
    stream_last_report_balances,
    stream_product_adoption,
)
from tests.awkward_tables import write_part_file, write_tables
from tests.support import (
    assert_meets_specification,
    assert_same_rows,
    list_data_files,
    plans_run,
    count_parquet_rows,
    stopping,
)

SOURCES = {
    stream_corrections_upsert: "account_corrections",
    stream_feed_validation: "account_feed",
    stream_monthly_incoming_volume: "postings",
    stream_daily_usd_volume: "postings",
    stream_last_report_balances: "account_universe",
    stream_product_adoption: "account_universe",
}


class StreamingJobHarness:
    """Write a job's source table one file at a time and run the job against a shared output directory."""

    def __init__(self, spark, tables, folder, job):
        self.spark = spark
        self.job = job
        self.name = SOURCES[job]
        self.table = tables[self.name]
        self.source = folder / "source"
        self.output = folder / "output"
        write_tables({"fx_rates": tables["fx_rates"]}, self.source)

    def arrive(self, *part_numbers, files=3):
        for part_number in part_numbers:
            write_part_file(self.table, self.source, self.name, part_number, files)

    def run(self):
        return self.job(
            self.spark, str(self.source), files_per_batch=1, output=str(self.output)
        )

    def assert_catches_up(self):
        assert_meets_specification(self.job, self.run(), self.source)


@pytest.fixture
def arrivals(spark, awkward, tmp_path, job):
    return StreamingJobHarness(spark, awkward, tmp_path, job)


@pytest.mark.parametrize("job", SOURCES)
def test_replaying_uncommitted_batch_is_idempotent(arrivals):
    arrivals.arrive(2)
    arrivals.assert_catches_up()
    arrivals.arrive(0, 1)
    with stopping(UpsertSink, "apply", once_done=True, seen_as=StreamingQueryException):
        arrivals.run()
    arrivals.assert_catches_up()
    files_before = list_data_files(arrivals.output)
    arrivals.run()
    assert list_data_files(arrivals.output) == files_before


@pytest.mark.parametrize(
    "job", [stream_monthly_incoming_volume, stream_last_report_balances]
)
@pytest.mark.parametrize(
    "writes", [0, 1, 3], ids=["first batch", "later batch", "fold"]
)
def test_recovers_from_interrupted_write_without_data_loss(
    arrivals, monkeypatch, writes
):
    monkeypatch.setattr(keyed, "BATCHES_PER_FOLD", 1)
    arrivals.arrive(0, 1, 2)
    with stopping(Folder, "mark", after=writes, seen_as=StreamingQueryException):
        arrivals.run()
    arrivals.assert_catches_up()


@pytest.mark.parametrize("job", SOURCES)
def test_ingests_small_backdated_file_without_write_amplification(arrivals):
    full_table = arrivals.table
    table_dir = arrivals.source / f"{arrivals.name}.parquet"
    arrivals.table = full_table.slice(10)
    arrivals.arrive(0, files=1)
    arrivals.run()
    files_before = list_data_files(arrivals.output)
    pq.write_table(full_table.slice(0, 10), table_dir / "restored.parquet")
    os.utime(table_dir / "restored.parquet", (time.time() - 40 * 86_400,) * 2)
    arrivals.assert_catches_up()
    new_files = list_data_files(arrivals.output) - files_before
    assert files_before <= list_data_files(arrivals.output)
    assert (
        0
        < count_parquet_rows(
            path for path in new_files if path.parent.name.startswith("segment")
        )
        <= 10
    )


@pytest.mark.parametrize("job", [stream_daily_usd_volume])
def test_delivery_log_scan_is_pruned_to_batch_dates(spark, arrivals):
    arrivals.arrive(0, files=1)
    arrivals.run()
    sorted_postings = arrivals.table.sort_by("posted_ts")
    pq.write_table(
        sorted_postings.take([0, len(sorted_postings) - 1]),
        arrivals.source / "postings.parquet" / "again.parquet",
    )
    with plans_run(spark) as plans:
        arrivals.assert_catches_up()
    (scan,) = re.findall(r"FileScan .*/deliveries/.*", "".join(plans))
    assert "(2 paths)" in scan and "In(posted_dt, [2021-12-31,2025-06-01])" in scan


@pytest.mark.parametrize(
    "job", [stream_monthly_incoming_volume, stream_daily_usd_volume]
)
def test_duplicate_and_empty_batches_leave_totals_unchanged(arrivals):
    postings = arrivals.table
    arrivals.arrive(0, files=1)
    totals = arrivals.run().collect()
    for batch_number, batch in enumerate(
        [postings.slice(0, 0), postings.filter(pc.field("acct_id") == 1)], start=1
    ):
        pq.write_table(
            batch,
            arrivals.source / "postings.parquet" / f"again-{batch_number}.parquet",
        )
    assert_same_rows(arrivals.run(), totals)


@pytest.mark.parametrize("job", [stream_feed_validation])
def test_quarantines_each_invalid_record_once_with_reject_reason(spark, arrivals):
    for part_number in (0, 1):
        arrivals.arrive(part_number, files=2)
        outcomes_df = arrivals.run()
    quarantine_df = spark.read.parquet(str(arrivals.output / "quarantine" / "table"))
    assert_same_rows(
        quarantine_df.groupBy("file_nm", "reject_reason").count(),
        outcomes_df.filter("outcome != 'accepted'").drop("last_received_ts"),
    )

"""Tests for jobs that persist tables: written output, reruns and recovery from interruptions."""

import re
from datetime import date
from types import SimpleNamespace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.catalog import JOBS
from tallyhouse.plans.accounts import PERIOD, read_accounts
from tallyhouse.plans.balances.summaries import aggregate_customer_months
from tallyhouse.plans.maintenance import backfill, close
from tallyhouse.plans.maintenance.feed import account_feed_ingest, load_feed
from tallyhouse.plans.maintenance.publishing import publish_period_partitions
from tallyhouse.sources import keyed, workspace
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.schemas import SchemaError
from tallyhouse.sources.sinks import overwrite_table
from tallyhouse.sources.tables import read_with_declared_schema
from tests.awkward_tables import write_part_file, write_tables
from tests.support import (
    assert_meets_specification,
    assert_same_rows,
    list_data_files,
    plans_run,
    stopping,
)


def test_overwrite_replaces_rows_and_schema(spark, tmp_path):
    overwrite_table(spark.range(5), str(tmp_path))
    new_df = spark.range(1).selectExpr(
        "'x' AS `Unique Identifier`", "double(NULL) AS change", "array(1) AS list"
    )
    overwrite_table(new_df, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path))
    assert stored_df.dtypes == new_df.dtypes
    assert_same_rows(stored_df, new_df)


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    table_path = tmp_path / "table"
    overwrite_table(spark.range(5), str(table_path))
    with pytest.raises(PySparkException):
        overwrite_table(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"),
            str(table_path),
        )
    assert_same_rows(spark.read.parquet(str(table_path)), spark.range(5))
    assert list(tmp_path.iterdir()) == [table_path]


def test_overwrite_rejects_non_table_directory(spark, awkward, tmp_path):
    source_dir = write_tables({"term_loans": awkward["term_loans"]}, tmp_path)
    original_files = list_data_files(tmp_path)
    with pytest.raises(FileExistsError, match="term_loans"):
        overwrite_table(spark.range(1), source_dir)
    assert list_data_files(tmp_path) == original_files


def test_cluster_requires_configured_checkpoint_dir():
    def make_fake_session(master, checkpoint_dir):
        context = SimpleNamespace(master=master, folder=None)
        context.getCheckpointDir = lambda: context.folder
        context.setCheckpointDir = lambda path: setattr(context, "folder", path)
        return SimpleNamespace(
            sparkContext=context, conf={workspace.CHECKPOINT_DIR: checkpoint_dir}
        )

    assert (
        workspace.get_checkpoint_dir(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR):
        workspace.get_checkpoint_dir(make_fake_session("yarn", None))


def test_materialize_by_leaves_aqe_enabled_even_on_failure(spark):
    assert_same_rows(workspace.materialize_by(spark.range(5), "id"), spark.range(5))
    with pytest.raises(PySparkException):
        workspace.materialize_by(
            spark.range(5).selectExpr("if(id < 4, id, raise_error('lost')) AS id"), "id"
        )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


class TestPartitionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        df = spark.range(9).selectExpr("id", "int(id % 3) AS part")
        table = PartitionedTable(Folder(spark, tmp_path), df.schema, "part")
        table.refresh(dict.fromkeys("012", "a"), lambda partitions: df)
        return table

    @staticmethod
    def change_ones_and_drop_twos(table, id_expr="100L"):
        df = table.folder.spark.range(1).selectExpr(f"{id_expr} AS id", "1 AS part")
        table.refresh(
            {"0": "a", "1": "b"},
            lambda partitions: df.filter(F.col("part").isin(partitions)),
        )

    CHANGED = [(0, 0), (3, 0), (6, 0), (100, 1)]

    def test_refresh_rewrites_only_changed_partitions(self, table, tmp_path):
        original_files = list_data_files(tmp_path / "part=0")
        self.change_ones_and_drop_twos(table)
        assert_same_rows(table.read(), self.CHANGED)
        assert list_data_files(tmp_path / "part=0") == original_files

    def test_compute_failure_during_refresh_leaves_table_unchanged(self, table):
        with pytest.raises(PySparkException):
            self.change_ones_and_drop_twos(table, "bigint(raise_error('lost'))")
        assert_same_rows(table.read(), [(i, i % 3) for i in range(9)])

    @pytest.mark.parametrize("step", [(PartitionedTable, "_empty"), (Folder, "mark")])
    def test_refresh_interrupted_during_publish_completes_on_retry(self, table, step):
        with stopping(*step):
            self.change_ones_and_drop_twos(table)
        self.change_ones_and_drop_twos(table)
        assert_same_rows(table.read(), self.CHANGED)


class TestKeyedTable:
    @pytest.fixture
    def table(self, spark, tmp_path, monkeypatch):
        monkeypatch.setattr(keyed, "BATCHES_PER_FOLD", 2)
        schema = spark.range(0).selectExpr("id", "id AS n").schema
        return KeyedTable(
            Folder(spark, tmp_path),
            schema,
            lambda df: df.groupBy("id").agg(F.sum("n").alias("n")),
        )

    @staticmethod
    def add(spark, table, batch_id):
        table.write(
            batch_id,
            spark.range(batch_id % 2, 2, numPartitions=1).selectExpr("id", "1L AS n"),
        )

    def test_compaction_preserves_rows_and_limits_directory_count(
        self, spark, table, tmp_path
    ):
        for batch_id in range(12):
            self.add(spark, table, batch_id)
        assert_same_rows(table.read(), [(0, 6), (1, 12)])
        assert_same_rows(table.read(before=11), [(0, 6), (1, 11)])
        assert len(list(tmp_path.iterdir())) <= 5
        with pytest.raises(ValueError, match="after 10"):
            self.add(spark, table, 10)

    @pytest.mark.parametrize(
        ("marks", "once_done"), [(0, False), (0, True), (1, False), (1, True)]
    )
    def test_batch_replay_is_idempotent_when_interrupted_around_compaction(
        self, spark, table, marks, once_done
    ):
        for batch_id in range(3):
            self.add(spark, table, batch_id)
        with stopping(Folder, "mark", after=marks, once_done=once_done):
            self.add(spark, table, 3)
        assert_same_rows(table.read(before=3), [(0, 2), (1, 3)])
        self.add(spark, table, 3)
        assert_same_rows(table.read(), [(0, 2), (1, 4)])


def test_load_feed_parses_once_and_pushes_down_line_id_range(
    spark, awkward_dir, tmp_path
):
    feed_df = read_with_declared_schema(spark, awkward_dir, "account_feed")
    load_feed(feed_df.filter("line_id < 200"), Folder(spark, tmp_path))
    with plans_run(spark) as plans:
        assert (
            load_feed(feed_df.filter("line_id >= 150"), Folder(spark, tmp_path)).count()
            == 300
        )
    assert "".join(plans).count("split(") == 1
    history_scans = re.findall(
        r"FileScan .*/(?:accepted|quarantine)\].*", "".join(plans)
    )
    assert len(history_scans) == 2 and all(
        "GreaterThanOrEqual(line_id,150)" in scan for scan in history_scans
    )


def test_reingesting_feed_files_appends_only_new_lines(spark, awkward, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    for file_index in (0, 1, 1):
        write_part_file(
            awkward["account_feed"], source_dir, "account_feed", file_index, files=2
        )
        result = account_feed_ingest(spark, str(source_dir), output=str(output_dir))
    assert_meets_specification(account_feed_ingest, result, source_dir)
    assert {path.name for path in (output_dir / "accepted").glob(f"{PERIOD}=*")} >= {
        f"{PERIOD}=2025-03-31"
    }
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine"))
    rejected_df = result.filter("reject_reason IS NOT NULL")
    expected_df = read_with_declared_schema(
        spark, str(source_dir), "account_feed"
    ).join(rejected_df, "line_id")
    columns = ["line_id", "file_nm", "raw_line", "reject_reason"]
    assert_same_rows(quarantine_df.select(*columns), expected_df.select(*columns))


class TestPublishing:
    def test_preserves_rows_and_sorts_each_file_by_customer(
        self, spark, awkward_dir, tmp_path
    ):
        publish_period_partitions(
            spark, awkward_dir, table="published", output=str(tmp_path)
        )
        accounts = read_accounts(spark, awkward_dir)
        assert_same_rows(spark.table("published").select(*accounts.columns), accounts)
        for path in list_data_files(tmp_path):
            customer_ids = (
                pq.ParquetFile(path).read(["uen"]).column("uen").drop_null().to_pylist()
            )
            assert customer_ids == sorted(customer_ids)

    def test_republishing_period_overwrites_only_its_partition(
        self, spark, awkward, awkward_dir, tmp_path
    ):
        output_dir = tmp_path / "output"
        december = date(2024, 12, 31)
        before = publish_period_partitions(
            spark, awkward_dir, output=str(output_dir)
        ).collect()
        november_files = list_data_files(output_dir / f"{PERIOD}=2024-11-30")
        cad_accounts = awkward["account_universe"].filter(pc.field("ccy") == "CAD")
        source_dir = write_tables(
            {"account_universe": cad_accounts}, tmp_path / "source"
        )
        after = publish_period_partitions(
            spark, source_dir, period="2024-12-01", output=str(output_dir)
        )
        expected = publish_period_partitions(
            spark, source_dir, table="expected"
        ).filter(F.col(PERIOD) == december)
        assert_same_rows(
            after,
            [row for row in before if row[PERIOD] != december] + expected.collect(),
        )
        assert list_data_files(output_dir / f"{PERIOD}=2024-11-30") == november_files

    def test_catalog_table_is_visible_to_other_sessions(
        self, spark, awkward, awkward_dir, tmp_path
    ):
        publish_period_partitions(
            spark, awkward_dir, table="lasting", in_catalog=True, output=str(tmp_path)
        )
        assert (
            spark.newSession().table("lasting").count()
            == awkward["account_universe"].num_rows
        )


class TestBackfill:
    def test_interrupted_run_resumes_from_incomplete_months(
        self, spark, awkward_dir, tmp_path
    ):
        with stopping(backfill, "rollup_history", after=1):
            backfill.rollup_backfill(spark, awkward_dir, output=str(tmp_path))
        completed_files = list_data_files(tmp_path)
        assert sorted({path.parent.name[-5:-3] for path in completed_files}) == [
            "01",
            "02",
            "03",
        ]
        result = backfill.rollup_backfill(spark, awkward_dir, output=str(tmp_path))
        assert_meets_specification(backfill.rollup_backfill, result, awkward_dir)
        assert completed_files < list_data_files(tmp_path)

    def test_redo_overwrites_only_requested_month(
        self, spark, awkward_dir, empty_dir, tmp_path
    ):
        quarter_options = {
            "first": "2024-01-01",
            "last": "2024-03-01",
            "output": str(tmp_path),
        }
        before = backfill.rollup_backfill(
            spark, awkward_dir, **quarter_options
        ).collect()
        february_options = {
            **quarter_options,
            "first": "2024-02-10",
            "last": "2024-02-10",
        }
        backfill.rollup_backfill(spark, empty_dir, redo=True, **february_options)
        after = backfill.rollup_backfill(spark, awkward_dir, **quarter_options)
        assert_same_rows(after, [row for row in before if row[PERIOD].month != 2])

    def test_multi_step_matches_single_step_with_null_keys_duplicates_and_gaps(
        self, spark, tmp_path
    ):
        accounts = spark.createDataFrame(
            [
                *[("a", date(2023, 1, 31), "deposits", "Savings", 10.0, 0.75)] * 2,
                ("a", date(2024, 4, 30), "loans", None, 5.0, None),
                ("a ", date(2024, 12, 31), "deposits", "", -1.0, 0.5),
                ("", date(2023, 2, 28), None, None, None, None),
                (None, date(2024, 4, 30), "deposits", "Savings", 7.0, 0.75),
            ],
            f"uen string, {PERIOD} date, lvl1_prod_dsc string, prod_nm string, balance double, exg_rate_val double",
        )
        args = (aggregate_customer_months(accounts), "2024-01-31", "2024-12-31")
        multi_step_df = backfill.backfill(*args, Folder(spark, tmp_path / "steps"))
        assert_same_rows(
            multi_step_df,
            backfill.backfill(
                *args, Folder(spark, tmp_path / "once"), months_per_step=12
            ),
        )
        assert dict(multi_step_df.groupBy("uen").count().collect()) == {
            "a": 10,
            "a ": 1,
            "": 2,
        }


class TestClose:
    def test_retry_runs_only_incomplete_job(
        self, spark, awkward_dir, tmp_path, monkeypatch
    ):
        def fail_while_writing(df):
            return df.withColumn("uen", F.raise_error("lost").cast("string"))

        with monkeypatch.context() as patch, pytest.raises(PySparkException):
            patch.setattr(close, "product_lists", fail_while_writing)
            close.month_end_close(spark, awkward_dir, output=str(tmp_path))
        assert len(list(tmp_path.glob("2024-12-31/*/_FINISHED"))) == 5
        completed_files = list_data_files(tmp_path)

        manifest = close.month_end_close(
            spark, awkward_dir, as_of="2024-12-05", output=str(tmp_path)
        )
        assert_meets_specification(close.month_end_close, manifest, awkward_dir)
        assert {
            path.parent.name for path in list_data_files(tmp_path) ^ completed_files
        } == {"product_adoption_lists"}
        for table_path in (tmp_path / "2024-12-31").iterdir():
            assert_meets_specification(
                JOBS[table_path.name], spark.read.parquet(str(table_path)), awkward_dir
            )

    def test_closed_month_is_recomputed_only_with_redo(
        self, spark, awkward_dir, empty_dir, tmp_path
    ):
        close.month_end_close(spark, empty_dir, output=str(tmp_path))
        for redo, data_dir in (False, empty_dir), (True, awkward_dir):
            manifest = close.month_end_close(
                spark, awkward_dir, redo=redo, output=str(tmp_path)
            )
            assert_meets_specification(close.month_end_close, manifest, data_dir)

    def test_reports_all_schema_errors_before_writing(self, spark, awkward, tmp_path):
        volumes = awkward["op_acct_txn"]
        invalid_tables = {
            "account_universe": awkward["account_universe"].drop_columns("ccy"),
            "op_acct_txn": volumes.drop_columns("exg_rate_val").append_column(
                "exg_rate_val", volumes["uen"]
            ),
            "borrower_balances": awkward["borrower_balances"],
        }
        with pytest.raises(SchemaError, match="ccy is missing.*exg_rate_val is string"):
            close.month_end_close(
                spark,
                write_tables(invalid_tables, tmp_path / "source"),
                output=str(tmp_path / "output"),
            )
        assert not (tmp_path / "output").exists()

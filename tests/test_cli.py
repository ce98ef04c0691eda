"""Tests for the command-line interface."""

from datetime import date

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.cli import build_parser, main
from tallyhouse.plans.deposits.concentration import top_depositors
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_a_command_with_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0
    assert "--data DIR" in capsys.readouterr().out


def test_parses_options_using_job_parameter_types():
    parse = build_parser().parse_args
    args = parse(
        "rollup_backfill --data d --first 2023-01-15 --months-per-step 3 --redo".split()
    )
    assert (args.first, args.months_per_step, args.redo) == (date(2023, 1, 15), 3, True)
    assert parse(
        "distinct_product_levels --data d --columns ccy prod_nm".split()
    ).columns == ["ccy", "prod_nm"]
    assert parse("validate_products_held --data d --uen 007".split()).uen == "007"


def test_writes_and_prints_result(spark, awkward_dir, tmp_path, capsys):
    main(
        [
            "top_depositors",
            "--data",
            awkward_dir,
            "--count",
            "2",
            "--output",
            str(tmp_path),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), top_depositors(spark, awkward_dir, count=2)
    )
    assert "cumulative_share" in capsys.readouterr().out


def test_passes_output_dir_to_job_that_writes_its_own_output(
    spark, awkward_dir, tmp_path
):
    main(
        [
            "customer_rolling_rollup",
            "--data",
            awkward_dir,
            "--as-of",
            "2024-02-01",
            "--output",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(str(tmp_path)).first().rpt_prd_end_dt == date(2024, 2, 29)


def test_sql_queries_source_tables_by_name(spark, awkward, awkward_dir, capsys):
    main(
        [
            "sql",
            "--data",
            awkward_dir,
            "--statement",
            "SELECT concat('rows: ', count(*)) FROM term_loans",
        ]
    )
    assert f"rows: {awkward['term_loans'].num_rows}" in capsys.readouterr().out


def test_compare_reports_changes_between_table_versions(spark, tmp_path):
    for name, power in {"old": 1, "new": 2}.items():
        spark.range(4).selectExpr("id", f"pow(id, {power}) AS amount").write.parquet(
            f"{tmp_path}/{name}"
        )
    main(
        f"compare --data {tmp_path}/new --baseline {tmp_path}/old --keys id --output {tmp_path}/report".split()
    )
    report_df = spark.read.parquet(f"{tmp_path}/report").select(
        "column_name", "changed_cnt", "largest_change"
    )
    assert_same_rows(report_df, [("id", 0, None), ("amount", 2, 6.0)])


def test_missing_source_column_exits_with_error_message(spark, awkward, tmp_path):
    source_dir = write_tables(
        {"account_universe": awkward["account_universe"].drop_columns("balance")},
        tmp_path,
    )
    with pytest.raises(SystemExit, match="balance is missing"):
        main(["last_report_rollup", "--data", source_dir])

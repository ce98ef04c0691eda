"""Run the six customer jobs of the month-end close and produce a run manifest."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.concurrency import run_concurrently
from tallyhouse.defaults import AS_OF
from tallyhouse.operators.unions import union_all
from tallyhouse.periods import DateLike, month_end
from tallyhouse.plans.accounts import ROLLUP_COLUMNS, read_accounts
from tallyhouse.plans.balances.currencies import (
    CURRENT_BALANCE_COLUMNS,
    non_revolving_balances,
)
from tallyhouse.plans.balances.last_report import at_last_report, last_report_of_months
from tallyhouse.plans.balances.rolling import rolling_rollup, rollup_of_months
from tallyhouse.plans.balances.summaries import (
    aggregate_customer_months,
    refresh_customer_months,
)
from tallyhouse.plans.ledger import read_volumes
from tallyhouse.plans.products.holdings import LIST_COLUMNS, product_lists
from tallyhouse.plans.volumes.monthly import (
    MONTHLY_COLUMNS,
    current_and_trailing_volume,
)
from tallyhouse.plans.volumes.wide import get_required_wide_columns, wide_volumes
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import SchemaError, find_schema_errors
from tallyhouse.sources.sinks import overwrite_table
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

ROLLING_ROLLUP = "customer_rolling_rollup"
LAST_REPORT = "last_report_rollup"

# Completion marker, written to a table's folder after its last data file. An overwrite removes the marker first.
_FINISHED = "_FINISHED"


@dataclass(frozen=True)
class CloseJob:
    """The source, required columns and transformation for one output table of the close."""

    source: DataFrame
    needs: Mapping[str, str]
    build: Callable[[DataFrame], DataFrame]


def build_close_jobs(
    accounts: DataFrame, volumes: DataFrame, extract: DataFrame, as_of: date
) -> dict[str, CloseJob]:
    """Return the month-end close jobs, keyed by output table name."""
    return {
        ROLLING_ROLLUP: CloseJob(
            accounts, ROLLUP_COLUMNS, partial(rolling_rollup, as_of=as_of)
        ),
        LAST_REPORT: CloseJob(accounts, ROLLUP_COLUMNS, at_last_report),
        "current_balances_by_currency": CloseJob(
            accounts,
            CURRENT_BALANCE_COLUMNS,
            partial(non_revolving_balances, as_of=as_of),
        ),
        "incoming_volume_wide": CloseJob(
            volumes, get_required_wide_columns(volumes), wide_volumes
        ),
        "incoming_volume_monthly": CloseJob(
            volumes, MONTHLY_COLUMNS, partial(current_and_trailing_volume, as_of=as_of)
        ),
        "product_adoption_lists": CloseJob(extract, LIST_COLUMNS, product_lists),
    }


def build_summary_jobs(customer_months: DataFrame, as_of: date) -> dict[str, CloseJob]:
    """Return rollup jobs that read stored monthly customer aggregates to avoid a full scan of the snapshots."""
    return {
        ROLLING_ROLLUP: CloseJob(
            customer_months, {}, partial(rollup_of_months, as_of=as_of)
        ),
        LAST_REPORT: CloseJob(customer_months, {}, last_report_of_months),
    }


def validate_source_schemas(jobs: Mapping[str, CloseJob]) -> None:
    """Raise ``SchemaError`` listing every required column that is missing or has an incompatible type, if any."""
    errors = [
        f"{name}: {error}"
        for name, job in jobs.items()
        for error in find_schema_errors(job.source, job.needs)
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def get_close_table_folder(output: Folder, as_of: date, name: str) -> Folder:
    """Return a close table's output folder for the given as-of date."""
    return output / as_of.isoformat() / name


def is_finished(table: Folder) -> bool:
    """Return whether a close table has a completion marker."""
    return table.contains(_FINISHED)


def publish(rows: DataFrame, table: Folder) -> DataFrame:
    """Overwrite a close table, write its completion marker and return the table read back from storage."""
    published = overwrite_table(rows, table.path)
    table.mark(_FINISHED)
    log.info("finished %s", table.path)
    return published


def run_close(
    jobs: Mapping[str, CloseJob], as_of: date, output: Folder, redo: bool = False
) -> DataFrame:
    """Run the pending jobs, or all jobs with ``redo``, and return each table's row and customer counts.

    Jobs run concurrently. If one fails, the others still complete and the next run can skip them.
    """
    spark = output.spark

    def run_job(name: str, job: CloseJob) -> DataFrame:
        table = get_close_table_folder(output, as_of, name)
        if redo or not is_finished(table):
            publish(job.build(job.source), table)
        else:
            log.info("keeping %s from an earlier run", table.path)
        return (
            spark.read.schema("uen string")
            .parquet(table.path)
            .agg(
                F.lit(name).alias("job"),
                F.lit(as_of).alias("as_of"),
                F.count("*").alias("row_cnt"),
                F.count_distinct("uen").alias("customer_cnt"),
            )
        )

    return union_all(
        *run_concurrently(
            spark, *(partial(run_job, name, job) for name, job in jobs.items())
        )
    )


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: DateLike = AS_OF,
    redo: bool = False,
    summaries: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the month's six customer jobs, write their tables and return the run manifest.

    All source schemas are validated before anything is written. With ``redo``, completed tables are overwritten too.
    Both rollups share one scan of the snapshots. If a ``summaries`` folder is given, that scan covers only the months
    that changed since the last run.
    """
    as_of = month_end(as_of)
    accounts = read_accounts(spark, data_dir)
    extract = read_table(spark, data_dir, "borrower_balances")
    jobs = build_close_jobs(accounts, read_volumes(spark, data_dir), extract, as_of)
    validate_source_schemas(jobs)
    folder = resolve_output_folder(spark, output)
    if summaries is not None:
        jobs |= build_summary_jobs(
            refresh_customer_months(accounts, Folder(spark, summaries)), as_of
        )
    elif redo or not any(
        is_finished(get_close_table_folder(folder, as_of, name))
        for name in (ROLLING_ROLLUP, LAST_REPORT)
    ):
        jobs |= build_summary_jobs(
            materialize(aggregate_customer_months(accounts)), as_of
        )
    return run_close(jobs, as_of, folder, redo)

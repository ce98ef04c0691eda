"""Incremental monthly load: upsert new periods, late-arriving rows and corrections into snapshots and customer totals.

The current version of an account month is its latest correction or, if there is none, its latest loaded row. A run
writes only the account months with a new version and the customer periods whose totals change as a result.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.defaults import STORE_CUT_OFFS
from tallyhouse.functions.columns import typed_literal
from tallyhouse.functions.money import columns_from_cents
from tallyhouse.operators.ranking import greatest_per_key
from tallyhouse.operators.series import filter_on_dates
from tallyhouse.operators.unions import union_all
from tallyhouse.plans.accounts import CATEGORY, PERIOD
from tallyhouse.plans.maintenance.close import is_finished, publish
from tallyhouse.plans.maintenance.corrections import (
    CUSTOMER_PERIOD,
    DELETE,
    CORRECTION_KEY,
    TOTALS,
    VALUE_COLUMNS,
    merge_totals,
    has_valid_change_code,
    compute_total_deltas,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.sinks import overwrite_table, read_or_empty
from tallyhouse.sources.tables import (
    compute_file_versions,
    read_with_declared_schema,
    read_table,
)
from tallyhouse.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)

# Sentinel cut-off for a run that includes all rows, regardless of timestamp.
OPEN_ENDED = "all"

_PRECEDENCE = ("is_correction", "version_ts", "version_id")
_VERSION_COLUMNS = (
    f"acct_id bigint, {PERIOD} date, is_correction boolean, version_ts timestamp, version_id bigint, "
    f"is_deleted boolean, uen string, {CATEGORY} string, ccy string, balance double"
)
_TOTAL_COLUMNS = f"run_no int, uen string, {PERIOD} date, dep_bal bigint, crd_bal bigint, row_cnt bigint"
_RUN_COLUMNS = "run_no int, cut_off string, known array<map<string,string>>"

_get_current_versions = partial(
    greatest_per_key, keys=CORRECTION_KEY, order=_PRECEDENCE
)
_get_latest_totals = partial(greatest_per_key, keys=CUSTOMER_PERIOD, order=["run_no"])


class _Run(NamedTuple):
    """Metadata for a completed run: its cut-off and, for each source, a per-period digest of the input rows."""

    cut_off: str
    known: list[dict[str, str]]


class MonthlyStore:
    """Current snapshots, customer totals and a change log, stored in one folder.

    A run is committed once its record in ``runs`` is fully written. Retrying an uncommitted run overwrites its output.
    """

    def __init__(self, folder: Folder):
        self._folder = folder
        self._snapshots = KeyedTable(
            folder / "snapshots",
            StructType.fromDDL(_VERSION_COLUMNS),
            _get_current_versions,
        )
        self._totals = KeyedTable(
            folder / "totals", StructType.fromDDL(_TOTAL_COLUMNS), _get_latest_totals
        )

    def snapshots(self) -> DataFrame:
        """Return the current row for each account month, excluding deleted ones."""
        return (
            self._snapshots.read(self._next_run())
            .filter("NOT is_deleted")
            .select(*CORRECTION_KEY, *VALUE_COLUMNS)
        )

    def totals(self) -> DataFrame:
        """Return the stored totals, equivalent to ``compute_customer_totals`` over the current snapshots."""
        return self._totals.read(self._next_run()).filter("row_cnt > 0").drop("run_no")

    def changes(self) -> DataFrame:
        """Return the change log: the customer periods updated by each committed run, with their new totals."""
        change_log = read_or_empty(
            self._folder / "changes", StructType.fromDDL(_TOTAL_COLUMNS)
        )
        return change_log.filter(F.col("run_no") < self._next_run())

    def update(
        self, loads: DataFrame, corrections: DataFrame, cut_off: str = OPEN_ENDED
    ) -> None:
        """Merge the rows loaded or issued before ``cut_off``, an ISO timestamp (UTC unless it has an offset).

        A previously processed cut-off starts a new run only if it is the latest or open-ended and its input has changed.
        """
        sources = [
            _filter_before_cutoff(cut_off, versions)
            for versions in _to_version_records(loads, corrections)
        ]
        run = _Run(
            cut_off, [compute_file_versions(source, PERIOD) for source in sources]
        )
        previous_runs = self._finished_runs()
        last_run = previous_runs[-1] if previous_runs else _Run("", [{}, {}])
        is_superseded = cut_off not in (last_run.cut_off, OPEN_ENDED) and any(
            prev.cut_off == cut_off for prev in previous_runs
        )
        if run == last_run or is_superseded:
            log.info(
                "the store in %s already holds the run with cut-off %s",
                self._folder.path,
                cut_off,
            )
            return
        incoming = [
            filter_on_dates(
                source,
                PERIOD,
                [
                    period
                    for period, digest in digests.items()
                    if last_digests.get(period) != digest
                ],
            )
            for source, digests, last_digests in zip(sources, run.known, last_run.known)
        ]
        run_no = len(previous_runs) + 1
        self._merge(_get_current_versions(union_all(*incoming)), run_no)
        record = F.lit(cut_off).alias("cut_off"), typed_literal(
            run.known, "array<map<string,string>>"
        ).alias("known")
        publish(
            self._folder.spark.range(1, numPartitions=1).select(*record),
            self._record(run_no),
        )

    def _merge(self, incoming: DataFrame, run_no: int) -> None:
        incoming = materialize(incoming)
        existing = _get_current_versions(
            self._snapshots.changes(run_no).join(
                incoming, list(CORRECTION_KEY), "left_semi"
            )
        )
        version = F.struct(*_PRECEDENCE, "is_deleted", *VALUE_COLUMNS)
        new, old = (
            df.select(*CORRECTION_KEY, version.alias(name))
            for name, df in (("new", incoming), ("old", existing))
        )
        upserts = materialize(
            new.join(old, list(CORRECTION_KEY), "left").filter(
                "old IS NULL OR new > old"
            )
        )
        removed, added = (
            upserts.select(*CORRECTION_KEY, f"{side}.*") for side in ("old", "new")
        )
        self._snapshots.write(run_no, added)

        deltas = compute_total_deltas(
            removed.filter("NOT is_deleted"), added.filter("NOT is_deleted")
        )
        deltas = deltas.filter(" OR ".join(f"{name} != 0" for name in TOTALS))
        previous_totals = _get_latest_totals(
            self._totals.changes(run_no).join(deltas, CUSTOMER_PERIOD, "left_semi")
        )
        totals = merge_totals(previous_totals.drop("run_no").unionByName(deltas))
        change_log = overwrite_table(
            totals, (self._folder / f"changes/run_no={run_no}").path
        )
        self._totals.write(run_no, change_log.withColumn("run_no", F.lit(run_no)))

    def _record(self, run_no: int) -> Folder:
        return self._folder / f"runs/run_no={run_no}"

    def _next_run(self) -> int:
        return 1 + len(list(takewhile(is_finished, map(self._record, count(1)))))

    def _finished_runs(self) -> list[_Run]:
        records = read_or_empty(self._folder / "runs", StructType.fromDDL(_RUN_COLUMNS))
        finished = records.filter(F.col("run_no") < self._next_run()).collect()
        return [
            _Run(row.cut_off, row.known)
            for row in sorted(finished, key=lambda row: row.run_no)
        ]


def _to_version_records(loads: DataFrame, corrections: DataFrame) -> list[DataFrame]:
    names = StructType.fromDDL(_VERSION_COLUMNS).names
    load_columns = [
        *CORRECTION_KEY,
        F.lit(False),
        "loaded_ts",
        "row_id",
        F.lit(False),
        *VALUE_COLUMNS,
    ]
    correction_columns = [
        *CORRECTION_KEY,
        F.lit(True),
        "issued_ts",
        "correction_id",
        F.col("change_cd") == DELETE,
        *VALUE_COLUMNS,
    ]
    return [
        loads.select(*load_columns).toDF(*names),
        corrections.filter(has_valid_change_code())
        .select(*correction_columns)
        .toDF(*names),
    ]


def _filter_before_cutoff(cut_off: str, versions: DataFrame) -> DataFrame:
    if cut_off == OPEN_ENDED:
        return versions
    cut_off_ts = datetime.fromisoformat(cut_off)
    return versions.filter(
        F.col("version_ts")
        < cut_off_ts.replace(tzinfo=cut_off_ts.tzinfo or timezone.utc)
    )


def monthly_store_update(
    spark: SparkSession,
    data_dir: str,
    *,
    cut_offs: Sequence[str] = STORE_CUT_OFFS,
    output: str | None = None,
) -> DataFrame:
    """Upsert new periods, late-arriving rows and corrections into the snapshots and totals, and return the change log.

    Runs once per cut-off, in order. Each cut-off is a UTC timestamp or ``all``.
    """
    loads = read_table(spark, data_dir, "account_loads")
    corrections = read_with_declared_schema(spark, data_dir, "account_corrections")
    store = MonthlyStore(resolve_output_folder(spark, output))
    for cut_off in cut_offs:
        store.update(loads, corrections, cut_off)
    account_cnt = F.col("row_cnt").alias("account_cnt")
    return store.changes().select(
        "run_no",
        *CUSTOMER_PERIOD,
        account_cnt,
        *columns_from_cents("dep_bal", "crd_bal"),
    )

"""Merge late-arriving corrections into the account snapshots and customer totals.

A correction upserts (``U``) or deletes (``D``) all rows for one account and period. Corrections can arrive
out of order and more than once, so only the latest one per account and period is applied.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import columns_from_cents
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import greatest_per_key
from tallyhouse.operators.series import filter_on_dates
from tallyhouse.plans.accounts import (
    CATEGORY,
    PERIOD,
    category_totals,
    read_accounts,
    drop_null_customers,
)
from tallyhouse.sources.files import Folder
from tallyhouse.sources.partitioned import PartitionedTable
from tallyhouse.sources.sinks import append_load, read_or_empty, filter_new_rows
from tallyhouse.sources.tables import (
    compute_content_versions,
    compute_file_versions,
    combine_versions,
    read_with_declared_schema,
)
from tallyhouse.sources.workspace import materialize, resolve_output_folder

UPSERT, DELETE = "U", "D"

CORRECTION_KEY = ("acct_id", PERIOD)
VALUE_COLUMNS = ("uen", CATEGORY, "ccy", "balance")
RECENCY_ORDER = ("issued_ts", "correction_id")

CUSTOMER_PERIOD = ["uen", PERIOD]
TOTALS = ("dep_bal", "crd_bal", "row_cnt")


def has_valid_change_code() -> Column:
    """Return a predicate that is true for upsert and delete change codes."""
    return F.coalesce(F.col("change_cd").isin(UPSERT, DELETE), F.lit(False))


def newest(corrections: DataFrame) -> DataFrame:
    """Return the most recently issued correction per account and period, breaking ties by highest ID."""
    return greatest_per_key(corrections, CORRECTION_KEY, RECENCY_ORDER)


def standing_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest valid correction per account and period.

    Deletes are retained as tombstones so that they supersede older changes.
    """
    is_deleted = F.col("change_cd") == DELETE
    value_cols = [
        F.when(~is_deleted, F.col(name)).alias(name) for name in VALUE_COLUMNS
    ]
    valid = corrections.filter(has_valid_change_code())
    return newest(
        valid.select(
            *CORRECTION_KEY,
            "correction_id",
            "issued_ts",
            is_deleted.alias("is_deleted"),
            *value_cols,
        )
    )


def log_corrections(corrections: DataFrame, folder: Folder) -> DataFrame:
    """Append new corrections to the ``corrections`` log, and return the ``standing_corrections`` of the full log.

    Each is logged once, as ``status=usable`` or ``status=quarantined``. Deduplicating over the full log prevents a
    late-arriving older correction from overwriting a newer one from an earlier run.
    """
    incoming = corrections.distinct().withColumn(
        "status", F.when(has_valid_change_code(), "usable").otherwise("quarantined")
    )
    log_folder = folder / "corrections"
    logged = append_load(
        filter_new_rows(
            incoming, read_or_empty(log_folder, incoming.schema), "correction_id"
        ),
        log_folder,
        ["status"],
    )
    return materialize(standing_corrections(logged))


def get_replacement_rows(winners: DataFrame) -> DataFrame:
    """Return the rows to upsert, dropping tombstones and correction metadata."""
    return winners.filter("NOT is_deleted").drop("is_deleted", *RECENCY_ORDER)


def corrected(accounts: DataFrame, winners: DataFrame) -> DataFrame:
    """Apply the latest corrections to the snapshots. ``winners`` must include every column of ``accounts``."""
    return lookup_join(
        accounts, winners.select(*CORRECTION_KEY), CORRECTION_KEY, "left_anti"
    ).unionByName(get_replacement_rows(winners))


def store_corrected(
    accounts: DataFrame,
    winners: DataFrame,
    folder: Folder,
    merge_fn: Callable[..., DataFrame] = corrected,
) -> DataFrame:
    """Write ``merge_fn(accounts, winners)`` to a table partitioned by period, and return the table.

    A partition is rewritten, once, only if its source files or latest corrections have changed since the last run.
    """
    versions = combine_versions(
        compute_file_versions(accounts, PERIOD),
        compute_content_versions(winners, PERIOD),
    )
    table = PartitionedTable(folder, accounts.schema, PERIOD)
    table.refresh(
        versions,
        lambda periods: merge_fn(
            *(filter_on_dates(df, PERIOD, periods) for df in (accounts, winners))
        ),
    )
    return table.read()


def merge_corrections(
    accounts: DataFrame, corrections: DataFrame, folder: Folder
) -> DataFrame:
    """Log the corrections, and refresh the ``snapshots`` table from the source and all logged corrections.

    ``origin`` records whether each row was kept, updated or inserted relative to ``accounts``.
    """

    def merge_with_origin(snapshots: DataFrame, winners: DataFrame) -> DataFrame:
        matched_keys = (
            _get_replaced_rows(snapshots.select(*CORRECTION_KEY), winners)
            .distinct()
            .withColumn("origin", F.lit("updated"))
        )
        return corrected(
            snapshots,
            materialize(
                winners.join(matched_keys, list(CORRECTION_KEY), "left").fillna(
                    {"origin": "inserted"}
                )
            ),
        )

    source = accounts.select(
        *CORRECTION_KEY, *VALUE_COLUMNS, F.lit("kept").alias("origin")
    )
    return store_corrected(
        source,
        log_corrections(corrections, folder),
        folder / "snapshots",
        merge_with_origin,
    )


def compute_customer_totals(accounts: DataFrame) -> DataFrame:
    """Sum deposits and credit in cents, without currency conversion, and count rows per customer and period."""
    return (
        drop_null_customers(accounts)
        .groupBy(*CUSTOMER_PERIOD)
        .agg(*category_totals(), F.count("*").alias("row_cnt"))
    )


def compute_total_deltas(removed: DataFrame, added: DataFrame) -> DataFrame:
    """Return the net change in customer totals for each key affected by the removed or added rows."""
    negated_totals = compute_customer_totals(removed).withColumns(
        {name: -F.col(name) for name in TOTALS}
    )
    return merge_totals(compute_customer_totals(added).unionByName(negated_totals))


def merge_totals(partial_totals: DataFrame) -> DataFrame:
    """Sum partial totals or deltas into one row per customer and period."""
    return partial_totals.groupBy(*CUSTOMER_PERIOD).agg(
        *(F.sum(name).alias(name) for name in TOTALS)
    )


class RefreshedTotals(NamedTuple):
    """The stored uncorrected totals, and the old and new totals for customer periods affected by corrections."""

    uncorrected: DataFrame
    touched: DataFrame


def refresh_totals(
    accounts: DataFrame, corrections: DataFrame, folder: Folder
) -> RefreshedTotals:
    """Log the corrections, and incrementally refresh the stored totals from the source and all logged corrections.

    ``totals`` is recomputed only for periods whose source files changed, and corrections never rewrite it.
    ``restated`` is an overlay with ``old_`` and ``new_`` totals for the affected customer periods only. New totals are
    the old totals minus the replaced rows plus their replacements, so uncorrected accounts are not re-aggregated.
    """
    winners = log_corrections(corrections, folder)
    source_versions = compute_file_versions(accounts, PERIOD)
    totals = PartitionedTable(
        folder / "totals", compute_customer_totals(accounts).schema, PERIOD
    )
    totals.refresh(
        source_versions,
        lambda periods: compute_customer_totals(
            filter_on_dates(accounts, PERIOD, periods)
        ),
    )

    def restate_periods(periods: list[str]) -> DataFrame:
        period_corrections = filter_on_dates(winners, PERIOD, periods)
        replaced = _get_replaced_rows(
            filter_on_dates(accounts, PERIOD, periods).select(
                *CORRECTION_KEY, *VALUE_COLUMNS
            ),
            period_corrections,
        )
        old_totals = totals.read(periods).withColumnsRenamed(
            {name: f"old_{name}" for name in TOTALS}
        )
        joined = (
            compute_total_deltas(replaced, get_replacement_rows(period_corrections))
            .join(old_totals, CUSTOMER_PERIOD, "left")
            .fillna(0)
        )
        return joined.withColumns(
            {f"new_{name}": F.col(f"old_{name}") + F.col(name) for name in TOTALS}
        )

    old_new_cols = [
        F.col(name).alias(f"{prefix}_{name}")
        for name in TOTALS
        for prefix in ("old", "new")
    ]
    restated = PartitionedTable(
        folder / "restated",
        totals.read().select(*CUSTOMER_PERIOD, *old_new_cols).schema,
        PERIOD,
    )
    restated.refresh(
        combine_versions(source_versions, compute_content_versions(winners, PERIOD)),
        restate_periods,
    )
    return RefreshedTotals(totals.read(), restated.read())


def get_corrected_totals(totals: RefreshedTotals) -> DataFrame:
    """Apply the restated totals. The result matches ``compute_customer_totals`` on the corrected snapshots."""
    restated = totals.touched.select(
        *CUSTOMER_PERIOD, *(F.col(f"new_{name}").alias(name) for name in TOTALS)
    )
    return totals.uncorrected.join(restated, CUSTOMER_PERIOD, "left_anti").unionByName(
        restated.filter("row_cnt > 0")
    )


def find_restatements(totals: RefreshedTotals) -> DataFrame:
    """Return the customer periods whose deposit or credit balance was changed by corrections."""
    return totals.touched.filter(
        "old_dep_bal != new_dep_bal OR old_crd_bal != new_crd_bal"
    ).select(
        *CUSTOMER_PERIOD,
        *columns_from_cents("old_dep_bal", "new_dep_bal", "old_crd_bal", "new_crd_bal"),
    )


def _get_replaced_rows(accounts: DataFrame, winners: DataFrame) -> DataFrame:
    return lookup_join(
        accounts, winners.select(*CORRECTION_KEY), CORRECTION_KEY, "left_semi"
    )


def account_snapshot_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge late-arriving corrections into a stored copy of the account snapshots."""
    corrections = read_with_declared_schema(spark, data_dir, "account_corrections")
    return merge_corrections(
        read_accounts(spark, data_dir),
        corrections,
        resolve_output_folder(spark, output),
    )


def restated_balance_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Refresh the stored customer totals after corrections, and return the restated balances."""
    corrections = read_with_declared_schema(spark, data_dir, "account_corrections")
    return find_restatements(
        refresh_totals(
            read_accounts(spark, data_dir),
            corrections,
            resolve_output_folder(spark, output),
        )
    )

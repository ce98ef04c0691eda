"""Enrich ledger rows with trailing twelve-month totals per key for a given transaction label."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.money import columns_from_cents, to_cents, from_cents
from tallyhouse.operators.joins import fan_out_join, with_group_totals
from tallyhouse.operators.running import with_running_total
from tallyhouse.operators.series import filter_date_range, parse_date_column
from tallyhouse.periods import DateLike, as_date, trailing_year_start
from tallyhouse.plans.ledger import CREDIT
from tallyhouse.sources.sinks import overwrite_table
from tallyhouse.sources.tables import read_table

TOTAL = "total_sum_last_12_months"


@dataclass(frozen=True)
class TrailingMetric:
    """Grouping key, filter and source columns for a trailing sum. Column defaults match the postings table.

    Rows qualify if they match the label and are dated no earlier than 365 days before ``as_of``. There is no
    upper bound, so future-dated rows are included.
    """

    key: str
    label: str
    as_of: DateLike
    label_column: str = "txn_tp"
    date_column: str = "value_dt"
    amount_column: str = "amount"
    tie_breaker: str = "posting_id"

    @property
    def start(self) -> date:
        """The inclusive start date of the trailing window."""
        return trailing_year_start(as_date(self.as_of))

    def is_labelled(self) -> Column:
        """Return a predicate for rows that have a non-null key and match the label."""
        return F.col(self.key).isNotNull() & (F.col(self.label_column) == self.label)


def with_trailing_total(ledger: DataFrame, metric: TrailingMetric) -> DataFrame:
    """Add the per-key trailing total to each ledger row. The total is null for keys without qualifying amounts."""
    qualifies = metric.is_labelled() & (F.col(metric.date_column) >= metric.start)
    total = from_cents(sum_if(qualifies, to_cents(metric.amount_column)))
    return with_group_totals(
        parse_date_column(ledger, metric.date_column), metric.key, **{TOTAL: total}
    )


def with_running_totals(ledger: DataFrame, metric: TrailingMetric) -> DataFrame:
    """Every ledger row once for each distinct running total that its key reached.

    The result has a key's rows times its totals, so it suits fine keys such as the account. Most uses want
    ``with_trailing_total``, which keeps only the last total.
    """
    order_by = [metric.date_column, metric.tie_breaker]
    qualifying = filter_date_range(
        ledger.filter(metric.is_labelled()), metric.date_column, metric.start
    )
    # Materialize as a table rather than a checkpoint, because its row positions can distinguish exact duplicates.
    amounts = overwrite_table(
        qualifying.select(
            metric.key, *order_by, to_cents(metric.amount_column).alias("_step")
        )
    )
    totals_cents = (
        with_running_total(amounts, metric.key, order_by, "_step", TOTAL)
        .select(metric.key, TOTAL)
        .distinct()
    )
    totals = totals_cents.select(metric.key, *columns_from_cents(TOTAL))
    return fan_out_join(
        parse_date_column(ledger, metric.date_column), totals, metric.key
    ).select(*ledger.columns, TOTAL)


def trailing_metric_total(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "uen",
    label: str = CREDIT,
    as_of: DateLike = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write every posting with its customer's twelve-month total for one transaction type."""
    postings = read_table(spark, data_dir, "postings")
    return overwrite_table(
        with_trailing_total(postings, TrailingMetric(key, label, as_of)), output
    )


def trailing_metric_running_join(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = "acct_id",
    label: str = CREDIT,
    as_of: DateLike = AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Write every posting with each running total that its account reached in twelve months."""
    postings = read_table(spark, data_dir, "postings")
    return overwrite_table(
        with_running_totals(postings, TrailingMetric(key, label, as_of)), output
    )

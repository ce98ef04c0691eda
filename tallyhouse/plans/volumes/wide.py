"""Incoming volume metrics computed from the monthly columns of wide-format tables."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import VOLUME_RATE
from tallyhouse.functions.columns import sum_columns, sum_if
from tallyhouse.functions.money import columns_from_cents, to_cents, from_cents
from tallyhouse.functions.ratios import percent_change, relative_change
from tallyhouse.operators.series import filter_date_range
from tallyhouse.operators.unions import union_all
from tallyhouse.plans.accounts import PERIOD, drop_null_customers
from tallyhouse.plans.ledger import month_column, read_volume_layouts, read_volumes
from tallyhouse.sources.schemas import DATE_OR_TEXT, NUMBER, TEXT, require_columns
from tallyhouse.sources.sinks import overwrite_table

RECENT_MONTHS = range(1, 13)
OLDER_MONTHS = range(13, 19)


def get_available_months(volumes: DataFrame) -> set[int]:
    """Return the month numbers of the monthly columns in the schema."""
    return {
        int(match[1])
        for name in volumes.columns
        if (match := re.fullmatch(r"sum_credit_trans(\d+)", name))
    }


def get_required_wide_columns(
    volumes: DataFrame, recent: Sequence[int] = RECENT_MONTHS
) -> dict[str, str]:
    """Return the required columns and their types. Recent months are always included, older ones only if present."""
    months = sorted({1, *recent, *get_available_months(volumes)})
    return {
        "uen": TEXT,
        PERIOD: DATE_OR_TEXT,
        **{month_column(number): NUMBER for number in months},
    }


def wide_volumes(
    volumes: DataFrame,
    rate: float = VOLUME_RATE,
    *,
    empty_as_zero: bool = False,
    recent: Sequence[int] = RECENT_MONTHS,
    older: Sequence[int] = OLDER_MONTHS,
) -> DataFrame:
    """Compute each row's current-month volume, recent-month total and percent change from the older months.

    By default the change compares twelve recent months with only the six older months in the schema; pass other
    ranges for wider schemas. It is null if any older month column is missing. A null month makes its sum null,
    unless ``empty_as_zero`` is set.
    """
    require_columns(volumes, get_required_wide_columns(volumes, recent))

    def sum_months(months: Iterable[int]) -> Column:
        amounts = (to_cents(month_column(number)) for number in months)
        return sum_columns(map(F.zeroifnull, amounts) if empty_as_zero else amounts)

    has_older = get_available_months(volumes).issuperset(older)
    recent_total = sum_months(recent)
    change = (
        percent_change(recent_total, sum_months(older))
        if has_older
        else F.lit(None).cast("double")
    )
    current_volume = from_cents(sum_months([1]))
    trailing_volume = from_cents(recent_total)
    return volumes.select(
        "uen",
        PERIOD,
        (current_volume * rate).alias("inc_trx_curr_usd"),
        current_volume.alias("inc_trx_curr_cad"),
        (trailing_volume * rate).alias("inc_trx_prev_usd"),
        trailing_volume.alias("inc_trx_prev_cad"),
        change.alias("inc_trx_yoy"),
    )


def compute_mixed_schema_volumes(
    dfs: Iterable[DataFrame], rate: float = VOLUME_RATE
) -> DataFrame:
    """Apply ``wide_volumes`` to tables with different schemas and union the results, treating null months as zero."""

    def compute_volumes(volumes: DataFrame) -> DataFrame:
        result = wide_volumes(volumes, rate, empty_as_zero=True)
        month_count = F.lit(len(get_available_months(volumes))).alias("month_columns")
        return result.select("uen", PERIOD, month_count, *result.columns[2:])

    return union_all(*map(compute_volumes, dfs))


def compute_like_for_like_growth(volumes: DataFrame) -> DataFrame:
    """Compare the last six months' volume with the same six months a year earlier, per customer and month.

    Only rows with all twelve months non-null are compared, so new accounts do not inflate growth. Unlike
    ``inc_trx_yoy``, the change is a ratio between periods of equal length and seasonality.
    """
    older = sum_columns(to_cents(month_column(number)) for number in OLDER_MONTHS)
    recent = sum_columns(to_cents(month_column(number - 12)) for number in OLDER_MONTHS)
    is_comparable = F.col("recent").isNotNull() & F.col("older").isNotNull()
    totals = (
        filter_date_range(drop_null_customers(volumes), PERIOD)
        .withColumns({"recent": recent, "older": older})
        .groupBy("uen", F.last_day(PERIOD).alias("month_end"))
        .agg(
            F.count("*").alias("row_cnt"),
            F.count_if(is_comparable).alias("compared_cnt"),
            sum_if(is_comparable, "recent").alias("volume"),
            sum_if(is_comparable, "older").alias("volume_prev"),
        )
    )
    change = relative_change("volume", "volume_prev").alias("volume_yoy")
    return totals.select(
        "uen",
        "month_end",
        "row_cnt",
        "compared_cnt",
        *columns_from_cents("volume", "volume_prev"),
        change,
    )


def incoming_volume_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = VOLUME_RATE,
    output: str | None = None,
) -> DataFrame:
    """Write each wide row's current and twelve-month incoming volume, and the change against older months."""
    return overwrite_table(wide_volumes(read_volumes(spark, data_dir), rate), output)


def incoming_volume_mixed_layouts(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = VOLUME_RATE,
    output: str | None = None,
) -> DataFrame:
    """Write incoming volumes from the current and archived wide schemas to one table."""
    return overwrite_table(
        compute_mixed_schema_volumes(read_volume_layouts(spark, data_dir), rate), output
    )


def incoming_volume_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's six-month incoming volume with the same months and accounts a year earlier."""
    return compute_like_for_like_growth(read_volumes(spark, data_dir))

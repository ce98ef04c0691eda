"""Date filters and monthly time series operations.

A window over a key's months is safe once the data is aggregated to one row per key and month: its size is then
bounded by the number of months, regardless of how many source rows the key has.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.functions.lists import collect_distinct
from tallyhouse.periods import DateLike, as_date, month_number
from tallyhouse.sources.schemas import DATE_OR_TEXT, require_columns

MONTH = "month"


def parse_date_column(df: DataFrame, column: str) -> DataFrame:
    """Convert the column to a date. Strings that are not valid ``yyyy-MM-dd`` dates become null."""
    require_columns(df, {column: DATE_OR_TEXT})
    return (
        df
        if isinstance(df.schema[column].dataType, DateType)
        else df.withColumn(column, parse_iso_date(column))
    )


def filter_date_range(
    df: DataFrame,
    column: str,
    first: DateLike | None = None,
    last: DateLike | None = None,
) -> DataFrame:
    """Keep rows with a valid date from ``first`` to ``last`` inclusive; None leaves that end unbounded.

    Valid date strings sort chronologically, so the filters apply to the raw column and are pushed down to the scan.
    """
    if first is not None:
        df = df.filter(F.col(column) >= as_date(first).isoformat())
    if last is not None:
        df = df.filter(F.col(column) <= as_date(last).isoformat())
    return parse_date_column(df, column).filter(F.col(column).isNotNull())


def filter_on_dates(df: DataFrame, column: str, dates: Iterable[DateLike]) -> DataFrame:
    """Keep rows that match one of ``dates``, using a filter that is pushed down to the scan."""
    return parse_date_column(
        df.filter(F.col(column).isin([as_date(day).isoformat() for day in dates])),
        column,
    )


def get_date_bounds(
    df: DataFrame, column: str
) -> tuple[date, date] | tuple[None, None]:
    """Return the earliest and latest dates in the column."""
    return tuple(df.agg(F.min(column), F.max(column)).first())


def build_month_calendar(
    spark: SparkSession, first: DateLike | None, last: DateLike | None
) -> DataFrame:
    """Return one row per ``month`` index from ``first`` to ``last`` inclusive, or no rows if either is None."""
    start, stop = (
        (0, 0)
        if first is None or last is None
        else (month_number(first), month_number(last) + 1)
    )
    return spark.range(start, stop, numPartitions=1).select(
        F.col("id").cast("int").alias(MONTH)
    )


def trailing_months_window(
    keys: Sequence[str], month_col: ColumnOrName, max_lag: int, min_lag: int
) -> WindowSpec:
    """Return a per-key window from ``max_lag`` to ``min_lag`` calendar months before the current row.

    The frame is range-based rather than row-based, so a missing month does not shift the comparison.
    """
    return Window.partitionBy(*keys).orderBy(month_col).rangeBetween(-max_lag, -min_lag)


def get_reported_months(df: DataFrame, key: str) -> DataFrame:
    """Return each key's distinct months with the previous (``before``) and next (``after``) reported month, if any.

    Each task shuffles one short array per key, whereas a distinct plus a window would shuffle every month twice.
    """
    position = F.col("place")
    return (
        df.groupBy(key)
        .agg(collect_distinct(MONTH).alias("months"))
        .select(key, "months", F.posexplode("months").alias("place", MONTH))
        .select(
            key,
            MONTH,
            F.get("months", position - 1).alias("before"),
            F.get("months", position + 1).alias("after"),
        )
    )


def fill_months(
    monthly: DataFrame, key: str, through: DateLike | None = None
) -> DataFrame:
    """Fill gaps between each key's first and last ``month``, extending to ``through`` if that is later.

    Added rows have null values and ``is_reported`` set to false. The result stays partitioned
    by the key, so downstream windows over it need no extra shuffle.
    """
    month = F.col(MONTH)
    exclusive_end = None if through is None else month_number(through) + 1
    next_month = F.lead(MONTH, 1, exclusive_end).over(
        Window.partitionBy(key).orderBy(MONTH)
    )
    exploded = monthly.withColumn(
        "_gap", F.greatest(next_month - month - 1, F.lit(0))
    ).withColumn("_step", F.explode(F.sequence(F.lit(0), "_gap")))
    is_reported = F.col("_step") == 0
    value_cols = [
        F.when(is_reported, F.col(name)).alias(name)
        for name in monthly.columns
        if name not in (key, MONTH)
    ]
    return exploded.select(
        key,
        (month + F.col("_step")).alias(MONTH),
        is_reported.alias("is_reported"),
        *value_cols,
    )


def pair_months(
    df: DataFrame, month_offset: int, first: DateLike | None, last: DateLike | None
) -> DataFrame:
    """Pair each month with the one ``month_offset`` months later, keeping pairs within ``first`` through ``last``.

    A row appears once for each pair it belongs to. ``month`` identifies the pair by its earlier month,
    and ``is_later`` marks the side, so one aggregate can compare the two without a self-join.
    """
    paired = df.withColumn(
        "is_later", F.explode(F.array(F.lit(False), F.lit(True)))
    ).withColumn(MONTH, F.col(MONTH) - F.col("is_later").cast("int") * month_offset)
    if first is None or last is None:
        return paired.limit(0)
    return paired.filter(
        F.col(MONTH).between(month_number(first), month_number(last) - month_offset)
    )

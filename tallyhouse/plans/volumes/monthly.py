"""Incoming volume metrics computed from each customer's monthly rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.defaults import AS_OF
from tallyhouse.functions.columns import sum_if
from tallyhouse.functions.dates import end_of_month, month_index
from tallyhouse.functions.money import (
    columns_from_cents,
    to_cents,
    convert_currency,
    from_cents,
)
from tallyhouse.functions.ratios import relative_change
from tallyhouse.operators.series import (
    MONTH,
    filter_date_range,
    fill_months,
    trailing_months_window,
)
from tallyhouse.periods import DateLike, month_end, trailing_year_start
from tallyhouse.plans.accounts import PERIOD, drop_null_customers
from tallyhouse.plans.ledger import month_column, read_volume_history, read_volumes
from tallyhouse.sources.schemas import DATE_OR_TEXT, NUMBER, TEXT, require_columns
from tallyhouse.sources.sinks import overwrite_table

MONTHLY_COLUMNS = {
    "uen": TEXT,
    PERIOD: DATE_OR_TEXT,
    month_column(1): NUMBER,
    "exg_rate_val": NUMBER,
}


def current_and_trailing_volume(
    volumes: DataFrame, as_of: DateLike, calendar_months: bool = False
) -> DataFrame:
    """Return the volume at ``as_of`` and over the preceding year for each customer reporting at ``as_of``.

    Amounts are converted to USD at each row's own exchange rate.
    """
    require_columns(volumes, MONTHLY_COLUMNS)
    as_of = month_end(as_of)
    is_current = F.col(PERIOD) == as_of
    cad_cents = to_cents(month_column(1))
    amounts = {"usd": convert_currency(cad_cents, "exg_rate_val"), "cad": cad_cents}
    agg_exprs = [
        from_cents(F.zeroifnull(sum_if(in_period, amount))).alias(
            f"inc_trx_{period}_{currency}"
        )
        for period, in_period in {"curr": is_current, "prev": ~is_current}.items()
        for currency, amount in amounts.items()
    ]
    df = filter_date_range(
        drop_null_customers(volumes),
        PERIOD,
        trailing_year_start(as_of, calendar_months),
        as_of,
    )
    return (
        df.groupBy("uen")
        .agg(*agg_exprs, F.bool_or(is_current).alias("reports"))
        .filter("reports")
        .drop("reports")
    )


def aggregate_monthly_volumes(volumes: DataFrame) -> DataFrame:
    """Sum ``volume`` in cents per customer and calendar ``month``. The sum is null if all values are null."""
    return (
        filter_date_range(drop_null_customers(volumes), PERIOD)
        .groupBy("uen", month_index(PERIOD).alias(MONTH))
        .agg(F.sum(to_cents(month_column(1))).alias("volume"))
    )


def compute_year_to_date(volumes: DataFrame) -> DataFrame:
    """Return a gap-filled monthly series per customer with year-to-date totals and their year-over-year change."""
    series = fill_months(aggregate_monthly_volumes(volumes), "uen").withColumns(
        {"month_end": end_of_month(MONTH), "volume": F.zeroifnull("volume")}
    )
    ytd_window = Window.partitionBy("uen", F.year("month_end")).orderBy(MONTH)
    return (
        series.withColumn("ytd", F.sum("volume").over(ytd_window))
        .withColumn(
            "ytd_prev", F.lag("ytd", 12).over(Window.partitionBy("uen").orderBy(MONTH))
        )
        .select(
            "uen",
            "month_end",
            "is_reported",
            *columns_from_cents("volume", "ytd", "ytd_prev"),
            relative_change("ytd", "ytd_prev").alias("ytd_yoy"),
        )
    )


def detect_volume_spikes(
    volumes: DataFrame, factor: int = 3, min_history: int = 6
) -> DataFrame:
    """Return customer months with volume more than ``factor`` times above or below the prior twelve-month median.

    Months with fewer than ``min_history`` months of history, or with a non-positive median, are skipped.
    """
    monthly = aggregate_monthly_volumes(
        volumes.filter(F.col(month_column(1)).isNotNull())
    )
    history = F.col("history")
    size = F.size("history")
    # Twice the median is an integer number of cents, so the comparisons are exact.
    twice_median = F.get(history, F.shiftright(size - 1, 1)) + F.get(
        history, F.shiftright(size, 1)
    )
    twice_volume = F.col("volume") * 2
    direction = F.when(twice_volume > twice_median * factor, "spike").when(
        twice_volume * factor < twice_median, "drop"
    )
    return (
        monthly.withColumn(
            "history",
            F.sort_array(
                F.collect_list("volume").over(
                    trailing_months_window(["uen"], MONTH, 12, 1)
                )
            ),
        )
        .filter((size >= min_history) & (twice_median > 0) & direction.isNotNull())
        .select(
            "uen",
            end_of_month(MONTH).alias("month_end"),
            *columns_from_cents("volume"),
            from_cents(twice_median / 2).alias("median_volume"),
            size.alias("history_cnt"),
            direction.alias("direction"),
        )
    )


def incoming_volume_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: DateLike = AS_OF,
    calendar_months: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write each reporting customer's current-month and trailing-year incoming volume."""
    return overwrite_table(
        current_and_trailing_volume(
            read_volumes(spark, data_dir), as_of, calendar_months
        ),
        output,
    )


def year_to_date_incoming_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's monthly and year-to-date incoming volume from current and archived rows."""
    return compute_year_to_date(read_volume_history(spark, data_dir))


def incoming_volume_spikes(
    spark: SparkSession, data_dir: str, *, factor: int = 3, min_history: int = 6
) -> DataFrame:
    """Flag months whose incoming volume is an outlier relative to the customer's rolling median."""
    return detect_volume_spikes(read_volumes(spark, data_dir), factor, min_history)

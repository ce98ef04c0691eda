"""Incremental volume aggregates over a posting stream with duplicate, late and backdated records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import VOLUME_RATE
from tallyhouse.functions.dates import to_utc_date
from tallyhouse.functions.money import to_cents, convert_currency, from_cents
from tallyhouse.operators.as_of import Timeline
from tallyhouse.plans.accounts import PERIOD
from tallyhouse.plans.ledger import filter_incoming_postings
from tallyhouse.plans.rates import build_point_in_time_rates
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import FILES_PER_BATCH, read_stream, read_table
from tallyhouse.sources.workspace import resolve_output_folder
from tallyhouse.streaming.deliveries import DeliveryLog
from tallyhouse.streaming.runner import Transformation, UpsertSink


def _read_postings(
    spark: SparkSession, data_dir: str, files_per_batch: int
) -> DataFrame:
    postings = read_stream(spark, data_dir, "postings", files_per_batch)
    return postings.withColumns(
        {"posted_dt": to_utc_date("posted_ts"), "amount": to_cents("amount")}
    )


def _maintain_totals(
    postings: DataFrame,
    folder: Folder,
    keys: Sequence[str],
    compute_increments: Transformation,
) -> DataFrame:
    """Deduplicate the postings and add each batch's increments to the stored totals."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in df.columns if name not in keys)
        )

    delivery_log = DeliveryLog(folder / "deliveries", "posting_id", "posted_dt")
    return UpsertSink(
        postings, folder, keys, compute_increments, sum_by_key, delivery_log
    ).run()


def _compute_monthly_increments(credits: DataFrame) -> DataFrame:
    return credits.groupBy("uen", PERIOD).agg(
        F.count("*").alias("posting_cnt"),
        F.zeroifnull(F.sum("amount")).alias("amount_cents"),
        F.count_if(F.col("posted_dt") > F.col(PERIOD)).alias("backdated_cnt"),
    )


def _compute_daily_increments(postings: DataFrame, rates: Timeline) -> DataFrame:
    return (
        rates.attach(postings, F.lit("CAD"), F.col("posted_ts"))
        .groupBy("posted_dt", "txn_tp")
        .agg(
            F.count("*").alias("posting_cnt"),
            F.count_if(F.col("usd_rate").isNull()).alias("no_rate_cnt"),
            F.sum("amount").alias("cad_cents"),
            F.sum(convert_currency("amount", "usd_rate")).alias("usd_cents"),
        )
    )


def stream_monthly_incoming_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = VOLUME_RATE,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Maintain incoming volume per customer and value-date month, counting each posting exactly once."""
    credits = filter_incoming_postings(
        _read_postings(spark, data_dir, files_per_batch)
    ).select(
        "posting_id", "posted_dt", "uen", F.last_day("value_dt").alias(PERIOD), "amount"
    )
    totals = _maintain_totals(
        credits,
        resolve_output_folder(spark, output),
        ["uen", PERIOD],
        _compute_monthly_increments,
    )
    cad = from_cents("amount_cents")
    return totals.select(
        "uen",
        PERIOD,
        "posting_cnt",
        cad.alias("inc_trx_cad"),
        (cad * rate).alias("inc_trx_usd"),
        "backdated_cnt",
    )


def stream_daily_usd_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Maintain totals per UTC day and transaction type, converting at the FX rate known as of each posting time."""
    postings = _read_postings(spark, data_dir, files_per_batch).drop(
        "uen", "acct_id", "value_dt"
    )
    cad_rates = read_table(spark, data_dir, "fx_rates").filter("ccy = 'CAD'")
    compute_increments = partial(
        _compute_daily_increments, rates=build_point_in_time_rates(cad_rates)
    )
    keys = ["posted_dt", "txn_tp"]
    return _maintain_totals(
        postings, resolve_output_folder(spark, output), keys, compute_increments
    ).select(
        *keys,
        "posting_cnt",
        "no_rate_cnt",
        from_cents("cad_cents").alias("amount_cad"),
        from_cents("usd_cents").alias("amount_usd"),
    )

"""Maintain the current correction for each account and month from an out-of-order change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.maintenance.corrections import (
    CORRECTION_KEY,
    newest,
    standing_corrections,
)
from tallyhouse.sources.tables import FILES_PER_BATCH, read_stream
from tallyhouse.sources.workspace import resolve_output_folder
from tallyhouse.streaming.runner import UpsertSink


def stream_corrections_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Upsert the latest correction per account and month, so older changes never overwrite newer ones.

    The target table is the only state: each batch's latest corrections are merged with the stored ones by issue time.
    """
    return UpsertSink(
        read_stream(spark, data_dir, "account_corrections", files_per_batch),
        resolve_output_folder(spark, output),
        CORRECTION_KEY,
        summarize=standing_corrections,
        combine=newest,
    ).run()

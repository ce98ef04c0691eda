"""Streaming validation and data quality metrics for the account feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.maintenance.feed import parse_lines, get_rejected_lines
from tallyhouse.sources.tables import FILES_PER_BATCH, read_stream
from tallyhouse.sources.workspace import resolve_output_folder
from tallyhouse.streaming.runner import UpsertSink, run_until_caught_up


def count_outcomes_by_file(parsed_df: DataFrame) -> DataFrame:
    """Count lines per source file and validation outcome, which is either accepted or the reject reason."""
    outcome = F.coalesce("reject_reason", F.lit("accepted")).alias("outcome")
    return parsed_df.groupBy("file_nm", outcome).agg(
        F.count("*").alias("line_cnt"), F.max("received_ts").alias("last_received_ts")
    )


def stream_feed_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    output: str | None = None,
) -> DataFrame:
    """Validate incoming feed lines, append rejected lines to a quarantine table and maintain counts per file."""
    folder = resolve_output_folder(spark, output)
    parsed_df = parse_lines(
        read_stream(spark, data_dir, "account_feed", files_per_batch)
    )
    outcomes_sink = UpsertSink(
        count_outcomes_by_file(parsed_df), folder / "outcomes", ["file_nm", "outcome"]
    )
    quarantine_writer = (
        get_rejected_lines(parsed_df)
        .writeStream.format("parquet")
        .option("path", f"{folder.path}/quarantine/table")
        .option("checkpointLocation", f"{folder.path}/quarantine/checkpoint")
    )
    run_until_caught_up(folder, outcomes_sink.writer(), quarantine_writer)
    return outcomes_sink.read()

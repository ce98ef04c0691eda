"""Deduplication of an at-least-once source, regardless of how late duplicates arrive."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.periods import month_end
from tallyhouse.sources.files import Folder
from tallyhouse.sources.sinks import (
    repartition_for_write,
    create_empty_df,
    write_partitions,
)
from tallyhouse.sources.workspace import materialize_with_metrics


@dataclass(frozen=True)
class DeliveryLog:
    """A log of the keys seen in each micro-batch, partitioned by month and sorted by day.

    Rows with the same ``key`` must be exact duplicates, so they also share the same ``day``. Without a watermark,
    ``dropDuplicates`` would keep every key in the state store indefinitely and send all duplicates of a row to one
    task. Here duplicates are combined before the shuffle, and a batch lists only its own months and reads only its
    own days.
    """

    folder: Folder
    key: str
    day: str

    def first_deliveries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Log the batch's keys and return its distinct rows not seen in earlier batches. Replays are idempotent."""
        distinct_df, metrics = materialize_with_metrics(
            batch_df.distinct(), days=F.collect_set(self.day)
        )
        month = F.last_day(self.day).alias("month")
        entries_df = distinct_df.select(
            self.key, self.day, month, F.lit(batch_id).cast("long").alias("batch_id")
        )
        sorted_df = repartition_for_write(entries_df, ["month"]).sortWithinPartitions(
            "month", "batch_id", self.day
        )
        write_partitions(sorted_df, self.folder, ["month", "batch_id"])
        seen_df = self._entries_on(metrics["days"], entries_df.schema).filter(
            F.col("batch_id") < batch_id
        )
        return distinct_df.join(seen_df, self.key, "left_anti")

    def _entries_on(self, days: list[date], schema: StructType) -> DataFrame:
        spark = self.folder.spark
        if not days:
            return create_empty_df(spark, schema)
        month_paths = {f"{self.folder.path}/month={month_end(day)}" for day in days}
        entries_df = (
            spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*sorted(month_paths))
        )
        return entries_df.filter(F.col(self.day).isin(days))

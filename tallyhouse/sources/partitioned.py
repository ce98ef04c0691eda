"""A partitioned Parquet table that jobs rebuild a few partitions at a time."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder
from tallyhouse.sources.sinks import (
    repartition_for_write,
    create_empty_df,
    read_or_empty,
    write_partitions,
)

log = logging.getLogger(__name__)

Partitions = Collection[date | int | str]

# Readers skip file names that begin with an underscore.
_VERSION = "_VERSION"


class PartitionedTable:
    """A table partitioned by one non-null date or integer column. Concurrent writers are not supported.

    A partition is always built from other tables, never from its own previous contents, so its rows are written once
    and an interrupted write is safe to retry.
    """

    def __init__(self, folder: Folder, schema: StructType, partition_by: str):
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        df = read_or_empty(self.folder, self.schema)
        return (
            df
            if partitions is None
            else df.filter(F.col(self.partition_by).isin(list(partitions)))
        )

    def partition_name(self, value: date | int | str) -> str:
        """Return the directory name for a partition value."""
        return f"{self.partition_by}={value}"

    def replace(self, partitions: Partitions, df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``, which must not read from this table."""
        existing_names = set(self.folder.names())
        observation = Observation()
        repartitioned_df = repartition_for_write(
            df.select(*self.schema.names), [self.partition_by]
        )
        observed_df = repartitioned_df.observe(
            observation,
            F.collect_set(self.partition_by).cast("array<string>").alias("partitions"),
        )
        write_partitions(observed_df, self.folder, [self.partition_by])
        existing_partitions = {
            str(value)
            for value in partitions
            if self.partition_name(value) in existing_names
        }
        self._empty(existing_partitions - set(observation.get["partitions"]))

    def refresh(
        self, versions: Mapping[str, str], build: Callable[[list[str]], DataFrame]
    ) -> None:
        """Rebuild missing or stale partitions with ``build``, and truncate those not listed in ``versions``."""
        prefix = self.partition_name("")
        existing_partitions = [
            name.removeprefix(prefix)
            for name in self.folder.names()
            if name.startswith(prefix)
        ]
        target_versions = {**dict.fromkeys(existing_partitions, "empty"), **versions}
        # Version markers live in the partition directory, so overwriting a partition also removes its old marker.
        markers = {
            value: f"{prefix}{value}/{_VERSION}-{version}"
            for value, version in target_versions.items()
        }
        if stale := [
            value
            for value, marker in markers.items()
            if not self.folder.contains(marker)
        ]:
            log.info(
                "building %d of %d partitions of %s",
                len(stale),
                len(markers),
                self.folder.path,
            )
            self.replace(stale, build(stale))
        for value in stale:
            self.folder.mark(markers[value])

    def _empty(self, partitions: Partitions) -> None:
        """Truncate partitions explicitly, since dynamic partition overwrite skips those that receive no rows."""
        for value in partitions:
            empty_df = create_empty_df(self.folder.spark, self.schema).drop(
                self.partition_by
            )
            empty_df.write.mode("overwrite").parquet(
                f"{self.folder.path}/{self.partition_name(value)}"
            )

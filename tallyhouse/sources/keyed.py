"""A merge-on-read table with one row per key, where each batch writes only its changes."""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.sources.files import Folder
from tallyhouse.sources.sinks import create_empty_df

# Number of batches after which changes are compacted into a full snapshot of the table.
BATCHES_PER_FOLD = 16

_MARKER_PATTERN = re.compile(r"_(BATCH|THROUGH)-(\d+)")


class _Segment(NamedTuple):
    batch: int
    is_whole: bool
    name: str


class KeyedTable:
    """A single-writer table of numbered change batches, which ``combine`` merges into one row per key on read.

    Each batch is a Parquet directory that becomes visible once its commit marker is written. ``combine`` must also
    accept its own output. Later batches reuse directories made obsolete by compaction, so their number is bounded.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
    ):
        self._folder = folder
        self._schema = schema
        self._combine = combine

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current table, or its state prior to ``before``, which must be the latest batch or a new one."""
        return self._combine(self.changes(before)).select(*self._schema.names)

    def changes(self, before: int | None = None) -> DataFrame:
        """Return the unmerged rows used by ``read``, so callers can filter by key before merging."""
        paths = [
            f"{self._folder.path}/{segment.name}" for segment in self._live(before)
        ]
        spark = self._folder.spark
        return (
            spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_empty_df(spark, self._schema)
        )

    def write(self, batch_id: int, changes: DataFrame) -> None:
        """Append a batch. Rewriting the latest batch replaces it, so a replay after a restart is idempotent."""
        segments = self._live()
        if segments and batch_id < segments[-1].batch + segments[-1].is_whole:
            raise ValueError(
                f"{self._folder.path} already holds batches after {batch_id}"
            )
        is_replay = bool(segments) and segments[-1].batch == batch_id
        self._store(
            changes,
            segments[-1].name if is_replay else self._free_name(),
            f"_BATCH-{batch_id}",
        )
        if len(prior_segments := self._live(batch_id)) > BATCHES_PER_FOLD:
            self._store(
                self.read(batch_id),
                self._free_name(),
                f"_THROUGH-{prior_segments[-1].batch}",
            )

    def _store(self, rows: DataFrame, name: str, marker: str) -> None:
        segment = self._folder / name
        rows.select(*self._schema.names).write.mode("overwrite").parquet(segment.path)
        segment.mark(marker)

    def _live(self, before: int | None = None) -> list[_Segment]:
        """Return the latest full snapshot and all subsequent segments, in batch order."""
        folder = self._folder
        matches = (
            (name, _MARKER_PATTERN.fullmatch(file))
            for name in folder.names()
            for file in (folder / name).names()
        )
        segments = sorted(
            _Segment(int(match[2]), match[1] == "THROUGH", name)
            for name, match in matches
            if match
        )
        segments = [
            segment for segment in segments if before is None or segment.batch < before
        ]
        return segments[
            max(
                (index for index, segment in enumerate(segments) if segment.is_whole),
                default=0,
            ) :
        ]

    def _free_name(self) -> str:
        used_names = {segment.name for segment in self._live()}
        return next(
            name for name in map("segment-{}".format, count()) if name not in used_names
        )

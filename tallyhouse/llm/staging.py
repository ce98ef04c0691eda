"""Intermediate tables materialized to shared storage, so that they survive executor loss."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import is_broadcastable
from tallyhouse.session import changed_settings
from tallyhouse.sources.files import Folder, TemporaryFolder
from tallyhouse.sources.sinks import overwrite_table, read_or_empty
from tallyhouse.sources.tables import compute_file_versions
from tallyhouse.sources.workspace import resolve_output_folder, get_checkpoint_dir

log = logging.getLogger(__name__)

Store = Callable[[DataFrame], DataFrame]

# Once a table is written, its upstream shuffle files are never read again and can be cleaned up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a table that lasts as long as the application, and read them back.

    Spark splits a skewed join only if both sides come directly from a shuffle, so an aggregate that will be
    joined back to its source rows is materialized first.
    """
    return _write_and_reload(rows, resolve_output_folder(rows.sparkSession, None))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    folder = TemporaryFolder(Folder(spark, get_checkpoint_dir(spark)), "scratch")
    try:
        yield lambda rows: _write_and_reload(rows, TemporaryFolder(folder, "table"))
    finally:
        folder.remove()


def load_or_build_table(
    folder: Folder, inputs: Sequence[DataFrame], build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table in ``folder``, first rebuilding it with ``build`` unless it was completed from the same input files."""
    versions = (
        compute_file_versions(table.withColumn("_part", F.lit("all")), "_part").get(
            "all", "none"
        )
        for table in inputs
    )
    # The marker file is inside the folder, so overwriting the table also removes the stale marker.
    marker = f"_FROM-{'_'.join(versions)}"
    if folder.contains(marker):
        log.info("%s is up to date", folder.path)
    else:
        rows = build()
        with changed_settings(folder.spark, _SHUFFLE_CLEANUP_CONF):
            overwrite_table(rows, folder.path)
        folder.mark(marker)
    return folder.spark.read.parquet(folder.path)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the size limit; otherwise leave it to be shuffled."""
    return F.broadcast(table) if is_broadcastable(table) else table


def _write_and_reload(rows: DataFrame, folder: Folder) -> DataFrame:
    with changed_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.mode("append").parquet(folder.path, compression="zstd")
    return read_or_empty(folder, rows.schema)

"""Shard files in formats that Spark does not support, written by tasks directly to shared storage.

Each task attempt writes uniquely named files and reports them as rows. Spark commits the rows of one attempt per task
to the ``manifest`` table, and readers list files from it, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import Folder
from tallyhouse.sources.sinks import overwrite_table

_MANIFEST = "manifest"


def create_shard(folder_uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a shard file for the current task and return its name and output stream."""
    file_name = f"part-{TaskContext.get().partitionId():05d}-{uuid4().hex}{suffix}"
    file_system, folder = FileSystem.from_uri(folder_uri)
    return file_name, file_system.open_output_stream(
        f"{folder}/{file_name}", compression=None, buffer_size=1 << 20
    )


def open_shard(uri: str) -> pa.NativeFile:
    """Open a shard for random access, memory-mapping local files and using range reads otherwise."""
    file_system, path = FileSystem.from_uri(uri)
    return (
        pa.memory_map(path)
        if file_system.type_name == "local"
        else file_system.open_input_file(path)
    )


def commit_shards(manifest: DataFrame, folder: Folder) -> DataFrame:
    """Run the tasks that write and report the shards, save their manifest and return it as ``read_manifest`` does."""
    folder.create()
    return _with_paths(overwrite_table(manifest, (folder / _MANIFEST).path), folder)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per committed shard in a folder, with its URI in the ``path`` column."""
    folder = Folder(spark, path)
    return _with_paths(spark.read.parquet((folder / _MANIFEST).path), folder)


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file listing into as many partitions as there are files."""
    return files.repartition(max(files.count(), 1))


def _with_paths(manifest: DataFrame, folder: Folder) -> DataFrame:
    return manifest.withColumn("path", F.concat(F.lit(f"{folder.uri()}/"), "file"))

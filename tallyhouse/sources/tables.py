"""Readers for the source tables.

A table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory. A ``data_dir`` of the form
``catalog:<database>`` resolves table names against that database in the session catalog instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import fingerprint
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import (
    DECLARED_SCHEMAS,
    SOURCE_TABLES,
    require_same_schema,
)

CATALOG_PREFIX = "catalog:"

# Capping the files per micro-batch limits the work lost to a failure while processing a backlog.
FILES_PER_BATCH = 10_000

# By default Spark ignores files over a week older than the newest one seen, which can skip moved or restored files.
_MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema."""
    location = _resolve_table_location(data_dir, name)
    return (
        spark.table(location)
        if _is_database(data_dir)
        else spark.read.parquet(location)
    )


def read_with_declared_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with its schema from ``DECLARED_SCHEMAS``."""
    if _is_database(data_dir):
        return _apply_declared_schema(read_table(spark, data_dir, name), name)
    return spark.read.schema(DECLARED_SCHEMAS[name]).parquet(
        _resolve_table_location(data_dir, name)
    )


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table's files in arrival order, using its declared schema."""
    location = _resolve_table_location(data_dir, name)
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    if _is_database(data_dir):
        return _apply_declared_schema(reader.table(location), name)
    if has_table(spark, data_dir, name) and not Folder(spark, location).exists():
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        location = f"{data_dir}/{{{name}.parquet}}"
    return reader.schema(DECLARED_SCHEMAS[name]).parquet(location)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists."""
    if _is_database(data_dir):
        return spark.catalog.tableExists(_resolve_table_location(data_dir, name))
    return Folder(spark, data_dir).contains(f"{name}.parquet")


def register_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register the named tables as temporary views, defaulting to all source tables that exist."""
    for name in names or [
        name for name in SOURCE_TABLES if has_table(spark, data_dir, name)
    ]:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def compute_file_versions(df: DataFrame, column: str) -> dict[str | None, str]:
    """Map each value of a low-cardinality column, cast to string, to a digest of its source files' metadata.

    Data files are added or replaced but never modified in place, so an unchanged digest implies unchanged rows.
    Falls back to ``compute_content_versions`` for sources that are not file-based.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return compute_content_versions(df, column)
    file_hash = F.xxhash64(
        *(
            metadata[name]
            for name in ("file_path", "file_size", "file_modification_time")
        )
    )
    return compute_content_versions(
        df.select(column, file_hash.alias("file")).groupBy(column, "file").count(),
        column,
    )


def compute_content_versions(df: DataFrame, column: str) -> dict[str | None, str]:
    """Map each value of a low-cardinality column, cast to string, to an order-independent digest of its rows."""
    digest = F.sum(fingerprint(df.columns)[0].cast("decimal(19,0)")).cast("string")
    return dict(df.groupBy(F.col(column).cast("string")).agg(digest).collect())


def combine_versions(*inputs: Mapping[str, str]) -> dict[str, str]:
    """Return a composite version for every key in the inputs, which changes whenever any of its input versions does."""
    return {
        key: "_".join(versions.get(key, "none") for versions in inputs)
        for key in sorted(set().union(*inputs))
    }


def _is_database(data_dir: str) -> bool:
    return str(data_dir).startswith(CATALOG_PREFIX)


def _resolve_table_location(data_dir: str, name: str) -> str:
    return (
        f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"
        if _is_database(data_dir)
        else f"{data_dir}/{name}.parquet"
    )


def _apply_declared_schema(df: DataFrame, name: str) -> DataFrame:
    declared_schema = StructType.fromDDL(DECLARED_SCHEMAS[name])
    projected_df = df.select(
        *(column for column in declared_schema.names if column in df.columns)
    )
    require_same_schema(declared_schema, projected_df.schema)
    return projected_df

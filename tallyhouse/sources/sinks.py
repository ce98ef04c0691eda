"""Table writers. Every table is plain Parquet, which is self-describing and needs no special reader."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import quoted
from tallyhouse.sources.files import Folder, TemporaryFolder
from tallyhouse.sources.workspace import resolve_output_folder

# File name prefixes of Spark's data files, markers and checksums.
_TABLE_FILE_PREFIXES = ("part-", "_", ".")

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs)


def read_or_empty(folder: Folder, schema: StructType) -> DataFrame:
    """Read an output table in the column order of ``schema``. The result is empty if nothing has been written yet."""
    folder.create()
    df = folder.spark.read.schema(schema).parquet(folder.path)
    return df if df.columns == schema.names else df.select(*schema.names)


def overwrite_table(df: DataFrame, output: str | None = None) -> DataFrame:
    """Overwrite the data and schema of the table at ``output``, and read it back.

    Raises ``FileExistsError`` if the directory contains anything but table files, so a mistyped path cannot delete
    source data. An existing table is left intact until the new one is fully written.
    """
    folder = resolve_output_folder(df.sparkSession, output)
    existing_names = folder.names()
    if unexpected := [
        name for name in existing_names if not name.startswith(_TABLE_FILE_PREFIXES)
    ]:
        raise FileExistsError(
            f"{folder.path} holds {unexpected[0]}, so it is not a table that can be overwritten"
        )
    if existing_names:
        _overwrite_via_staging(df, folder)
    else:
        df.write.mode("overwrite").parquet(folder.path)
    return read_or_empty(folder, df.schema)


def _overwrite_via_staging(df: DataFrame, folder: Folder) -> None:
    """Overwrite via a sibling staging directory, because Spark clears the target before computing any rows."""
    staging_folder = TemporaryFolder(folder.parent(), "_next")
    try:
        df.write.mode("append").parquet(staging_folder.path)
    except BaseException:
        staging_folder.remove()
        raise
    create_empty_df(folder.spark, df.schema).write.option(
        _SUCCESS_MARKER_CONF, False
    ).mode("overwrite").parquet(folder.path)
    for name in sorted(staging_folder.names(), key=lambda name: name == "_SUCCESS"):
        staging_folder.hand_over(name, folder)
    staging_folder.remove()


def write_partitions(
    df: DataFrame, folder: Folder, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(folder.path)


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance for a partitioned write: small partitions get one file, and large ones are split across tasks."""
    return df.hint("rebalance", *partition_by)


def filter_new_rows(df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``, which is scanned only within the key range of ``df``."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return df.join(
        existing_df.filter(F.col(key).between(min_key, max_key)), key, "left_anti"
    )


def append_load(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append ``df`` to a table and return the whole table.

    Each load writes to its own ``load_id`` partitions, so it never commits partial output from an interrupted load.
    """
    load_df = repartition_for_write(df, partition_by).withColumn(
        "load_id", F.lit(f"load-{uuid4().hex}")
    )
    write_partitions(load_df, folder, [*partition_by, "load_id"])
    return read_or_empty(folder, df.schema)

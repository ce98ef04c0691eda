"""Intermediate storage in the shared directory configured by ``spark.checkpoint.dir``.

Nothing is stored on executors, so losing one only requires retrying the tasks it was running.
"""

from __future__ import annotations

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.functions.columns import alias_columns
from tallyhouse.session import changed_settings, is_local_mode
from tallyhouse.sources.files import Folder, TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it on first use. It must be configured except in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not configured_dir and not is_local_mode(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return the ``output`` folder if given, otherwise a temporary folder removed when the application exits."""
    if output is not None:
        return Folder(spark, output)
    folder = TemporaryFolder(Folder(spark, get_checkpoint_dir(spark)), "output")
    folder.remove_at_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_by(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` and checkpoint, so later window functions over that key avoid a shuffle.

    All rows for a key go to one task, so each key must have few rows, such as one per month.
    """
    # Checkpointing an adaptive (AQE) plan loses its output partitioning.
    with changed_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return materialize(rows.repartition(key))


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and collect aggregate metrics in the same Spark job."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(metrics))),
        observation.get,
    )

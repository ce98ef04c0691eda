"""Running Python over Arrow batches on the executors."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import counts_to_offsets, run_start_mask, run_lengths
from tallyhouse.sources.workspace import resolve_output_folder

Batches = Iterable[pa.RecordBatch]

# Temporary arrays take many times the memory of the text that they describe, so text is worked off in slices.
SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Keep Arrow batches small unless the session says otherwise, and send this package to the executors once."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 4 * SLICE_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package = Path(__file__).parents[1]
    content = io.BytesIO()
    with ZipFile(content, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = resolve_output_folder(spark, None)
    folder.write("tallyhouse-tasks.zip", content.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/tallyhouse-tasks.zip")
    _prepared_contexts.add(spark.sparkContext)


def map_batches(
    rows: DataFrame,
    step: Callable[..., Iterable[Sequence]],
    columns: str,
    /,
    **arguments,
) -> DataFrame:
    """Run ``step(batches, **arguments)`` in each task. It yields one array or list for each of ``columns``."""
    prepare_workers(rows.sparkSession)
    schema = StructType.fromDDL(columns)
    layout = to_arrow_schema(schema)

    def run(batches):
        for values in step(batches, **arguments):
            yield pa.record_batch(list(values), schema=layout)

    run.__name__ = step.__name__
    return rows.mapInArrow(run, schema)


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts into stretches of rows that exceed ``limit`` bytes by less than their last text."""
    heads = run_start_mask(
        counts_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // limit
    )
    for start, count in zip(
        np.flatnonzero(heads).tolist(), run_lengths(heads).tolist()
    ):
        yield slice(start, start + count)


def split_batches(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``limit`` bytes in their ``text`` column."""
    for batch in batches:
        for rows in iter_text_slices(batch["text"], limit):
            yield batch[rows]


def columns_to_numpy(batch: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Some non-null columns as NumPy arrays."""
    return [batch[column].to_numpy(zero_copy_only=False) for column in columns]

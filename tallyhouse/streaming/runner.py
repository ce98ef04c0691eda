"""Write streams to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.operators.ranking import greatest_per_key
from tallyhouse.session import changed_settings, is_local_mode
from tallyhouse.sources.files import Folder
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.sinks import create_empty_df
from tallyhouse.streaming.deliveries import DeliveryLog

Transformation = Callable[[DataFrame], DataFrame]

_BATCH = "batch_id"

# State grows with the number of keys and never expires, so keep it off-heap in RocksDB with changelog checkpointing.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local filesystem, renames are atomic and Hadoop already checksums files. Spark's own safeguards for both
# would spawn dozens of shell processes per checkpoint file there. They always stay enabled on a cluster.
_LOCAL_FS_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class UpsertSink:
    """A sink that upserts each micro-batch into a table with one row per key, writing only the changed keys.

    ``summarize`` reduces a batch to one row per key; by default the batch is assumed to be unique by key. ``combine``
    merges those rows across batches; by default the latest is kept. With ``delivery_log``, redelivered rows are
    dropped first. Writes are idempotent: a batch replayed after a restart overwrites its previous output.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: Folder,
        keys: Sequence[str],
        summarize: Transformation | None = None,
        combine: Transformation | None = None,
        delivery_log: DeliveryLog | None = None,
    ):
        self._stream = stream_df
        self._folder = folder
        self._summarize = summarize or (lambda batch_df: batch_df)
        self._newest_wins = combine is None
        self._deliveries = delivery_log
        schema = self._changes(
            create_empty_df(folder.spark, stream_df.schema), 0
        ).schema
        get_latest_per_key = partial(greatest_per_key, keys=keys, order=[_BATCH])
        self._table = KeyedTable(
            folder / "table", schema, combine or get_latest_per_key
        )

    def writer(self) -> DataStreamWriter:
        """Build the stream writer, with its checkpoint location next to the table."""
        writer = self._stream.writeStream.outputMode("update").foreachBatch(self.apply)
        return writer.option("checkpointLocation", f"{self._folder.path}/checkpoint")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch into the table."""
        # A stateful stream disables AQE in its own session. The union rebinds the batch to the caller's session.
        df = create_empty_df(self._folder.spark, batch_df.schema).union(batch_df)
        if self._deliveries:
            df = self._deliveries.first_deliveries(df, batch_id)
        self._table.write(batch_id, self._changes(df, batch_id))

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self._table.read().drop(_BATCH)

    def run(self) -> DataFrame:
        """Process all available input and return the updated table."""
        run_until_caught_up(self._folder, self.writer())
        return self.read()

    def _changes(self, df: DataFrame, batch_id: int) -> DataFrame:
        changes_df = self._summarize(df)
        return (
            changes_df.withColumn(_BATCH, F.lit(batch_id).cast("long"))
            if self._newest_wins
            else changes_df
        )


def run_until_caught_up(folder: Folder, *writers: DataStreamWriter) -> None:
    """Run the streaming queries that write to ``folder`` concurrently, until each has processed all available input."""
    spark = folder.spark
    is_local_fs = folder.is_mounted() and is_local_mode(spark.sparkContext.master)
    settings = _STATE_STORE_SETTINGS | (_LOCAL_FS_SETTINGS if is_local_fs else {})
    unset_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    queries = []
    try:
        # A streaming query copies the session config when it starts.
        with changed_settings(spark, unset_settings):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()

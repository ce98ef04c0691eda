"""SparkSession setup and library configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Row count a key must exceed before it is treated as a hot key and split across tasks.
HOT_KEY_MIN_ROWS = "spark.tallyhouse.hotKeyMinRows"

# Maximum measured size, in bytes, for broadcasting a lookup table.
BROADCAST_MAX_BYTES = "spark.tallyhouse.broadcastMaxBytes"

_LIBRARY_DEFAULTS = {HOT_KEY_MIN_ROWS: 20_000, BROADCAST_MAX_BYTES: 32 * 1024 * 1024}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression takes longer than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode the data is small, so memory page allocation and codegen compilation dominate the runtime.
_LOCAL_MODE_DEFAULTS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
        "-XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    ),
}


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Jobs also accept any existing session."""
    builder = SparkSession.builder.appName(app_name).config(map=_SESSION_DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_MODE_DEFAULTS if is_local_mode(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local_mode(master: str) -> bool:
    """Return whether the master URL selects single-process local mode."""
    return master == "local" or master.startswith("local[")


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_LIBRARY_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

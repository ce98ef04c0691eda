"""As-of (point-in-time) joins against slowly changing dimensions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import is_broadcastable, skew_join
from tallyhouse.sources.workspace import materialize_with_metrics

VALID_FROM = "valid_from"


class Timeline:
    """Version history per key, bucketed by time for as-of joins.

    ``history`` has one row per key and ``valid_from``. ``bucket`` maps a timestamp to a non-decreasing integer,
    such as its day or month index. Each version is exploded into every bucket its validity interval overlaps,
    turning the as-of lookup into an equi-join that compares each row with only the few versions in its
    bucket. Versions are broadcast if their measured size is small enough, which avoids shuffling the input
    rows. Otherwise, skewed buckets are salted.
    """

    def __init__(
        self, history: DataFrame, key: str, bucket: Callable[[Column], Column]
    ):
        self._bucket = bucket
        first_bucket = bucket(F.col("_from"))
        valid_until = F.lead(VALID_FROM).over(
            Window.partitionBy(key).orderBy(VALID_FROM)
        )
        intervals = history.withColumn("_until", valid_until).withColumnsRenamed(
            {key: "_key", VALID_FROM: "_from"}
        )
        intervals, metrics = materialize_with_metrics(
            intervals, last_bucket=F.max(first_bucket)
        )
        # The latest versions are open-ended. Explode them up to this bucket and clamp later lookups to it.
        self._last_bucket = F.lit(metrics["last_bucket"]).cast("int")
        buckets = F.sequence(
            first_bucket, F.coalesce(bucket(F.col("_until")), self._last_bucket)
        )
        self._versions = intervals.withColumn("_bucket", F.explode(buckets))
        self._is_small = is_broadcastable(self._versions)

    def attach(self, df: DataFrame, key: Column, event_time: Column) -> DataFrame:
        """Left-join the values valid for ``key`` at ``event_time``; they are null before the key's first version."""
        bucket = F.least(self._bucket(event_time), self._last_bucket)
        join_conditions = [
            key == F.col("_key"),
            bucket == F.col("_bucket"),
            event_time >= F.col("_from"),
            F.col("_until").isNull() | (event_time < F.col("_until")),
        ]
        if self._is_small:
            joined = df.join(F.broadcast(self._versions), join_conditions, "left")
        else:
            keyed = df.withColumn("_slot", F.concat_ws("@", key, bucket))
            versions = self._versions.withColumn(
                "_slot", F.concat_ws("@", "_key", "_bucket")
            )
            joined = skew_join(keyed, versions, ["_slot"], conditions=join_conditions)
        return joined.drop("_slot", "_key", "_bucket", "_from", "_until")

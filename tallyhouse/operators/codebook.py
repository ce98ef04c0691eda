"""Dictionary encoding to reduce shuffle size. Parquet stores repeated strings once, but a shuffle sends every copy."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from tallyhouse.functions.columns import quoted
from tallyhouse.functions.lists import collect_distinct
from tallyhouse.sources.workspace import materialize

# These limits cap the dictionary at about 5 MB, regardless of table size.
_MAX_ENTRIES = 4096
_MAX_ENTRY_BYTES = 1024


def with_dictionary_encoding(
    rows: DataFrame,
    labels: Sequence[str],
    counts: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Encode the ``labels`` columns as one integer, apply ``transform`` (a shuffle or sort), then decode them.

    ``counts`` contains those columns and a row ``count``. Only the most frequent combinations are encoded; the
    rest pass through unencoded, so the round trip is lossless.
    """
    labels = [name for name in labels if _is_encodable(rows.schema[name].dataType)]
    if not labels:
        return transform(rows)
    dictionary = materialize(_build_dictionary(counts, labels))
    entries = dictionary.select(F.posexplode("entries").alias("_code", "_entry"))
    # Join on one struct: separate join keys make the generated code for a wide table too complex for the JIT.
    encoded = (
        rows.withColumn("_entry", F.struct(*labels))
        .join(F.broadcast(entries), "_entry", "left")
        .withColumn("_uncoded", F.when(F.col("_code").isNull(), F.col("_entry")))
        .drop("_entry", *labels)
    )
    # Decode by array index, which unlike a join is guaranteed to preserve row order.
    decoded = transform(encoded).withColumn(
        "_entry", F.coalesce(F.get(dictionary.scalar(), "_code"), "_uncoded")
    )
    return decoded.select("*", "_entry.*").select(*map(quoted, rows.columns))


def _build_dictionary(counts: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return a single row whose ``entries`` array holds the label combinations to encode."""
    return (
        counts.filter(F.octet_length(F.concat_ws("", *labels)) <= _MAX_ENTRY_BYTES)
        .groupBy(F.struct(*labels).alias("entry"))
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "entry")
        .limit(_MAX_ENTRIES)
        .agg(collect_distinct("entry").alias("entries"))
    )


def _is_encodable(kind: DataType) -> bool:
    """Return whether a type encodes losslessly. Distinct doubles or collated strings can compare equal, so do not."""
    return kind == StringType() or isinstance(kind, IntegralType)

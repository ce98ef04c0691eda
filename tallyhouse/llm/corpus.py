"""Shared helpers for reading, keying, sampling and filtering documents.

A corpus is any table with ``doc_id`` and ``text``. Null text is treated as empty. Ids may be null or duplicated, so
rows are keyed by id and text hash. Other columns are not read unless an operator documents otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.staging import broadcast_if_small

ROW_KEY = ("doc_id", "text_hash")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_keyed_texts(documents: DataFrame, text_type: str = "string") -> DataFrame:
    """Select ``doc_id, text_hash, text``. With ``text_type="binary"``, the text is returned as UTF-8 bytes."""
    return documents.select(
        *_key_columns(), text_or_empty().cast(text_type).alias("text")
    )


def row_key() -> Column:
    """Return the document key as a struct, so equality is null-safe on the id."""
    return F.struct(*_key_columns())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    while name in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def filter_by_key(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Return the documents whose key is (``left_semi``) or is not (``left_anti``) in the materialized ``keys_df``."""
    key_column = unique_column_name(documents, "listed")
    join_keys = broadcast_if_small(keys_df.select(F.struct(*ROW_KEY).alias(key_column)))
    return documents.join(join_keys, row_key() == F.col(key_column), how)


def uniform(*values: ColumnOrName) -> Column:
    """Hash the values to a uniform number in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, max_rows: int, *columns: ColumnOrName) -> DataFrame:
    """Return a deterministic uniform sample of at most ``max_rows`` rows, selecting ``columns`` (default: all)."""
    sample_key = uniform(F.lit("sample"), *df.columns)
    oversampled = df.filter(sample_key < (1.1 * max_rows + 30) / max(df.count(), 1))
    return (
        oversampled.select(*(columns or df.columns), sample_key.alias("_draw"))
        .orderBy("_draw")
        .limit(max_rows)
        .drop("_draw")
    )


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]

"""Joins that keep tasks balanced when the left side is skewed on the join key."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import alias_columns, quoted
from tallyhouse.functions.text import (
    KEY_SEPARATOR,
    NULL_PLACEHOLDER,
    normalize_key_part,
)
from tallyhouse.operators.skew import (
    find_hot_keys,
    isin_null_safe,
    stable_tiebreaker,
    find_hot_keys_by_load,
)
from tallyhouse.session import BROADCAST_MAX_BYTES, get_setting, get_shuffle_partitions
from tallyhouse.sources.workspace import materialize, materialize_with_metrics

JOIN_KEY = "join_key"

_SALT = "_salt"

# Salting replicates right rows, so it is only valid for joins that never return unmatched right rows.
_SALTABLE_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def skew_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Join on ``keys`` and any extra conditions, salting hot values of the first key according to their row counts.

    Spark only splits a skewed join automatically when both sides come directly from a shuffle, which excludes
    the common case of joining an aggregate back to its source rows.
    """
    if how not in _SALTABLE_JOIN_TYPES:
        raise ValueError(f"how must be one of {_SALTABLE_JOIN_TYPES}, got {how!r}")
    rows, right, keys = _salt_hot_keys(rows, right, keys, find_hot_keys(rows, keys[0]))
    return _join(rows, right, keys, how, match_nulls=match_nulls, conditions=conditions)


def with_group_totals(
    rows: DataFrame, key: str, /, **aggregations: Column
) -> DataFrame:
    """Add per-key aggregates to every row, treating null as a regular key.

    A window would put a hot key in one task. Instead, one scan computes the aggregates, their size and the hot keys.
    Small results are broadcast to avoid shuffling the input; large ones are joined with the hot keys salted.
    """
    totals = rows.groupBy(key).agg(
        F.count("*").alias("load"), *alias_columns(aggregations)
    )
    totals, metrics = materialize_with_metrics(totals, size=_json_size_bytes(totals))
    if metrics["size"] <= get_setting(rows.sparkSession, BROADCAST_MAX_BYTES):
        return _join(
            rows, F.broadcast(totals.drop("load")), [key], "left", match_nulls=True
        )
    return _join(
        *_salt_hot_keys(
            rows, totals.drop("load"), [key], find_hot_keys_by_load(totals, key)
        ),
        "left",
        match_nulls=True,
    )


def fan_out_join(rows: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many left join, balancing tasks by each key's output row count."""
    right = materialize(right)
    tagged_keys = rows.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    output_rows = F.count_if("is_left").cast("double") * F.greatest(
        F.count_if(~F.col("is_left")), F.lit(1)
    )
    key_loads = tagged_keys.groupBy(key).agg(output_rows.alias("load"))
    rows, right, keys = _salt_hot_keys(
        rows, right, [key], find_hot_keys_by_load(key_loads, key)
    )
    # Set the partition count explicitly, or Spark would size tasks by their small input rather than their large output.
    return _join(
        rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys),
        right,
        keys,
        "left",
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the rows fit the broadcast limit, using their measured JSON size rather than an estimate."""
    return rows.agg(_json_size_bytes(rows)).first()[0] <= get_setting(
        rows.sparkSession, BROADCAST_MAX_BYTES
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table, broadcasting it if it is small enough and falling back to a salted join otherwise."""
    if is_broadcastable(lookup):
        return _join(rows, F.broadcast(lookup), keys, how)
    return skew_join(rows, lookup, keys, how)


def with_join_key(
    rows: DataFrame,
    columns: Sequence[str],
    null_stand_in: str = NULL_PLACEHOLDER,
    separator: str = KEY_SEPARATOR,
) -> DataFrame:
    """Replace ``columns`` with their normalized values and concatenate them into a ``join_key`` column."""
    normalized = rows.withColumns(
        {column: normalize_key_part(column, null_stand_in) for column in columns}
    )
    return normalized.withColumn(JOIN_KEY, F.concat_ws(separator, *columns))


def normalized_join(
    rows: DataFrame,
    lookup: DataFrame,
    columns: Sequence[str],
    null_stand_in: str = NULL_PLACEHOLDER,
    separator: str = KEY_SEPARATOR,
) -> DataFrame:
    """Left join on a null-safe composite key that ignores case and leading or trailing spaces.

    The key is not escaped: a value equal to the null placeholder matches null, and a separator inside a value can
    match across columns. The result has the left side's normalized key columns, not the lookup's.
    """
    keyed_rows = with_join_key(rows, columns, null_stand_in, separator)
    keyed_lookup = with_join_key(lookup, columns, null_stand_in, separator).drop(
        *columns
    )
    return lookup_join(keyed_rows, keyed_lookup, [JOIN_KEY])


def _json_size_bytes(rows: DataFrame) -> Column:
    return F.coalesce(
        F.sum(F.octet_length(F.to_json(F.struct(*map(quoted, rows.columns))))), F.lit(0)
    )


def _salt_hot_keys(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys: Mapping[Any, int]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys on the left, replicate their right rows per salt, and return both sides and the join keys."""
    if not hot_keys:
        return rows, right, list(keys)
    # Round salt counts up to powers of two so that a few set lookups cover any number of hot keys.
    keys_by_salt_count = defaultdict(list)
    for value, num_splits in hot_keys.items():
        keys_by_salt_count[1 << (num_splits - 1).bit_length()].append(value)
    salt_count = F.coalesce(
        *(
            F.when(isin_null_safe(keys[0], values), count)
            for count, values in keys_by_salt_count.items()
        )
    )
    left_salt = F.coalesce(
        F.pmod(F.xxhash64(stable_tiebreaker(rows), *rows.columns), salt_count).cast(
            "int"
        ),
        F.lit(0),
    )
    right_salts = F.explode(F.sequence(F.lit(0), F.coalesce(salt_count - 1, F.lit(0))))
    return (
        rows.withColumn(_SALT, left_salt),
        right.withColumn(_SALT, right_salts),
        [*keys, _SALT],
    )


def _join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    match_nulls: bool = False,
    conditions: Sequence[Column] = (),
) -> DataFrame:
    """Join on ``keys``, returning left then right columns without the duplicate keys or the salt."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    key_pairs = [(F.col(key), F.col(alias)) for key, alias in right_aliases.items()]
    key_conditions = [
        key.eqNullSafe(right_key) if match_nulls else key == right_key
        for key, right_key in key_pairs
    ]
    return rows.join(
        right.withColumnsRenamed(right_aliases), [*key_conditions, *conditions], how
    ).drop(_SALT, *right_aliases.values())

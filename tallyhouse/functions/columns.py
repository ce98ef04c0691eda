"""Small general-purpose column helpers."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
T = TypeVar("T")

_COLUMN_BATCH_SIZE = 8


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key, for use in ``select`` or ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal of the given type from a nested list or dict."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows that match the condition. Return null if there are no values to sum."""
    return F.sum(F.when(condition, as_column(value)))


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, map(as_column, columns))


def count_non_null(columns: Iterable[ColumnOrName]) -> Column:
    """Count how many of the columns are non-null in each row."""
    return sum_columns(as_column(column).isNotNull().cast("int") for column in columns)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def batch_columns(columns: Sequence[T]) -> list[Sequence[T]]:
    """Split a wide table's columns into batches. Code generated for all of them at once is too large to run fast."""
    return [
        columns[start : start + _COLUMN_BATCH_SIZE]
        for start in range(0, len(columns), _COLUMN_BATCH_SIZE)
    ]


def fingerprint(names: Iterable[str]) -> list[Column]:
    """Return a 128-bit hash of the named columns as two longs."""
    # xxhash64 skips nulls, so without the null flags a value could move to an adjacent column and keep the same hash.
    fields = [f"{column}, {column} IS NULL" for column in map(quoted, names)]
    structs = ", ".join(
        f"struct({', '.join(batch)})" for batch in batch_columns(fields)
    )
    return [F.expr(f"xxhash64({seed}, {structs})") for seed in (1, 2)]

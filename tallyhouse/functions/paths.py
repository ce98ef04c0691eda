"""Encode hierarchy levels as a path string such as ``loans/Term/Bridge``, which is far more compact than an array."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName

# Slashes and percent signs within a level are percent-encoded, so a lone "%" cannot collide with a real value.
_NULL_MARKER = "%"


def to_path(levels: Iterable[ColumnOrName]) -> Column:
    """Join the escaped levels with slashes. Two paths are equal only if all their levels match, including nulls."""
    return F.concat_ws("/", *map(_escape_level, levels))


def from_path(path: ColumnOrName, depth: int) -> Column:
    """Decode a path built by ``to_path`` into an array of ``depth`` levels."""
    # Unlike split, substring_index preserves bytes that are not valid UTF-8.
    parts = (
        F.substring_index(F.substring_index(path, "/", index + 1), "/", -1)
        for index in range(depth)
    )
    return F.array(*map(_unescape_level, parts))


def _escape_level(level: ColumnOrName) -> Column:
    escaped = F.replace(
        F.replace(level, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F")
    )
    return F.coalesce(escaped, F.lit(_NULL_MARKER))


def _unescape_level(part: Column) -> Column:
    escaped = F.nullif(part, F.lit(_NULL_MARKER))
    return F.replace(
        F.replace(escaped, F.lit("%2F"), F.lit("/")), F.lit("%25"), F.lit("%")
    )

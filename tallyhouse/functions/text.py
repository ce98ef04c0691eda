"""Normalization of manually maintained labels and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

# Null placeholder and separator for the parts of a composite lookup key.
NULL_PLACEHOLDER = "default_value"
KEY_SEPARATOR = "|"

# Yes/no values used by the source systems, after lowercasing and trimming.
YES_VALUES = ("y", "yes", "1")
NO = ("n", "no", "0")


def lower_trim(text: ColumnOrName) -> Column:
    """Lowercase the text and trim leading and trailing spaces. Tabs are preserved."""
    return F.trim(F.lower(as_column(text).cast("string")))


def trim_spaces_and_tabs(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return F.btrim(text, F.lit(" \t"))


def normalize_currency_code(text: ColumnOrName) -> Column:
    """Uppercase a currency code and trim leading and trailing spaces."""
    return F.upper(F.trim(text))


def normalize_key_part(
    text: ColumnOrName, null_placeholder: str = NULL_PLACEHOLDER
) -> Column:
    """Lowercase and trim one part of a composite key, replacing null with a placeholder for null-safe matching."""
    return F.coalesce(lower_trim(text), F.lit(null_placeholder))


def parse_yes_no(flag: ColumnOrName) -> Column:
    """Parse a flag as 1 for yes, 0 for no, or null for any other value."""
    normalized = lower_trim(flag)
    return F.when(normalized.isin(*YES_VALUES), 1).when(normalized.isin(*NO), 0)

"""Array expressions for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def prefix_sums(values: Column) -> Column:
    """The running totals of a non-empty array, by doubling strides rather than by growing a copy per element."""

    def add_stride(sums: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(F.size(arr)))), arr, add_stride
        ),
    )


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern as ``(start, end, value)``, with code point offsets.

    Spark does not return match positions, so they are derived from the cumulative lengths of the matches and gaps.
    """

    def build_match(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_sums(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        return F.when(
            F.size(values) > 0, F.zip_with(values, ends, build_match)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)

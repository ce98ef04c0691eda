"""Column-level diff between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tallyhouse.functions.columns import quoted
from tallyhouse.operators.unions import union_all
from tallyhouse.sources.schemas import require_same_schema

# Relative tolerance for floating-point differences caused by summation order.
TOLERANCE = 1e-9


def compare_columns(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return the number of changed keys and the largest change per column for two tables with the same schema.

    Only keys with exactly one row on each side are compared; the rest are counted as added, removed or repeated.
    Comparisons are null-safe. Rows are paired by aggregation instead of a join, so duplicate keys cannot fan out.
    """
    require_same_schema(old_df.schema, new_df.schema)
    keys, row = list(map(quoted, keys)), F.struct(*map(quoted, old_df.columns))
    sides = {"_old": old_df, "_new": new_df}
    pairs = (
        union_all(*(df.select(*keys, row.alias(side)) for side, df in sides.items()))
        .groupBy(*keys)
        .agg(
            *(F.first(side, ignorenulls=True).alias(side) for side in sides),
            *(F.count(side).alias(f"{side}_rows") for side in sides),
        )
    )
    status = (
        F.when(F.greatest("_old_rows", "_new_rows") > 1, "repeated")
        .when(F.col("_old_rows") == 0, "added")
        .when(F.col("_new_rows") == 0, "removed")
        .otherwise("compared")
    )
    counts = {
        f"{name}_cnt": F.count_if(status == name)
        for name in ("compared", "added", "removed", "repeated")
    }
    changes = F.array(
        *(_changes(field, status == "compared", tolerance) for field in old_df.schema)
    )
    summary = pairs.agg(
        changes.alias("changes"), *(count.alias(name) for name, count in counts.items())
    )
    return summary.select(F.inline("changes"), *counts)


def _changes(field: StructField, is_compared: Column, tolerance: float) -> Column:
    before = F.col("_old")[field.name]
    after = F.col("_new")[field.name]
    has_changed = is_compared & ~before.eqNullSafe(after)
    abs_diff = F.lit(None).cast("double")
    if isinstance(field.dataType, NumericType):
        before = before.cast("double")
        after = after.cast("double")
        abs_diff = F.abs(after - before)
    if field.dataType.typeName() in ("float", "double"):
        has_changed &= abs_diff.isNull() | (
            abs_diff > tolerance * F.greatest(F.abs(before), F.abs(after), F.lit(1.0))
        )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count_if(has_changed).alias("changed_cnt"),
        F.max(F.when(has_changed, abs_diff)).alias("largest_change"),
    )

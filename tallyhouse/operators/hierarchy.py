"""Roots, depths and subtree totals of a parent-child table, computed by pointer doubling.

Each node points to the ancestor ``stride`` levels above it, or to its root if that is closer, and holds the total
of its descendants fewer than ``stride`` levels below. Each iteration doubles the stride: a node adds its total
to the ancestor it points to, then copies that ancestor's pointer. A depth of one million takes twenty iterations,
and the state stays at one row per node rather than one per ancestor-descendant pair. Totals are pre-aggregated
before the shuffle, and joins are salted when an ancestor has too many descendants for one task.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.iteration import checkpoint_state
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.unions import union_all
from tallyhouse.session import HOT_KEY_MIN_ROWS, get_setting


def roll_up_hierarchy(nodes: DataFrame) -> DataFrame:
    """Roll up ``(node, parent, value)``, one row per node, into ``(node, value, root, depth, size, total)``.

    A root is a node whose parent is null, itself or missing from the table. ``size`` counts the node and its
    descendants, and ``total`` sums their integer ``value``. Nodes in or below a cycle have no root and null results.
    """
    state = _build_initial_state(nodes)
    for iteration in count():
        stride = 2**iteration
        steps = F.col("steps")
        state, metrics = checkpoint_state(
            state,
            iteration,
            open=F.count_if(steps == stride),
            deepest=F.count_if(steps == stride - 1),
        )
        # Depths are contiguous: if no node has depth stride - 1, all unresolved nodes lead to cycles.
        if not metrics["open"] or not metrics["deepest"]:
            break
        state = _run_pointer_doubling_step(
            state,
            stride,
            metrics["open"] > get_setting(nodes.sparkSession, HOT_KEY_MIN_ROWS),
        )
    output_cols = {
        "root": "ancestor",
        "depth": "steps",
        "size": "size",
        "total": "total",
    }
    has_root = F.col("steps") < stride
    return state.select(
        "node",
        "value",
        *(F.when(has_root, F.col(old)).alias(new) for new, old in output_cols.items()),
    )


def _build_initial_state(nodes: DataFrame) -> DataFrame:
    parent_lookup = nodes.select(
        F.col("node").alias("parent"), F.col("node").alias("listed")
    )
    # Replace a null parent with the node itself to avoid skew on null join keys.
    joined = skew_join(
        nodes.withColumn("parent", F.coalesce("parent", "node")),
        parent_lookup,
        ["parent"],
    )
    ancestor = F.coalesce("listed", "node")
    return joined.select(
        "node",
        "value",
        ancestor.alias("ancestor"),
        (ancestor != F.col("node")).cast("long").alias("steps"),
        F.lit(1).cast("long").alias("size"),
        # Totals in a cycle double on every iteration, so use a wide decimal to avoid overflow.
        F.col("value").cast("decimal(38,0)").alias("total"),
    )


def _follow_pointers(
    unresolved: DataFrame, state: DataFrame, may_be_skewed: bool
) -> DataFrame:
    pointers = state.select("node", "ancestor", "steps").toDF(
        "ancestor", "next_ancestor", "next_steps"
    )
    joined = (
        skew_join(unresolved, pointers, ["ancestor"])
        if may_be_skewed
        else unresolved.join(pointers, "ancestor")
    )
    return joined.select(
        "node",
        "value",
        F.col("next_ancestor").alias("ancestor"),
        (F.col("steps") + F.col("next_steps")).alias("steps"),
        "size",
        "total",
    )


def _run_pointer_doubling_step(
    state: DataFrame, stride: int, may_be_skewed: bool
) -> DataFrame:
    is_unresolved = F.col("steps") == stride
    unresolved = state.filter(is_unresolved)
    advanced = _follow_pointers(unresolved, state, may_be_skewed)
    ancestor_contributions = unresolved.select(
        F.col("ancestor").alias("node"), "size", "total"
    )
    return (
        union_all(state.filter(~is_unresolved), advanced, ancestor_contributions)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("value", "ancestor", "steps")),
            *(F.sum(name).alias(name) for name in ("size", "total")),
        )
    )

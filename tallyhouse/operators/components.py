"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node merges into the node with the smallest hash among itself and its neighbors. This
removes a constant fraction of the nodes, so even a long chain converges in O(log n) iterations, each on a
smaller graph. Neighbors are only aggregated, never collected into lists, and joins are salted in any iteration
that has a hot key (a node with too many edges for one task).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.iteration import checkpoint_state
from tallyhouse.operators.joins import skew_join
from tallyhouse.session import HOT_KEY_MIN_ROWS, get_setting
from tallyhouse.sources.workspace import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another node by the edges ``(a, b)``.

    The component ID is one of its nodes; the choice is arbitrary but deterministic.
    """
    contractions: list[tuple[DataFrame, bool]] = []
    while True:
        edges, metrics = checkpoint_state(
            _normalize_edges(edges), len(contractions), edges=F.count("*")
        )
        if not metrics["edges"]:
            break
        nodes, metrics = materialize_with_metrics(
            _choose_representatives(edges, len(contractions)), degree=F.max("degree")
        )
        mapping = nodes.drop("degree")
        is_skewed = metrics["degree"] > get_setting(
            edges.sparkSession, HOT_KEY_MIN_ROWS
        )
        contractions.append((mapping, is_skewed))
        for endpoint in ("a", "b"):
            edges = _relabel_nodes(edges, endpoint, mapping, is_skewed)
    if not contractions:
        return edges.toDF("node", "component")
    # Compose the mappings from smallest to largest so that each is joined only once.
    components, _ = contractions.pop()
    for mapping, is_skewed in reversed(contractions):
        components = _relabel_nodes(mapping, "component", components, is_skewed)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = (
        F.struct(F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("node"))
        for name in "ab"
    )
    candidates = edges.select(
        F.least(*endpoints).alias("offer"), F.explode(F.array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["node"].alias("component"), F.count("*").alias("degree")
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, is_skewed: bool
) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    targets = mapping.toDF(column, "_into")
    joined = (
        skew_join(df, targets, [column])
        if is_skewed
        else df.join(targets, column, "left")
    )
    return joined.select(
        *(
            F.coalesce("_into", name).alias(name) if name == column else name
            for name in df.columns
        )
    )

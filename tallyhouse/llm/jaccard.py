"""Exact Jaccard similarity self-join on word shingles, used to cluster near duplicates.

Identical sets are collapsed into one node. Candidate pairs come from the partition filter and are verified against the
actual words. To avoid an all-pairs comparison within large clusters, each set is first compared only with the leaders
of the posting lists it probes. The remaining candidates are then verified only for sets that are not yet connected.
Callers that need every link, rather than just the clusters, can have all candidates verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    ROW_KEY,
    filter_by_key,
    select_keyed_texts,
    row_key,
    unique_column_name,
)
from tallyhouse.llm.jaccard_candidates import (
    map_to_components,
    find_unconnected_candidates,
)
from tallyhouse.llm.jaccard_index import allocate_probes, build_index
from tallyhouse.llm.jaccard_screen import SET_KEY, select_candidate_sets, profile_sets
from tallyhouse.llm.pigeonhole import SimilarityConfig
from tallyhouse.llm.shingles import shingle_set
from tallyhouse.llm.staging import Store, scratch_tables, materialize
from tallyhouse.llm.tasks import Batches, split_batches, map_batches
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import skew_join


class NearDuplicates(NamedTuple):
    """The result of ``jaccard_join``."""

    members: DataFrame
    """``doc_id, text_hash, n_shingles, class_id, component_id, is_first`` for every row, and optionally ``n_links``."""

    links: DataFrame
    """``class_id, other_class_id, intersection, union``: verified links, at least enough to connect each component."""


def jaccard_join(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    every_link: bool = False,
) -> NearDuplicates:
    """Cluster documents into connected components by the Jaccard similarity of their shingle sets.

    ``class_id`` is the smallest id with an identical set, and ``component_id`` is the smallest id in the component.
    ``is_first`` marks the row with that id, with ties broken by the lowest text hash.

    With ``every_link``, ``links`` contains each linked pair of classes once, and ``n_links`` counts the other rows
    that a row links to, including those with an identical set. Identical sets are never emitted as pairs, but every
    pair of near-duplicate sets is.

    A text shorter than the shingle width forms a single shingle. A text that is null or has no words has no links and
    is its own component. Texts are never truncated, and the similarity threshold is inclusive. Every input row is
    returned, including duplicates. Null ids sort last, so ``component_id`` is null only if every id in the component
    is null. Other columns are ignored, and empty input gives empty results.
    """
    texts = select_keyed_texts(documents, "binary")
    profiles = materialize(profile_sets(texts, similarity))
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *ROW_KEY)
    with scratch_tables(documents.sparkSession) as store:
        sets = select_candidate_sets(texts, profiles, similarity, store)
        links, components = (_build_full_graph if every_link else _build_pruned_graph)(
            sets, similarity, store
        )
        classes = (
            profiles.filter(F.col("size") > 0)
            .groupBy(*SET_KEY)
            .agg(F.min(sort_key).alias("class_first"))
        )
        classes = materialize(
            classes.join(
                sets.select(*SET_KEY, "node").join(components, "node"), SET_KEY, "left"
            )
        )
    linked = classes.filter(F.col("component").isNotNull())
    representatives = materialize(
        linked.groupBy("component").agg(F.min("class_first").alias("first"))
    )
    unlinked = classes.filter(F.col("component").isNull()).withColumn(
        "first", F.col("class_first")
    )
    representative = F.coalesce("first", sort_key)
    if every_link:
        profiles = _with_link_counts(profiles, linked.select(*SET_KEY, "node"), links)
    members = profiles.join(
        linked.join(representatives, "component").unionByName(unlinked), SET_KEY, "left"
    ).select(
        *ROW_KEY,
        F.col("size").alias("n_shingles"),
        F.coalesce("class_first", sort_key)["doc_id"].alias("class_id"),
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("is_first"),
        *(["n_links"] if every_link else []),
    )
    class_ids = linked.select("node", "class_first.doc_id")
    links = links.join(class_ids.toDF("a", "class_id"), "a").join(
        class_ids.toDF("b", "other_class_id"), "b"
    )
    return NearDuplicates(
        members, links.select("class_id", "other_class_id", "intersection", "union")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the first row of each ``jaccard_join`` component and every row without words, preserving all columns."""
    members = jaccard_join(documents, similarity).members.filter(
        F.col("n_shingles") > 0
    )
    key_counts = members.groupBy(*ROW_KEY, "is_first").count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1))
    )
    unique_documents = filter_by_key(documents, duplicate_keys, "left_anti")
    repeated_representatives = duplicate_keys.filter("is_first")
    if repeated_representatives.isEmpty():
        return unique_documents
    key_column = unique_column_name(documents, "key")
    deduplicated = (
        filter_by_key(documents, repeated_representatives, "left_semi")
        .withColumn(key_column, row_key())
        .dropDuplicates([key_column])
    )
    return unique_documents.union(deduplicated.drop(key_column))


def _build_pruned_graph(
    sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links as ``a, b, intersection, union``, and ``node, component`` for each linked node."""
    index = build_index(sets, similarity, store)
    probes = store(allocate_probes(index))
    links = materialize(
        _verify(probes.select("node", F.col("leader").alias("other")), sets, similarity)
    )
    components = store(connected_components(links.select("a", "b")))
    remaining_candidates = find_unconnected_candidates(
        sets, index, probes, components, similarity, store
    )
    additional_links = materialize(_verify(remaining_candidates, sets, similarity))
    if additional_links.isEmpty():
        return links, components
    edges = additional_links.select("a", "b")
    for endpoint in "ab":
        edges = map_to_components(edges, endpoint, components)
    merged_components = store(connected_components(edges))
    components = (
        map_to_components(components, "component", merged_components)
        .unionByName(merged_components)
        .distinct()
    )
    return links.unionByName(additional_links), components


def _build_full_graph(
    sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Like ``_build_pruned_graph``, but verify every candidate pair, even if it is already connected."""
    index = build_index(sets, similarity, store)
    empty_components = sets.select("node", F.col("node").alias("component")).limit(0)
    candidates = find_unconnected_candidates(
        sets, index, store(allocate_probes(index)), empty_components, similarity, store
    )
    links = materialize(_verify(candidates, sets, similarity))
    return links, store(connected_components(links.select("a", "b")))


def _with_link_counts(
    profiles: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links``: the number of other rows with an identical or directly linked set."""
    class_sizes = materialize(
        profiles.filter(F.col("size") > 0).groupBy(*SET_KEY).count()
    )
    edges = links.select("a", "b").union(links.select("b", "a")).toDF("node", "partner")
    partner_sizes = class_sizes.join(nodes, SET_KEY).select(
        F.col("node").alias("partner"), "count"
    )
    linked_row_counts = (
        skew_join(edges, partner_sizes, ["partner"], "inner")
        .groupBy("node")
        .agg(F.sum("count").alias("count"))
    )
    partial_counts = class_sizes.unionByName(
        linked_row_counts.join(nodes, "node").drop("node")
    )
    link_counts = materialize(
        partial_counts.groupBy(*SET_KEY).agg((F.sum("count") - 1).alias("n_links"))
    )
    return skew_join(profiles, link_counts, SET_KEY).fillna({"n_links": 0})


def _verify(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    endpoints = F.least("node", "other").alias("a"), F.greatest("node", "other").alias(
        "b"
    )
    pairs = (
        candidates.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )
    texts = sets.select("node", "text")
    pairs = pairs.join(texts.toDF("a", "text"), "a").join(
        texts.toDF("b", "other_text"), "b"
    )
    overlaps = map_batches(
        pairs,
        _overlaps,
        "a long, b long, intersection long, union long",
        width=similarity.width,
    )
    return overlaps.filter(
        100 * F.col("intersection") >= similarity.percent * F.col("union")
    )


def _overlaps(batches: Batches, width: int) -> Iterator[tuple]:
    get_shingles = lru_cache(maxsize=4)(partial(shingle_set, width=width))
    for batch in split_batches(batches):
        intersections, unions = [], []
        for pair in zip(batch["text"].to_pylist(), batch["other_text"].to_pylist()):
            left, right = map(get_shingles, pair)
            intersections.append(len(left & right))
            unions.append(len(left) + len(right) - intersections[-1])
        yield batch["a"], batch["b"], intersections, unions

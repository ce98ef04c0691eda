"""Inverted index of segment subsets and their one-deletion neighbours, with cost-based probe selection.

Input sets have the columns ``node, size, reach, text``, where ``reach`` is the maximum size of a matching set. A set
only probes for matches no larger than itself, so it is indexed only if ``reach >= size``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import counts_to_group_ids, concat_ranges
from tallyhouse.llm.pigeonhole import SimilarityConfig, partition
from tallyhouse.llm.shingles import hash_shingle_sets
from tallyhouse.llm.staging import Store
from tallyhouse.llm.tasks import Batches, split_batches, map_batches, columns_to_numpy
from tallyhouse.session import get_shuffle_partitions


def is_indexed() -> Column:
    """Return whether a set can be the smaller side of a matching pair."""
    return F.col("reach") >= F.col("size")


def build_index(
    sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return the index entries whose signature can produce a candidate pair, with their posting list statistics.

    An entry is a segment's subset (``whole``) or that subset with one token deleted. A posting list's ``leader`` is
    the member with the highest fraction of shared tokens, and therefore the most likely to match the others.
    """
    schema = "signature long, whole boolean, node long, size int, reach int, segment int, spare int"
    repartitioned = sets.repartition(get_shuffle_partitions(sets.sparkSession), "node")
    entries = store(map_batches(repartitioned, _entries, schema, similarity=similarity))
    is_whole = F.col("whole")
    list_stats = entries.groupBy("signature").agg(
        ((F.count("*") > 1) & F.bool_or(is_whole)).alias("is_shared"),
        F.count_if(is_indexed() & is_whole).alias("subsets"),
        F.count_if(is_indexed() & ~is_whole).alias("deletions"),
        F.min(F.when(is_indexed(), F.col("size"))).alias("smallest"),
        F.max_by("node", F.col("reach") / F.col("size")).alias("leader"),
    )
    shared_lists = store(
        list_stats.filter(F.col("is_shared") & F.col("smallest").isNotNull()).drop(
            "is_shared"
        )
    )
    return store(entries.join(shared_lists, "signature"))


def allocate_probes(index: DataFrame) -> DataFrame:
    """Return ``node, size, reach, signature, whole, leader`` for the posting lists that each set must probe.

    Each segment can be allocated up to two units: the first probes for identical subsets, the second for subsets one
    token larger or smaller. A unit's cost is the total length of its posting lists. Units are selected greedily, never
    a segment's second before its first, which skips the ``spare`` most expensive ones. Zero-cost units have no
    candidates and produce no rows.
    """
    is_whole = F.col("whole")
    eligible_entries = index.filter(
        F.col("spare").isNotNull() & (F.col("smallest") <= F.least("size", "reach"))
    )
    exact_count = F.when(
        is_whole, F.col("subsets") - is_indexed().cast("int")
    ).otherwise(0)
    neighbour_count = F.when(is_whole, F.col("deletions")).otherwise(F.col("subsets"))
    segment_window = Window.partitionBy("node", "segment")
    entries_with_costs = eligible_entries.repartition("node").withColumns(
        {
            "first_price": F.sum(exact_count).over(segment_window),
            "second_price": F.sum(neighbour_count).over(segment_window),
        }
    )

    def build_lookup(
        unit: int, cost: Column, targets_subsets: Column, match_count: Column
    ) -> Column:
        return F.struct(
            F.lit(unit).alias("unit"),
            cost.alias("price"),
            targets_subsets.alias("whole"),
            match_count.alias("n"),
        )

    lookups = F.array(
        build_lookup(1, F.col("first_price"), F.lit(True), exact_count),
        build_lookup(
            2, F.greatest("first_price", "second_price"), ~is_whole, neighbour_count
        ),
    )
    units = entries_with_costs.select(
        "node",
        "size",
        "reach",
        "signature",
        "leader",
        "segment",
        "spare",
        F.inline(lookups),
    )
    cost_desc_window = Window.partitionBy("node").orderBy(
        F.desc("price"), F.desc("segment"), F.desc("unit")
    )
    ranked = units.filter(F.col("price") > 0).withColumn(
        "place", F.dense_rank().over(cost_desc_window)
    )
    selected_probes = ranked.filter(
        (F.col("place") > F.col("spare")) & (F.col("n") > 0)
    )
    return selected_probes.select(
        "node", "size", "reach", "signature", "whole", "leader"
    )


def _entries(batches: Batches, similarity: SimilarityConfig) -> Iterator[tuple]:
    for batch in split_batches(batches):
        node, size, reach = columns_to_numpy(batch, "node", "size", "reach")
        partitions = partition(
            hash_shingle_sets(batch["text"], similarity.width), reach, similarity
        )
        spare_units = 2 * partitions.segments - (
            similarity.max_distance(size, size)[partitions.set_of] + 1
        )
        segment_to_partition = counts_to_group_ids(partitions.segments)
        segment_positions = concat_ranges(0, partitions.segments)
        subset_entries = (
            True,
            partitions.subsets(),
            np.arange(len(segment_to_partition)),
        )
        for is_whole, signatures, segment_indices in subset_entries, (
            False,
            partitions.deletions(),
            partitions.segment_of_token,
        ):
            partition_indices = segment_to_partition[segment_indices]
            set_indices = partitions.set_of[partition_indices]
            yield (
                signatures.view(np.int64),
                np.full(len(signatures), is_whole),
                node[set_indices],
                size[set_indices],
                reach[set_indices],
                segment_positions[segment_indices],
                pa.array(
                    spare_units[partition_indices],
                    mask=~partitions.is_home[partition_indices],
                ),
            )

"""Prefilter documents that provably match no other distinct text before building the Jaccard join index.

If a set has more unique segment subsets than the maximum distance allowed for a match, it has a zero-cost allocation
and therefore no match. This prunes most of a corpus. For the remaining sets, unique tokens give an upper bound on the
intersection size, which prunes pages that only share a long template.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import counts_to_offsets
from tallyhouse.llm.census import OwnerItemBatches, count_shared_items
from tallyhouse.llm.corpus import ROW_KEY
from tallyhouse.llm.pigeonhole import SimilarityConfig, partition
from tallyhouse.llm.shingles import hash_shingle_sets
from tallyhouse.llm.staging import Store, broadcast_if_small
from tallyhouse.llm.tasks import Batches, split_batches, map_batches, columns_to_numpy

# The two halves of the 128-bit digest used to identify equal sets.
SET_KEY = ["set_low", "set_high"]


def profile_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, set ``size`` and digest, and the number of shared subsets a match requires per band."""
    columns = "doc_id long, text_hash long, size long, set_low long, set_high long"
    return map_batches(
        texts,
        _profile,
        f"{columns}, bands array<struct<holder: long, needed: long>>",
        rule=similarity,
    )


def select_candidate_sets(
    texts: DataFrame, profiles: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return ``node, set digest, size, reach, text`` for each distinct set that passes the prefilter."""
    shared_counts = store(
        count_shared_items(
            texts.select("text"),
            partial(_iter_segment_subsets, rule=similarity),
            _sum_set_sizes(profiles),
        )
    )
    set_bands = profiles.select(
        *SET_KEY, "size", F.struct(*ROW_KEY).alias("key"), F.inline("bands")
    )
    candidates = set_bands.join(shared_counts, "holder", "left").filter(
        F.coalesce("shared", F.lit(0)) >= F.col("needed")
    )
    representatives = store(
        candidates.groupBy(*SET_KEY, "size").agg(F.min("key").alias("key"))
    )
    candidate_texts = texts.join(
        broadcast_if_small(representatives), F.struct(*ROW_KEY) == F.col("key")
    )
    deduplicated = candidate_texts.groupBy(*SET_KEY, "size").agg(
        F.first("text").alias("text")
    )
    sets = store(deduplicated.withColumn("node", F.monotonically_increasing_id()))

    shared_counts = count_shared_items(
        sets.select("node", "text"),
        partial(_tokens, rule=similarity),
        _sum_set_sizes(sets),
    )
    max_match_size = similarity.reach(F.col("size"), F.col("shared"))
    sets_with_bounds = sets.join(
        shared_counts.withColumnRenamed("holder", "node"), "node"
    ).withColumn("reach", max_match_size)
    return store(
        sets_with_bounds.filter(
            100 * F.col("reach") >= similarity.percent * F.col("size")
        ).drop("shared")
    )


def _sum_set_sizes(sets: DataFrame) -> int:
    return sets.agg(F.sum("size")).first()[0] or 0


def _profile(batches: Batches, rule: SimilarityConfig) -> Iterator[tuple]:
    for batch in split_batches(batches):
        sets = hash_shingle_sets(batch["text"], rule.width)
        digest_low, digest_high = sets.digests()
        max_match_sizes = 100 * sets.sizes // rule.percent
        segmented = partition(sets, max_match_sizes, rule)
        nonempty_counts = np.diff(
            counts_to_offsets(segmented.filled())[counts_to_offsets(segmented.segments)]
        )
        max_distance = rule.max_distance(
            sets.sizes[segmented.set_of],
            np.minimum(max_match_sizes[segmented.set_of], 1 << segmented.band),
        )
        bands = pa.StructArray.from_arrays(
            [
                digest_low[segmented.set_of] + segmented.band,
                nonempty_counts - max_distance,
            ],
            ["holder", "needed"],
        )
        offsets = np.searchsorted(segmented.set_of, np.arange(len(batch) + 1))
        yield batch["doc_id"], batch[
            "text_hash"
        ], sets.sizes, digest_low, digest_high, pa.ListArray.from_arrays(offsets, bands)


def _iter_segment_subsets(batches: Batches, rule: SimilarityConfig) -> OwnerItemBatches:
    """Yield the non-empty segment subsets of each distinct set in a task, keyed by set and band."""
    first_row_by_digest: dict[int, int] = {}
    row_offset = 0
    for batch in split_batches(batches):
        sets = hash_shingle_sets(batch["text"], rule.width)
        digest_low, _ = sets.digests()
        is_new = np.array(
            [
                first_row_by_digest.setdefault(digest, row) == row
                for row, digest in enumerate(digest_low.tolist(), row_offset)
            ]
        )
        row_offset += len(batch)
        segmented = partition(sets, 100 * sets.sizes // rule.percent, rule)
        emit_mask = segmented.filled() & np.repeat(
            is_new[segmented.set_of], segmented.segments
        )
        yield np.repeat(
            digest_low[segmented.set_of] + segmented.band, segmented.segments
        )[emit_mask], segmented.subsets()[emit_mask]


def _tokens(batches: Batches, rule: SimilarityConfig) -> OwnerItemBatches:
    for batch in split_batches(batches):
        sets = hash_shingle_sets(batch["text"], rule.width)
        yield np.repeat(*columns_to_numpy(batch, "node"), sets.sizes), sets.tokens

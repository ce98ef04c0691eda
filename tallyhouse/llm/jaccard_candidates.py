"""Generate the candidate pairs that remain after the leader pass, avoiding all-pairs joins within large clusters.

Only sets in different components need comparing. Members of a short posting list are joined to every probe from
another component. A hot list would still pair every near miss with the whole cluster, so it is split by prefix
filtering on the sets' rarest tokens: under any fixed token order, the overlap of two sets is limited to their first
shared token and the tokens after it. Surviving pairs are pruned with parity bitmaps (Sandes, Teodoro and Melo, 2020)
before their texts are fetched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_columns
from tallyhouse.llm.jaccard_index import is_indexed
from tallyhouse.llm.pigeonhole import SimilarityConfig
from tallyhouse.llm.shingles import hash_shingle_sets
from tallyhouse.llm.staging import Store, broadcast_if_small
from tallyhouse.llm.tasks import Batches, split_batches, map_batches, columns_to_numpy

# Posting lists with more members than this are split. Affects performance only, not results.
CROWDED_LIST = 16

_BITMAP_WORDS = 16
_ENTRY_COLUMNS = ["signature", "whole", "node", "size", "reach"]
_HOT_LIST_COLUMNS = ["node", "size", "component", "smallest"]


def find_unconnected_candidates(
    sets: DataFrame,
    index: DataFrame,
    probes: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Return ``node, other`` for each probed pair that could meet the threshold and is not yet connected."""
    entries = _union_probes_and_members(
        probes.select(*_ENTRY_COLUMNS), index.select(*_ENTRY_COLUMNS)
    ).withColumn("component", F.col("node"))
    entries = _filter_unresolved_postings(
        map_to_components(entries, "component", broadcast_if_small(components)), store
    )
    is_hot = F.col("members") > CROWDED_LIST
    if entries.filter(is_hot).isEmpty():
        return _join_candidate_pairs(entries)
    prefix_entries = store(
        _build_prefix_entries(sets, entries.filter(is_hot), similarity, store)
    )
    bitmap_xors = (
        F.col("bitmap")[word].bitwiseXOR(F.col("member.bitmap")[word])
        for word in range(_BITMAP_WORDS)
    )
    max_overlap = (
        F.col("size")
        + F.col("member.size")
        - sum_columns(map(F.bit_count, bitmap_xors))
    ) / 2
    passes_bitmap_filter = similarity.reach(F.col("size"), max_overlap) >= F.col(
        "member.size"
    )
    return _join_candidate_pairs(entries.filter(~is_hot)).union(
        _join_candidate_pairs(
            _filter_unresolved_postings(
                _union_probes_and_members(prefix_entries, prefix_entries), store
            ),
            passes_bitmap_filter,
        )
    )


def map_to_components(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids, leaving unmatched nodes unchanged."""
    joined = rows.join(
        components.select("node", "component").toDF(column, "label"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("label", column)).drop("label")


def _union_probes_and_members(probes: DataFrame, members: DataFrame) -> DataFrame:
    members = members.filter(is_indexed()).withColumn("is_member", F.lit(True))
    return members.unionByName(probes.withColumn("is_member", F.lit(False)))


def _filter_unresolved_postings(entries: DataFrame, store: Store) -> DataFrame:
    """Keep the entries of posting lists that are probed and span multiple components, adding per-list statistics."""
    is_member = F.col("is_member")
    list_stats = entries.groupBy("signature").agg(
        (F.bool_or(~is_member) & (F.min("component") != F.max("component"))).alias(
            "is_open"
        ),
        F.count_if(is_member).alias("members"),
        F.min(F.when(is_member, F.col("size"))).alias("smallest"),
        F.max_by("component", F.col("reach") / F.col("size")).alias("leading"),
    )
    unresolved_lists = broadcast_if_small(
        store(list_stats.filter("is_open").drop("is_open"))
    )
    return store(
        entries.join(unresolved_lists, "signature").filter(
            F.col("smallest") <= F.least("size", "reach")
        )
    )


def _build_prefix_entries(
    sets: DataFrame, hot_entries: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Build an entry for each token that could be the rarest one a set shares with a match from its hot lists."""
    min_partner_size = F.min(
        F.when(F.col("is_member"), F.col("size")).otherwise(F.col("smallest"))
    )
    hot_sets = sets.join(
        hot_entries.groupBy("node", "component").agg(
            min_partner_size.alias("smallest")
        ),
        "node",
    )
    schema = "signature long, node long, size int, component long, smallest int"
    tokens = store(map_batches(hot_sets, _tokens, schema, width=similarity.width))
    token_counts = store(tokens.groupBy("signature").count().filter(F.col("count") > 1))
    frequency_desc_window = Window.partitionBy("node").orderBy(
        F.desc("count"), "signature"
    )
    reach = similarity.reach(F.col("size"), F.row_number().over(frequency_desc_window))
    ranked = tokens.join(token_counts, "signature").withColumns(
        {"reach": reach, "whole": F.lit(True)}
    )
    bitmaps = map_batches(
        hot_sets, _bitmaps, "node long, bitmap array<long>", width=similarity.width
    )
    return (
        ranked.filter(F.col("reach") >= F.col("smallest"))
        .select(*_ENTRY_COLUMNS, "component")
        .join(bitmaps, "node")
    )


def _tokens(batches: Batches, width: int) -> Iterator[tuple]:
    for batch in split_batches(batches):
        sets = hash_shingle_sets(batch["text"], width)
        yield sets.tokens.view(np.int64), *(
            np.repeat(column, sets.sizes)
            for column in columns_to_numpy(batch, *_HOT_LIST_COLUMNS)
        )


def _bitmaps(batches: Batches, width: int) -> Iterator[tuple]:
    for batch in split_batches(batches, 1 << 16):
        yield batch["node"], list(
            hash_shingle_sets(batch["text"], width).parities(_BITMAP_WORDS)
        )


def _join_candidate_pairs(
    entries: DataFrame, condition: Column | bool = True
) -> DataFrame:
    # The leading component usually dominates a posting list, so join its members only to probes from other components.
    is_leading = F.col("component") == F.col("leading")
    probe_group = F.explode(
        F.when(is_leading, F.lit([False])).otherwise(F.lit([False, True]))
    )
    member = F.struct(*entries.columns).alias("member")
    postings = entries.filter("is_member").select(
        "signature", "whole", member, probe_group.alias("is_leading")
    )
    probes = entries.filter("NOT is_member").withColumn("is_leading", is_leading)
    passes_size_filter = (F.col("member.size") <= F.least("size", "reach")) & (
        F.col("size") <= F.col("member.reach")
    )
    joined = probes.join(postings, ["signature", "whole", "is_leading"])
    candidates = joined.filter(
        passes_size_filter
        & (F.col("component") != F.col("member.component"))
        & condition
    )
    return candidates.select("node", F.col("member.node").alias("other"))

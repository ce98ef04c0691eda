"""Approximate nearest neighbour search by Euclidean distance, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is indexed by its leaf. Leaves are packed contiguously into
blocks of bounded size, so a large leaf spans many blocks. Each query is routed to the blocks of the leaves it visits.
Each task holds one block in memory at a time and streams the queries against it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    run_lengths,
    concat_ranges,
)
from tallyhouse.llm.corpus import bounded_sample
from tallyhouse.llm.kmeans_tree import KMeansTree
from tallyhouse.llm.staging import materialize
from tallyhouse.llm.tasks import Batches, map_batches, columns_to_numpy
from tallyhouse.operators.ranking import top_k
from tallyhouse.session import get_shuffle_partitions

SAMPLE_SIZE = 32_768
CALIBRATION_QUERIES = 200

_MIN_BLOCK_ROWS = 256
_MAX_BLOCK_NUMBERS = 1 << 22
_MAX_DISTANCES = 1 << 22
_SEARCH_GROWTH_FACTOR = 1.1
_BLOCK_SCHEMA = "block long, is_query boolean, leaf int, vec_id long, vector array<double>, leaves array<int>"


class Calibration(NamedTuple):
    """The number of leaves to visit per query and the recall measured at that setting."""

    visits: int
    recall: float


class _BlockLayout(NamedTuple):
    tree: KMeansTree
    leaf_sizes: np.ndarray
    block_rows: int


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``vec_id, vector, leaf`` rows indexed by a k-means tree."""

    rows: DataFrame
    layout: _BlockLayout

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        branching: int = 16,
        leaf_size: int = 48,
        sample_size: int = SAMPLE_SIZE,
    ) -> VectorIndex:
        """Fit a tree on ``sample_size`` valid rows, splitting nodes above ``leaf_size``, and index all valid rows."""
        vectors = _filter_valid_embeddings(embeddings)
        most_common_dim = (
            vectors.groupBy(F.size("vector").alias("length"))
            .count()
            .orderBy(F.desc("count"), "length")
            .first()
        )
        vectors = vectors.filter(
            F.size("vector") == (most_common_dim["length"] if most_common_dim else 1)
        )
        sample = (
            bounded_sample(vectors, sample_size, "vector")
            .toArrow()["vector"]
            .combine_chunks()
        )
        points = (
            _to_matrix(sample)
            if len(sample)
            else np.zeros((1, most_common_dim["length"] if most_common_dim else 1))
        )
        tree = KMeansTree.fit(points, branching, leaf_size)
        schema = "vec_id long, vector array<double>, leaf int"
        rows = materialize(map_batches(vectors.distinct(), _assign, schema, tree=tree))
        leaf_sizes = np.zeros(len(tree.children), np.int64)
        for leaf, count in rows.groupBy("leaf").count().collect():
            leaf_sizes[leaf] = count
        rows_per_partition = ceil(
            leaf_sizes.sum() / get_shuffle_partitions(embeddings.sparkSession)
        )
        block_rows = max(
            min(rows_per_partition, _MAX_BLOCK_NUMBERS // points.shape[1]),
            _MIN_BLOCK_ROWS,
        )
        return cls(rows, _BlockLayout(tree, leaf_sizes, block_rows))

    def search(self, queries: DataFrame, k: int, visits: int | None) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest rows found for each query.

        Search ``visits`` leaves, or more if needed to cover ``k`` rows. If ``visits`` is None, search all leaves.
        """
        return self._search(self._askable(queries), k, visits).select(
            "query_id", "rank", "vec_id", "score"
        )

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float,
        n_queries: int = CALIBRATION_QUERIES,
    ) -> Calibration:
        """Increase leaf visits until ``n_queries`` sampled queries reach ``target_recall`` against brute force."""
        sample = materialize(bounded_sample(self._askable(queries), n_queries))
        ground_truth = (
            self._search(sample, k, None)
            .groupBy("query_id")
            .agg(F.collect_list("leaf"))
        )
        vectors = dict(sample.collect())
        required_visits = []
        for query_id, leaves in ground_truth.collect():
            leaf_order = self.layout.tree.best_bins(np.array(vectors[query_id]))
            rank_by_leaf = {leaf: rank for rank, leaf in enumerate(leaf_order, 1)}
            required_visits += [rank_by_leaf[leaf] for leaf in leaves]
        visits = 1
        required_visits = np.array(required_visits or [1])
        while (measured_recall := float(np.mean(required_visits <= visits))) < min(
            target_recall, 1
        ):
            visits = ceil(visits * _SEARCH_GROWTH_FACTOR)
        return Calibration(visits, measured_recall)

    def _askable(self, queries: DataFrame) -> DataFrame:
        valid_queries = _filter_valid_embeddings(queries).filter(
            F.size("vector") == self.layout.tree.centres.shape[1]
        )
        return valid_queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def _search(self, queries: DataFrame, k: int, visits: int | None) -> DataFrame:
        salted = self.rows.withColumn("salt", F.xxhash64("vec_id", "vector"))
        block_vectors = map_batches(
            salted,
            _place,
            _BLOCK_SCHEMA,
            sizes=self.layout.leaf_sizes,
            rows=self.layout.block_rows,
        )
        routed_queries = map_batches(
            queries, _route, _BLOCK_SCHEMA, layout=self.layout, visits=visits, k=k
        )
        partitioned = block_vectors.unionByName(routed_queries).repartition(
            get_shuffle_partitions(queries.sparkSession), "block"
        )
        ordered = partitioned.sortWithinPartitions("block", "is_query", "leaf")
        candidates = map_batches(
            ordered,
            _search_blocks,
            "query_id long, vec_id long, score double, leaf int",
            k=k,
        )
        return top_k(candidates, ["query_id"], ["score", "vec_id"], k, "rank")


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 10, target_recall: float = 0.95
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` approximate nearest neighbours, nearest first.

    Both inputs have ``vec_id, embedding``. ``score`` is the exact distance in double precision, ties are broken by the
    smaller id, and a query never matches its own id. If there are fewer than ``k`` candidates, all are returned.

    A row is excluded if its id is null, or its vector is null, empty, all zeros, not of the most common dimension or
    contains a null or non-finite value. Rows are deduplicated. Distinct vectors with the same id are all candidates,
    and the lexicographically smallest is used as that id's query. Other columns are ignored, and empty inputs produce
    an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index = VectorIndex.build(embeddings)
    return index.search(queries, k, index.calibrate(queries, k, target_recall).visits)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    return rows.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _assign(batches: Batches, tree: KMeansTree) -> Iterator[tuple]:
    for batch in batches:
        yield batch["vec_id"], batch["vector"], tree.leaves_of(
            _to_matrix(batch["vector"])
        )


def _place(batches: Batches, sizes: np.ndarray, rows: int) -> Iterator[tuple]:
    leaf_offsets = counts_to_offsets(sizes)
    for batch in batches:
        leaf, salt = columns_to_numpy(batch, "leaf", "salt")
        block = (leaf_offsets[leaf] + salt % sizes[leaf]) // rows
        yield block, np.zeros(len(batch), bool), leaf, batch["vec_id"], batch[
            "vector"
        ], pa.nulls(len(batch))


def _route(
    batches: Batches, layout: _BlockLayout, visits: int | None, k: int
) -> Iterator[tuple]:
    """Emit one row per query and block, listing the leaves to search in that block."""
    leaf_offsets = counts_to_offsets(layout.leaf_sizes)
    leaf_sizes = layout.leaf_sizes.tolist()
    first_block = leaf_offsets[:-1] // layout.block_rows
    block_counts = np.where(
        layout.leaf_sizes > 0,
        (leaf_offsets[1:] - 1) // layout.block_rows - first_block + 1,
        0,
    )
    for batch in batches:
        for row, query in enumerate(_to_matrix(batch["vector"])):
            leaves, n_candidates = [], 0
            for leaf in layout.tree.best_bins(query):
                leaves.append(leaf)
                n_candidates += leaf_sizes[leaf]
                if visits is not None and len(leaves) >= visits and n_candidates > k:
                    break
            leaves = np.sort(leaves)
            blocks = concat_ranges(first_block[leaves], block_counts[leaves])
            is_run_start = run_start_mask(blocks)
            leaf_lists = pa.ListArray.from_arrays(
                counts_to_offsets(run_lengths(is_run_start)),
                np.repeat(leaves, block_counts[leaves]),
            )
            query_copies = batch.take(np.full(len(leaf_lists), row))
            is_query = np.ones(len(leaf_lists), bool)
            null_leaves = pa.nulls(len(leaf_lists))
            yield blocks[is_run_start], is_query, null_leaves, query_copies[
                "vec_id"
            ], query_copies["vector"], leaf_lists


def _search_blocks(batches: Batches, k: int) -> Iterator[tuple]:
    current_block, block_batches = None, []
    for batch in batches:
        blocks, is_query = columns_to_numpy(batch, "block", "is_query")
        is_run_start = run_start_mask(blocks, is_query)
        for start, count in zip(
            np.flatnonzero(is_run_start).tolist(), run_lengths(is_run_start).tolist()
        ):
            if blocks[start] != current_block:
                current_block, block_batches = blocks[start], []
            if not is_query[start]:
                block_batches.append(batch.slice(start, count))
            elif block_batches:
                block_batches = [pa.concat_batches(block_batches)]
                chunk_size = max(_MAX_DISTANCES // len(block_batches[0]), 1)
                for offset in range(0, count, chunk_size):
                    yield _nearest_in_block(
                        block_batches[0],
                        batch.slice(start, count).slice(offset, chunk_size),
                        k,
                    )


def _nearest_in_block(block: pa.RecordBatch, queries: pa.RecordBatch, k: int) -> tuple:
    """Select candidates using matrix products, allowing for rounding error, then rerank them by exact distance."""
    (ids, leaves), (query_ids,) = columns_to_numpy(
        block, "vec_id", "leaf"
    ), columns_to_numpy(queries, "vec_id")
    points = _to_matrix(block["vector"])
    query_vectors = _to_matrix(queries["vector"])
    squared_norms, visited_leaves = (
        np.square(points).sum(axis=1),
        queries["leaves"].flatten().to_numpy(),
    )
    order = np.argsort(visited_leaves, kind="stable")
    visited_leaves, query_indices = (
        visited_leaves[order],
        queries["leaves"].value_parent_indices().to_numpy()[order],
    )
    approx_scores = np.full((len(query_vectors), len(points)), np.inf)
    for leaf in np.unique(visited_leaves):
        point_slice, query_slice = (
            slice(*np.searchsorted(sorted_leaves, [leaf, leaf + 1]))
            for sorted_leaves in (leaves, visited_leaves)
        )
        approx_scores[query_indices[query_slice], point_slice] = (
            squared_norms[point_slice]
            - 2 * query_vectors[query_indices[query_slice]] @ points[point_slice].T
        )
    approx_scores[query_ids[:, None] == ids] = np.inf
    kth = min(k, len(points)) - 1
    thresholds = np.partition(approx_scores, kth, axis=1)[:, kth] + 1e-9 * (
        squared_norms.max() + np.square(query_vectors).sum(axis=1)
    )
    results = []
    for query_id, query, estimates, threshold in zip(
        query_ids, query_vectors, approx_scores, thresholds
    ):
        candidates = np.flatnonzero((estimates <= threshold) & (estimates < np.inf))
        scores = np.sqrt(np.square(points[candidates] - query).sum(axis=1))
        nearest = np.lexsort((ids[candidates], scores))[:k]
        results.append(
            (
                np.full(len(nearest), query_id),
                ids[candidates[nearest]],
                scores[nearest],
                leaves[candidates[nearest]],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))

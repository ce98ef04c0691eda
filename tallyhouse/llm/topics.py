"""Assign topics to unlabelled documents by clustering term frequencies that are mean-centred per language.

Training scans the texts once to build a table of term counts. Each k-means iteration is then a Spark job over that
whole table, and the driver holds only one vector per language and per topic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    assign_buckets,
    get_data_and_offsets,
    counts_to_group_ids,
    mix64,
)
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.kmeans_tree import nearest_centre
from tallyhouse.llm.shingles import hash_words
from tallyhouse.llm.staging import scratch_tables
from tallyhouse.llm.tasks import Batches, split_batches, map_batches, iter_text_slices

TOPICS = 8

_NUM_FEATURES = 128
_LLOYD_STEPS = 10

# Vectors are summed as integer multiples of this step, so sums are independent of row and task order.
_QUANTIZATION_STEP = 2.0**-24

# Maps a batch of term counts to a group key and a feature vector for each row.
_GroupAssigner = Callable[[pa.RecordBatch], tuple[pa.Array, np.ndarray]]


class _LanguageMeans(NamedTuple):
    """Mean feature vector per language, with the corpus mean as a fallback for unseen languages."""

    means: dict[str, np.ndarray]
    overall: np.ndarray

    def directions(self, langs: pa.Array, term_counts: np.ndarray) -> np.ndarray:
        """Subtract each document's language mean and L2-normalize. A document equal to the mean gives a zero vector."""
        encoded = langs.dictionary_encode()
        means = np.array(
            [
                self.means.get(lang, self.overall)
                for lang in encoded.dictionary.to_pylist()
            ]
        )
        centred = (
            _sqrt_term_frequencies(term_counts) - means[encoded.indices.to_numpy()]
        )
        return centred / np.maximum(
            np.linalg.norm(centred, axis=1, keepdims=True), 1e-9
        )


def learn_topics(documents: DataFrame, topics: int = TOPICS) -> Column:
    """Fit k-means on all documents and return a ``struct(topic, n_words)`` expression that applies to any row.

    Features are the square roots of a text's hashed term frequencies, minus the mean for its ``lang``. Without this
    centring, the clusters would just reproduce the languages. Every row contributes to the means and to the clusters,
    of which there are at most ``topics``. The result is independent of row order and partitioning.
    """
    if topics < 1:
        raise ValueError("topics must be at least 1")
    language = text_or_empty("lang")
    text = text_or_empty().cast("binary")
    texts_df = documents.select(
        F.xxhash64("doc_id", text).alias("row_hash"),
        language.alias("lang"),
        text.alias("text"),
    )
    with scratch_tables(documents.sparkSession) as store:
        term_counts_df = store(
            map_batches(
                texts_df, _pack_tallies, "row_hash long, lang string, tally binary"
            )
        )
        languages = _compute_language_means(term_counts_df)
        centres = _refine_centres(
            term_counts_df, languages, _init_centres(term_counts_df, languages, topics)
        )

    def assign_topics(langs: pa.Array, texts: pa.Array) -> pa.Array:
        topic_ids = np.zeros(len(texts), np.int32)
        n_words = np.zeros(len(texts), np.int64)
        for row_slice in iter_text_slices(texts):
            term_counts = _count_hashed_terms(texts[row_slice])
            topic_ids[row_slice] = nearest_centre(
                languages.directions(langs[row_slice], term_counts), centres
            )
            n_words[row_slice] = term_counts.sum(axis=1)
        return pa.StructArray.from_arrays([topic_ids, n_words], ["topic", "n_words"])

    return F.arrow_udf(assign_topics, "struct<topic: int, n_words: long>")(
        language, text
    )


def _compute_language_means(term_counts_df: DataFrame) -> _LanguageMeans:
    langs, doc_counts, means = _compute_group_means(
        term_counts_df, _assign_by_language, "string"
    )
    return _LanguageMeans(
        dict(zip(langs, means)), doc_counts @ means / max(doc_counts.sum(), 1)
    )


def _init_centres(
    term_counts_df: DataFrame, languages: _LanguageMeans, topics: int
) -> np.ndarray:
    """Seed centres with k-means++ (Arthur and Vassilvitskii, 2007), sampling by squared distance to earlier centres."""
    centres = np.zeros((0, _NUM_FEATURES))
    for _ in range(topics):
        candidates_df = map_batches(
            term_counts_df,
            _draw,
            "wait double, point array<double>",
            languages=languages,
            centres=centres,
        )
        if (sampled_row := candidates_df.orderBy("wait", "point").first()) is None:
            break
        centres = np.vstack([centres, sampled_row["point"]])
    return centres


def _refine_centres(
    term_counts_df: DataFrame, languages: _LanguageMeans, centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm, iteratively updating each centre to the mean of its assigned documents."""
    if not len(centres):
        return np.zeros((1, _NUM_FEATURES))
    for _ in range(_LLOYD_STEPS):
        *_, new_centres = _compute_group_means(
            term_counts_df,
            partial(_assign_by_centre, languages=languages, centres=centres),
            "long",
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def _compute_group_means(
    term_counts_df: DataFrame, place: _GroupAssigner, key_type: str
) -> tuple[list, np.ndarray, np.ndarray]:
    """Group rows using ``place`` and return the sorted group keys with their row counts and mean vectors."""
    partial_sums_df = map_batches(
        term_counts_df, _sum_groups, f"key {key_type}, sums array<long>", place=place
    )
    totals_df = (
        partial_sums_df.select("key", F.posexplode("sums"))
        .groupBy("key", "pos")
        .agg(F.sum("col").alias("total"))
    )
    table = totals_df.toArrow().sort_by([("key", "ascending"), ("pos", "ascending")])
    totals = table["total"].to_numpy().reshape(-1, 1 + _NUM_FEATURES)
    return (
        table["key"].unique().to_pylist(),
        totals[:, 0],
        totals[:, 1:] / totals[:, :1] * _QUANTIZATION_STEP,
    )


def _sum_groups(batches: Batches, place: _GroupAssigner) -> Iterator[tuple]:
    """Yield partial aggregates per batch: each group's row count followed by its quantized vector sum."""
    for batch in batches:
        group_keys, vectors = place(batch)
        encoded = group_keys.dictionary_encode()
        group_ids = encoded.indices.to_numpy()
        quantized = np.rint(vectors[np.argsort(group_ids)] / _QUANTIZATION_STEP).astype(
            np.int64
        )
        vectors_by_group = np.split(
            quantized, counts_to_offsets(np.bincount(group_ids))[1:-1]
        )
        yield encoded.dictionary, [
            np.append(len(rows), rows.sum(axis=0)) for rows in vectors_by_group
        ]


def _assign_by_language(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return batch["lang"], _sqrt_term_frequencies(_unpack_term_counts(batch))


def _assign_by_centre(
    batch: pa.RecordBatch, languages: _LanguageMeans, centres: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    points = languages.directions(batch["lang"], _unpack_term_counts(batch))
    return pa.array(nearest_centre(points, centres)), points


def _draw(
    batches: Batches, languages: _LanguageMeans, centres: np.ndarray
) -> Iterator[tuple]:
    """Yield each batch's smallest sampling key and its point. Keys are Exp(rate=weight), giving a weighted sample."""
    for batch in batches:
        points = languages.directions(batch["lang"], _unpack_term_counts(batch))
        weights = np.ones(len(points))
        if len(centres):
            weights = np.square(points - centres[nearest_centre(points, centres)]).sum(
                axis=1
            )
        if len(eligible_rows := np.flatnonzero(weights)):
            uniform_samples = (
                mix64(batch["row_hash"].to_numpy()[eligible_rows] + len(centres)) >> 11
            ) / (1 << 53)
            sampling_keys = -np.log1p(-uniform_samples) / weights[eligible_rows]
            yield [sampling_keys.min()], [
                min(
                    points[eligible_rows[sampling_keys == sampling_keys.min()]].tolist()
                )
            ]


def _pack_tallies(batches: Batches) -> Iterator[tuple]:
    for batch in split_batches(batches):
        yield batch["row_hash"], batch["lang"], [
            row.tobytes() for row in _count_hashed_terms(batch["text"]).astype("<u4")
        ]


def _unpack_term_counts(batch: pa.RecordBatch) -> np.ndarray:
    return (
        get_data_and_offsets(batch["tally"])[0].view("<u4").reshape(-1, _NUM_FEATURES)
    )


def _count_hashed_terms(texts: pa.BinaryArray) -> np.ndarray:
    word_hashes, n_words = hash_words(texts)
    term_counts = np.bincount(
        counts_to_group_ids(n_words) * _NUM_FEATURES
        + assign_buckets(word_hashes, _NUM_FEATURES),
        minlength=len(n_words) * _NUM_FEATURES,
    )
    return term_counts.reshape(-1, _NUM_FEATURES)


def _sqrt_term_frequencies(term_counts: np.ndarray) -> np.ndarray:
    """Return square-root term frequencies, quantized so that identical documents exactly equal their mean."""
    return (
        np.rint(
            np.sqrt(term_counts / np.maximum(term_counts.sum(axis=1, keepdims=True), 1))
            / _QUANTIZATION_STEP
        )
        * _QUANTIZATION_STEP
    )

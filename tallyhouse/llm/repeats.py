"""Remove repeated passages using a depth-limited radix sort of the corpus's suffixes.

Suffixes are sorted on their first ``threshold`` bytes only, so the groups that remain tied are exactly the repeated
windows. Spark performs the first pass, bucketing by a key that neighbouring suffixes share: their anchor hash.
About 150 suffixes are therefore shuffled as a single run, and single-run buckets are dropped before any text is
shuffled. The remaining runs are joined to their bytes, and tasks sort each bucket by those bytes.

A bucket that is too large for one task is salted and sorted in parts. Its runs are then deduplicated and rebucketed
by a longer, more selective anchor, until every bucket fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    get_data_and_offsets,
    run_start_mask,
    concat_ranges,
)
from tallyhouse.llm.corpus import select_keyed_texts
from tallyhouse.llm.staging import Store, scratch_tables, materialize
from tallyhouse.llm.suffix_sort import find_anchored_runs, rank_suffixes
from tallyhouse.llm.tasks import Batches, split_batches, map_batches, columns_to_numpy
from tallyhouse.session import get_shuffle_partitions

MIN_REPEAT_BYTES = 400

# Maximum number of runs sorted as one bucket (about 600,000 suffixes).
RUNS_PER_BUCKET = 4096

_SUFFIXES_PER_CHUNK = 1 << 16
_RUNS_PER_SORT = 256
_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"


def remove_repeated_passages(
    documents: DataFrame,
    threshold: int = MIN_REPEAT_BYTES,
    bucket_runs: int = RUNS_PER_BUCKET,
) -> DataFrame:
    """Remove passages that occur more than once, returning ``doc_id, n_bytes, spans, kept`` for every row.

    A UTF-8 byte is removed if it falls in a window of ``threshold`` bytes that also occurs elsewhere, in the same
    document or another; all occurrences are removed. ``spans`` holds the maximal removed ranges as ``(start, end)``,
    end exclusive, and ``kept`` holds the remaining bytes, which may begin or end mid-character.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Every row is a separate
    document regardless of id, so duplicate rows count as repeats of each other. Other columns are ignored, and empty
    input gives an empty result. ``bucket_runs`` bounds task memory and does not affect the result.
    """
    if threshold < 1 or bucket_runs < 8:
        raise ValueError("threshold must be at least 1, and bucket_runs at least 8")
    texts = select_keyed_texts(documents, "binary").select(
        F.struct("doc_id", "text_hash").alias("key"), "text"
    )
    texts_with_spans = texts.join(
        _find_repeated_spans(texts, threshold, bucket_runs), "key", "left"
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return map_batches(
        texts_with_spans.select(
            "key.doc_id", "text", "stretches.start", "stretches.end"
        ),
        _cut_out,
        schema,
    )


def _find_repeated_spans(texts: DataFrame, depth: int, bucket_runs: int) -> DataFrame:
    """Return a materialized ``key, stretches`` table of sorted, possibly overlapping repeated byte ranges."""
    offsets = F.explode_outer(
        F.sequence(F.lit(0), F.length("text") - depth, F.lit(_SUFFIXES_PER_CHUNK))
    )
    chunk_text = F.substring(
        "text", F.col("offset") + 1, _SUFFIXES_PER_CHUNK + depth - 1
    )
    chunks = (
        texts.filter(F.length("text") >= depth)
        .withColumn("offset", offsets)
        .withColumn("text", chunk_text)
    )
    choices, pass_results = depth - depth // 4, []
    with scratch_tables(texts.sparkSession) as store:
        while True:
            pass_results.append(
                store(_sort_pass(chunks, depth, choices, bucket_runs, store))
            )
            first_location = F.col("places")[0]
            unresolved_runs = pass_results[-1].filter(F.col("text").isNotNull())
            chunks = unresolved_runs.select(
                first_location["key"].alias("key"),
                first_location["start"].alias("offset"),
                "text",
            )
            if chunks.isEmpty():
                break
            chunks, choices = chunks.distinct(), max(choices // 16, 1)
        repeated_runs = reduce(DataFrame.unionByName, pass_results).filter(
            F.col("unique_head").isNotNull()
        )
        locations = repeated_runs.select(
            "unique_head", "unique_tail", F.inline("places")
        )
        start = F.col("start") + F.col("unique_head")
        end = F.col("end") - F.col("unique_tail")
        spans = F.sort_array(
            F.collect_set(F.struct(start.alias("start"), end.alias("end")))
        )
        return materialize(locations.groupBy("key").agg(spans.alias("stretches")))


def _sort_pass(
    pieces: DataFrame, depth: int, choices: int, bucket_runs: int, store: Store
) -> DataFrame:
    """Bucket the suffixes of the ``key, offset, text`` chunks, and sort the buckets that have multiple runs."""
    schema = f"{_KEY_SCHEMA}, offset int, first int, suffixes int, bucket long"
    runs = store(map_batches(pieces, _find_runs, schema, depth=depth, choices=choices))
    bucket_sizes = runs.groupBy("bucket").count().filter(F.col("count") > 1)
    buckets = store(
        bucket_sizes.select(
            "bucket", F.ceil(F.col("count") / bucket_runs).alias("parts")
        )
    )
    # Salt oversized buckets; part 0 marks a bucket that is not split.
    salt = F.when(
        F.col("parts") > 1, F.pmod(F.xxhash64("key", "offset", "first"), "parts") + 1
    ).otherwise(0)
    sorted_runs = F.sort_array(
        F.collect_set(F.struct("first", "suffixes", "bucket", salt.alias("part")))
    )
    candidate_runs = store(
        runs.join(buckets, "bucket")
        .groupBy("key", "offset")
        .agg(sorted_runs.alias("runs"))
    )

    locations_schema = f"places array<struct<{_KEY_SCHEMA}, start int, end int>>"
    schema = f"bucket long, part long, text binary, copies long, {locations_schema}"
    runs_with_text = map_batches(
        pieces.join(candidate_runs, ["key", "offset"]), _fill_runs, schema, depth=depth
    )
    partitioned_runs = runs_with_text.repartition(
        get_shuffle_partitions(pieces.sparkSession), "bucket", "part"
    )
    schema = f"{locations_schema}, unique_head int, unique_tail int, text binary"
    return map_batches(
        partitioned_runs.sortWithinPartitions("bucket", "part"),
        _sort_buckets,
        schema,
        depth=depth,
    )


def _find_runs(batches: Batches, depth: int, choices: int) -> Iterator[tuple]:
    for batch in split_batches(batches, 1 << 17):
        chunk_indices, *run_columns = find_anchored_runs(
            *get_data_and_offsets(batch["text"]), depth, choices
        )
        yield batch["key"].take(chunk_indices), batch["offset"].take(
            chunk_indices
        ), *run_columns


def _fill_runs(batches: Batches, depth: int) -> Iterator[tuple]:
    """Attach each run's bytes. Identical runs in a batch are shuffled once, with their count and locations."""
    for batch in split_batches(batches, 1 << 22):
        runs_by_content: dict[bytes, list] = {}
        keys, offsets, texts = (
            batch[name].to_pylist() for name in ("key", "offset", "text")
        )
        for key, offset, text, runs in zip(keys, offsets, texts, batch["runs"]):
            for run_start, num_suffixes, bucket, part in zip(
                *(field.to_numpy().tolist() for field in runs.values.flatten())
            ):
                content = text[run_start : run_start + num_suffixes + depth - 1]
                start = offset + run_start
                end = offset + run_start + len(content)
                run = runs_by_content.setdefault(
                    content, [bucket, part, content, 0, []]
                )
                run[3] += 1
                locations = run[4]
                if locations and locations[-1][0] is key and start <= locations[-1][2]:
                    start = locations.pop()[1]
                locations.append((key, start, end))
        yield tuple(map(list, zip(*runs_by_content.values())))


def _sort_buckets(batches: Batches, depth: int) -> Iterator[tuple]:
    """Count each run's leading and trailing bytes outside any repeated window; ``unique_head`` is null if none repeats.

    All windows of a run overlap at its anchor, so the repeated ones form one contiguous span. In a split bucket,
    the first copy of each run keeps its text so that the next pass can rebucket it.
    """
    for batch in _rebatch_by_bucket(batches):
        copies, part = columns_to_numpy(batch, "copies", "part")
        encoded = batch["text"].dictionary_encode()
        run_ids = encoded.indices.to_numpy()
        data, offsets = get_data_and_offsets(encoded.dictionary)
        suffix_counts = np.diff(offsets) - depth + 1
        ranks = rank_suffixes(
            data.tobytes(), concat_ranges(offsets[:-1], suffix_counts), depth
        )
        is_repeated = (
            np.bincount(ranks, np.repeat(np.bincount(run_ids, copies), suffix_counts))[
                ranks
            ]
            > 1
        )
        positions = concat_ranges(0, suffix_counts)
        run_starts = counts_to_offsets(suffix_counts)[:-1]
        unique_head = np.minimum.reduceat(
            np.where(is_repeated, positions, depth), run_starts
        )[run_ids]
        unique_tail = (
            suffix_counts
            - 1
            - np.maximum.reduceat(np.where(is_repeated, positions, 0), run_starts)
        )[run_ids]
        is_unresolved = (part > 0) & run_start_mask(np.maximum.accumulate(run_ids))
        # In Arrow 23, ``if_else`` with a null scalar returns wrong bytes for a sliced binary array.
        unresolved_texts = batch["text"].take(
            pa.array(np.arange(len(run_ids)), mask=~is_unresolved)
        )
        columns = (
            batch["places"],
            pa.array(unique_head, mask=unique_head == depth),
            pa.array(unique_tail),
            unresolved_texts,
        )
        yield tuple(
            column.filter((unique_head < depth) | is_unresolved) for column in columns
        )


def _rebatch_by_bucket(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Regroup runs sorted by bucket into small batches without splitting a ``(bucket, part)`` group."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        start = 0
        for boundary in np.flatnonzero(
            run_start_mask(*columns_to_numpy(batch, "bucket", "part"))
        ).tolist():
            if boundary - start >= _RUNS_PER_SORT:
                yield batch[start:boundary]
                start = boundary
        remainder = [batch[start:]]
    yield from remainder


def _cut_out(batches: Batches) -> Iterator[tuple]:
    for batch in split_batches(batches):
        all_spans, cleaned_texts = [], []
        for text, starts, ends in zip(
            *(batch[name].to_pylist() for name in ("text", "start", "end"))
        ):
            spans, segments, cursor = [], [], 0
            for start, end in zip(starts or (), ends or ()):
                segments.append(text[cursor:start])
                if spans and start <= cursor:
                    start = spans.pop()[0]
                cursor = max(cursor, end)
                spans.append((start, cursor))
            all_spans.append(spans)
            cleaned_texts.append(b"".join([*segments, text[cursor:]]))
        yield batch["doc_id"], pc.binary_length(batch["text"]), all_spans, cleaned_texts

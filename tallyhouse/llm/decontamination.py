"""Detect benchmark contamination by winnowing (Schleimer, Wilkerson and Aiken, 2003), in pure Spark SQL.

Each window of words is fingerprinted by its minimum k-gram hash. Identical windows have the same fingerprint, so no
match is missed, while adjacent windows usually share one, giving about two fingerprints per seven words. Matching
fingerprints are then expanded to their surrounding windows and compared word for word, so hash collisions cannot
cause false positives.

Winnowing only guarantees matches for a fixed window length. Items shorter than a window therefore need a second pass,
which fingerprints a prefix as long as the shortest item and extends each match to the item's full length.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import ROW_KEY, filter_by_key, row_key, text_or_empty
from tallyhouse.llm.expressions import let
from tallyhouse.llm.staging import broadcast_if_small, materialize

WINDOW_WORDS = 10

# A word is a run of any characters except ASCII control characters, spaces and punctuation.
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id, n_words, spans, item_ids`` for every document, given a benchmark of ``item_id, text``.

    An item's windows are its runs of ``window_size`` consecutive words, or the whole item if it is shorter. ``spans``
    are the maximal ranges of document words covered by matching windows, zero-based and end-exclusive. ``item_ids``
    are the distinct ids of the items with a matching window, as sorted strings. Only A to Z are lowercased.

    Null or empty text has no words in either input, and texts are never truncated. Every document row is returned,
    including those with a null or duplicate id. Items that share an id count as one item; items with a null id
    contribute to ``spans`` but not ``item_ids``. Other columns are ignored. An empty benchmark yields no matches.
    """
    word_counts = documents.select(
        row_key().alias("key"),
        F.regexp_count(text_or_empty(), F.lit(_WORD)).alias("n_words"),
    )
    return word_counts.join(
        _find_matches(documents, benchmark, window_size), "key", "left"
    ).select(
        "key.doc_id",
        F.col("n_words").cast("long"),
        *(
            F.coalesce(column, F.array()).alias(column)
            for column in ("spans", "item_ids")
        ),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    contaminated_keys = _find_matches(documents, benchmark, window_size).select(
        *(f"key.{column}" for column in ROW_KEY)
    )
    return filter_by_key(documents, contaminated_keys, "left_anti")


def winnow_fingerprints(
    texts: DataFrame, window_size: int, extra_context_words: int = 0
) -> DataFrame:
    """Return ``key, start, fingerprint, context`` for each fingerprint of the ``key, words`` input rows.

    ``start`` is the first window that selects the fingerprint, with ties going to the rightmost minimum hash.
    ``context`` holds the words of every window that could select it, plus the next ``extra_context_words`` words.
    """
    gram_size = (window_size + 1) // 2
    grams_per_window = window_size - gram_size + 1

    def hash_grams(words: Column) -> Column:
        starts = F.when(
            F.size(words) >= window_size,
            F.sequence(F.lit(1), F.size(words) - gram_size + 1),
        )
        return F.transform(
            starts, lambda gram_start: F.xxhash64(F.slice(words, gram_start, gram_size))
        )

    start = F.col("start")
    hashed = texts.withColumn("hashes", let(F.col("words"), hash_grams))
    # explode_outer stops Spark from inferring a filter that would split and hash every text a second time.
    windows = hashed.withColumn(
        "start",
        F.explode_outer(
            F.sequence(F.lit(0), F.array_size("hashes") - grams_per_window)
        ),
    )
    previous_hash, *window_hashes = (
        F.get("hashes", start + shift) for shift in range(-1, grams_per_window)
    )
    min_hash = reduce(F.least, window_hashes)
    return windows.filter(
        (start == 0) | (window_hashes[-1] == min_hash) | (previous_hash < min_hash)
    ).select(
        "key",
        "start",
        F.coalesce(min_hash, F.lit(0)).alias("fingerprint"),
        F.slice(
            "words", start + 1, window_size + grams_per_window - 1 + extra_context_words
        ).alias("context"),
    )


def _find_matches(
    documents: DataFrame, benchmark: DataFrame, window_size: int
) -> DataFrame:
    """Return materialized ``key, spans, item_ids`` rows for the contaminated documents."""
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    words = F.regexp_extract_all(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase), F.lit(_WORD), 0
    )
    texts = documents.select(row_key().alias("key"), words.alias("words"))
    items = materialize(
        benchmark.select(
            F.col("item_id").cast("string").alias("key"), words.alias("words")
        )
    )
    length = F.size("words")
    matches = _find_window_matches(
        texts, items.filter(length >= window_size), window_size
    )
    short_items = items.filter(length.between(1, window_size - 1))
    min_length, max_length = short_items.agg(F.min(length), F.max(length)).first()
    if min_length:
        matches = matches.unionByName(
            _find_whole_item_matches(texts, short_items, min_length, max_length)
        )
    covered_positions = F.flatten(F.collect_set(F.sequence("start", F.col("end") - 1)))
    spans = let(F.sort_array(F.array_distinct("covered")), _positions_to_spans)
    document_matches = matches.groupBy("key").agg(
        covered_positions.alias("covered"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    return materialize(document_matches.select("key", spans.alias("spans"), "item_ids"))


def _find_window_matches(
    texts: DataFrame, items: DataFrame, window_size: int
) -> DataFrame:
    item_fingerprints = winnow_fingerprints(items, window_size)
    fingerprints = materialize(item_fingerprints.select("fingerprint").distinct())
    passages = materialize(
        _expand_fingerprints(item_fingerprints, window_size)
        .select("passage", F.col("key").alias("item_id"))
        .distinct()
    )
    candidates = winnow_fingerprints(texts, window_size).join(
        broadcast_if_small(fingerprints), "fingerprint", "left_semi"
    )
    return (
        _expand_fingerprints(candidates, window_size)
        .join(broadcast_if_small(passages), "passage")
        .drop("passage")
    )


def _find_whole_item_matches(
    texts: DataFrame, items: DataFrame, min_length: int, max_length: int
) -> DataFrame:
    prefixes = items.select(
        F.size("words").alias("key"), F.slice("words", 1, min_length).alias("words")
    )
    fingerprints = materialize(
        winnow_fingerprints(prefixes, min_length)
        .select("fingerprint", F.col("key").alias("length"))
        .distinct()
    )
    passages = materialize(
        items.select(F.concat_ws(" ", "words"), "key")
        .toDF("passage", "item_id")
        .distinct()
    )
    candidates = winnow_fingerprints(texts, min_length, max_length - min_length).join(
        broadcast_if_small(fingerprints), "fingerprint"
    )
    candidate_passages = _expand_fingerprints(
        candidates.filter(F.size("context") >= F.col("length")), F.col("length")
    )
    return candidate_passages.join(broadcast_if_small(passages), "passage").drop(
        "passage"
    )


def _expand_fingerprints(
    fingerprints: DataFrame, window_size: Column | int
) -> DataFrame:
    """Return ``key, start, end, passage`` for every window in each fingerprint's context."""
    shift = F.col("shift")
    windows = fingerprints.withColumn(
        "shift", F.explode_outer(F.sequence(F.lit(0), F.size("context") - window_size))
    )
    start = F.col("start") + shift
    passage = F.concat_ws(" ", F.slice("context", shift + 1, window_size))
    return windows.select(
        "key",
        start.alias("start"),
        (start + window_size).alias("end"),
        passage.alias("passage"),
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous, end-exclusive ``(start, end)`` spans."""
    run_starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    run_ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )

"""Score text toxicity with a weighted lexicon, and learn the lexicon from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import bounded_sample, select_keyed_texts, text_or_empty
from tallyhouse.llm.folding import normalize_text
from tallyhouse.llm.lexicon import Lexicon, LexiconMatcher, length_factor, pattern_of
from tallyhouse.llm.staging import Store, scratch_tables
from tallyhouse.llm.tasks import Batches, split_batches, map_batches, prepare_workers

TOXICITY_THRESHOLD = 0.3

# Training limits: the number of labelled documents sampled, and of candidate terms and exceptions.
SAMPLE_SIZE = 30_000
MAX_ENTRIES = 5_000

_STEM_LENGTHS = range(3, 9)
_MAX_TERM_LENGTH = 64
_MIN_LOG_LIKELIHOOD_RATIO = 10.0
_MIN_TOXIC_SHARE = 0.4
_MIN_EXCEPTION_DOCUMENTS = 3
_PENALTY = 0.5
_MIN_WEIGHT = 0.05
_FITTING_STEPS = 300


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row, in a single pass with no shuffle.

    The score ranges from 0 to 1 and depends only on the text; ``predicted`` is 1 at or above ``threshold``. Null and
    empty texts score 0, and long texts are not truncated. Rows are scored independently, so null or duplicate ids pass
    through. Other columns are ignored, and empty input gives an empty result.
    """
    scored_df = select_keyed_texts(documents).select(
        "doc_id", _build_score_column(documents.sparkSession, lexicon).alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts as toxic, preserving all columns."""
    return documents.filter(
        _build_score_column(documents.sparkSession, lexicon) < threshold
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    max_entries: int = MAX_ENTRIES,
) -> Lexicon:
    """Learn terms, exceptions and weights from at most ``sample_size`` labels (``doc_id, toxic``).

    Candidates are words and stems that are strongly overrepresented in toxic documents. A phrase that contains a
    candidate and occurs only in clean documents becomes an exception. Weights are then fitted by maximum likelihood
    with an L1 penalty, which drops candidates that merely co-occur with toxic terms.

    Labels with a null field or no matching document are skipped, and conflicting labels resolve to toxic. Documents
    are deduplicated by id and by text. Unless both classes are present, the lexicon is empty and every text scores 0.
    """
    valid_labels_df = labels.select(
        F.col("doc_id").cast("long"), (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    with scratch_tables(documents.sparkSession) as store:
        sampled_labels_df = F.broadcast(
            bounded_sample(
                valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
                sample_size,
            )
        )
        labelled_df = select_keyed_texts(documents, "binary").join(
            sampled_labels_df, "doc_id"
        )
        deduped_by_id_df = labelled_df.groupBy("doc_id", "toxic").agg(
            F.min("text").alias("text")
        )
        deduped_df = deduped_by_id_df.groupBy("text").agg(F.max("toxic").alias("toxic"))
        sample_df = store(
            map_batches(deduped_df, _fold_texts, "text string, toxic boolean")
        )
        candidates = dict.fromkeys(
            _find_candidate_terms(sample_df, max_entries, store), 1.0
        )
        if not candidates:
            return Lexicon({})
        exceptions = _find_exception_phrases(
            sample_df, Lexicon(candidates), max_entries
        )
        weights = _fit_weights(sample_df, Lexicon(candidates, exceptions))
    patterns = list(map(pattern_of, weights))
    return Lexicon(
        weights,
        [
            phrase
            for phrase in exceptions
            if any(pattern in f" {phrase} " for pattern in patterns)
        ],
    )


def _build_score_column(spark: SparkSession, lexicon: Lexicon) -> Column:
    prepare_workers(spark)

    def score_texts(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in text_batches:
            yield pa.array(
                [
                    matcher.score(normalize_text(text.as_py().decode(errors="replace")))
                    for text in texts
                ],
                pa.float64(),
            )

    return F.arrow_udf(score_texts, "double")(text_or_empty().cast("binary"))


def _fold_texts(batches: Batches) -> Iterator[tuple]:
    for batch in split_batches(batches):
        yield [
            normalize_text(text.decode(errors="replace"))
            for text in batch["text"].to_pylist()
        ], batch["toxic"]


def _count_by_label(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    )


def _find_candidate_terms(
    sample_df: DataFrame, max_terms: int, store: Store
) -> list[str]:
    word = F.col("word")
    in_toxic = F.col("in_toxic")
    in_clean = F.col("in_clean")
    doc_words_df = sample_df.select(
        "toxic", F.explode_outer(F.array_distinct(F.split("text", " "))).alias("word")
    )
    word_counts_df = store(
        _count_by_label(
            doc_words_df.filter(F.length(word).between(1, _MAX_TERM_LENGTH)), "word"
        )
    )
    toxic_total, clean_total = word_counts_df.agg(
        F.sum(in_toxic), F.sum(in_clean)
    ).first()
    if not toxic_total or not clean_total:
        return []
    stems = [
        F.when(
            F.length(word) >= length, F.concat(F.left(word, F.lit(length)), F.lit("*"))
        )
        for length in _STEM_LENGTHS
    ]
    terms_df = word_counts_df.withColumn(
        "term", F.explode(F.array(word, *stems))
    ).filter(F.col("term").isNotNull())
    terms_df = terms_df.groupBy("term").agg(
        F.sum(in_toxic).alias("in_toxic"),
        F.sum(in_clean).alias("in_clean"),
        F.count_if(in_toxic > 0).alias("forms"),
    )
    base_rate = toxic_total / (toxic_total + clean_total)
    toxic_share = in_toxic / (in_toxic + in_clean)
    log_likelihood_ratio = in_toxic * F.log(toxic_share / base_rate) + F.coalesce(
        in_clean * F.log((1 - toxic_share) / (1 - base_rate)), F.lit(0)
    )
    # Require a stem to cover several word forms; otherwise it adds only false positives over the exact words.
    has_enough_forms = ~F.col("term").endswith("*") | (F.col("forms") >= 3)
    candidates_df = terms_df.filter(
        has_enough_forms
        & (toxic_share > max(base_rate, _MIN_TOXIC_SHARE))
        & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    counts_by_term = {
        term: counts
        for term, *counts in candidates_df.orderBy(
            log_likelihood_ratio.desc(), "term"
        ).take(max_terms)
    }
    redundant_stems = {
        f"{term[:-2]}*"
        for term, counts in counts_by_term.items()
        if counts_by_term.get(f"{term[:-2]}*") == counts
    }
    return [term for term in counts_by_term if term not in redundant_stems]


def _find_exception_phrases(
    sample_df: DataFrame, candidates: Lexicon, max_phrases: int
) -> list[str]:
    phrase_counts_df = _count_by_label(
        map_batches(
            sample_df, _contexts, "phrase string, toxic boolean", lexicon=candidates
        ),
        "phrase",
    )
    clean_only_df = phrase_counts_df.filter(
        (F.col("in_toxic") == 0) & (F.col("in_clean") >= _MIN_EXCEPTION_DOCUMENTS)
    )
    return [
        row["phrase"]
        for row in clean_only_df.orderBy(F.desc("in_clean"), "phrase").take(max_phrases)
    ]


def _contexts(batches: Batches, lexicon: Lexicon) -> Iterator[tuple]:
    """Yield each matched word and its left and right bigrams with the label, deduplicated per document."""
    matcher = LexiconMatcher(lexicon)
    for batch in split_batches(batches):
        phrases, labels = [], []
        for text, is_toxic in zip(
            batch["text"].to_pylist(), batch["toxic"].to_pylist()
        ):
            contexts = set()
            for start, end, _ in matcher.find(text):
                end = text.find(" ", end - 1)
                prev_word_start, next_word_end = max(text.rfind(" ", 0, start), 0), max(
                    text.find(" ", end + 1), end
                )
                contexts.update(
                    text[lo:hi].strip()
                    for lo, hi in (
                        (start, end),
                        (prev_word_start, end),
                        (start, next_word_end),
                    )
                )
            phrases += contexts
            labels += [is_toxic] * len(contexts)
        yield phrases, labels


def _exposures(batches: Batches, lexicon: Lexicon) -> Iterator[tuple]:
    """Yield each document's label and sparse features as (term index, length-normalized count) pairs."""
    matcher = LexiconMatcher(lexicon)
    term_to_index = {term: index for index, term in enumerate(lexicon.weights)}
    for batch in split_batches(batches):
        features = []
        for text in batch["text"].to_pylist():
            counts, length_norm = Counter(
                term_to_index[term] for _, _, term in matcher.find(text)
            ), length_factor(text)
            features.append(
                [(index, count / length_norm) for index, count in counts.items()]
            )
        yield batch["toxic"], features


def _fit_weights(sample_df: DataFrame, candidates: Lexicon) -> dict[str, float]:
    """Fit ``P(toxic) = 1 - exp(-bias - (weights . exposures) ** 2)`` with multiplicative updates."""
    schema = "toxic boolean, terms array<struct<number: int, exposure: double>>"
    table = map_batches(sample_df, _exposures, schema, lexicon=candidates).toArrow()
    is_toxic = table["toxic"].to_numpy()
    features = table["terms"].combine_chunks()
    doc_indices = features.value_parent_indices().to_numpy()
    term_indices, exposures = (
        field.to_numpy() for field in features.flatten().flatten()
    )
    weights, bias = np.full(len(candidates.weights), 0.1), 0.01
    for _ in range(_FITTING_STEPS):
        linear_scores = np.bincount(
            doc_indices, weights[term_indices] * exposures, len(is_toxic)
        )
        score_grads = 2 * linear_scores[doc_indices] * exposures
        toxic_coeffs = is_toxic / np.expm1(np.minimum(bias + linear_scores**2, 30))
        positive_grad, negative_grad = (
            np.bincount(term_indices, score_grads * coeffs[doc_indices], len(weights))
            for coeffs in (toxic_coeffs, ~is_toxic)
        )
        weights *= np.clip(positive_grad / (negative_grad + _PENALTY), 0.1, 10) ** 0.1
        bias = max(bias * np.sqrt(toxic_coeffs.sum() / (~is_toxic).sum()), 1e-6)
    fitted_weights = zip(candidates.weights, weights.round(4).tolist())
    return {term: weight for term, weight in fitted_weights if weight >= _MIN_WEIGHT}

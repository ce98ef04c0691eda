"""Tests for raking (iterative proportional fitting) to target shares and sampling at the fitted rates."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import MixtureConfig, sample_mixture, build_mixing_plan
from tallyhouse.llm.queries import source_mixture
from tallyhouse.llm.raking import fit_sampling_rates
from tallyhouse.llm.topics import learn_topics
from tests.llm.corpora import edge_case_rows, generate_text, table
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string"
CELLS_SCHEMA = "source string, lang string, n_tokens long"


def weighted_shares(rows, dimension, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row[dimension]] += weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items() if total}


def test_plan_meets_target_shares_across_three_dimensions(spark):
    rng = Random(1)
    targets = {
        "topic": {0: 1, 1: 1},
        "lang": {"en": 0.5, "fr": 0.3, None: 0.2},
        "source": {"web": 0.4, "books": 0.6},
    }
    rows = []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", "spam"], [7, 2, 1])[0]
        lang = rng.choices(
            ["en", "fr", None], [8, 1, 1] if source == "web" else [2, 2, 1]
        )[0]
        rows.append(
            (doc_id, "", source, lang, int(rng.random() < 0.35), rng.randint(50, 150))
        )
    documents = spark.createDataFrame(
        rows, f"{DOCUMENTS_SCHEMA}, topic int, n_tokens int"
    )
    plan = build_mixing_plan(
        documents, MixtureConfig(targets, 0.15), F.struct(*targets, "n_tokens")
    ).collect()
    for dimension, expected in {**targets, "topic": {"0": 0.5, "1": 0.5}}.items():
        assert weighted_shares(
            plan, dimension, lambda row: row.n_tokens * row.probability
        ) == pytest.approx(expected, abs=1e-4)
        assert weighted_shares(
            plan, dimension, lambda row: row.n_tokens * row.selected
        ) == pytest.approx(expected, abs=0.025)
    assert sum(row.n_tokens * row.probability for row in plan) == pytest.approx(
        0.15 * sum(row[-1] for row in rows)
    )


def test_small_source_is_fully_sampled_and_shortfall_is_redistributed(spark):
    cells = table(spark, [("rare", "en", 10), ("common", "en", 990)], CELLS_SCHEMA)
    rates = fit_sampling_rates(cells.select("source", "n_tokens"), {"source": 0.0}, 0.5)
    assert_same_rows(rates, [("rare", 1.0), ("common", 490 / 990)])


def test_meets_token_budget_with_long_tail_of_small_sources(spark):
    token_counts = {
        (str(rank), lang): 10**7 // rank**2
        for rank in range(1, 500)
        for lang in ("en", "fr", "unwanted")
    }
    cells = spark.createDataFrame(
        [(*cell, n_tokens) for cell, n_tokens in token_counts.items()], CELLS_SCHEMA
    )
    rates = fit_sampling_rates(
        cells, {"lang": {"en": 1, "fr": 1}, "source": 0.5}, 0.4
    ).collect()
    sampled_tokens = Counter()
    for source, lang, rate in ((row.source, row.lang, row.rate) for row in rates):
        sampled_tokens[source] += token_counts[source, lang] * rate
    assert (
        sampled_tokens.total() == pytest.approx(0.4 * sum(token_counts.values()))
        and sampled_tokens["499"] == 2 * token_counts["499", "en"]
    )


def test_targets_are_fully_sampled_when_budget_exceeds_eligible_tokens(spark):
    cells = spark.createDataFrame(
        [("a", "en", 10), ("b", "en", 90), ("unwanted", "en", 900)], CELLS_SCHEMA
    ).drop("lang")
    assert_same_rows(
        fit_sampling_rates(cells, {"source": {"a": 9, "b": 1}}, 0.5),
        [("a", 1.0), ("b", 1.0)],
    )


def test_distributed_raking_matches_in_memory_raking(spark):
    cells = spark.createDataFrame(
        [("a", "en", 700), ("a", None, 200), (None, "en", 300), (None, None, 200)],
        CELLS_SCHEMA,
    )
    targets = {"lang": 0.0, "source": 0.5}
    assert_same_rows(
        *(
            fit_sampling_rates(cells, targets, 0.4, max_local_cells, tolerance=0.01)
            for max_local_cells in (0, 4)
        )
    )


def test_sample_matches_plan_on_edge_cases(spark, as_if_large):
    rng = Random(2)
    texts = edge_case_rows() + [
        (doc_id, generate_text(rng, 400)) for doc_id in range(200)
    ]
    rows = [
        (n, text, ["a", "b", None][(n or 0) % 3], ["en", None][(n or 0) % 2])
        for n, text in texts
    ]
    documents = table(spark, rows, DOCUMENTS_SCHEMA)
    plan = build_mixing_plan(documents)
    sampled = sample_mixture(documents)
    word_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in texts
    ]
    assert_same_rows(
        plan.filter("probability BETWEEN 0 AND 1").select("doc_id", "n_tokens"),
        word_counts,
    )
    assert_same_rows(sampled.select("doc_id"), plan.filter("selected").select("doc_id"))
    assert (
        sampled.schema == documents.schema
        and sampled.exceptAll(documents).isEmpty()
        and 60 < sampled.count() < 190
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_corpus_without_tokens_yields_empty_sample(spark, rows):
    documents = table(spark, rows, DOCUMENTS_SCHEMA)
    assert (
        build_mixing_plan(documents).filter("probability = 0").count() == len(rows)
        and sample_mixture(documents).isEmpty()
    )


def test_topics_cluster_by_subject_not_language(spark):
    rng = Random(3)
    vocabularies = {
        name: generate_text(rng, 25).split() for name in ("en", "fr", "sport", "law")
    }
    rows = [
        (
            n,
            " ".join(
                rng.choices(3 * vocabularies[lang] + vocabularies[subject], k=600)
            ),
            subject,
            lang,
        )
        for n, (lang, subject) in enumerate(
            [("en", "sport"), ("en", "law"), ("fr", "sport"), ("fr", "law")] * 25
        )
    ]
    documents = table(spark, rows, DOCUMENTS_SCHEMA)
    assignments = (
        documents.select("source", learn_topics(documents, topics=2)["topic"])
        .distinct()
        .collect()
    )
    assert len(assignments) == len({topic for _, topic in assignments}) == 2


def create_corpus_with_rare_rows(spark, texts, rare_rows):
    """Return ``rare_rows`` unioned with 60,000 English documents that cycle through ``texts``."""
    text_col = F.lit(texts)[F.col("id") % len(texts)]
    common_df = spark.range(100, 60_100).select(
        "id", text_col, F.lit("common"), F.lit("en")
    )
    return spark.createDataFrame(rare_rows, DOCUMENTS_SCHEMA).union(common_df)


def test_single_document_subject_gets_its_own_topic(spark):
    rng = Random(4)
    documents = create_corpus_with_rare_rows(
        spark,
        [generate_text(rng, 10)],
        [(n, generate_text(rng, 10), f"rare {n}", "en") for n in range(5)],
    )
    assignments = (
        documents.select("source", learn_topics(documents, topics=6)["topic"])
        .distinct()
        .collect()
    )
    assert len(assignments) == len({topic for _, topic in assignments}) == 6


def test_topics_control_for_single_document_languages(spark):
    rng = Random(5)
    rare_rows = [
        (n, generate_text(rng, 10), "rare", f"language {n}") for n in range(20)
    ]
    documents = create_corpus_with_rare_rows(
        spark, [generate_text(rng, 10), generate_text(rng, 10)], rare_rows
    )
    assignments = (
        documents.select("source", learn_topics(documents)["topic"])
        .distinct()
        .collect()
    )
    assert sorted(source for source, _ in assignments) == ["common", "common", "rare"]
    assert len({topic for _, topic in assignments}) == 3


def test_topics_are_independent_of_row_order_and_partitioning(spark, small_batches):
    rng = Random(6)
    rows = [
        (n, generate_text(rng, 60), "web", ["en", "fr", None][n % 3])
        for n in range(500)
    ]
    documents = table(spark, rows, DOCUMENTS_SCHEMA)
    reordered = table(spark, rows[::-1], DOCUMENTS_SCHEMA).repartition(7)
    assert_same_rows(
        *(
            documents.select("doc_id", learn_topics(corpus)["topic"])
            for corpus in (documents, reordered)
        )
    )


def test_sample_report_applies_configured_smoothing_exponents(spark, large_dir):
    plan = source_mixture(spark, large_dir).collect()
    for dimension, exponent in MixtureConfig().targets.items():
        weights = {
            value: share**exponent
            for value, share in weighted_shares(
                plan, dimension, lambda row: row.n_tokens
            ).items()
        }
        expected = {
            value: weight / sum(weights.values()) for value, weight in weights.items()
        }
        assert weighted_shares(
            plan, dimension, lambda row: row.n_tokens * row.probability
        ) == pytest.approx(expected, abs=0.01)

"""Tests for benchmark decontamination against a brute-force n-gram search."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    winnow_fingerprints,
)
from tallyhouse.llm.queries import benchmark_overlap
from tests.llm import brute_force
from tests.llm.corpora import edge_case_rows, generate_text, read_sample_rows, table
from tests.support import assert_meets_specification, assert_same_rows, plans_run

BENCHMARK_SCHEMA = "item_id long, text string"


def collect_rows(df):
    return [
        (doc_id, n_words, list(map(tuple, spans)), ids)
        for doc_id, n_words, spans, ids in df.collect()
    ]


def assert_matches_brute_force(spark, rows, items, window=10):
    result = find_contamination(
        table(spark, rows), table(spark, items, BENCHMARK_SCHEMA), window
    )
    assert_same_rows(
        collect_rows(result), brute_force.contamination(rows, items, window)
    )


def test_handles_edge_cases_and_injected_benchmark_passages(spark):
    rng, rows = Random(1), edge_case_rows()
    words = generate_text(rng, 30).split()
    long_text_suffix = " ".join(rows[4][1].split()[-10:])
    items = [
        (10, " ".join(words)),
        (9, " ".join(words[5:20])),
        (9, "Short, item"),
        (1, None),
        (2, "?!"),
    ]
    items += [
        (None, long_text_suffix),
        (3, rows[5][1]),
        (3, rows[5][1]),
        (4, rows[9][1]),
    ]
    texts = [
        " ".join(words[:9]),
        " ".join(words[:10]),
        "x " + ";\n".join(words).replace("a", "A"),
    ]
    texts += ["short_ITEM", "short items"]
    rows += enumerate(
        [*texts, " ".join(words).upper(), " ".join([*words[:12], "gap", *words[12:]])]
    )
    assert_matches_brute_force(spark, rows, items)
    clean_rows = [
        row
        for row, (_, _, spans, _) in zip(rows, brute_force.contamination(rows, items))
        if not spans
    ]
    assert_same_rows(
        drop_contaminated(table(spark, rows), table(spark, items, BENCHMARK_SCHEMA)),
        table(spark, clean_rows),
    )


@pytest.mark.parametrize(("window", "short_items"), [(10, []), (7, ["c", "a c b"])])
def test_finds_all_matches_with_tied_hashes_and_broadcast_disabled(
    spark, as_if_large, window, short_items
):
    rng = Random(window)
    rows, items = (
        [
            (n, " ".join(rng.choices("abc", [30, 12, 1], k=rng.randint(*length_range))))
            for n in range(count)
        ]
        for count, length_range in ((300, (0, 60)), (8, (10, 16)))
    )
    assert_matches_brute_force(
        spark, rows, items + list(enumerate(short_items, 100)), window
    )


def test_winnowing_density_is_about_two_sevenths(spark):
    words_df = table(spark, [(1, generate_text(Random(2), 7000))]).selectExpr(
        "doc_id AS key", "split(text, ' ') AS words"
    )
    assert winnow_fingerprints(words_df, 10).count() == pytest.approx(2000, rel=0.05)


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "an item")]), ([(1, "a text")], [])]
)
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize("shortest", [1, 4])
def test_short_items_of_all_lengths_share_one_corpus_scan(spark, tmp_path, shortest):
    rng = Random(shortest)
    rows = [
        (n, " ".join(rng.choices("abcdef", k=rng.randrange(40)))) for n in range(200)
    ]
    source_words = (text.split() for _, text in rows if len(text) > 30)
    spans = [
        span
        for size in range(shortest, 12)
        for span in (slice(size), slice(2, 2 + size), slice(-size, None))
    ]
    items = [
        (n, " ".join(words[span]))
        for n, (words, span) in enumerate(zip(source_words, spans))
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/corpus")
    with plans_run(spark) as plans:
        result = find_contamination(
            spark.read.parquet(f"{tmp_path}/corpus"),
            table(spark, items, BENCHMARK_SCHEMA),
        )
    assert sum(plan.count(f"{tmp_path}/corpus") for plan in plans) == 2
    assert_same_rows(collect_rows(result), brute_force.contamination(rows, items))


def test_sample_report_matches_brute_force_without_python_udfs(
    spark, small_dir, sample_documents
):
    items = read_sample_rows(small_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            sum(end - start for start, end in spans),
            len(ids),
            brute_force.sha256(",".join(ids).encode()),
            bool(ids),
        )
        for doc_id, n_words, spans, ids in brute_force.contamination(
            sample_documents, items
        )
    ]
    with plans_run(spark) as plans:
        report = benchmark_overlap(spark, small_dir)
        assert_same_rows(report, expected)
    assert_meets_specification(benchmark_overlap, report, small_dir)
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))
    # Text is normalized once for the benchmark and once for the documents.
    assert "".join(plans).count("translate(") == 2

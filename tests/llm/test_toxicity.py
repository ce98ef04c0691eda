"""Tests for text normalization and toxicity lexicon matching and learning. Insults and obfuscations are synthetic."""

import math
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.folding import normalize_text
from tallyhouse.llm.lexicon import Lexicon, LexiconMatcher
from tallyhouse.llm.queries import toxicity_scores, learn_training_lexicon
from tallyhouse.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tallyhouse.sources.tables import read_table
from tests.llm.corpora import edge_case_rows, generate_text, read_sample_rows, table
from tests.support import assert_same_rows, get_physical_plan

LEXICON = Lexicon(
    {"stupid": 1.0, "trash": 0.8, "idiot*": 1.0, "go away": 0.4},
    ["trash can", "idiotype*"],
)
LABELS_SCHEMA = "doc_id long, toxic int"


def find_terms(text):
    return [term for _, _, term in LexiconMatcher(LEXICON).find(normalize_text(text))]


@pytest.mark.parametrize(
    "disguise",
    [
        "STUPID!",
        "5tup1d",
        "$tup!d",
        "ѕtuріԁ",
        "ｓｔｕｐｉｄ",
        "𝐬𝐭𝐮𝐩𝐢𝐝",
        "stu\u200bpid",
        "s\u0336tupld",
        "@stupid$$",
    ],
)
def test_normalizes_obfuscated_spellings(disguise):
    assert normalize_text(f"so,{disguise} .") == " so stupid "


def test_normalization_preserves_numbers_and_accents():
    assert normalize_text("455 a55 Re\u0301 re") == " 455 ass ré re "
    assert normalize_text("") == normalize_text(" ?! ") == " "


def test_terms_match_whole_words_stems_and_phrases_outside_exceptions():
    assert find_terms("stupid stupid, stupidity; Idiots! go\n away") == [
        "stupid",
        "stupid",
        "idiot*",
        "go away",
    ]
    assert find_terms("the TRASH can holds idiotypes") == []
    assert find_terms("trash candy, trash can, trash") == ["trash", "trash"]


def test_score_decreases_with_length_and_increases_with_weight():
    score = LexiconMatcher(LEXICON).score
    assert (
        score(normalize_text("stupid"))
        == score(normalize_text("stupid" + " so" * 99))
        == pytest.approx(1 - math.exp(-1))
    )
    assert score(normalize_text("stupid" + " so" * 399)) == pytest.approx(
        1 - math.exp(-0.25)
    )
    assert (
        score(normalize_text("go away"))
        < 0.3
        < score(normalize_text("go away, go away"))
    )


def test_scores_and_filters_edge_case_rows_without_shuffle(spark):
    clean_rows = edge_case_rows()
    documents_df = table(
        spark, [*clean_rows, (1, "stupid"), (None, clean_rows[4][1] + " idiot" * 20)]
    )
    scored_df = score_toxicity(documents_df, LEXICON)
    filtered_df = drop_toxic(documents_df, LEXICON)
    assert_same_rows(
        scored_df.filter("score = 0 AND predicted = 0").select("doc_id"),
        [row[:1] for row in clean_rows],
    )
    assert_same_rows(
        scored_df.filter("score > 0.5 AND predicted = 1").select("doc_id"),
        [(1,), (None,)],
    )
    assert_same_rows(filtered_df, table(spark, clean_rows))
    assert "Exchange" not in get_physical_plan(scored_df) + get_physical_plan(
        filtered_df
    )


def test_learns_words_stems_and_exceptions_with_edge_case_labels(spark):
    rng = Random(1)
    insults = (
        ["wazzock"] * 30
        + ["plank"] * 30
        + [f"numpt{generate_text(rng, 1)}" for _ in range(30)]
    )
    phrases = insults + ["oak plank"] * 10 + [""] * 500
    rows = [
        (n, f"{generate_text(rng, 15)} {phrase} {generate_text(rng, 15)}")
        for n, phrase in enumerate(phrases)
    ]
    labels = [(n, int(n < len(insults))) for n, _ in rows]
    labels += [(None, 1), (-5, None), (-1, 1), (0, 0), (9999, 1), (99, 0)]
    lexicon = learn_lexicon(
        table(spark, rows + edge_case_rows()), table(spark, labels, LABELS_SCHEMA)
    )
    texts = [
        "W4ZZ0CK",
        "you plank",
        "numpties",
        "an oak plank",
        generate_text(rng, 300),
    ]
    assert [
        LexiconMatcher(lexicon).score(normalize_text(text)) >= 0.3 for text in texts
    ] == [True, True, True, False, False]


@pytest.mark.parametrize(("rows", "labels"), [([], []), ([(1, "anything")], [(1, 1)])])
def test_scores_are_zero_when_a_label_class_is_missing(spark, rows, labels):
    documents_df = table(spark, rows)
    scored_df = score_toxicity(
        documents_df, learn_lexicon(documents_df, table(spark, labels, LABELS_SCHEMA))
    )
    assert_same_rows(scored_df, [(doc_id, 0.0, 0) for doc_id, _ in rows])


def test_held_out_recall_and_false_positive_rate(spark, large_dir):
    labels = dict(read_sample_rows(large_dir, "labels", "doc_id", "toxic"))
    scored_rows = toxicity_scores(spark, large_dir).collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.01
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flipped_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic)")
    read_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    documents_df = read_table(spark, small_dir, "documents")
    lexicon = learn_training_lexicon(spark, documents_df, small_dir)
    assert lexicon.weights and lexicon == learn_training_lexicon(
        spark, documents_df, str(tmp_path)
    )

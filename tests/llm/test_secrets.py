"""Tests for secret scanning. All credentials in this module are fake."""

import re
from random import Random
from string import ascii_letters, digits

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.queries import secret_findings
from tallyhouse.llm.secrets import max_window_entropy, scan_secrets
from tests.llm import brute_force
from tests.llm.corpora import edge_case_rows, table
from tests.support import assert_same_rows, get_physical_plan

RANDOM_KEY = "".join(Random(1).sample(ascii_letters + digits, 32))


def collect_findings(spark, texts, **options):
    findings_by_id = dict(
        scan_secrets(table(spark, enumerate(texts)), **options).collect()
    )
    return [
        [
            (finding.kind, text[finding.start : finding.end])
            for finding in findings_by_id[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_known_patterns_match_reference_regexes_with_code_point_offsets(spark):
    rng = Random(2)
    fragments = [
        "Token",
        "PASSWD",
        "api_key",
        "apiKey",
        "to\u212aen",
        "'",
        '"',
        " ",
        ":",
        "=",
        "=",
        "😀",
        "é\n",
    ]
    fragments += ["AKIA", "Z9" * 4, "ab12" * 3, "x.y"]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=200))) for n in range(300)
    ]
    rows += [
        (300, "token=token: abcdefgh"),
        (301, "😀 secret: 123456 " * 20_000),
        (302, "a" * 23 + " " + "a" * 24),
    ]
    result = scan_secrets(table(spark, rows))
    pattern_matches = [
        (doc_id, [(f.kind, f.start, f.end) for f in findings if f.entropy is None])
        for doc_id, findings in result.collect()
    ]
    assert_same_rows(
        pattern_matches,
        [(doc_id, brute_force.find_known_secrets(text)) for doc_id, text in rows],
    )
    assert {kind for _, findings in pattern_matches for kind, _, _ in findings} == {
        "assign",
        "access",
        "hex",
    }
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result))


@pytest.mark.parametrize("window", [1, 5, 24])
def test_incremental_entropy_matches_brute_force(spark, window):
    rng = Random(3)
    texts = [
        "".join(rng.choices("abcdefgh"[: rng.randint(1, 8)], k=window + n))
        for n in range(60)
    ]
    entropy_df = table(spark, enumerate(texts)).select(
        "text", max_window_entropy(F.col("text"), "abcdefgh", window)
    )
    for text, entropy in entropy_df.collect():
        assert entropy == pytest.approx(
            brute_force.peak_entropy(text, window), abs=1e-6
        )


def test_entropy_detects_unlabelled_keys_of_each_charset_even_with_padding(spark):
    padded = "z" * 500 + RANDOM_KEY + "z" * 500
    upper_hex = "9F3A07C1E5B2D8460AF7C39E"
    findings = collect_findings(
        spark, [f"😀 {RANDOM_KEY}.", padded, upper_hex, "Q7ZK2MXW9RT4VBN6JH3P"]
    )
    assert findings[:2] == [
        [("entropy_base64", RANDOM_KEY)],
        [("entropy_base64", padded)],
    ]
    assert ("entropy_hex", upper_hex) in findings[2] and findings[3] == [
        ("entropy_base36", "Q7ZK2MXW9RT4VBN6JH3P")
    ]


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    false_positives = [
        f"sha256-{RANDOM_KEY}",
        f"EXAMPLE{RANDOM_KEY}",
        ascii_letters,
        "/srv/quickBrownFox_jumped/lazy",
    ]
    assert all(collect_findings(spark, false_positives, allow_list=()))
    assert collect_findings(spark, [*false_positives, "password=example"]) == [
        [],
        [],
        [],
        [],
        [("assign", "password=example")],
    ]


def test_no_findings_for_long_low_entropy_strings_or_empty_table(spark):
    assert collect_findings(spark, ["word_" * 40_000, "Zz" * 20_000]) == [[], []]
    assert collect_findings(spark, []) == []


def test_sample_report_matches_brute_force(spark, small_dir, sample_documents):
    report = {row.doc_id: row for row in secret_findings(spark, small_dir).collect()}
    for doc_id, text in sample_documents:
        pattern_matches = brute_force.find_known_secrets(text)
        spans = [":".join(map(str, span)) for span in pattern_matches]
        counts = [
            sum(kind == name for kind, _, _ in pattern_matches)
            for name in ("assign", "access", "hex")
        ]
        assert report[doc_id][1:5] == (
            *counts,
            brute_force.sha256(",".join(spans).encode()),
        )
        assert [
            span
            for span in report[doc_id].spans.split(",")
            if span and "entropy" not in span
        ] == spans
        assert bool(report[doc_id].spans) == bool(pattern_matches)

"""Tests for repeated passage removal (exact substring deduplication) against brute-force window counts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import repeats
from tallyhouse.llm.arrays import counts_to_offsets
from tallyhouse.llm.queries import repeated_passages
from tallyhouse.llm.repeats import remove_repeated_passages
from tallyhouse.llm.suffix_sort import find_anchored_runs, rank_suffixes
from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits, edge_case_rows, generate_text, table
from tests.support import assert_same_rows

BYTE_FRAGMENTS = [b"a", b"\x00", b"\xff", b"abababab", b"a" * 11]
repetitive_bytes = st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join)


@settings(deadline=None, database=None)
@given(repetitive_bytes, st.integers(1, 26))
def test_suffix_rank_equals_number_of_smaller_windows(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    ranks = rank_suffixes(data, np.arange(len(windows)), depth)
    assert ranks.tolist() == [
        sum(other < window for other in windows) for window in windows
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        repetitive_bytes.map(lambda text: text + b"twelve bytes"),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 12),
)
def test_runs_cover_each_window_once_and_equal_windows_share_a_bucket(
    texts, n_anchor_candidates
):
    runs = find_anchored_runs(
        np.frombuffer(b"".join(texts), np.uint8),
        counts_to_offsets(list(map(len, texts))),
        12,
        n_anchor_candidates,
    )
    assignments = [
        (text_index, run_start + offset, bucket)
        for text_index, run_start, count, bucket in zip(*runs)
        for offset in range(count)
    ]
    assert [row[:2] for row in assignments] == [
        (n, start) for n, text in enumerate(texts) for start in range(len(text) - 11)
    ]
    window_buckets = {
        (texts[text_index][start : start + 12], bucket)
        for text_index, start, bucket in assignments
    }
    assert len(window_buckets) == len(dict(window_buckets))


@pytest.mark.parametrize("threshold", [21, 400])
def test_handles_edge_cases_and_injected_duplicate_passages(
    spark, small_batches, threshold
):
    rng = Random(1)
    rows = edge_case_rows()
    original = generate_text(rng, 400)
    chunk_boundary_text = (
        rows[4][1].encode()[(1 << 16) - 300 : (1 << 16) + 500].decode(errors="ignore")
    )
    at_threshold, below_threshold = (
        rng.randbytes(threshold).hex()[: threshold - delta] for delta in (0, 1)
    )
    texts = [original, apply_random_edits(rng, original, 3), chunk_boundary_text]
    texts += ["a" * (threshold + 1), "b" * threshold, "xyz" * 30_000]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        at_threshold[:9],
        at_threshold[9:],
    ]
    rows += enumerate(texts)
    assert_same_rows(
        collect_rows(remove_repeated_passages(table(spark, rows), threshold)),
        brute_force.remove_repeated_spans(rows, threshold),
    )


def test_multi_pass_sort_of_skewed_buckets_matches_brute_force(
    spark, as_if_large, small_batches, monkeypatch
):
    rng, sort_calls = Random(2), []
    passage = generate_text(rng, 12)
    rows = [
        (n, f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}")
        for n in range(120)
    ] + [(200, passage)] * 40
    original_sort_pass = repeats._sort_pass
    monkeypatch.setattr(
        repeats,
        "_sort_pass",
        lambda *args: sort_calls.append(1) or original_sort_pass(*args),
    )
    result = remove_repeated_passages(table(spark, rows), 50, bucket_runs=16)
    assert_same_rows(collect_rows(result), brute_force.remove_repeated_spans(rows, 50))
    assert len(sort_calls) > 1


def test_redistributed_runs_preserve_bytes_at_any_batch_offset():
    texts = [f"run number {n:05}".encode() for n in range(3 * repeats._RUNS_PER_SORT)]
    runs = [
        {"bucket": n, "part": 1, "text": text, "copies": 1, "places": [n]}
        for n, text in enumerate(texts)
    ]
    results = repeats._sort_buckets([pa.RecordBatch.from_pylist(runs)], depth=16)
    assert [
        text for *_, next_pass_texts in results for text in next_pass_texts.to_pylist()
    ] == texts


def test_removes_frequent_passages_with_many_buckets_per_batch(spark):
    rng = Random(3)
    passages = [generate_text(rng, 12) for _ in range(20)]
    rows = list(
        enumerate(
            f"{generate_text(rng, 9)} {passage} {generate_text(rng, 9)}"
            for passage in passages * 60
        )
    )
    result = remove_repeated_passages(table(spark, rows), 50, bucket_runs=16)
    assert_same_rows(collect_rows(result), brute_force.remove_repeated_spans(rows, 50))


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_sample_report_matches_brute_force(spark, small_dir, sample_documents):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            brute_force.sha256(deduplicated),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force.remove_repeated_spans(
            sample_documents, 400
        )
    ]
    assert_same_rows(repeated_passages(spark, small_dir), expected)


def collect_rows(df):
    return [
        (doc_id, n_bytes, list(map(tuple, spans)), bytes(deduplicated))
        for doc_id, n_bytes, spans, deduplicated in df.collect()
    ]

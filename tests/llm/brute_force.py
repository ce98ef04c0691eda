"""Brute-force reference implementations that compute expected corpus reports from lists of ``(id, text)``."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
from tokenizers import Tokenizer

from tallyhouse.llm.encoding import read_tokenizer

SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def find_runs(flags) -> list[tuple[int, int]]:
    runs, position = [], 0
    for flag, run in groupby(flags):
        start = position
        position = position + len(list(run))
        if flag:
            runs.append((start, position))
    return runs


def remove_repeated_spans(rows, threshold):
    """Remove repeated spans of at least ``threshold`` bytes and yield ``(id, n_bytes, spans, kept)`` per row."""
    texts = [utf8(text) for _, text in rows]
    window_counts = Counter(
        text[i : i + threshold]
        for text in texts
        for i in range(len(text) - threshold + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - threshold + 1):
            if window_counts[text[i : i + threshold]] > 1:
                removed[i : i + threshold] = True
        yield doc_id, len(text), find_runs(removed.tolist()), np.frombuffer(
            text, np.uint8
        )[~removed].tobytes()


def find_known_secrets(text):
    """Return ``(kind, start, end)`` for each secret pattern match, sorted by start offset."""
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]


def peak_entropy(text, window):
    window_counts = (
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    )
    return max(
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    )


def contamination(rows, items, window=10):
    """Yield ``(id, n_words, spans, item_ids)`` describing each document's n-gram overlap with the benchmark."""

    def tokenize(text):
        return tuple(
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower())
        )

    ngram_index = defaultdict(set)
    for item_id, item_words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            ngram_index[item_words[start : start + window]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        match_mask = [False] * len(words)
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    match_mask[start : start + length] = [True] * length
                    matched_ids |= ngram_index[words[start : start + length]]
        yield doc_id, len(words), find_runs(match_mask), sorted(
            map(str, matched_ids - {None})
        )


def word_shingles(text, width):
    words = tuple(re.findall(rb"[^\x20\x09-\x0D]+", utf8(text).lower()))
    return {
        words[i : i + width] for i in range(max(len(words) - width + 1, bool(words)))
    }


def jaccard_edges(rows, width=5, percent=75):
    """Yield ``(i, j, intersection, union)`` for row indices ``i < j`` that meet the similarity threshold."""
    for (i, left), (j, right) in combinations(
        enumerate(word_shingles(text, width) for _, text in rows), 2
    ):
        intersection = len(left & right)
        if intersection and 100 * intersection >= percent * (
            union := len(left) + len(right) - intersection
        ):
            yield i, j, intersection, union


def jaccard_components(rows, width=5, percent=75):
    """Find connected components of the similarity graph and yield ``(id, n_shingles, component_id)`` per row."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for row, (_, text) in enumerate(rows):
        shingle_sets.append(word_shingles(text, width))
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(row)
    components = [{row} for row in range(len(rows))]
    for (i, j), intersection in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if (
            100 * intersection
            >= percent * (len(shingle_sets[i]) + len(shingle_sets[j]) - intersection)
            and components[i] is not components[j]
        ):
            components[i] |= components[j]
            for row in components[j]:
                components[row] = components[i]
    for (doc_id, _), shingles, members in zip(rows, shingle_sets, components):
        yield doc_id, len(shingles), min(
            {rows[row][0] for row in members} - {None}, default=None
        )


def token_ids(rows, tokenizer_file):
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
    texts = [text or "" for _, text in rows]
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def build_token_index(rows, tokenizer_file, eos_id):
    """Yield ``(id, start, n_tokens, ids_crc32)`` per row. The rows must already be sorted."""
    start = 0
    for (doc_id, _), ids in zip(rows, token_ids(rows, tokenizer_file)):
        yield doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, eos_id], "<u4"))
        start += len(ids) + 1


def expected_warc_records(rows):
    """Yield the expected ``(id, payload_bytes, payload_digest, record_type, refers_to)`` for each page."""
    response_ids = {
        utf8(html): page_id for page_id, html in sorted(rows, key=lambda row: row[0])
    }
    for page_id, payload in ((page_id, utf8(html)) for page_id, html in rows):
        record_fields = (
            ("response", None)
            if response_ids[payload] == page_id
            else ("revisit", response_ids[payload])
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *record_fields


def nearest(rows, query_ids, k):
    """Run an exact k-NN search over ``(id, vector)`` rows and yield ``(query_id, rank, vec_id, score)``."""
    ids = np.array([vec_id for vec_id, _ in rows])
    points = np.array([vector for _, vector in rows], float)
    for query_id in query_ids:
        distances = np.sqrt(np.square(points - points[ids == query_id][0]).sum(axis=1))
        top_k = [
            row for row in np.lexsort((ids, distances))[: k + 1] if ids[row] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[row]), float(distances[row]))
            for rank, row in enumerate(top_k, 1)
        )

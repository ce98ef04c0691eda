"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from math import comb
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jaccard, jaccard_candidates
from tallyhouse.llm.arrays import counts_to_group_ids
from tallyhouse.llm.census import count_shared_items
from tallyhouse.llm.jaccard import drop_near_duplicates, jaccard_join
from tallyhouse.llm.pigeonhole import SimilarityConfig, partition
from tallyhouse.llm.queries import near_duplicate_groups
from tallyhouse.llm.shingles import hash_shingle_sets, shingle_set
from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits, edge_case_rows, generate_text, table
from tests.support import assert_meets_specification, assert_same_rows


def generate_near_duplicates(rng, n_clusters):
    """Generate near-duplicate texts of varying length, chaining edits so many pairs fall near the threshold."""
    texts = []
    for size in (round(2 ** rng.uniform(0, 9)) for _ in range(n_clusters)):
        cluster = [generate_text(rng, size)]
        for _ in range(rng.randrange(8)):
            words = apply_random_edits(
                rng, rng.choice(cluster), rng.randint(0, 1 + size // 25)
            ).split()
            cluster.append(
                " ".join(
                    words[
                        : rng.choice(
                            [None, None, round(len(words) * rng.uniform(0.7, 0.9))]
                        )
                    ]
                )
            )
        texts += cluster
    return list(enumerate(rng.sample(texts, len(texts))))


def select_components(result):
    return result.members.select("doc_id", "n_shingles", "component_id")


def test_digests_are_equal_iff_shingle_sets_are_equal():
    rng = Random(1)
    fragments = [
        b"a",
        b"A",
        b"\x00",
        b"eightchr",
        b"\xc3\x89",
        b"\xc3\xa9",
        b" ",
        b" ",
        b"\x0b",
        b"\x1c",
    ]
    texts = [
        b"".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    hashed = hash_shingle_sets(pa.array(texts), 2)
    exact = [frozenset(shingle_set(text, 2)) for text in texts]
    digests = list(zip(*hashed.digests()))
    assert hashed.sizes.tolist() == list(map(len, exact))
    assert len(set(digests)) == len(set(exact)) == len(set(zip(digests, exact)))


def test_both_digest_halves_are_sensitive_to_word_order():
    texts = [b"a b c d e %b f g h i j" % middle for middle in (b"x y", b"y x")]
    assert all(
        left != right for left, right in hash_shingle_sets(pa.array(texts), 5).digests()
    )


def test_deletion_signatures_match_set_with_one_token_removed():
    text = generate_text(Random(2), 60).encode()
    sets = hash_shingle_sets(pa.array([text, text.rpartition(b" ")[0]]), 5)
    partitions = partition(sets, sets.sizes, SimilarityConfig())
    larger, smaller = (
        set(partitions.subsets()[counts_to_group_ids(partitions.segments) == n])
        for n in (0, 1)
    )
    (changed_signature,) = smaller - larger
    assert changed_signature in partitions.deletions()[: sets.sizes[0]]


def test_count_shared_items_counts_items_present_in_other_sets(spark):
    rng = Random(3)
    memberships = {
        (set_id, rng.choice([0, rng.randrange(4000)]))
        for set_id in range(300)
        for _ in range(12)
    }
    df = table(spark, memberships, "holder long, item long").selectExpr(
        "holder", "xxhash64(item) AS item"
    )

    def extract_memberships(batches):
        return (
            (batch["holder"].to_numpy(), batch["item"].to_numpy().view(np.uint64))
            for batch in batches
        )

    expected = (
        df.join(df.groupBy("item").count().filter("count > 1"), "item")
        .groupBy("holder")
        .count()
    )
    assert_same_rows(
        count_shared_items(df, extract_memberships, items=500_000), expected
    )


@pytest.mark.usefixtures("as_if_large", "small_batches")
@pytest.mark.parametrize(
    ("similarity", "crowded"),
    [
        (SimilarityConfig(), 16),
        (SimilarityConfig(2, 40), 2),
        (SimilarityConfig(1, 90), 0),
    ],
    ids=str,
)
def test_finds_cross_band_and_transitive_matches_with_missing_leaders(
    spark, monkeypatch, similarity, crowded
):
    original_allocate = jaccard.allocate_probes
    leader_if_even = F.when(F.col("node") % 2 == 0, F.col("leader"))
    monkeypatch.setattr(
        jaccard,
        "allocate_probes",
        lambda index: original_allocate(index).withColumn("leader", leader_if_even),
    )
    monkeypatch.setattr(jaccard_candidates, "CROWDED_LIST", crowded)
    rows = generate_near_duplicates(Random(similarity.percent), 120)
    result = jaccard_join(table(spark, rows), similarity)
    assert_same_rows(
        select_components(result),
        brute_force.jaccard_components(rows, similarity.width, similarity.percent),
    )
    edges = result.links.collect()
    for *nodes, intersection, union in edges:
        left, right = (
            shingle_set(rows[node][1].encode(), similarity.width) for node in nodes
        )
        assert (intersection, union) == (len(left & right), len(left | right))
    assert len(edges) > 50


def test_handles_edge_cases_and_similarity_exactly_at_threshold(spark, small_batches):
    rng, rows = Random(4), edge_case_rows()
    words = generate_text(rng, 104).split()
    duplicates = [
        (1, " ".join(words[:79])),
        (3, apply_random_edits(rng, rows[4][1], 100)),
        (4, "ONE\n"),
        (None, rows[7][1]),
    ]
    template = f"{generate_text(rng, 50)} {{}} {generate_text(rng, 50)}"
    rows += [
        (0, " ".join(words)),
        (2, " ".join(words[26:])),
        (5, template.format("this that")),
    ]
    duplicates += [(6, template.format("that this"))]
    documents = table(spark, rows + duplicates)
    assert_same_rows(
        select_components(jaccard_join(documents)),
        brute_force.jaccard_components(rows + duplicates),
    )
    assert_same_rows(drop_near_duplicates(documents), table(spark, dict.fromkeys(rows)))


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    rng, pair_counts = Random(5), []
    original = generate_text(rng, 150)
    rows = [(n, apply_random_edits(rng, original, n % 9)) for n in range(400)]
    original_verify = jaccard._verify

    def verify_spy(pairs, *args):
        pair_counts.append(
            len({frozenset(pair) for pair in pairs.filter("node != other").collect()})
        )
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    assert_same_rows(
        select_components(jaccard_join(table(spark, rows))),
        brute_force.jaccard_components(rows),
    )
    assert sum(pair_counts) < 0.04 * comb(len(rows), 2)


def test_every_link_mode_lists_edges_between_classes_and_counts_edges_per_row(
    spark, as_if_large, small_batches
):
    rng = Random(6)
    original = generate_text(rng, 150)
    texts = [text for _, text in generate_near_duplicates(rng, 60)] + [
        apply_random_edits(rng, original, n % 7) for n in range(90)
    ]
    rows = list(enumerate(texts)) + edge_case_rows(2000)
    result = jaccard_join(table(spark, rows), every_link=True)
    all_edges = list(brute_force.jaccard_edges(rows))
    duplicates = {
        right for _, right, intersection, union in all_edges if intersection == union
    }
    actual_edges = [
        (*sorted(nodes), intersection, union)
        for *nodes, intersection, union in result.links.collect()
    ]
    assert_same_rows(
        actual_edges, [edge for edge in all_edges if duplicates.isdisjoint(edge[:2])]
    )
    degrees = Counter(node for edge in all_edges for node in edge[:2])
    component_rows = brute_force.jaccard_components(rows)
    members = result.members.select("doc_id", "n_shingles", "component_id", "n_links")
    assert_same_rows(
        members,
        [(*row, degrees[position]) for position, row in enumerate(component_rows)],
    )
    assert len(actual_edges) > len(rows) and len(duplicates) > 20


@pytest.mark.parametrize("every_link", [False, True])
def test_empty_table(spark, small_batches, every_link):
    assert [
        df.collect() for df in jaccard_join(table(spark, []), every_link=every_link)
    ] == [[], []]


def test_sample_report_matches_brute_force(spark, small_dir, sample_documents):
    report = near_duplicate_groups(spark, small_dir)
    assert_same_rows(
        report.drop("class_id"), brute_force.jaccard_components(sample_documents)
    )
    assert_meets_specification(near_duplicate_groups, report, small_dir)

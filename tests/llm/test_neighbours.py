"""Tests for nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from tallyhouse.llm.kmeans_tree import KMeansTree
from tallyhouse.llm.neighbours import VectorIndex, find_nearest_neighbours
from tallyhouse.llm.queries import embedding_neighbours
from tests.llm import brute_force
from tests.llm.corpora import read_sample_rows, table
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def generate_clustered_points(n_points):
    rng = np.random.default_rng(1)
    return rng.normal(0, 4, (40, 8))[rng.integers(40, size=n_points)] + rng.normal(
        0, 1, (n_points, 8)
    )


def recall(actual, expected):
    expected = {(query_id, vec_id, score) for query_id, _, vec_id, score in expected}
    return len(
        expected & {(row.query_id, row.vec_id, row.score) for row in actual}
    ) / len(expected)


def test_traversal_starts_at_assigned_leaf_and_visits_each_leaf_once():
    points = generate_clustered_points(2000)
    tree = KMeansTree.fit(points, branching=4, leaf_size=20)
    leaves = tree.leaves_of(points)
    assert np.bincount(leaves).max() <= 20
    for point, leaf in zip(points[:50], leaves):
        visit_order = list(tree.best_bins(point))
        assert visit_order[0] == leaf and sorted(visit_order) == sorted(set(leaves))


def test_calibrated_probe_count_generalizes_to_held_out_queries_and_prunes_most_leaves(
    spark,
):
    rows = list(enumerate(generate_clustered_points(6000).tolist()))
    vectors = table(spark, rows, VECTORS_SCHEMA)
    index = VectorIndex.build(vectors, sample_size=3000)
    calibration = index.calibrate(vectors.filter("vec_id >= 100"), 10, 0.95)
    actual = index.search(
        vectors.filter("vec_id < 100"), 10, calibration.visits
    ).collect()
    assert index.rows.count() == 6000 and calibration.recall >= 0.95
    assert recall(actual, brute_force.nearest(rows, range(100), 10)) >= 0.9
    assert calibration.visits < np.count_nonzero(index.layout.leaf_sizes) / 10


def test_duplicate_vectors_spanning_blocks_break_ties_by_lowest_id(
    spark, small_batches
):
    points = generate_clustered_points(1500) + 1e6
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors = table(spark, rows, VECTORS_SCHEMA)
    actual = VectorIndex.build(vectors).search(
        vectors.filter("vec_id % 25 = 0"), 10, visits=None
    )
    assert_same_rows(actual, brute_force.nearest(rows, range(0, 1500, 25), 10))


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 1.0]),
        (2, [0.0, -1.0]),
        (3, [1.0, 0.0]),
        (4, [3e38, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors = table(
        spark,
        [
            *valid_rows,
            valid_rows[1],
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 5),
        ],
        VECTORS_SCHEMA,
    )
    assert_same_rows(
        find_nearest_neighbours(vectors, vectors),
        brute_force.nearest(valid_rows, range(5), 10),
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_row_table_has_no_neighbours(spark, rows):
    vectors = table(spark, rows, VECTORS_SCHEMA)
    assert find_nearest_neighbours(vectors, vectors).collect() == []


def test_sample_report_has_expected_schema_and_recall(spark, large_dir):
    rows = read_sample_rows(large_dir, "embeddings", "vec_id", "embedding")
    expected = list(
        brute_force.nearest(
            rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0], 10
        )
    )
    report = embedding_neighbours(spark, large_dir)
    actual = report.collect()
    assert report.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95

"""Tests for the generic operators: correctness against brute-force references and handling of skewed keys."""

from collections import Counter, defaultdict
from datetime import date
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import joins
from tallyhouse.operators.as_of import Timeline
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.hierarchy import (
    _build_initial_state,
    _follow_pointers,
    roll_up_hierarchy,
)
from tallyhouse.operators.joins import (
    fan_out_join,
    lookup_join,
    normalized_join,
    skew_join,
    with_group_totals,
)
from tallyhouse.operators.quantiles import quantile_buckets
from tallyhouse.operators.ranking import greatest_per_key, top_k
from tallyhouse.operators.running import with_running_total
from tallyhouse.operators.series import (
    fill_months,
    trailing_months_window,
    pair_months,
    get_reported_months,
)
from tallyhouse.operators.skew import (
    cluster_by_key,
    find_hot_keys,
    range_partition_and_sort,
    stable_tiebreaker,
)
from tallyhouse.periods import month_number
from tallyhouse.session import BROADCAST_MAX_BYTES, HOT_KEY_MIN_ROWS
from tallyhouse.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    largest_task_share,
    get_physical_plan,
    override_spark_conf,
)


@pytest.fixture
def skewed(spark):
    """Return 90,000 rows, one third with key 0 and one sixth with a null key."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 5000 END AS key", "id"
    )


def test_find_hot_keys_returns_keys_too_large_for_one_task(spark, skewed):
    assert find_hot_keys(skewed, "key") == {0: 2}
    assert find_hot_keys(skewed.union(skewed), "key") == {0: 4, None: 2}
    assert find_hot_keys(skewed, "id") == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_unsalted_join(spark, as_if_large, how):
    rng = Random(1)
    keys = [1, 1, 1, 1, 2, 3, None, None]
    left_df = spark.createDataFrame(
        [(rng.choice(keys), rng.randrange(2)) for _ in range(200)], "key int, a int"
    )
    right_df = spark.createDataFrame(
        [(1, 10), (1, 11), (2, 20), (4, 40), (None, 0)], "key int, b int"
    )
    assert_same_rows(
        skew_join(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )
    null_safe_df = left_df.join(
        right_df, left_df.key.eqNullSafe(right_df.key), how
    ).drop(right_df.key)
    assert_same_rows(
        skew_join(left_df, right_df, ["key"], how, match_nulls=True), null_safe_df
    )


def test_skew_join_rejects_unsupported_join_type(skewed):
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, skewed, ["key"], "full")


def test_skew_join_distributes_hot_key_across_tasks(skewed, as_if_large, uncoalesced):
    counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(counts_df, "key", "left")) > 0.33
    assert largest_task_share(skew_join(skewed, counts_df, ["key"])) < 0.25


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [(10_000, False), (1_000_000, True)]
)
def test_group_totals_match_window_aggregate_without_skew(
    spark, skewed, as_if_large, uncoalesced, limit, is_broadcast
):
    with override_spark_conf(spark, {BROADCAST_MAX_BYTES: limit}):
        totals_df = with_group_totals(skewed, "key", total=F.sum("id"))
    assert ("Broadcast" in get_physical_plan(totals_df)) == is_broadcast
    windowed_df = skewed.withColumn(
        "total", F.sum("id").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        *(df.groupBy("key", "total").count() for df in (totals_df, windowed_df))
    )
    assert largest_task_share(totals_df) < 0.25


@pytest.mark.parametrize(
    "spread",
    [
        pytest.param(
            lambda df: skew_join(df, df.groupBy("key").count(), ["key"]), id="join"
        ),
        pytest.param(
            lambda df: with_running_total(df, "key", ["day"], "value", "total"),
            id="running total",
        ),
        pytest.param(lambda df: cluster_by_key(df, "day", "key", "value"), id="layout"),
    ],
)
def test_duplicates_from_single_input_partition_are_distributed(
    spark, tmp_path, as_if_large, uncoalesced, spread
):
    spark.range(80_000, numPartitions=1).selectExpr(
        "1 AS key", "2 AS day", "3 AS value"
    ).write.parquet(f"{tmp_path}/t")
    result = spread(
        spark.read.parquet(f"{tmp_path}/t")
        .filter("value > 0")
        .withColumn("value", F.col("value") * 2)
    )
    assert (
        result.columns[:3] == ["key", "day", "value"]
        and "_metadata" not in result.columns
    )
    assert largest_task_share(result) < 0.3


def test_skew_join_supports_non_parquet_sources(spark, tmp_path, as_if_large):
    spark.range(10).selectExpr("'hot' AS key").write.json(f"{tmp_path}/t")
    df = spark.read.json(f"{tmp_path}/t")
    assert_same_rows(
        skew_join(df, df.groupBy("key").count(), ["key"]), [("hot", 10)] * 10
    )


def test_stable_tiebreaker_falls_back_to_partition_id_after_distinct(spark, tmp_path):
    spark.range(10).write.parquet(f"{tmp_path}/t")
    df = spark.read.parquet(f"{tmp_path}/t").distinct()
    assert df.filter(stable_tiebreaker(df) != F.spark_partition_id()).isEmpty()


def test_fan_out_join_balances_tasks_by_output_size(spark, as_if_large):
    # Key 0 has few rows on either side but produces about 90% of the output.
    df = spark.range(20_000, numPartitions=4).selectExpr(
        "if(id < 400, 0, id) AS key", "id"
    )
    joined_df = fan_out_join(df, df.withColumnRenamed("id", "other_id"), "key")
    assert joined_df.count() == 400 * 400 + 19_600
    assert largest_task_share(joined_df) < 0.3


def test_fan_out_join_replication_scales_with_output_size_not_shuffle_partitions(
    spark, monkeypatch
):
    df = spark.range(200).selectExpr("1 AS key", "id")
    monkeypatch.setattr(
        joins, "_join", lambda salted_df, replicated_df, *_: replicated_df
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": 200}):
        # An output of 40,000 rows needs two salt buckets of 20,000 rows each.
        assert (
            fan_out_join(df, df.withColumnRenamed("id", "other_id"), "key").count()
            == 2 * 200
        )


def test_fan_out_join_distributes_unmatched_hot_keys(skewed, as_if_large):
    joined_df = fan_out_join(skewed, skewed.filter("key = 7").select("key"), "key")
    assert largest_task_share(joined_df) < 0.25


def test_lookup_join_broadcasts_only_within_size_limit(spark, skewed, as_if_large):
    lookup_df = spark.range(100).selectExpr("id AS key", "repeat('x', 100) AS label")
    plans = {}
    for limit in (5_000, 50_000):
        with override_spark_conf(spark, {BROADCAST_MAX_BYTES: limit}):
            plans[limit] = get_physical_plan(lookup_join(skewed, lookup_df, ["key"]))
    assert "Broadcast" in plans[50_000] and "Broadcast" not in plans[5_000]


def test_normalized_join_matches_nulls_and_supports_custom_placeholder_and_separator(
    spark,
):
    df = spark.createDataFrame(
        [(" A ", None), ("a|b", "c"), ("x", "default_value")], "p string, q string"
    )
    lookup_df = spark.createDataFrame(
        [("a", None, 1), ("a", "b|c", 2), ("X", None, 3)], "p string, q string, id int"
    )
    default_df = normalized_join(df, lookup_df, ["p", "q"]).select("join_key", "id")
    custom_df = normalized_join(
        df, lookup_df, ["p", "q"], null_stand_in="∅", separator="¦"
    ).select("join_key", "id")
    assert_same_rows(
        default_df, [("a|default_value", 1), ("a|b|c", 2), ("x|default_value", 3)]
    )
    assert_same_rows(
        custom_df, [("a¦∅", 1), ("a|b¦c", None), ("x¦default_value", None)]
    )


def test_partitioned_running_total_matches_sequential_sum(spark, as_if_large):
    rng = Random(2)
    keys = ["hot"] * 20 + [None] * 10 + [f"cold {i}" for i in range(30)]
    days = [rng.randrange(30) for _ in range(900)]
    # Rows with the same key and day are exact duplicates, and the earliest days have null values.
    rows = [
        (rng.choice(keys), day, None if day < 12 or day % 7 == 0 else day - 20)
        for day in days
    ]
    expected = []
    for key in set(keys):
        key_rows = sorted(
            (row for row in rows if row[0] == key), key=lambda row: row[1]
        )
        totals = accumulate(
            (value for *_, value in key_rows),
            lambda acc, x: acc if x is None else (acc or 0) + x,
        )
        expected += [(*row, total) for row, total in zip(key_rows, totals)]
    df = spark.createDataFrame(rows, "key string, day int, value long")
    assert_same_rows(with_running_total(df, "key", ["day"], "value", "total"), expected)


def test_running_total_splits_hot_key_with_identical_rows(spark, uncoalesced):
    duplicates_df = spark.range(80_000, numPartitions=8).selectExpr(
        "'hot' AS key", "0 AS day", "1L AS value"
    )
    totals_df = with_running_total(duplicates_df, "key", ["day"], "value", "total")
    assert totals_df.agg(F.count_distinct("total"), F.max("total")).first() == (
        80_000,
        80_000,
    )
    assert largest_task_share(totals_df) < 0.3


def test_range_partitioning_sorts_rows_and_splits_duplicates(skewed, uncoalesced):
    sorted_df = range_partition_and_sort(
        skewed.filter("key IS NOT NULL").select("key"), ["key"]
    )
    keys = [key for (key,) in sorted_df.collect()]
    assert keys == sorted(keys) and len(keys) == 75_000
    assert largest_task_share(sorted_df) < 0.25


def test_cluster_by_key_splits_only_hot_keys_and_balances_tasks(skewed):
    # One of the three table partitions holds 80% of the rows.
    df = skewed.filter("key IS NOT NULL").withColumn(
        "part", F.expr("least(id div 7 % 10, 2)")
    )
    clustered_df = cluster_by_key(df, "part", "key", "id")
    assignments = clustered_df.select(
        "part", "key", F.spark_partition_id().alias("task")
    ).collect()
    task_counts = Counter((row.part, row.key) for row in set(assignments))
    assert len(assignments) == 75_000 and {
        key for (_, key), count in task_counts.items() if count > 1
    } == {0}
    assert len({(row.part, row.task) for row in assignments}) <= 8 + 2
    assert largest_task_share(clustered_df) < 0.15


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_matches_full_sort(spark, k):
    df = spark.range(6000, numPartitions=4).selectExpr(
        "nullif(id % 3, 2) AS team", "id * 7919 % 6007 AS score"
    )
    scores_by_team = defaultdict(list)
    for team, score in df.collect():
        scores_by_team[team].append(score)
    expected = [
        (team, score, rank)
        for team, scores in scores_by_team.items()
        for rank, score in enumerate(sorted(scores, reverse=True)[:k], start=1)
    ]
    assert_same_rows(top_k(df, ["team"], [F.desc("score")], k, "place"), expected)


def test_greatest_per_key_preserves_nulls_in_selected_row(spark):
    df = spark.createDataFrame(
        [("old", 1, 1), (None, 1, 2), ("only", None, 1)],
        "value string, key int, at int",
    )
    assert_same_rows(
        greatest_per_key(df, ["key"], ["at"]), [(None, 1, 2), ("only", None, 1)]
    )


def test_quantile_buckets_are_exact_and_keep_ties_together(spark, as_if_large):
    rng = Random(3)
    rows = [
        (rng.choice([0, 0, None, rng.randrange(-50, 500)]), rng.randrange(3))
        for _ in range(400)
    ]
    df = spark.createDataFrame(rows, "a long, b long")

    def compute_bucket(column_index, value):
        values = [row[column_index] for row in rows if row[column_index] is not None]
        return (
            None
            if value is None
            else 1 + 10 * sum(other < value for other in values) // len(values)
        )

    expected = [(a, b, compute_bucket(0, a), compute_bucket(1, b)) for a, b in rows]
    assert_same_rows(
        df.select("a", "b", *quantile_buckets(df, ["a", "b"], 10).values()), expected
    )


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_timeline_attaches_latest_version_as_of_lookup_time(spark, limit):
    rng = Random(4)
    versions = {(rng.choice("ab"), rng.randrange(20, 80)): i for i in range(25)}
    lookups = [
        (key, as_of) for key in ["a", "b", "unknown", None] for as_of in range(120)
    ]

    def get_version_as_of(key, as_of):
        candidates = [
            version for version in versions if version[0] == key and version[1] <= as_of
        ]
        return versions[max(candidates)] if candidates else None

    history_df = spark.createDataFrame(
        [(*key, n) for key, n in versions.items()], "key string, valid_from int, n int"
    )
    with override_spark_conf(spark, {BROADCAST_MAX_BYTES: limit}):
        timeline = Timeline(
            history_df, "key", lambda time_col: F.floor(time_col / 10).cast("int")
        )
    joined_df = timeline.attach(
        spark.createDataFrame(lookups, "key string, at int"), F.col("key"), F.col("at")
    )
    assert_same_rows(
        joined_df,
        [(key, as_of, get_version_as_of(key, as_of)) for key, as_of in lookups],
    )


@pytest.mark.parametrize("hub_degree", [100, 20_000])
def test_connected_components_match_set_union_reference(spark, hub_degree):
    rng = Random(5)
    chain_edges = [(node, node + 1) for node in range(700)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = chain_edges + star_edges + random_edges + chain_edges[:5] + [(5000, 5000)]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    with override_spark_conf(spark, {HOT_KEY_MIN_ROWS: hub_degree}):
        components_df = connected_components(
            spark.createDataFrame(edges, "a long, b long")
        )
    members = components_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert all(component in nodes for component, nodes in members)
    expected = sorted(
        sorted(nodes) for nodes in set(component_by_node.values()) if len(nodes) > 1
    )
    assert sorted(sorted(nodes) for _, nodes in members) == expected


@pytest.mark.parametrize("hot_rows", [20, 20_000], ids=["salted", "plain"])
def test_hierarchy_rollup_matches_iterative_traversal(spark, hot_rows):
    rng = Random(6)
    parents = {0: None, **{node: node - 1 for node in range(1, 130)}}
    parents |= {
        node: rng.choice([0, 0, rng.randrange(130)]) for node in range(130, 300)
    }
    parents |= {
        300: 300,
        301: 9999,
        302: 301,
        310: 311,
        311: 312,
        312: 310,
        313: 312,
        314: 313,
    }
    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        if parents[path[-1]] not in path[:-1]:
            paths[node] = path
    sizes = Counter(ancestor for path in paths.values() for ancestor in path)
    expected = [
        (
            node,
            node,
            path[-1],
            len(path) - 1,
            sizes[node],
            sum(n for n, lineage in paths.items() if node in lineage),
        )
        for node, path in paths.items()
    ] + [(node, node, None, None, None, None) for node in parents.keys() - paths.keys()]
    nodes = spark.createDataFrame(
        list(parents.items()), "node long, parent long"
    ).withColumn("value", F.col("node"))
    with override_spark_conf(spark, {HOT_KEY_MIN_ROWS: hot_rows}):
        assert_same_rows(
            roll_up_hierarchy(nodes).withColumn("total", F.col("total").cast("long")),
            expected,
        )


def test_hierarchy_distributes_hot_parent_without_aqe_skew_join(
    spark, as_if_large, uncoalesced
):
    nodes = spark.range(90_000, numPartitions=8).selectExpr(
        "id node", "if(id % 3 = 0, 1, id div 2) parent", "1 value"
    )
    with override_spark_conf(
        spark,
        {
            "spark.sql.shuffle.partitions": 16,
            "spark.sql.adaptive.skewJoin.enabled": False,
        },
    ):
        state = materialize(_build_initial_state(nodes))
        unsalted, salted = (
            materialize(_follow_pointers(state, state, has_hot_keys))
            for has_hot_keys in (False, True)
        )
    assert salted.count() == 90_000 and largest_task_share(unsalted) > 0.33
    assert max(largest_task_share(state), largest_task_share(salted)) < 0.2


def test_monthly_series_count_calendar_months_rather_than_rows(spark):
    january = month_number("2024-01-31")
    monthly_df = spark.createDataFrame(
        [("a", january, 1), ("a", january + 2, 4)], "key string, month int, value int"
    )

    def select_with_month_offset(df, *columns):
        return df.select(F.col("month") - january, *columns)

    filled_df = fill_months(monthly_df, "key", through=date(2024, 4, 30))
    expected_filled = [(0, True, 1), (1, False, None), (2, True, 4), (3, False, None)]
    assert_same_rows(
        select_with_month_offset(filled_df, "is_reported", "value"), expected_filled
    )
    adjacent_df = select_with_month_offset(
        get_reported_months(monthly_df.union(monthly_df), "key"), "before", "after"
    )
    assert_same_rows(adjacent_df, [(0, None, january + 2), (2, january, None)])
    lagged_columns = [
        F.sum("value").over(trailing_months_window(["key"], "month", lag, lag))
        for lag in (1, 2)
    ]
    assert_same_rows(
        select_with_month_offset(monthly_df, *lagged_columns),
        [(0, None, None), (2, None, 1)],
    )
    paired_df = pair_months(monthly_df, 2, "2024-01-31", "2024-04-30")
    assert_same_rows(
        select_with_month_offset(paired_df, "is_later", "value"),
        [(0, False, 1), (0, True, 4)],
    )

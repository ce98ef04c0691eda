"""Tests that dictionary encoding of label columns reduces shuffle size and is lossless."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import codebook
from tallyhouse.operators.skew import cluster_by_key
from tests.support import assert_same_rows, collect_plan_metric


def create_range_df(spark, num_rows, *columns):
    return spark.range(num_rows).selectExpr(
        "id % 2 AS part", "nullif(id % 50, 0) AS key", "id", *columns
    )


def test_encoding_repeated_labels_reduces_shuffle_size(spark):
    df = create_range_df(spark, 2000, "repeat(string(id % 7), 100) AS name")
    unencoded_df, encoded_df = (
        cluster_by_key(df, "part", "key", "id", label_columns)
        for label_columns in ([], ["name"])
    )
    assert (
        sum(collect_plan_metric(encoded_df, "Exchange", "dataSize"))
        < sum(collect_plan_metric(unencoded_df, "Exchange", "dataSize")) / 2
    )
    assert encoded_df.collect() == unencoded_df.collect()


@pytest.mark.parametrize("entries", [0, 3, 100])
def test_edge_case_and_duplicate_rows_round_trip_for_any_codebook_size(
    spark, monkeypatch, entries
):
    monkeypatch.setattr(codebook, "_MAX_ENTRIES", entries)
    # The two invalid UTF-8 names are synthetic test values.
    names_expr = "array(NULL, '', ' ', 'a', 'A', 'a ', 'É', string(X'C9'), string(X'C8'), repeat('long', 500))"
    base_df = create_range_df(
        spark,
        300,
        f"{names_expr}[id % 10] AS name",
        "nullif(id % 3, 0) AS kind",
        "id AS `no. of row`",
    )
    input_df = base_df.union(base_df).withMetadata("name", {"comment": "as delivered"})
    clustered_df = cluster_by_key(input_df, "part", "key", "id", ["name", "kind"])
    assert clustered_df.schema == input_df.schema
    assert_same_rows(
        *(df.withColumn("name", F.hex("name")) for df in (clustered_df, input_df))
    )


def test_preserves_distinct_values_that_compare_equal(spark):
    df = create_range_df(
        spark,
        4,
        "double(if(id < 3, '0', '-0')) AS zero",
        "collate(if(id < 3, 'a', 'A'), 'UTF8_LCASE') a",
    )
    clustered_df = cluster_by_key(df, "part", "key", "id", ["zero", "a"])
    assert sorted(map(repr, clustered_df.collect())) == sorted(map(repr, df.collect()))


@pytest.mark.parametrize(
    ("name", "entries"), [("string(id)", 4096), ("repeat(string(id % 3), 2000)", 0)]
)
def test_codebook_size_is_bounded_for_high_cardinality_or_long_labels(
    spark, name, entries
):
    df = create_range_df(spark, 6000, f"{name} AS name")
    clustered_df = cluster_by_key(df, "part", "key", "id", ["name"])
    assert (
        sum(collect_plan_metric(clustered_df, "BroadcastExchange", "numOutputRows"))
        == entries
    )
    assert_same_rows(clustered_df, df)

"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from tallyhouse.session import BROADCAST_MAX_BYTES, HOT_KEY_MIN_ROWS, build_session
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import override_spark_conf


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallyhouse-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_tables(awkward, tmp_path_factory.mktemp("awkward"), files=3)


@pytest.fixture(scope="session")
def empty_dir(awkward, tmp_path_factory):
    return write_tables(
        {name: table.slice(0, 0) for name, table in awkward.items()},
        tmp_path_factory.mktemp("empty"),
    )


@pytest.fixture
def as_if_large(spark):
    """Force the large-table code paths on small tables: split hot keys and disable broadcast joins."""
    with override_spark_conf(
        spark,
        {
            HOT_KEY_MIN_ROWS: 0,
            BROADCAST_MAX_BYTES: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


@pytest.fixture
def uncoalesced(spark):
    """Disable shuffle partition coalescing, so that row counts per task reveal data skew."""
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield

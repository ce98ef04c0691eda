"""Shared fixtures for the corpus tests."""

import pytest

from tests.llm.corpora import read_sample_rows
from tests.support import override_spark_conf


@pytest.fixture(scope="session")
def sample_documents(small_dir):
    return read_sample_rows(small_dir, "documents", "doc_id", "text")


@pytest.fixture
def small_batches(spark):
    """Use small Arrow batches so that groups span batch boundaries."""
    with override_spark_conf(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
            "spark.sql.shuffle.partitions": 3,
        },
    ):
        yield

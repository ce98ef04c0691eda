"""Tests that each job's output matches its reference SQL."""

import re

import pytest

from tallyhouse.catalog import JOBS, get_reference_sql
from tests.support import assert_meets_specification, plans_run, override_spark_conf

parametrize_specified_jobs = pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in JOBS.items()
        if get_reference_sql(job)
    ],
)


@parametrize_specified_jobs
def test_matches_reference_sql_on_sample_tables(spark, small_dir, job):
    with plans_run(spark) as plans:
        assert_meets_specification(job, job(spark, small_dir), small_dir)
    assert any("FileScan" in plan for plan in plans)
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InPandas|InArrow", "".join(plans)
    )


@parametrize_specified_jobs
def test_matches_reference_sql_on_edge_case_tables(
    spark, awkward_dir, as_if_large, job
):
    with override_spark_conf(
        spark, {"spark.sql.session.timeZone": "America/Vancouver"}
    ):
        result = job(spark, awkward_dir)
        assert_meets_specification(job, result, awkward_dir)


@parametrize_specified_jobs
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, job):
    assert_meets_specification(job, job(spark, empty_dir), empty_dir)

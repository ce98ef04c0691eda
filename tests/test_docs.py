"""Tests that the documentation stays in sync with the job catalog."""

import re
from pathlib import Path

from tallyhouse.catalog import JOBS, get_reference_sql
from tests.support import connect_duckdb

ROOT = Path(__file__).resolve().parents[1]


def test_readme_lists_every_job():
    assert re.findall(
        r"^- `(\w+)`: ", (ROOT / "README.md").read_text("utf-8"), re.MULTILINE
    ) == list(JOBS)


def test_documented_columns_match_reference_sql_for_every_job(empty_dir):
    pattern = re.compile(
        r"^### (\w+)$.*?^- Columns: (.*?)\n(?! )", re.MULTILINE | re.DOTALL
    )
    documented_columns = dict(
        pattern.findall((ROOT / "docs" / "outputs.md").read_text("utf-8"))
    )
    assert list(documented_columns) == list(JOBS)
    with connect_duckdb(empty_dir) as connection:
        for name, job in JOBS.items():
            if sql := get_reference_sql(job):
                assert (
                    re.findall("`(.+?)`", documented_columns[name])
                    == connection.sql(sql).columns
                ), name

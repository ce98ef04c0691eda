"""Helpers shared by the tests: running SQL specifications, comparing results and reading plans."""

from __future__ import annotations

import io
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.catalog import Job, get_reference_sql
from tallyhouse.session import changed_settings

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view of each table in the folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/**/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def assert_meets_specification(
    job: Job, result: DataFrame, data_dir: str | Path
) -> None:
    """The result has the columns, types and rows of the job's SQL over the tables in the folder."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_reference_sql(job))
        types = [
            _SPARK_TYPES.get(str(kind), str(kind).lower()) for kind in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types))
        assert_same_rows(result, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Both hold the same rows equally often, in any order. Doubles may differ in their last digits."""
    actual = _normalize_and_sort_rows(actual)
    expected = _normalize_and_sort_rows(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_same_value, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(expected)


def _normalize_and_sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows

    def plain(value: object) -> object:
        return f"{value.timestamp():.6f}" if isinstance(value, datetime) else value

    def order(row: tuple) -> tuple:
        exact = repr([None if isinstance(value, float) else (value,) for value in row])
        return exact, [round(value, 5) for value in row if isinstance(value, float)]

    return sorted((tuple(map(plain, row)) for row in rows), key=order)


def _same_value(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-8)
    return found == wanted


def create_dataframe(
    spark: SparkSession, columns: str, rows: Iterable[Mapping], **shared: object
) -> DataFrame:
    """Rows given by their notable values; the other columns take the ``shared`` value or null."""
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(
        [tuple({**shared, **row}.get(name) for name in schema.names) for row in rows],
        schema,
    )


def collect_by_key(result: DataFrame, *keys: str) -> dict:
    """The rows by the value of their key, which must be unique."""
    rows = result.collect()
    found = {
        (row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)): row
        for row in rows
    }
    assert len(found) == len(rows)
    return found


def get_physical_plan(result: DataFrame) -> str:
    """The plan as text: the final adaptive one if the result has been collected."""
    with redirect_stdout(io.StringIO()) as text:
        result.explain()
    return text.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """The plans of all batch frames that a block writes, checkpoints or collects, including those of stream batches."""
    plans: list[str] = []
    frame_type = type(spark.range(0))

    def noting(action):
        def noted(rows, *args, **kwargs):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            return action(rows, *args, **kwargs)

        return noted

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(frame_type, "write", property(noting(frame_type.write.fget)))
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(frame_type, name, noting(getattr(frame_type, name)))
        yield plans


def collect_plan_metric(result: DataFrame, operator: str, metric: str) -> list[int]:
    """Run the result, and return a metric of each operator of that name, from the last operator to the first."""

    def below(node):
        if node.nodeName() == operator:
            yield node.metrics().apply(metric).value()
        if node.nodeName().endswith("QueryStage"):
            yield from below(node.plan())
        for place in range(node.children().size()):
            yield from below(node.children().apply(place))

    result.collect()
    return list(below(result._jdf.queryExecution().executedPlan().executedPlan()))


def largest_task_share(result: DataFrame) -> float:
    """The share of the rows that the fullest task of the last stage produces."""
    tasks = Counter(
        task for task, *_ in result.select(F.spark_partition_id(), "*").collect()
    )
    return max(tasks.values()) / tasks.total()


def list_data_files(folder: Path) -> set[Path]:
    """The Parquet files that readers see under a folder. Spark names each anew, so a rewrite shows."""
    found = (path.relative_to(folder) for path in folder.rglob("*.parquet"))
    return {
        folder / path
        for path in found
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }


def count_parquet_rows(files: Iterable[Path]) -> int:
    """The number of rows in some Parquet files."""
    return sum(pq.read_metadata(path).num_rows for path in files)


class Stopped(Exception):
    """Stands for a run that is cut off."""


@contextmanager
def stopping(
    owner: object,
    name: str,
    *,
    after: int = 0,
    once_done: bool = False,
    seen_as: type[Exception] = Stopped,
) -> Iterator[None]:
    """Cut the block off at a function, after that many calls of it: on entry or, with ``once_done``, on exit."""
    original, calls = getattr(owner, name), count()

    def stand_in(*args, **kwargs):
        if next(calls) < after:
            return original(*args, **kwargs)
        if once_done:
            original(*args, **kwargs)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch, pytest.raises(seen_as) as caught:
        patch.setattr(owner, name, stand_in)
        yield
    assert Stopped.__name__ in caught.exconly()


def override_spark_conf(
    spark: SparkSession, values: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Change session settings, given as any values, for the length of a block."""
    return changed_settings(spark, {name: str(value) for name, value in values.items()})

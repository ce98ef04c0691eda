"""Command-line interface: ``tallyhouse JOB --data DIR [options]``, with one option per job parameter."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from datetime import date
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import JOBS, Job
from tallyhouse.operators.differences import TOLERANCE, compare_columns
from tallyhouse.periods import as_date
from tallyhouse.session import build_session
from tallyhouse.sources.schemas import SchemaError
from tallyhouse.sources.sinks import overwrite_table
from tallyhouse.sources.tables import register_tables


def sql(spark: SparkSession, data_dir: str, *, statement: str) -> DataFrame:
    """Run a Spark SQL statement over the source tables, each available under its name."""
    register_tables(spark, data_dir)
    return spark.sql(statement)


def compare(
    spark: SparkSession,
    table: str,
    *,
    baseline: str,
    keys: Sequence[str],
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compare the Parquet table at --data with an earlier version of it, column by column."""
    return compare_columns(
        spark.read.parquet(baseline), spark.read.parquet(table), keys, tolerance
    )


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per job, generated from the job's docstring and signature."""
    parser = ArgumentParser(
        prog="tallyhouse", description="Month-end customer metrics, as Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*JOBS.values(), sql, compare):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data",
            required=True,
            metavar="DIR",
            help="the tables' folder, or catalog:DATABASE",
        )
        subparser.add_argument(
            "--output",
            metavar="DIR",
            help="where to write; without it, nothing is kept",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--master",
            metavar="URL",
            help="the Spark master, unless spark-submit names it",
        )
        _add_parameters(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, optionally write its result, and print the first rows."""
    options = vars(build_parser().parse_args(argv))
    job, data_dir, output, show, master = (
        options.pop(name) for name in ("job", "data", "output", "show", "master")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(f"tallyhouse {job.__name__}", master)
    job_writes_output = "output" in inspect.signature(job).parameters
    if job_writes_output:
        options["output"] = output
    try:
        result_df = job(spark, data_dir, **options)
    except SchemaError as error:
        raise SystemExit(f"{job.__name__} cannot use its input: {error}") from error
    if output and not job_writes_output:
        result_df = overwrite_table(result_df, output)
    if show:
        result_df.show(show, truncate=40)


def _add_parameters(subparser: ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY or name == "output":
            continue
        hint = hints[name]
        if hint is bool:
            kwargs = {"action": "store_true"}
        elif get_origin(hint) is Sequence:
            kwargs = {"nargs": "+"}
        elif date in get_args(hint):
            kwargs = {"type": as_date, "metavar": "yyyy-MM-dd"}
        else:
            kwargs = {"type": hint if hint in (int, float) else str}
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        else:
            kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        subparser.add_argument("--" + name.replace("_", "-"), **kwargs)

"""Tests that jobs read catalog tables the same way as tables in a data directory."""

import pytest

from tallyhouse.cli import sql
from tallyhouse.sources.schemas import SchemaError
from tallyhouse.sources.tables import read_with_declared_schema

TABLES = (
    "account_corrections",
    "account_feed",
    "account_universe",
    "borrower_balances",
)


@pytest.fixture(scope="module")
def database(spark, awkward_dir):
    spark.sql("CREATE DATABASE bank")
    for name in TABLES:
        spark.catalog.createTable(
            f"bank.{name}", f"{awkward_dir}/{name}.parquet", "parquet"
        )
    return "catalog:bank"


def test_sql_queries_existing_catalog_tables(spark, database, awkward):
    assert (
        sql(spark, database, statement="SELECT * FROM account_feed").count()
        == awkward["account_feed"].num_rows
    )


def test_rejects_table_with_schema_mismatch(spark, database):
    spark.sql("CREATE TABLE bank.postings (posting_id string) USING parquet")
    with pytest.raises(SchemaError, match="posting_id:string"):
        read_with_declared_schema(spark, database, "postings")

"""Source table names, declared schemas and schema validation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DateType, NumericType, StringType, StructType

SOURCE_TABLES = (
    "account_corrections",
    "account_feed",
    "account_loads",
    "account_universe",
    "borrower_balances",
    "credit_defaults",
    "fx_rates",
    "legal_entities",
    "op_acct_txn",
    "op_acct_txn_archive",
    "postings",
    "product_map",
    "term_loans",
)

# Schemas of the continuously ingested tables, limited to the columns that jobs read from the incoming files.
DECLARED_SCHEMAS = {
    "account_corrections": (
        "correction_id bigint, issued_ts timestamp, change_cd string, acct_id bigint, rpt_prd_end_dt date, "
        "uen string, lvl1_prod_dsc string, ccy string, balance double"
    ),
    "account_feed": "line_id bigint, file_nm string, received_ts timestamp, raw_line string",
    "account_universe": (
        "rpt_prd_end_dt date, uen string, prod_nm string, lvl1_prod_dsc string, balance double, exg_rate_val double"
    ),
    "postings": (
        "posting_id bigint, uen string, acct_id bigint, posted_ts timestamp, value_dt string, txn_tp string, "
        "amount double"
    ),
}

TEXT = "text"
NUMBER = "a number"
DATE_OR_TEXT = "a date or date text"

_ACCEPTED_TYPES = {
    TEXT: StringType,
    NUMBER: NumericType,
    DATE_OR_TEXT: (DateType, StringType),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def find_schema_errors(df: DataFrame, required_columns: Mapping[str, str]) -> list[str]:
    """Return an error message for each required column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for column, expected_type in required_columns.items():
        if column not in actual_types:
            errors.append(f"{column} is missing")
        elif not isinstance(actual_types[column], _ACCEPTED_TYPES[expected_type]):
            errors.append(
                f"{column} is {actual_types[column].simpleString()}, not {expected_type}"
            )
    return errors


def require_columns(df: DataFrame, required_columns: Mapping[str, str]) -> None:
    """Fail fast with a ``SchemaError`` listing every required column that is missing or has the wrong type."""
    if errors := find_schema_errors(df, required_columns):
        raise SchemaError("; ".join(errors))


def require_same_schema(expected: StructType, actual: StructType) -> None:
    """Raise ``SchemaError`` unless both schemas have the same column names and types, ignoring order."""
    expected_fields, actual_fields = (
        {field.simpleString() for field in schema} for schema in (expected, actual)
    )
    if expected_fields != actual_fields:
        raise SchemaError(
            f"expected columns {sorted(expected_fields - actual_fields)}, found {sorted(actual_fields - expected_fields)}"
        )

"""Parse, validate and load the pipe-delimited account feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_iso_date
from tallyhouse.plans.accounts import CATEGORY, PERIOD
from tallyhouse.sources.files import Folder
from tallyhouse.sources.sinks import append_load, read_or_empty, filter_new_rows
from tallyhouse.sources.tables import read_with_declared_schema
from tallyhouse.sources.workspace import materialize, resolve_output_folder

# Field names and types, in feed order. Fields are delimited by "|" and never quoted.
FIELDS = {
    "acct_id": "bigint",
    PERIOD: "date",
    "uen": "string",
    CATEGORY: "string",
    "prod_nm": "string",
    "ccy": "string",
    "balance": "double",
    "exg_rate_val": "double",
}

QUARANTINE_COLUMNS = ("line_id", "file_nm", "received_ts", "raw_line", "reject_reason")

# Stricter than a cast, which would accept signs, exponents, NaN and padding.
_ACCOUNT_ID_PATTERN = r"\A[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]{1,15}(\.[0-9]+)?\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines into typed fields, and record the first failed validation in ``reject_reason``.

    The typed fields are null for rejected lines. Supports both batch and streaming DataFrames.
    """
    # Exploding a single-element array blocks predicate pushdown, which would otherwise repeat the split per field.
    split_lines = lines.withColumn(
        "_parts", F.explode(F.array(F.split("raw_line", r"\|", len(FIELDS) + 1)))
    )
    raw_fields = {
        name: F.nullif(F.trim(F.get("_parts", index)), F.lit(""))
        for index, name in enumerate(FIELDS)
    }
    reject_reason = (
        F.when(~F.size("_parts").eqNullSafe(len(FIELDS)), "fields")
        .when(
            raw_fields["acct_id"].isNull()
            | ~raw_fields["acct_id"].rlike(_ACCOUNT_ID_PATTERN),
            "acct_id",
        )
        .when(parse_iso_date(raw_fields[PERIOD]).isNull(), "period")
        .when(raw_fields["uen"].isNull(), "uen")
        .when(~raw_fields["balance"].rlike(_DECIMAL_PATTERN), "balance")
        .when(~raw_fields["exg_rate_val"].rlike(_DECIMAL_PATTERN), "rate")
    )
    is_accepted = F.col("reject_reason").isNull()
    typed_fields = [
        F.when(is_accepted, raw_fields[name]).try_cast(data_type).alias(name)
        for name, data_type in FIELDS.items()
    ]
    return split_lines.withColumn("reject_reason", reject_reason).select(
        *lines.columns, "reject_reason", *typed_fields
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the rejected lines with the metadata needed to request redelivery."""
    return parsed.filter("reject_reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def load_feed(lines: DataFrame, folder: Folder) -> DataFrame:
    """Append new lines to ``accepted`` (partitioned by period) or ``quarantine``, and return the union of both.

    Lines are keyed by ``line_id``, so reloading a file is idempotent, while identical lines with different IDs are
    all retained. Only new lines are parsed, each exactly once.
    """
    id_schema = lines.select("line_id").schema
    loaded_ids = read_or_empty(folder / "accepted", id_schema).union(
        read_or_empty(folder / "quarantine", id_schema)
    )
    is_accepted = F.col("reject_reason").isNull()
    parsed = parse_lines(filter_new_rows(lines, loaded_ids, "line_id"))
    parsed = materialize(
        parsed.withColumn("raw_line", F.when(~is_accepted, F.col("raw_line")))
    )
    valid = parsed.filter(is_accepted).select("line_id", "file_nm", *FIELDS)
    accepted = append_load(valid, folder / "accepted", [PERIOD])
    quarantined = append_load(get_rejected_lines(parsed), folder / "quarantine")
    return accepted.unionByName(quarantined, allowMissingColumns=True).select(
        "line_id", "reject_reason", *FIELDS
    )


def account_feed_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the text feed as typed account rows, quarantining invalid lines with a reject reason."""
    return load_feed(
        read_with_declared_schema(spark, data_dir, "account_feed"),
        resolve_output_folder(spark, output),
    )

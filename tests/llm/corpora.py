"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.workspace import materialize

# The operators' output and intermediate column names, used to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key _key listed text_hash n_bytes n_tokens n_words score toxic spans start offset words size node component "
    "component_id cell own_cell rate topic draw _draw _origin digest original vector leaf rank count findings"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki mo nu pa ré so tü".split()


def generate_text(rng: Random, n_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental duplicate passages."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with randomly chosen words deleted or replaced by one or two new words."""
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + 1] = generate_text(rng, rng.randrange(3)).split()
    return " ".join(words)


def edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return ``(doc_id, text)`` rows with nulls, duplicate ids and rows, and blank and very long texts.

    All non-null ids are negative.
    """
    rng = Random(0)
    duplicate_text = generate_text(rng, 80)
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n"),
        (-4, "Één 😀\x00\u00a0ΣΑΣ <|endoftext|>"),
        (-5, generate_text(rng, long_text_words)),
        *[(-6, duplicate_text)] * 2,
        *((-7, generate_text(rng, 70)) for _ in range(2)),
        (None, generate_text(rng, 90)),
        (None, None),
        (-(2**63), "one"),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and a dummy column for each conflicting name."""
    df = materialize(spark.createDataFrame(list(rows), schema).coalesce(3))
    return df.withColumns(
        {
            name: F.lit("other")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample Parquet table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )

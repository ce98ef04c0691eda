"""Five-stage pipeline that converts raw documents into training files.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of auxiliary tables, and processes the
full output of the previous stage. Every stage except the last returns documents with their columns unchanged.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.mixing import sample_mixture
from tallyhouse.llm.queries import (
    TRAINING_PACKING,
    TRAINING_TOKENIZER,
    learn_training_lexicon,
)
from tallyhouse.llm.staging import load_or_build_table, scratch_tables, materialize
from tallyhouse.llm.token_files import read_token_files, write_token_files
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.session import build_session
from tallyhouse.sources.files import Folder
from tallyhouse.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the ``labels`` table."""
    return drop_toxic(docs, learn_training_lexicon(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to flatten the distribution across source, language and topic."""
    return sample_mixture(docs)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training files, then read them back and return each document's location and checksum."""
    return read_token_files(
        write_token_files(docs, TRAINING_TOKENIZER, TRAINING_PACKING, output),
        with_ids=False,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]

# Tables that each stage reads in addition to its input documents.
AUXILIARY_TABLES = {"toxicity": ["labels"], "decontamination": ["benchmark"]}


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    keep_stages: str | None = None,
) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result as Parquet in the shared directory.

    Training files are written to ``output``, or by default to a temporary directory scoped to the application.

    If ``keep_stages`` is set, each filter stage is checkpointed in that directory under its name, and later runs skip
    stages whose input files are unchanged. This lets an interrupted run resume, and a new benchmark does not rerun
    near-duplicate detection. Code and parameter changes do not invalidate checkpoints, so they need a new directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filters, (_, export) = STAGES
    with scratch_tables(spark) as checkpoint:
        for name, stage in filters:
            if keep_stages is None:
                docs = checkpoint(stage(spark, docs, sf_dir))
            else:
                inputs = [
                    docs,
                    *(
                        read_table(spark, sf_dir, table)
                        for table in AUXILIARY_TABLES.get(name, ())
                    ),
                ]
                docs = load_or_build_table(
                    Folder(spark, keep_stages) / name,
                    inputs,
                    partial(stage, spark, docs, sf_dir),
                )
        return materialize(export(spark, docs, sf_dir, output))


def main() -> None:
    """Run the pipeline under ``spark-submit`` and print the number of documents and tokens written."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="the folder of documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="DIR",
        help="where to write the training files",
    )
    parser.add_argument(
        "--keep-stages",
        metavar="DIR",
        help="where to keep each stage's documents for later runs",
    )
    args = parser.parse_args()
    index_df = run(
        build_session("corpus pipeline"), args.data, args.output, args.keep_stages
    )
    index_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()

"""Reports that run each corpus operator on the tables in a data directory with default parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.jaccard import jaccard_join
from tallyhouse.llm.lexicon import Lexicon
from tallyhouse.llm.mixing import build_mixing_plan
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.repeats import remove_repeated_passages
from tallyhouse.llm.secrets import SECRET_PATTERNS, scan_secrets
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.token_files import (
    PackingConfig,
    read_token_files,
    write_token_files,
)
from tallyhouse.llm.toxicity import learn_lexicon, score_toxicity
from tallyhouse.llm.warc import build_page_index, read_warc, write_warc
from tallyhouse.sources.tables import read_table

COUNTING_TOKENIZER = "word_bpe_49k.json"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
TRAINING_PACKING = PackingConfig(end_id=2, sequence_length=CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeated passages, with a digest of the remaining text."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents, learn_training_lexicon(spark, documents, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def learn_training_lexicon(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> Lexicon:
    """Learn a lexicon from three quarters of the labels, holding out the rest for evaluation."""
    return learn_lexicon(
        documents, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of known-pattern matches, and the spans of all findings."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(pattern.kind))
            .cast("long")
            .alias(f"n_{pattern.kind}")
            for pattern in SECRET_PATTERNS
        ),
        F.sha2(
            format_findings(
                filter_findings(*(pattern.kind for pattern in SECRET_PATTERNS))
            ),
            256,
        ).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampling probability and selection flag for a flatter source, language and topic mix."""
    return build_mixing_plan(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, with a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 100 == 0)
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back and return the page index."""
    return build_page_index(
        read_warc(write_warc(read_table(spark, data_dir, "pages"), output))
    ).drop("url")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str = COUNTING_TOKENIZER
) -> DataFrame:
    """Report each document's token count and whether it exceeds the model's context length."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shingle count, near-duplicate group, and class of identical sets within that group."""
    members = jaccard_join(read_table(spark, data_dir, "documents")).members
    return members.select("doc_id", "n_shingles", "component_id", "class_id")


def training_token_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = TRAINING_TOKENIZER,
    output: str | None = None,
) -> DataFrame:
    """Write the documents' token ids to Arrow files, read them back and return each document's location."""
    files = write_token_files(
        read_table(spark, data_dir, "documents"), tokenizer, TRAINING_PACKING, output
    )
    return read_token_files(files, with_ids=False)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )

"""Sample a corpus to meet target token shares for source, language and topic simultaneously."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import row_key, uniform, unique_column_name
from tallyhouse.llm.raking import Target, fit_sampling_rates
from tallyhouse.llm.staging import broadcast_if_small, materialize
from tallyhouse.llm.topics import learn_topics


@dataclass(frozen=True)
class MixtureConfig:
    """The target distribution for each trait and the fraction of all tokens to keep.

    A target is either a mapping of values to weights or an exponent that flattens the corpus distribution. With a
    mapping, unlisted values get zero weight, and values absent from the corpus are excluded from the total weight.
    """

    targets: Mapping[str, Target] = field(
        default_factory=lambda: {"topic": 0.7, "lang": 0.7, "source": 0.5}
    )
    budget: float = 0.6
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight
            for target in self.targets.values()
            if isinstance(target, Mapping)
            for weight in target.values()
        ]
        if not self.targets or not 0 < self.budget <= 1 or min(weights, default=0) < 0:
            raise ValueError(
                "a mixture needs a target, no negative weights, and a budget above 0 and at most 1"
            )


def build_default_traits(documents: DataFrame) -> Column:
    """Build a struct of ``source``, ``lang``, a ``topic`` learned from the texts, and word count as ``n_tokens``."""
    topic_features = learn_topics(documents)
    return F.struct(
        "source",
        "lang",
        topic_features["topic"].alias("topic"),
        topic_features["n_words"].alias("n_tokens"),
    )


def build_mixing_plan(
    documents: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    traits: Column | None = None,
) -> DataFrame:
    """Return ``doc_id``, the traits and ``n_tokens, probability, selected`` for every row.

    ``traits`` is a struct with ``n_tokens`` and a field for each target, and defaults to ``build_default_traits``.
    Tokens are summed per cell (combination of trait values) and the cells are raked to the targets. Each document is
    then sampled with its cell's probability, using a hash of the seed, its id and its text.

    A null trait is treated as a regular value. A null text or a null or negative count contributes zero tokens; the
    row still gets its cell's probability, which is 0 if any of its trait values has no tokens at all. Long texts are
    not truncated. Rows with null ids are sampled normally. Duplicate rows are each counted and are kept or dropped
    together. Other columns are ignored, and empty input produces an empty result.
    """
    traits = build_default_traits(documents) if traits is None else traits
    columns = (
        _cell_key(traits, mixture).alias("cell"),
        _token_count(traits).alias("n_tokens"),
        _sampling_draw(mixture).alias("draw"),
    )
    rows = materialize(documents.select(F.col("doc_id").cast("long"), *columns))
    probability = F.coalesce("rate", F.lit(0.0))
    is_selected = F.col("draw") < probability
    return rows.join(_compute_sampling_rates(rows, mixture), "cell", "left").select(
        "doc_id",
        "cell.*",
        "n_tokens",
        probability.alias("probability"),
        is_selected.alias("selected"),
    )


def sample_mixture(
    documents: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    traits: Column | None = None,
) -> DataFrame:
    """Return the full rows ``build_mixing_plan`` selects. Text is only shuffled if the rates cannot be broadcast."""
    traits = build_default_traits(documents) if traits is None else traits
    rates = _compute_sampling_rates(
        documents.select(
            _cell_key(traits, mixture).alias("cell"),
            _token_count(traits).alias("n_tokens"),
        ),
        mixture,
    )
    doc_cell_col, cell_col, rate_col = (
        unique_column_name(documents, name) for name in ("own_cell", "cell", "rate")
    )
    is_selected = (F.col(doc_cell_col) == F.col(cell_col)) & (
        _sampling_draw(mixture) < F.col(rate_col)
    )
    keyed_documents = documents.withColumn(doc_cell_col, _cell_key(traits, mixture))
    return keyed_documents.join(
        rates.toDF(cell_col, rate_col), is_selected, "left_semi"
    ).drop(doc_cell_col)


def _compute_sampling_rates(rows: DataFrame, mixture: MixtureConfig) -> DataFrame:
    cells = materialize(
        rows.groupBy("cell")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .select("cell.*", "n_tokens")
    )
    rates = fit_sampling_rates(cells, mixture.targets, mixture.budget)
    return broadcast_if_small(
        rates.select(F.struct(*mixture.targets).alias("cell"), "rate")
    )


def _cell_key(traits: Column, mixture: MixtureConfig) -> Column:
    return F.struct(
        *(traits[name].cast("string").alias(name) for name in mixture.targets)
    )


def _token_count(traits: Column) -> Column:
    return F.greatest(traits["n_tokens"].cast("long"), F.lit(0))


def _sampling_draw(mixture: MixtureConfig) -> Column:
    return uniform(F.lit(mixture.seed), row_key())

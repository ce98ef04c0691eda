"""Iterative proportional fitting (Deming and Stephan, 1940) of sampling rates to multiple target marginals."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import typed_literal, sum_if
from tallyhouse.llm.staging import materialize
from tallyhouse.operators.joins import with_group_totals

log = logging.getLogger(__name__)

# Weights by value, or an exponent applied to each value's token count: 1 preserves the shares and 0 makes them uniform.
Target = Mapping[str | None, float] | float

# Maximum number of cells to rake on the driver. Larger inputs run the same algorithm as Spark jobs.
MAX_LOCAL_CELLS = 200_000
MAX_ITERATIONS = 200
TOLERANCE = 1e-6

_EPSILON = 1e-200


def fit_sampling_rates(
    cells: DataFrame,
    targets: Mapping[str, Target],
    budget: float,
    max_local_cells: int = MAX_LOCAL_CELLS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Fit per-cell sampling rates that retain a ``budget`` fraction of all tokens in the target shares.

    ``cells`` is a materialized DataFrame with ``n_tokens`` and a string column for each target. The result has those
    string columns and ``rate``, for cells whose targets are all positive. Each iteration takes the targets in turn and
    scales each value's cells by the ratio of target to expected tokens. Rates are capped at 1, so a value with too few
    tokens is kept in full and the other values cover the shortfall. If targets conflict, the last takes precedence.
    """
    names = list(targets)
    total_tokens = cells.agg(F.sum("n_tokens")).first()[0] or 0
    has_positive_weights = (
        F.array_min(
            F.array(*(_weight(target, F.col(name)) for name, target in targets.items()))
        )
        > 0
    )
    cells = cells.withColumn(
        "_supply", F.when(has_positive_weights, F.col("n_tokens")).otherwise(0)
    )
    for name, target in targets.items():
        target_tokens = _compute_target_tokens(
            cells, name, target, budget * total_tokens
        )
        cells = cells.join(target_tokens, F.col(name).eqNullSafe(F.col("_value"))).drop(
            "_value"
        )
    cells = materialize(
        cells.filter(F.array_min(F.array(*map(_target_column_name, names))) > 0)
    )
    rake = _rake_in_memory if cells.count() <= max_local_cells else _rake_in_spark
    rates, max_change = rake(cells, names, tolerance)
    if max_change > tolerance:
        log.warning(
            "rates still moved by %g after %d sweeps", max_change, MAX_ITERATIONS
        )
    return rates


def _target_column_name(name: str) -> str:
    return f"_goal_{name}"


def _compute_target_tokens(
    cells: DataFrame, name: str, target: Target, token_budget: float
) -> DataFrame:
    """Compute the target token count for each value of one target column."""
    aggregations = F.sum("n_tokens").alias("n_tokens"), F.sum("_supply").alias("supply")
    marginals = cells.groupBy(F.col(name).alias("_value")).agg(*aggregations)
    weight = F.when(F.col("n_tokens") > 0, _weight(target, F.col("_value"))).otherwise(
        0.0
    )
    weighted = materialize(marginals.select("_value", "supply", weight.alias("weight")))
    scale = _tokens_per_weight(weighted.filter(F.col("weight") > 0), token_budget)
    return weighted.select(
        "_value", (F.col("weight") * scale).alias(_target_column_name(name))
    )


def _tokens_per_weight(marginals: DataFrame, token_budget: float) -> float:
    """Find the tokens per unit weight that meet ``token_budget``, capping values at ``supply`` (water-filling)."""
    scale = 0.0
    limit = F.col("supply") / F.col("weight")
    while True:
        has_capacity = limit > scale
        aggregations = F.zeroifnull(sum_if(~has_capacity, "supply")), sum_if(
            has_capacity, "weight"
        )
        capped_tokens, uncapped_weight, next_limit = marginals.agg(
            *aggregations, F.min(F.when(has_capacity, limit))
        ).first()
        if uncapped_weight is None:
            return scale
        scale = (token_budget - capped_tokens) / uncapped_weight
        if scale <= next_limit:
            return scale


def _weight(target: Target, value: Column) -> Column:
    if not isinstance(target, Mapping):
        return F.pow("n_tokens", float(target))
    weight_by_value = {
        str(name): float(weight) for name, weight in target.items() if name is not None
    }
    weight = F.coalesce(
        typed_literal(weight_by_value, "map<string,double>")[value], F.lit(0.0)
    )
    return F.when(value.isNull(), float(target.get(None, 0))).otherwise(weight)


def _rake_in_memory(
    cells: DataFrame, names: Sequence[str], tolerance: float
) -> tuple[DataFrame, float]:
    table = cells.toArrow().sort_by([(name, "ascending") for name in names])
    token_counts = table["n_tokens"].to_numpy()
    encoded_columns = [
        table[name].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for name in names
    ]
    target_columns = [table[_target_column_name(name)].to_numpy() for name in names]
    log_weights = np.zeros(len(table))
    rates = np.ones(len(table))
    for _ in range(MAX_ITERATIONS):
        previous_rates = rates
        for codes, target_tokens in zip(encoded_columns, target_columns):
            log_weights += np.log(
                target_tokens
                / np.maximum(np.bincount(codes, token_counts * rates)[codes], _EPSILON)
            )
            rates = np.exp(np.minimum(log_weights, 0))
        if (max_change := np.abs(rates - previous_rates).max(initial=0)) <= tolerance:
            break
    fitted = table.select(names).append_column("rate", pa.array(rates))
    return materialize(cells.sparkSession.createDataFrame(fitted)), max_change


def _rake_in_spark(
    cells: DataFrame, names: Sequence[str], tolerance: float
) -> tuple[DataFrame, float]:
    rate = F.exp(F.least("_log_weight", F.lit(0.0)))
    cells = cells.withColumn("_log_weight", F.lit(0.0))
    for _ in range(MAX_ITERATIONS):
        cells = cells.withColumn("_before", rate)
        for name in names:
            cells = with_group_totals(
                cells,
                name,
                _expected=F.greatest(F.sum(F.col("n_tokens") * rate), F.lit(_EPSILON)),
            )
            updated_log_weight = F.col("_log_weight") + F.log(
                F.col(_target_column_name(name)) / F.col("_expected")
            )
            cells = materialize(
                cells.withColumn("_log_weight", updated_log_weight).drop("_expected")
            )
        if (
            max_change := cells.agg(F.max(F.abs(rate - F.col("_before")))).first()[0]
        ) <= tolerance:
            break
    return cells.select(*names, rate.alias("rate")), max_change

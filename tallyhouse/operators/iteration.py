"""State checkpointing for iterative operators."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame

from tallyhouse.functions.columns import alias_columns
from tallyhouse.sources.sinks import overwrite_table
from tallyhouse.sources.workspace import materialize_with_metrics

# A checkpoint inherits its plan's size estimate, and estimates multiply at every join until query planning
# becomes very slow. Periodically writing a table resets the estimate to the actual size.
_ITERATIONS_PER_TABLE = 6


def checkpoint_state(
    state: DataFrame, iteration: int, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint an iteration's state to shared storage and return it with the computed ``metrics``."""
    if (iteration + 1) % _ITERATIONS_PER_TABLE:
        return materialize_with_metrics(state, **metrics)
    stored = overwrite_table(state)
    return stored, stored.agg(*alias_columns(metrics)).first().asDict()

"""The partition filter for set similarity joins (Deng, Li, Wen and Feng, 2015).

Tokens are hashed into segments, and the number of segments depends on the size band. Each segment is allocated 0, 1
or 2, for a total of ``d + 1``. By the pigeonhole principle, two sets that differ in at most ``d`` tokens must differ by
less than the allocation in some segment. In that segment, their subsets are equal or differ by one token deletion.

Band ``b`` covers sizes in ``(2 ** (b - 1), 2 ** b]``. A pair is compared in the band of its larger set, which is the
probe side. A smaller set is replicated to every higher band that could contain a match.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    assign_buckets,
    counts_to_group_ids,
    mix64,
    concat_ranges,
)
from tallyhouse.llm.shingles import HashedSets

# Using more segments than the distance requires allows a choice of allocations and compensates for empty segments.
_SEGMENTS_PER_DIFFERENCE = 1.3


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent between 1 and 100")

    def max_distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between two matching sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def reach(self, size: Column, max_overlap: Column) -> Column:
        """Return the largest set size that can match a set of ``size`` while sharing at most ``max_overlap`` tokens."""
        return (
            F.floor(max_overlap.cast("long") * (100 + self.percent) / self.percent)
            - size
        )


class SegmentedSets(NamedTuple):
    """Sets partitioned into segments. A placement is a (set, band) pair."""

    set_of: np.ndarray
    band: np.ndarray
    is_home: np.ndarray
    segments: np.ndarray
    segment_sums: np.ndarray
    tokens: np.ndarray
    segment_of_token: np.ndarray

    def subsets(self) -> np.ndarray:
        """Return a signature for each segment, including empty ones, derived from its band, index and tokens."""
        return mix64(self.segment_sums)

    def deletions(self) -> np.ndarray:
        """Return the signature of each token's segment with that token removed."""
        return mix64(self.segment_sums[self.segment_of_token] - self.tokens)

    def filled(self) -> np.ndarray:
        """Return a boolean mask of the non-empty segments."""
        is_nonempty = np.zeros(len(self.segment_sums), bool)
        is_nonempty[self.segment_of_token] = True
        return is_nonempty


def partition(
    sets: HashedSets, max_match_sizes: np.ndarray, similarity: SimilarityConfig
) -> SegmentedSets:
    """Partition each non-empty set into segments for every band from its own to that of its largest possible match."""
    home_band = _size_band(sets.sizes)
    band_counts = np.where(
        sets.sizes > 0,
        _size_band(np.maximum(max_match_sizes, sets.sizes)) - home_band + 1,
        0,
    )
    set_indices = counts_to_group_ids(band_counts)
    band = concat_ranges(home_band, band_counts)
    segment_counts = (
        _SEGMENTS_PER_DIFFERENCE * similarity.max_distance(1 << band, 1 << band)
    ).astype(np.int64) + 1
    sizes = sets.sizes[set_indices]
    tokens = sets.tokens[
        concat_ranges(counts_to_offsets(sets.sizes)[set_indices], sizes)
    ]
    segment_of_token = np.repeat(
        counts_to_offsets(segment_counts)[:-1], sizes
    ) + assign_buckets(tokens, np.repeat(segment_counts, sizes))
    segment_sums = mix64(concat_ranges(band + 1 << 32, segment_counts))
    np.add.at(segment_sums, segment_of_token, tokens)
    return SegmentedSets(
        set_indices,
        band,
        band == home_band[set_indices],
        segment_counts,
        segment_sums,
        tokens,
        segment_of_token,
    )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(sizes - 1, 0))[1].astype(np.int64)

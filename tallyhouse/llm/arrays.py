"""Small NumPy building blocks for the work that happens inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of some consecutive groups begins, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, end to end."""
    edges = counts_to_offsets(counts)
    return np.repeat(starts - edges[:-1], counts) + np.arange(edges[-1])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """The number of its group for each element of some consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element is the first, or differs from the one before it in any key."""
    heads = np.zeros(len(keys[0]), bool)
    heads[:1] = True
    for key in keys:
        heads[1:] |= key[1:] != key[:-1]
    return heads


def run_lengths(heads: np.ndarray) -> np.ndarray:
    """The length of each run, given which elements begin one."""
    return np.diff(np.flatnonzero(heads), append=len(heads))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit numbers: the finalizer of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def assign_buckets(hashes: np.ndarray, buckets: np.ndarray | int) -> np.ndarray:
    """Deal 64-bit hashes evenly into buckets, keeping their order."""
    return ((hashes >> 32) * np.asarray(buckets, np.uint64) >> 32).view(np.int64)


def sliding_uint64_view(data: bytes, order: str) -> np.ndarray:
    """For each position, the eight bytes from there on as one number; ``order`` is ``<`` or ``>``."""
    return np.ndarray(len(data) + 1, f"{order}u8", data + bytes(8), strides=(1,))


def get_data_and_offsets(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null values end to end, without a copy, and the borders between the values."""
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]], edges - edges[0]

"""Depth-limited suffix sorting, and assignment of suffixes to sort buckets."""

from __future__ import annotations

from functools import cache

import numpy as np

from tallyhouse.llm.arrays import sliding_uint64_view, run_start_mask, run_lengths

DIGIT_BYTES = 8

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 24


def rank_suffixes(data: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """Rank each suffix at ``starts`` by how many of the others are smaller in their first ``depth`` bytes.

    Uses a most-significant-digit (MSD) radix sort: each pass splits groups of tied suffixes by their next digit,
    and singleton groups are dropped from later passes. Equal final ranks mean identical windows.
    """
    digit_by_offset = sliding_uint64_view(data, ">").astype(np.uint64)
    rank_by_offset = np.zeros(len(data) + 1, np.int32)
    suffixes = starts.astype(np.intp)
    ranks = np.zeros(len(starts), np.int32)
    start_mask = run_start_mask(ranks)
    for offset in range(0, depth, DIGIT_BYTES):
        digits = digit_by_offset[offset:].take(suffixes)
        if depth - offset < DIGIT_BYTES:
            digits >>= 8 * (DIGIT_BYTES - depth + offset)
        mismatches = np.flatnonzero(run_start_mask(digits) & ~start_mask)
        if not len(mismatches):
            continue
        needs_split = np.zeros(len(starts), bool)
        needs_split[ranks[mismatches]] = True
        to_sort = np.flatnonzero(needs_split.take(ranks))
        digit_order = to_sort[np.argsort(digits[to_sort])]
        order = digit_order[
            np.argsort(
                ranks[digit_order].astype(np.int64) << 32 | np.arange(len(to_sort))
            )
        ]
        suffixes[to_sort] = suffixes[order]
        new_start_mask = run_start_mask(ranks[to_sort], digits[order])
        ranks[to_sort] += _run_start_indices(new_start_mask) - _run_start_indices(
            start_mask[to_sort]
        )
        start_mask[to_sort] = new_start_mask
        rank_by_offset[suffixes[to_sort]] = ranks[to_sort]
        is_tied = ~(start_mask & np.append(start_mask[1:], True))
        suffixes = suffixes[is_tied]
        ranks = ranks[is_tied]
        start_mask = start_mask[is_tied]
    return rank_by_offset[starts]


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int, num_candidates: int
) -> tuple[np.ndarray, ...]:
    """Split the suffixes of the texts delimited by ``offsets`` into runs that share an anchor (minimizer).

    A suffix's anchor is the lowest-hashing of the equal-length substrings that start in its first ``num_candidates``
    bytes and end within ``depth``. It depends on nothing else, so identical windows have identical anchors.
    Returns each run's text index, start offset within that text, suffix count and anchor hash.
    """
    hashes = _rolling_hashes(data, depth - num_candidates + 1)
    minimizers = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    window_size = 1
    while window_size < num_candidates:
        stride = min(window_size, num_candidates - window_size)
        minimizers = np.minimum(minimizers[:-stride], minimizers[stride:])
        window_size = window_size + stride
    limits = offsets[1:] - depth + 1
    boundaries = np.unique(
        np.concatenate(
            [np.flatnonzero(run_start_mask(minimizers)), offsets[:-1], limits]
        )
    )
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    has_full_window = boundaries[:-1] < limits[text_indices]
    text_indices = text_indices[has_full_window]
    run_starts = boundaries[:-1][has_full_window]
    anchor_hashes = hashes[minimizers[run_starts] & (1 << _POSITION_BITS) - 1]
    return (
        text_indices,
        run_starts - offsets[text_indices],
        np.diff(boundaries)[has_full_window],
        anchor_hashes.view(np.int64),
    )


def _run_start_indices(start_mask: np.ndarray) -> np.ndarray:
    return np.repeat(np.flatnonzero(start_mask), run_lengths(start_mask))


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    powers, inverses = _hash_base_powers(len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    hashes = prefix_sums[length:] - prefix_sums[:-length]
    hashes *= inverses[: len(hashes)]
    hashes ^= hashes >> 29
    hashes *= _HASH_BASE
    return hashes


@cache
def _hash_base_powers(bits: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )

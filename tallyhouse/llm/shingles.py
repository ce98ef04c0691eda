"""Word tokenization and shingling of UTF-8 text. Words are split on ASCII whitespace, and only A-Z is lowercased."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    assign_buckets,
    sliding_uint64_view,
    counts_to_group_ids,
    run_start_mask,
    mix64,
    concat_ranges,
)


class HashedSets(NamedTuple):
    """Sorted sets of 64-bit tokens, concatenated into one flat array."""

    tokens: np.ndarray
    sizes: np.ndarray

    def digests(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two 64-bit checksums per set, which together fingerprint its contents."""
        low, high = (
            _sum_by_group(values, self.sizes).view(np.int64)
            for values in (self.tokens, mix64(self.tokens))
        )
        return low, high

    def parities(self, num_words: int) -> np.ndarray:
        """Return a parity bitmap of ``num_words`` 64-bit words per set, in which each token flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        num_bits = 64 * num_words
        flip_counts = np.bincount(
            counts_to_group_ids(self.sizes) * num_bits
            + assign_buckets(self.tokens, num_bits),
            minlength=len(self.sizes) * num_bits,
        )
        return np.packbits(flip_counts & 1).view(np.int64).reshape(-1, num_words)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``width`` words. A shorter text gives one shingle, or none if it has no words."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hash_shingle_sets(texts: pa.BinaryArray, width: int) -> HashedSets:
    """Return the ``shingle_set`` of each text, with every shingle replaced by its hash."""
    word_hashes, word_counts = hash_words(texts)
    # Zero-pad each text so that shingles do not cross text boundaries.
    starts = counts_to_offsets(word_counts + width - 1)
    padded = np.zeros(starts[-1] + width - 1, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = word_hashes
    sums = np.zeros(starts[-1], np.uint64)
    for shift, weight in enumerate(mix64(np.arange(1, width + 1)) | 1):
        sums += padded[shift : shift + len(sums)] * weight
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    # Without bit mixing, a sum of shingle hashes would not depend on word order.
    tokens = mix64(sums[concat_ranges(starts[:-1], shingle_counts)])
    offsets = counts_to_offsets(shingle_counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        tokens[start:end].sort()
    distinct_mask = run_start_mask(tokens)
    distinct_mask[offsets[:-1][shingle_counts > 0]] = True
    return HashedSets(
        tokens[distinct_mask], np.diff(counts_to_offsets(distinct_mask)[offsets])
    )


def hash_words(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, in order, and the word count of each text."""
    values = texts.to_pylist()
    joined = b" ".join([b"", *values, b""]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = sliding_uint64_view(joined, "<")

    def hash_blocks(
        block_starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
        return mix64(
            mix64(blocks[block_starts] << unused_bits) + remaining_bytes.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_word_ids = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_word_ids] - 1) // 8
    word_ids = long_word_ids[counts_to_group_ids(extra_block_counts)]
    offsets = 8 * concat_ranges(1, extra_block_counts)
    hashes[long_word_ids] = mix64(
        hashes[long_word_ids]
        + _sum_by_group(
            hash_blocks(starts[word_ids] + offsets, lengths[word_ids] - offsets),
            extra_block_counts,
        )
    )
    return hashes, np.diff(
        np.searchsorted(starts, counts_to_offsets([len(value) + 1 for value in values]))
    )


def _sum_by_group(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[counts_to_offsets(counts)])

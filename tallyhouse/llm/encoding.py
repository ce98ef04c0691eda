"""Encode text with the ``tokenizers`` library, caching token ids so each distinct word is encoded only once."""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import get_data_and_offsets
from tallyhouse.llm.tasks import iter_text_slices

# Fits about 1.3 million words and their token ids per Python worker.
_MAX_CACHE_BYTES = 1 << 25


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_text(encoding="utf-8")


class Encoder:
    """Caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Byte-level BPE never merges across pre-tokenizer boundaries, so texts are split at guaranteed boundaries and only
    uncached pieces are passed to the tokenizer. Other tokenizer types receive whole texts.
    """

    def __init__(self, definition: str, largest_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        largest_id = max(largest_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype(np.uint16 if largest_id < 1 << 16 else np.uint32)
        self._by_word = _supports_per_word_encoding(json.loads(definition))
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts and the offsets that delimit each text."""
        data, text_offsets = get_data_and_offsets(texts)
        is_split_point = (
            _find_safe_split_points(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_split_point[text_offsets] = True
        piece_offsets = np.flatnonzero(is_split_point).astype(np.int32)
        pieces = pa.Array.from_buffers(
            pa.binary(),
            len(piece_offsets) - 1,
            [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)],
        )
        pieces = pieces.dictionary_encode()
        ids, id_offsets = get_data_and_offsets(
            self._encode_distinct(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view(self.id_type),
            id_offsets[np.searchsorted(piece_offsets, text_offsets)]
            // self.id_type.itemsize,
        )

    def _encode_distinct(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        piece_indices = pc.index_in(self._words, value_set=pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            piece_indices.is_valid()
        ).to_numpy()
        uncached = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        ids = pa.concat_arrays(
            [
                self._ids,
                *map(
                    self._ask_library,
                    (uncached[chunk] for chunk in iter_text_slices(uncached, 1 << 14)),
                ),
            ]
        )
        self._words, self._ids = pa.concat_arrays([self._words, uncached]), ids
        while self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return ids.take(cache_indices)

    def _ask_library(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        texts = [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [
                array(self.id_type.char, encoding.ids).tobytes()
                for encoding in encodings
            ],
            pa.binary(),
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str, largest_id: int) -> Encoder:
    """Return this Python worker's encoder, so its word cache is reused across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, largest_id)


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, including the end, where the byte-level regex splits regardless of wider context."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    current = padded[3:]
    # Non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3.
    after_non_space = (prev1 > 0x20) & (prev2 != 0xC2) & (prev3 - 0xE1 > 2)
    after_letter = (prev1 | 0x20) - ord("a") < 26
    is_line_end = after_non_space & (current == ord("\n"))
    is_split_point = is_line_end | after_non_space & (current == ord(" "))
    is_split_point |= after_letter & np.logical_or.reduce(
        [current == punctuation for punctuation in b".,!?"]
    )
    is_split_point[1:] |= is_line_end[:-1] & (current[1:] - 0x21 < 0x7F - 0x21)
    return is_split_point


def _supports_per_word_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(set(token["content"]) & set(" \n.,!?") for token in added_tokens)
    )

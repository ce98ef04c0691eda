"""Count tokens without materializing them, using a tokenizer compiled to a finite-state transducer."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import counts_to_offsets
from tallyhouse.llm.bpe_transducer import TextTransducer, check_compilable
from tallyhouse.llm.corpus import select_keyed_texts
from tallyhouse.llm.encoding import read_tokenizer
from tallyhouse.llm.state_scan import TransitionTable, scan_chunks
from tallyhouse.llm.tasks import Batches, split_batches, map_batches

CHUNK_CHARACTERS = 64

_CHUNKS_PER_SCAN = 1 << 14


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count tokens in one pass without a shuffle, returning ``doc_id, n_bytes, n_tokens`` for every row.

    ``tokenizer_path`` is the JSON file of a lowercasing BPE tokenizer with end-of-word suffixes; any other kind is
    rejected. Counts match the ``tokenizers`` library without added tokens, truncation or padding, so a special token's
    string in a text counts as one token.

    Null and empty texts have no tokens, and long texts are not truncated. Rows are independent, so null or duplicate
    ids pass through, other columns are ignored and empty input gives an empty result.
    """
    definition = read_tokenizer(tokenizer_path)
    check_compilable(definition)
    texts = select_keyed_texts(documents, "binary").select("doc_id", "text")
    return map_batches(
        texts, _count, "doc_id long, n_bytes long, n_tokens long", definition=definition
    )


def count_text_tokens(
    table: TransitionTable, texts: Sequence[str], width: int = CHUNK_CHARACTERS
) -> np.ndarray:
    """Return each text's token count. Texts are space-padded to a chunk boundary, which also ends the last word."""
    prepared_texts = [table.transducer.prepare(text) for text in texts]
    chunk_counts = [len(text) // width + 1 for text in prepared_texts]
    padded = "".join(
        text.ljust(count * width) for text, count in zip(prepared_texts, chunk_counts)
    )
    cumulative_counts = [np.zeros(1, np.int64)]
    state = 0
    stride = _CHUNKS_PER_SCAN * width
    for start in range(0, len(padded), stride):
        symbols = np.frombuffer(
            padded[start : start + stride].encode("utf-32-le", "surrogatepass"), "<i4"
        )
        counts, state = scan_chunks(
            table, symbols.reshape(-1, width), table.make_room(state)
        )
        cumulative_counts.append(cumulative_counts[-1][-1] + counts)
    return np.diff(np.concatenate(cumulative_counts)[counts_to_offsets(chunk_counts)])


@lru_cache(maxsize=1)
def _get_worker_table(definition: str) -> TransitionTable:
    """Return this Python worker's cached transition table, so that later tasks reuse its compiled transitions."""
    return TransitionTable(TextTransducer(definition))


def _count(batches: Batches, definition: str) -> Iterator[tuple]:
    for batch in split_batches(batches, 1 << 22):
        texts = [text.decode(errors="replace") for text in batch["text"].to_pylist()]
        yield batch["doc_id"], pc.binary_length(batch["text"]), count_text_tokens(
            _get_worker_table(definition), texts
        )

"""Read and write training token ids as Arrow files of fixed-length sequences.

Each file uses the Arrow IPC file (random access) format. A row is one sequence: ``input_ids`` and ``attention_mask``
are fixed-size lists, and ``documents`` lists the documents that start in it. Every batch except a file's last has the
same row count, so any sequence can be located by division and read zero-copy from the memory-mapped file.
Documents are packed across sequence boundaries, and only the last sequence of a file is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import counts_to_offsets
from tallyhouse.llm.corpus import ROW_KEY, select_keyed_texts
from tallyhouse.llm.encoding import read_tokenizer, worker_encoder
from tallyhouse.llm.shards import (
    commit_shards,
    create_shard,
    repartition_by_file,
    open_shard,
)
from tallyhouse.llm.tasks import Batches, split_batches, map_batches
from tallyhouse.operators.skew import range_partition_and_sort
from tallyhouse.sources.workspace import resolve_output_folder


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings: the end-of-document token id (also used for padding) and the batch shape."""

    end_id: int
    sequence_length: int = 2048
    sequences_per_batch: int = 512

    def __post_init__(self) -> None:
        if (
            not 0 <= self.end_id < 1 << 31
            or min(self.sequence_length, self.sequences_per_batch) < 1
        ):
            raise ValueError(
                "end_id must be a token id, and the shape of a batch positive"
            )


class TokenFileReader:
    """Random-access reader for the sequences in a token file."""

    def __init__(self, path: str):
        self._reader = pa.ipc.open_file(open_shard(path))
        self._open: tuple[int, pa.RecordBatch] | None = None
        self.batches = self._reader.num_record_batches
        self.sequence_length = self._reader.schema.field("input_ids").type.list_size
        self._rows_per_batch = len(self.batch(0))

    def __len__(self) -> int:
        return (self.batches - 1) * self._rows_per_batch + len(
            self.batch(self.batches - 1)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and bit-packed attention mask as zero-copy views of the file."""
        batch_index, row = divmod(index, self._rows_per_batch)
        if not 0 <= batch_index < self.batches:
            raise IndexError(index)
        batch = self.batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )

    def batch(self, index: int) -> pa.RecordBatch:
        """Return the record batch at ``index``, caching the most recently read batch."""
        if self._open is None or self._open[0] != index:
            self._open = index, self._reader.get_batch(index)
        return self._open[1]

    def ids(self, start: int, count: int) -> np.ndarray:
        """Return ``count`` token ids from offset ``start``. The range may span sequences and must be non-empty."""
        tokens_per_batch = self._rows_per_batch * self.sequence_length
        chunks = [
            self.batch(batch_start // tokens_per_batch)["input_ids"].values.to_numpy()[
                max(start - batch_start, 0) : start + count - batch_start
            ]
            for batch_start in range(
                start - start % tokens_per_batch, start + count, tokens_per_batch
            )
        ]
        return np.concatenate(chunks)


def write_token_files(
    documents: DataFrame,
    tokenizer: str,
    packing: PackingConfig,
    output: str | None = None,
) -> DataFrame:
    """Tokenize and write documents in id order, and return the manifest: ``file, shard, n_tokens, start, path``.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file. A file's ``start`` is the total token count of all
    preceding files, excluding padding.

    Null or empty text is written as just the end-of-document token, and long text is not truncated. Null ids sort
    first, ties on id are broken by a hash of the text, and duplicate rows are preserved. Other columns are ignored,
    and empty input writes no files.
    """
    folder = resolve_output_folder(documents.sparkSession, output)
    sorted_df = range_partition_and_sort(
        select_keyed_texts(documents, "binary"), ROW_KEY
    ).select("doc_id", "text")
    writer_options = {
        "folder": folder.uri(),
        "definition": read_tokenizer(tokenizer),
        "packing": packing,
    }
    manifest_df = map_batches(
        sorted_df, _write, "file string, shard int, n_tokens long", **writer_options
    )
    # The unpartitioned window is cheap because there is only one row per task.
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    return commit_shards(manifest_df.withColumn("start", start_offset), folder)


def read_token_files(manifest_df: DataFrame, with_ids: bool = True) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids_crc32, ids`` for each document in the manifest's files.

    ``start`` is the total token count of all preceding documents. The checksum is over little-endian 32-bit ids.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return map_batches(
        repartition_by_file(manifest_df.select("path", "start")),
        _read,
        schema,
        with_ids=with_ids,
    )


def _write(
    batches: Batches, folder: str, definition: str, packing: PackingConfig
) -> Iterator[tuple]:
    packed_batches = _pack_sequences(
        _encode_batches(batches, definition, packing.end_id), packing
    )
    if (first_batch := next(packed_batches, None)) is None:
        return
    filename, stream = create_shard(folder, ".arrow")
    n_tokens = 0
    with stream, pa.ipc.new_file(stream, first_batch.schema) as writer:
        for batch in chain([first_batch], packed_batches):
            writer.write_batch(batch)
            n_tokens += batch["attention_mask"].values.true_count
    yield [filename], [TaskContext.get().partitionId()], [n_tokens]


def _encode_batches(
    batches: Batches, definition: str, end_id: int
) -> Iterator[tuple[np.ndarray, pa.StructArray]]:
    """Yield chunks of token ids, each with its documents' ids, token offsets in the file and token counts."""
    token_offset = 0
    for batch in split_batches(batches, 1 << 22):
        ids, doc_offsets = worker_encoder(definition, end_id).encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id)
        counts = np.diff(doc_offsets) + 1
        columns = [
            batch["doc_id"],
            pa.array(token_offset + counts_to_offsets(counts)[:-1]),
            pa.array(counts),
        ]
        yield ids, pa.StructArray.from_arrays(columns, ["doc_id", "offset", "n_tokens"])
        token_offset += len(ids)


def _pack_sequences(
    chunks: Iterable[tuple[np.ndarray, pa.StructArray]], packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    tokens_per_batch = packing.sequence_length * packing.sequences_per_batch
    token_offset = 0
    pending_ids, pending_documents = [], []
    for ids, documents in chunks:
        ids = np.concatenate([*pending_ids, ids])
        documents = pa.concat_arrays([*pending_documents, documents])
        while len(ids) >= tokens_per_batch:
            split_index = int(
                np.searchsorted(
                    documents.field("offset").to_numpy(),
                    token_offset + tokens_per_batch,
                )
            )
            yield _build_sequence_batch(
                ids[:tokens_per_batch], documents[:split_index], token_offset, packing
            )
            ids = ids[tokens_per_batch:]
            documents = documents[split_index:]
            token_offset = token_offset + tokens_per_batch
        pending_ids, pending_documents = ([ids], [documents]) if len(ids) else ([], [])
    if pending_ids:
        yield _build_sequence_batch(
            *pending_ids, *pending_documents, token_offset, packing
        )


def _build_sequence_batch(
    ids: np.ndarray, documents: pa.StructArray, offset: int, packing: PackingConfig
) -> pa.RecordBatch:
    seq_len = packing.sequence_length
    padding = (0, -len(ids) % seq_len)
    padded_ids = np.pad(ids, padding, constant_values=packing.end_id)
    mask = np.pad(np.ones(len(ids), bool), padding)
    list_offsets = np.searchsorted(
        documents.field("offset").to_numpy(),
        offset + np.arange(0, len(padded_ids) + 1, seq_len),
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(padded_ids), seq_len
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(mask), seq_len
            ),
            "documents": pa.ListArray.from_arrays(list_offsets, documents),
        }
    )


def _read(batches: Batches, with_ids: bool) -> Iterator[list]:
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        reader = TokenFileReader(manifest_entry["path"])
        for batch_index in range(reader.batches):
            doc_ids, offsets, counts = (
                reader.batch(batch_index)["documents"].flatten().flatten()
            )
            if not len(doc_ids):
                continue
            offsets, counts = offsets.to_numpy(), counts.to_numpy()
            ids = [
                reader.ids(offset, count).astype("<u4")
                for offset, count in zip(offsets.tolist(), counts.tolist())
            ]
            columns = [
                doc_ids,
                manifest_entry["start"] + offsets,
                counts,
                list(map(zlib.crc32, ids)),
            ]
            if with_ids:
                columns.append(
                    pa.ListArray.from_arrays(
                        counts_to_offsets(counts), np.concatenate(ids).view(np.int32)
                    )
                )
            yield columns

"""Count the items each owner shares with other owners, shuffling 12 bytes per item.

Items and counts are shuffled as packed binary arrays, since one row per item would be several times the corpus size.
Items are compared by truncated hash, so collisions can overcount but never undercount, which is safe for a filter.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    assign_buckets,
    get_data_and_offsets,
    run_start_mask,
    run_lengths,
    mix64,
)
from tallyhouse.llm.tasks import Batches, map_batches
from tallyhouse.session import get_shuffle_partitions

OwnerItemBatches = Iterable[tuple[np.ndarray, np.ndarray]]

_MIN_ITEMS_PER_TASK = 100_000
_MAX_ITEMS_PER_TASK = 2_000_000
_ITEMS_PER_FLUSH = 1_000_000

# A packet pairs owner ids with 32-bit values: truncated item hashes, or shared-item counts when is_count is true.
_PACKET_SCHEMA = "shard int, is_count boolean, holders binary, numbers binary"

# Sentinel owner id for an item that a task has already seen more than once.
_MULTIPLE_OWNERS = -1


def count_shared_items(
    df: DataFrame, holdings: Callable[[Batches], OwnerItemBatches], items: int
) -> DataFrame:
    """Return ``holder, shared`` for each owner with at least one shared item.

    ``holdings`` maps a task's batches to arrays of owner ids and 64-bit item hashes; ``items`` is the estimated total
    item count. Duplicates are counted map-side and shuffled once, so the shuffle volume of a hot item scales with the
    number of tasks rather than with its frequency.
    """
    items_per_task = np.clip(
        items / get_shuffle_partitions(df.sparkSession),
        _MIN_ITEMS_PER_TASK,
        _MAX_ITEMS_PER_TASK,
    )
    shards = max(ceil(items / items_per_task), 1)
    packets = map_batches(
        df, _send_items, _PACKET_SCHEMA, holdings=holdings, shards=shards
    )
    partial_counts = map_batches(
        packets.repartitionById(shards, "shard"),
        _match_items,
        _PACKET_SCHEMA,
        shards=shards,
    )
    return map_batches(
        partial_counts.repartitionById(shards, "shard"),
        _add_counts,
        "holder long, shared long",
    )


def _send_items(
    batches: Batches, holdings: Callable[[Batches], OwnerItemBatches], shards: int
) -> Iterator[tuple]:
    for owners, items in _coalesce_batches(holdings(batches)):
        order = np.argsort(items)
        owners, items = owners[order], items[order]
        is_run_start = run_start_mask(items)
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        yield _build_packets(
            assign_buckets(items[is_run_start], shards),
            False,
            np.where(is_unique, owners, _MULTIPLE_OWNERS)[is_run_start],
            items[is_run_start],
        )
        yield _build_count_packets(owners[~is_unique], shards)


def _match_items(batches: Batches, shards: int) -> Iterator[tuple]:
    item_packets = []
    for batch in batches:
        is_count = batch["is_count"].to_numpy(zero_copy_only=False)
        item_packets.append(batch.filter(~is_count))
        yield batch.filter(is_count).columns
    owners, hashes = _unpack_packets(item_packets)
    sorted_keys = np.sort(
        hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    owners = owners[sorted_keys.astype(np.uint32)]
    is_run_start = run_start_mask(sorted_keys >> 32)
    has_multiple_owners = np.logical_or.reduceat(
        run_start_mask(owners) & ~is_run_start, np.flatnonzero(is_run_start)
    )
    yield _build_count_packets(
        owners[
            np.repeat(has_multiple_owners, run_lengths(is_run_start))
            & (owners != _MULTIPLE_OWNERS)
        ],
        shards,
    )


def _add_counts(batches: Batches) -> Iterator[tuple]:
    owners, counts = _unpack_packets(list(batches))
    unique_owners, owner_indices = np.unique(owners, return_inverse=True)
    yield unique_owners, np.bincount(owner_indices, counts).astype(np.int64)


def _coalesce_batches(holdings: OwnerItemBatches) -> OwnerItemBatches:
    buffer, count = [], 0
    for owners, items in holdings:
        buffer.append((owners, items))
        count += len(items)
        if count >= _ITEMS_PER_FLUSH:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _build_count_packets(owners: np.ndarray, shards: int) -> tuple:
    owners, counts = np.unique(owners, return_counts=True)
    shard_ids = assign_buckets(mix64(owners), shards)
    order = np.argsort(shard_ids)
    return _build_packets(shard_ids[order], True, owners[order], counts[order])


def _build_packets(
    shard_ids: np.ndarray, is_count: bool, owners: np.ndarray, payloads: np.ndarray
) -> tuple:
    """Pack each run of consecutive entries with the same shard id into one row."""
    is_run_start = run_start_mask(shard_ids)
    offsets = counts_to_offsets(run_lengths(is_run_start)).astype(np.int32)

    def pack(values: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    return (
        shard_ids[is_run_start],
        np.full(len(offsets) - 1, is_count),
        pack(owners),
        pack(payloads.astype(np.uint32)),
    )


def _unpack_packets(packets: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    owners, payloads = (
        b"".join(get_data_and_offsets(batch[name])[0] for batch in packets)
        for name in ("holders", "numbers")
    )
    return np.frombuffer(owners, np.int64), np.frombuffer(payloads, np.uint32)

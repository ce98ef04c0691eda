"""Run a token-counting transducer over all chunks of a text in parallel.

Each chunk defines a map from its entry state to its exit state and emitted token count. There are too many states
to enumerate that map, but whitespace resets them all, so it is stored as the chunk's *head* (up to the first reset)
plus the count and exit state of the tail, which do not depend on the entry state. Maps compose associatively, and a
work-efficient prefix scan (Ladner and Fischer, 1980) yields the cumulative count after every chunk in O(log n) steps.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import chain

import numpy as np

from tallyhouse.llm.bpe_transducer import START_STATE, State, TextTransducer

# The transition cache uses about 250 bytes per state.
MAX_STATES = 500_000

_STATE_MAP_DTYPE = np.dtype(
    [
        ("head", "i8"),
        ("head_length", "i8"),
        ("resets", "?"),
        ("count", "i8"),
        ("exit", "i8"),
    ]
)
_SYMBOL_BITS = 21
_COUNT_BITS = 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_EMPTY_SLOT = -1

# With fewer lanes than this, a scalar loop is faster than vectorized operations.
_SCALAR_LANE_THRESHOLD = 12


class TransitionTable:
    """A hash table of transducer transitions that supports vectorized lookups across many lanes.

    Few of the possible states ever occur, so transitions are compiled lazily on first use. State 0 is the start state.
    """

    def __init__(self, transducer: TextTransducer, max_states: int = MAX_STATES):
        self.transducer = transducer
        self._max_states = max_states
        self._clear()

    def make_room(self, state_id: int) -> int:
        """Clear the cache if it exceeds the state limit, and return the given state's id, which may have changed."""
        if len(self._states) <= self._max_states:
            return state_id
        state = self._state(state_id)
        self._clear()
        return self._number(state)

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next state and emitted token count for each lane."""
        keys = states << _SYMBOL_BITS | symbols
        values = self._values.take(self._slots(keys))
        if len(missing := np.flatnonzero(values == _EMPTY_SLOT)):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            new_values = np.array([self._compile(key) for key in new_keys.tolist()])
            self._insert(new_keys, new_values)
            values[missing] = new_values[inverse]
        return values >> _COUNT_BITS, values & (1 << _COUNT_BITS) - 1

    def run(
        self,
        states: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple:
        """Return each lane's state and token count after it consumes its slice of ``symbols``."""
        states, counts, lanes, offset = (
            states.copy(),
            np.zeros(len(states), np.int64),
            np.flatnonzero(lengths),
            0,
        )
        while len(lanes) >= _SCALAR_LANE_THRESHOLD:
            states[lanes], emitted = self.step(
                states[lanes], symbols[starts[lanes] + offset]
            )
            counts[lanes] += emitted
            offset += 1
            lanes = lanes[lengths[lanes] > offset]
        transition = lru_cache(maxsize=1 << 16)(self._compile)
        for lane in lanes:
            state = int(states[lane])
            count = int(counts[lane])
            for symbol in symbols[
                starts[lane] + offset : starts[lane] + lengths[lane]
            ].tolist():
                state, emitted = divmod(
                    transition(state << _SYMBOL_BITS | symbol), 1 << _COUNT_BITS
                )
                count += emitted
            states[lane], counts[lane] = state, count
        return states, counts

    def _clear(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._number(START_STATE)
        self._allocate(1 << 12)

    def _allocate(self, capacity: int) -> None:
        self._keys, self._values, self._used = (
            np.full(capacity, _EMPTY_SLOT),
            np.full(capacity, _EMPTY_SLOT),
            0,
        )

    def _compile(self, key: int) -> int:
        state, count = self.transducer.step(
            self._state(key >> _SYMBOL_BITS), chr(key & (1 << _SYMBOL_BITS) - 1)
        )
        return self._number(state) << _COUNT_BITS | count

    def _number(self, state: State) -> int:
        packed = array("i", [state[0], *chain.from_iterable(state[1])]).tobytes()
        state_id = self._numbers.setdefault(packed, len(self._states))
        if state_id == len(self._states):
            self._states.append(packed)
        return state_id

    def _state(self, state_id: int) -> State:
        packed = iter(array("i", self._states[state_id]))
        return next(packed), tuple(zip(packed, packed, packed))

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's existing slot or insertion slot by linear probing."""
        slots = (
            keys.view(np.uint64) * _HASH_MULTIPLIER >> 65 - len(self._keys).bit_length()
        ).view(np.int64)
        lanes = np.flatnonzero(self._keys.take(slots) != keys)
        while len(lanes):
            probed_keys = self._keys[slots[lanes]]
            lanes = lanes[(probed_keys != keys[lanes]) & (probed_keys != _EMPTY_SLOT)]
            slots[lanes] = slots[lanes] + 1 & len(self._keys) - 1
        return slots

    def _insert(self, keys: np.ndarray, values: np.ndarray) -> None:
        if 2 * (self._used + len(keys)) > len(self._keys):
            occupied = self._keys != _EMPTY_SLOT
            keys = np.append(self._keys[occupied], keys)
            values = np.append(self._values[occupied], values)
            self._allocate(2 << len(keys).bit_length())
        self._used += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]


def scan_chunks(
    table: TransitionTable, chunks: np.ndarray, initial_state: int
) -> tuple[np.ndarray, int]:
    """Scan rows of code points from ``initial_state``, returning cumulative token counts per row and the final state."""
    initial_map = np.array([(0, 0, True, 0, initial_state)], _STATE_MAP_DTYPE)
    prefixes = _prefix_scan(
        table,
        chunks.reshape(-1),
        np.concatenate([initial_map, _build_chunk_maps(table, chunks)]),
    )
    return prefixes["count"][1:], int(prefixes["exit"][-1])


def _build_chunk_maps(table: TransitionTable, chunks: np.ndarray) -> np.ndarray:
    num_chunks, width = chunks.shape
    is_reset = (chunks == ord(" ")) | (chunks == ord("\n"))
    maps = np.zeros(num_chunks, _STATE_MAP_DTYPE)
    maps["head"], maps["resets"] = width * np.arange(num_chunks), is_reset.any(axis=1)
    maps["head_length"] = np.where(maps["resets"], is_reset.argmax(axis=1) + 1, width)
    tails = np.where(np.arange(width) < maps["head_length"][:, None], ord(" "), chunks)
    states = np.zeros(num_chunks, np.int64)
    counts = np.zeros(num_chunks, np.int64)
    for symbols in np.ascontiguousarray(tails.T):
        states, emitted = table.step(states, symbols)
        counts += emitted
    maps["count"], maps["exit"] = counts, states
    return maps


def _compose_maps(
    table: TransitionTable, symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compose the state maps of adjacent segments, applying ``left`` and then ``right``."""
    has_reset = left["resets"]
    states, counts = table.run(
        left["exit"],
        symbols,
        right["head"],
        np.where(has_reset, right["head_length"], 0),
    )
    composed = left.copy()
    composed["head_length"] += np.where(has_reset, 0, right["head_length"])
    composed["resets"] |= right["resets"]
    composed["count"] += counts + right["count"]
    composed["exit"] = np.where(right["resets"], right["exit"], states)
    return composed


def _prefix_scan(
    table: TransitionTable, symbols: np.ndarray, maps: np.ndarray
) -> np.ndarray:
    if len(maps) == 1:
        return maps
    prefixes = maps.copy()
    prefixes[1::2] = _prefix_scan(
        table, symbols, _compose_maps(table, symbols, maps[:-1:2], maps[1::2])
    )
    prefixes[2::2] = _compose_maps(table, symbols, prefixes[1:-1:2], maps[2::2])
    return prefixes

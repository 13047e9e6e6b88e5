"""Memoize an expensive per-word function with far less memory and lookup time than a Python dict."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from leasemart.llm.batches import utf8_buffer

SLOT_BITS = 22

_OFFSET_TYPE = np.dtype(np.int32)
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


class WordCache:
    """Cache for an element-wise function over binary arrays. It is cleared before it would exceed `max_bytes`."""

    def __init__(self, compute: Callable[[pa.Array], pa.Array], max_bytes: int):
        self._compute = compute
        self._max_bytes = min(max_bytes, np.iinfo(_OFFSET_TYPE).max)
        self._entry_of_slot = np.empty(1 << SLOT_BITS, np.int32)
        self._clear()

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the values for distinct, non-empty words, computing cache misses. Hash collisions count as misses."""
        slots = _hash_to_slots(words)
        indices = self._entry_of_slot[slots]
        cached_values = self._values.take(indices)
        is_miss = pc.not_equal(self._words.take(indices), words)
        miss_indices = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        if not len(miss_indices):
            return cached_values
        new_words = words.take(miss_indices)
        new_values = self._compute(new_words).cast(cached_values.type)
        self._remember(slots[miss_indices], new_words, new_values)
        return pc.replace_with_mask(cached_values, is_miss, new_values)

    def _remember(self, slots: np.ndarray, words: pa.Array, values: pa.Array) -> None:
        n_bytes = sum(
            len(utf8_buffer(array)[0]) + len(array) * _OFFSET_TYPE.itemsize
            for array in (words, values)
        )
        if n_bytes > self._max_bytes:
            return
        if self._n_bytes + n_bytes > self._max_bytes:
            self._clear()
        self._n_bytes += n_bytes
        self._values.extend(values)
        self._entry_of_slot[slots] = self._words.extend(words)

    def _clear(self) -> None:
        self._entry_of_slot.fill(0)
        self._words, self._values = _GrowableBinaryArray(
            self._max_bytes
        ), _GrowableBinaryArray(self._max_bytes)
        self._n_bytes = 0


class _GrowableBinaryArray:
    """An append-only binary array with a capacity of `max_bytes`, initialized with one empty entry.

    Buffers are preallocated, so appending never reallocates. Only pages that have been written use physical memory.
    """

    def __init__(self, max_bytes: int):
        self._data = np.empty(max_bytes, np.uint8)
        self._offsets = np.empty(2 + max_bytes // _OFFSET_TYPE.itemsize, _OFFSET_TYPE)
        self._offsets[:2], self._n_entries = 0, 1

    def extend(self, values: pa.Array) -> np.ndarray:
        """Append the values and return their indices."""
        first_index = self._n_entries
        start = self._offsets[self._n_entries]
        data, offsets = utf8_buffer(values)
        self._offsets[first_index : first_index + len(offsets)] = start + offsets
        self._data[start : start + len(data)] = data
        self._n_entries += len(values)
        return first_index + np.arange(len(values))

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return (
            pa.Array.from_buffers(pa.binary(), self._n_entries, buffers)
            .take(indices)
            .cast(pa.large_binary())
        )


def _hash_to_slots(words: pa.Array) -> np.ndarray:
    """Hash each word to a slot using its length and its first and last eight bytes."""
    data, offsets = utf8_buffer(words)
    lengths = np.diff(offsets).astype(np.uint64)
    byte_windows = np.ndarray(len(data) + 9, "<u8", np.pad(data, 8), strides=(1,))
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    prefix = byte_windows[offsets[:-1] + 8] << excess_bits
    suffix = byte_windows[offsets[1:]] >> excess_bits
    mixed = (suffix + lengths) * _HASH_BASE ^ prefix
    return ((mixed ^ mixed >> 32) * _HASH_BASE >> 64 - SLOT_BITS).view(np.int64)

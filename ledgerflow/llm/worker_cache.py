"""A fixed-size string-to-bytes cache with vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerflow.llm.arrays import (
    to_binary_array,
    get_string_buffers,
    hash_strings,
    merge_by_mask,
)

_BYTES_PER_ENTRY = 24


class WorkerCache:
    """Memoizes ``compute`` for up to ``capacity`` strings, using about 75 bytes per entry.

    Each hash slot points to the latest entry written to it, and the stored key is compared on
    lookup to detect collisions. The cache is cleared when it is full.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1_200_000
    ) -> None:
        self._compute = compute
        self._entry_of_slot = np.zeros(3 * capacity, np.int32)
        self._keys = _ByteStringPool(capacity)
        self._values = _ByteStringPool(capacity)

    def __call__(self, strings: pa.Array) -> pa.Array:
        """Look up or compute the value of each string. Strings must be distinct and non-empty."""
        slots = (hash_strings(strings) % np.uint64(len(self._entry_of_slot))).view(
            np.int64
        )
        entries = self._entry_of_slot[slots]
        key_matches = pc.equal(
            self._keys.take(entries), strings.cast(pa.large_binary())
        )
        hits = key_matches.to_numpy(zero_copy_only=False)
        cached_values = self._values.take(entries[hits])
        if hits.all():
            return cached_values
        missing_keys = strings.filter(~hits)
        computed_values = self._compute(missing_keys)
        if self._keys.has_room(missing_keys) and self._values.has_room(computed_values):
            self._entry_of_slot[slots[~hits]] = self._keys.add(missing_keys)
            self._values.add(computed_values)
        else:
            self._entry_of_slot[:] = 0
            self._keys.size = self._values.size = 1
        return merge_by_mask(hits, cached_values, computed_values)


class _ByteStringPool:
    """Byte strings stored in one contiguous buffer. Entry 0 is an empty sentinel for "no entry"."""

    def __init__(self, capacity: int) -> None:
        self._data = np.empty(capacity * _BYTES_PER_ENTRY, np.uint8)
        self._bounds = np.zeros(capacity + 2, np.int64)
        self.size = 1

    def take(self, entries: np.ndarray) -> pa.Array:
        return to_binary_array(self._data, self._bounds[: self.size + 1]).take(entries)

    def has_room(self, strings: pa.Array) -> bool:
        n_bytes = self._bounds[self.size] + len(get_string_buffers(strings)[0])
        return self.size + len(strings) < len(self._bounds) and n_bytes <= len(
            self._data
        )

    def add(self, strings: pa.Array) -> np.ndarray:
        (data, offsets), first_entry, used_bytes = (
            get_string_buffers(strings),
            self.size,
            self._bounds[self.size],
        )
        self.size += len(strings)
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[first_entry : self.size + 1] = used_bytes + offsets
        return np.arange(first_entry, self.size)

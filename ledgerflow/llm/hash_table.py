"""A read-only hash table backed by two NumPy arrays, for cheap broadcasts and vectorized lookups."""

import numpy as np

from ledgerflow.llm.arrays import GOLDEN_GAMMA


class HashTable:
    """Maps distinct 64-bit keys to positive values, using linear probing and a load factor <= 0.5."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._bits = max(1, (2 * len(keys) - 1).bit_length())
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._values = np.zeros(1 << self._bits, values.dtype)
        slots = self._first_slots(keys)
        while len(keys):
            is_empty = self._values[slots] == 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = is_empty & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._next(slots[~inserted])

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if the key is absent."""
        slots = self._first_slots(keys)
        result = self._values[slots]
        collisions = np.flatnonzero((result != 0) & (self._keys[slots] != keys))
        while len(collisions):
            slots[collisions] = next_slots = self._next(slots[collisions])
            result[collisions] = values = self._values[next_slots]
            collisions = collisions[
                (values != 0) & (self._keys[next_slots] != keys[collisions])
            ]
        return result

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(GOLDEN_GAMMA)) >> np.uint64(64 - self._bits)).view(
            np.int64
        )

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)

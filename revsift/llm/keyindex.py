"""Look up millions of 64-bit keys in a table of some hundred thousand."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class KeyIndex:
    """Places of sorted, distinct keys.

    Each key has a slot, shared with few others.  A slot names one of its keys,
    so most lookups take one step; the rest are searched for in order.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        bits = max(8, min(24, (8 * len(keys)).bit_length()))
        self._shift = np.uint64(64 - bits)
        self._slots = np.zeros(1 << bits, np.int32)
        self._slots[self._slot_of(keys)] = np.arange(len(keys))

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _MULTIPLIER >> self._shift).view(np.int64)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each wanted key, and the indices of those that are not in the table."""
        if not len(self.keys):
            return np.zeros(len(wanted), np.int32), np.arange(len(wanted))
        places = self._slots[self._slot_of(wanted)]
        others = np.flatnonzero(self.keys[places] != wanted)
        places[others] = np.minimum(np.searchsorted(self.keys, wanted[others]), len(self.keys) - 1)
        return places, others[self.keys[places[others]] != wanted[others]]


class KeyCounter:
    """Counts of keys that come in batches, of which later ones bring few new keys."""

    def __init__(self) -> None:
        self._index = KeyIndex(np.empty(0, np.int64))
        self._counts = np.empty(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_new = 0

    def add(self, keys: np.ndarray, weights: np.ndarray) -> None:
        """Add the weight of each key, 0 included: such a key is listed too."""
        places, unknown = self._index.find(keys)
        known = weights.copy()
        known[unknown] = 0
        self._counts += np.bincount(places, known, len(self._counts)).astype(np.int64)[:len(self._counts)]
        if len(unknown):
            new, slot = np.unique(keys[unknown], return_inverse=True)
            self._new.append((new, np.bincount(slot, weights[unknown]).astype(np.int64)))
            self._n_new += len(new)
        if self._n_new > len(self._counts) // 8:
            self._merge()

    def _merge(self) -> None:
        keys = np.concatenate([self._index.keys, *(k for k, _ in self._new)])
        counts = np.concatenate([self._counts, *(c for _, c in self._new)])
        keys, slot = np.unique(keys, return_inverse=True)
        self._index, self._counts = KeyIndex(keys), np.bincount(slot, counts, len(keys)).astype(np.int64)
        self._new, self._n_new = [], 0

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys in order, with their sums."""
        self._merge()
        return self._index.keys, self._counts

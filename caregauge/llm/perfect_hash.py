"""Minimal perfect hash function for 64-bit keys.

Keys are hashed into one bit array per level. Keys without a collision set their bit, and colliding keys move on to
the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it (Limasset, Rizk, Chikhi
and Peterlongo, "Fast and scalable minimal perfect hashing for massive key sets", 2017).
"""

from dataclasses import dataclass, replace

import numpy as np

from caregauge.llm.array_tables import NOT_FOUND
from caregauge.llm.batches import lengths_to_offsets
from caregauge.llm.words import splitmix64

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` distinct keys to slots 0 to ``n - 1``. ``keys`` stores them in slot order to reject unknown keys."""

    level_sizes: tuple[int, ...]
    words: np.ndarray
    set_before: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash over the distinct values in ``keys``. Input order does not affect the result."""
        levels, pending_keys = [], (keys := np.unique(keys))
        while len(pending_keys):
            size = _BITS_PER_KEY * len(pending_keys)
            bit_positions = _hash_to_slots(pending_keys, len(levels), size)
            levels.append(np.bincount(bit_positions, minlength=size) == 1)
            pending_keys = pending_keys[~levels[-1][bit_positions]]
        padding = np.zeros(-sum(map(len, levels)) % 64, bool)
        words = np.packbits(np.concatenate([*levels, padding]), bitorder="little").view(
            "<u8"
        )
        unordered = cls(
            tuple(map(len, levels)),
            words,
            lengths_to_offsets(np.bitwise_count(words)),
            keys,
        )
        return replace(unordered, keys=keys[np.argsort(unordered._unverified(keys))])

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or :data:`NOT_FOUND` for keys the hash was not built from."""
        slots = self._unverified(keys)
        candidates = np.flatnonzero(slots != NOT_FOUND)
        slots[candidates[self.keys[slots[candidates]] != keys[candidates]]] = NOT_FOUND
        return slots

    def _unverified(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), NOT_FOUND)
        pending_indices = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            word_index, bit_index = np.divmod(
                level_offset + _hash_to_slots(keys[pending_indices], level, size), 64
            )
            prefix_bits = self.words[word_index] << (63 - bit_index).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending_indices[is_set]] = (
                self.set_before[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending_indices = pending_indices[~is_set]
            level_offset = level_offset + size
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (splitmix64(splitmix64(keys) + level) % size).view(np.int64)

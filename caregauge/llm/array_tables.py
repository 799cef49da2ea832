"""Lookup tables backed by flat arrays, with a few bytes per entry and vectorized lookups over whole columns."""

import numpy as np

NOT_FOUND = -1

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SYMBOL_BITS = 9


class DynamicArray:
    """A growable, append-only array. Only the first ``size`` elements of ``values`` are in use."""

    def __init__(self, dtype: type):
        self.values, self.size = np.zeros(1, dtype), 0

    def extend(self, new_values: np.ndarray) -> None:
        end = self.size + len(new_values)
        if end > len(self.values):
            self.values = np.pad(self.values, (0, end + end // 4 - len(self.values)))
        self.values[self.size : end], self.size = new_values, end


class HashIndex:
    """An open-addressing hash table that maps 64-bit keys to sequential ids, from 0 in insertion order."""

    def __init__(self):
        self.keys = DynamicArray(np.int64)
        self._slots = np.full(2, NOT_FOUND, np.int32)

    @property
    def nbytes(self) -> int:
        return self.keys.values.nbytes + self._slots.nbytes

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of each key, or :data:`NOT_FOUND` if it is missing."""
        slots = self._home(keys)
        stored_keys = self.keys.values
        ids = self._slots[slots].astype(np.int64)
        pending = np.flatnonzero((ids != NOT_FOUND) & (stored_keys[ids] != keys))
        while len(pending):
            slots[pending] = probed_slots = (slots[pending] + 1) & (
                len(self._slots) - 1
            )
            ids[pending] = probed_ids = self._slots[probed_slots]
            pending = pending[
                (probed_ids != NOT_FOUND) & (stored_keys[probed_ids] != keys[pending])
            ]
        return ids

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Insert keys and return their ids. The keys must be distinct and not already in the index."""
        first_id = self.keys.size
        self.keys.extend(keys)
        pending_ids = new_ids = np.arange(first_id, self.keys.size)
        if 3 * self.keys.size > len(self._slots):
            self._slots = np.full(
                1 << (3 * self.keys.size).bit_length(), NOT_FOUND, np.int32
            )
            pending_ids = np.arange(self.keys.size)
        slots = self._home(self.keys.values[pending_ids])
        while len(pending_ids):
            is_free = self._slots[slots] == NOT_FOUND
            self._slots[slots[is_free]] = pending_ids[is_free]
            collided = self._slots[slots] != pending_ids
            pending_ids = pending_ids[collided]
            slots = (slots[collided] + 1) & (len(self._slots) - 1)
        return new_ids

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _HASH_MULTIPLIER
            >> 65 - len(self._slots).bit_length()
        ).view(np.int64)


class Trie:
    """Assigns node ids to strings of symbols below 512, and to all their prefixes. Node 0 is the empty string."""

    def __init__(self):
        self._edges = HashIndex()

    def __len__(self) -> int:
        return self._edges.keys.size + 1

    @property
    def nbytes(self) -> int:
        return self._edges.nbytes

    def step(
        self, nodes: np.ndarray, symbols: np.ndarray, grow: bool = False
    ) -> np.ndarray:
        """Return each node's child for its symbol. A missing child is inserted if ``grow``, else :data:`NOT_FOUND`."""
        keys = nodes << _SYMBOL_BITS | symbols
        edges = self._edges.find(keys)
        if grow and len(missing := np.flatnonzero(edges == NOT_FOUND)):
            unique_keys, inverse = np.unique(keys[missing], return_inverse=True)
            edges[missing] = self._edges.add(unique_keys)[inverse]
        return edges + (edges != NOT_FOUND)

    def walk(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        grow: bool = False,
    ) -> np.ndarray:
        """Return the node for each string ``symbols[start:end]``, handling missing nodes as in :meth:`step`."""
        nodes = np.zeros(len(starts), np.int64)
        active = np.flatnonzero(starts < ends)
        depth = 0
        while len(active):
            positions = starts[active] + depth
            nodes[active] = children = self.step(
                nodes[active], symbols[positions], grow
            )
            active = active[(children != NOT_FOUND) & (positions + 1 < ends[active])]
            depth = depth + 1
        return nodes

    def spell(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Reconstruct the strings of the given nodes and return their concatenated symbols and their lengths."""
        lengths = np.zeros(len(nodes), np.int64)
        reversed_steps = []
        rows = np.flatnonzero(nodes)
        nodes = nodes[nodes > 0]
        while len(rows):
            parents, last_symbols = np.divmod(
                self._edges.keys.values[nodes - 1], 1 << _SYMBOL_BITS
            )
            reversed_steps.append((rows, last_symbols))
            lengths[rows] += 1
            rows = rows[parents > 0]
            nodes = parents[parents > 0]
        symbols = np.empty(lengths.sum(), np.int16)
        ends = np.cumsum(lengths)
        for offset_from_end, (rows, last_symbols) in enumerate(reversed_steps, 1):
            symbols[ends[rows] - offset_from_end] = last_symbols
        return symbols, lengths

"""Per-task cache of token ids, to avoid re-encoding repeated words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from caregauge.llm.batches import concat_lists, from_byte_buffer

Encode = Callable[[pa.LargeBinaryArray], pa.ListArray]


class TokenCache:
    """Caches each encoder's token ids by text chunk. The cache is cleared once it exceeds ``max_bytes``."""

    def __init__(self, *encoders: Encode, max_bytes: int):
        self._encoders = encoders
        self._max_bytes = max_bytes
        self._start_afresh()

    def encode(
        self, data: np.ndarray, chunk_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> list[pa.ListArray]:
        """Return each encoder's token ids for the texts. No token may span a chunk boundary."""
        if sum(array.nbytes for array in (self._chunks, *self._ids)) > self._max_bytes:
            self._start_afresh()
        n_cached = len(self._chunks)
        dict_encoded = pa.concat_arrays(
            [self._chunks, from_byte_buffer(data, chunk_offsets)]
        ).dictionary_encode()
        self._chunks, new_chunks = (
            dict_encoded.dictionary,
            dict_encoded.dictionary[n_cached:],
        )
        self._ids = [
            pa.concat_arrays([ids, encode(new_chunks)])
            for ids, encode in zip(self._ids, self._encoders)
        ]
        first_chunk_idx = np.searchsorted(chunk_offsets, text_offsets)
        return [
            concat_lists(ids.take(dict_encoded.indices[n_cached:]), first_chunk_idx)
            for ids in self._ids
        ]

    def _start_afresh(self) -> None:
        self._chunks = pa.array([], pa.large_binary())
        self._ids = [pa.array([], pa.list_(pa.int32())) for _ in self._encoders]

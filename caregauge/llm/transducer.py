"""Finite-state transducers for byte-level BPE: encoding bytes to token ids and decoding token bytes to text."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caregauge.llm.array_tables import NOT_FOUND, DynamicArray, HashIndex, Trie
from caregauge.llm.batches import (
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)

_END = 256
_NO_MERGE = (1 << 31) - 1
_LANE, _RUN_UP = 48, 16
_BUDGET_BYTES_PER_SYMBOL = 128
_ARCS_AT_ONCE = 1 << 13


class MergeTable:
    """A vocabulary compiled into arrays: a trie of its tokens and a lookup from token pair to merged token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.tokens = pa.array(ranks, pa.large_binary())
        self.ids = np.fromiter(ranks.values(), np.int64)
        data, offsets = to_byte_buffer(self.tokens)
        self.prefixes = Trie()
        self.prefixes.step(np.zeros(1, np.int64), np.array([_END]), grow=True)
        nodes = self.prefixes.walk(data, offsets[:-1], offsets[1:], grow=True)
        node_to_id = np.full(len(self.prefixes) + 1, NOT_FOUND)
        node_to_id[nodes] = self.ids

        token_idx = np.repeat(np.arange(len(ranks)), np.diff(offsets))
        split_points = np.arange(len(data))
        left = node_to_id[self.prefixes.walk(data, offsets[token_idx], split_points)]
        right = node_to_id[
            self.prefixes.walk(data, split_points, offsets[token_idx + 1])
        ]
        is_valid_split = (left != NOT_FOUND) & (right != NOT_FOUND)
        self._pairs = HashIndex()
        self._pairs.add(left[is_valid_split] << 32 | right[is_valid_split])
        self._made = np.append(self.ids[token_idx[is_valid_split]], _NO_MERGE)
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])

    def apply(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to short strings, lowest rank first. Return the id of the token ending at each byte, if any."""
        id_ending_at = np.full(len(data), NOT_FOUND)
        ids = self._byte_ids[data]
        last_byte = np.arange(len(data))
        lengths = lengths[lengths > 0]
        while len(ids):
            offsets = lengths_to_offsets(lengths)
            merged_ids = self._made[self._pairs.find(ids << 32 | np.roll(ids, -1))]
            merged_ids[offsets[1:] - 1] = _NO_MERGE
            min_rank, merge_pos = np.divmod(
                np.minimum.reduceat(
                    merged_ids << 32 | np.arange(len(ids)), offsets[:-1]
                ),
                1 << 32,
            )
            has_merge = min_rank != _NO_MERGE
            active = np.repeat(has_merge, lengths)
            id_ending_at[last_byte[~active]] = ids[~active]
            ids[merge_pos[has_merge] + 1], active[merge_pos[has_merge]] = (
                min_rank[has_merge],
                False,
            )
            ids = ids[active]
            last_byte = last_byte[active]
            lengths = lengths[has_merge] - 1
        return id_ending_at


class MergeTransducer:
    """Streaming BPE encoder that reads bytes left to right and emits the same ids as lowest-rank-first merging.

    The underlying automaton is nondeterministic: each hypothesis picks a start for the current token and follows
    it through the vocabulary's prefix trie. No merge crosses a token boundary, so a hypothesis determines all the
    preceding tokens. A deterministic state is the set of active hypotheses, identified by the bytes not yet
    emitted. An arc emits the tokens on which all hypotheses agree. A hypothesis spans at most the longest token,
    and the lookahead is bounded by the vocabulary rather than the input (Berglund and van der Merwe,
    "Formalizing BPE Tokenization", 2023).

    Arcs are built lazily and cached in arrays. The cache is cleared once it exceeds ``max_bytes``, which costs
    time but does not affect the results.
    """

    def __init__(self, merges: MergeTable, max_bytes: int = 32 << 20):
        self._merges, self._max_bytes = merges, max_bytes
        self._start_afresh()

    @property
    def nbytes(self) -> int:
        """The current size of the arc cache in bytes."""
        return self._arcs.nbytes + sum(
            array.values.nbytes
            for array in (self._targets, self._output_ends, self._outputs)
        )

    def feed(self, state: bytes, data: bytes) -> tuple[list[int], bytes]:
        """Consume ``data`` and return the finalized ids and the next state. The start state is ``b""``."""
        ids, _, pending = self._read(np.frombuffer(state + data, np.uint8))
        return ids.tolist(), bytes(pending.tolist())

    def finish(self, state: bytes) -> list[int]:
        """Flush the pending ids at the end of the input."""
        return self._read(np.array([*state, _END]))[0].tolist()

    def encode_all(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Encode complete pieces. A piece in the vocabulary maps to that token, even if merges cannot reach it."""
        token_idx = (
            pc.index_in(pieces, self._merges.tokens).fill_null(NOT_FOUND).to_numpy()
        )
        in_vocab = np.flatnonzero(token_idx != NOT_FOUND)
        out_of_vocab = np.flatnonzero(token_idx == NOT_FOUND)
        data, offsets = to_byte_buffer(pieces.take(out_of_vocab))
        ids, piece_ends, _ = self._read(
            np.insert(data.astype(np.int16), offsets[1:], _END)
        )
        combined = pa.ListArray.from_arrays(
            np.concatenate([np.arange(len(in_vocab) + 1), len(in_vocab) + piece_ends]),
            np.concatenate(
                [self._merges.ids[token_idx[in_vocab]], ids], dtype=np.int32
            ),
        )
        return combined.take(np.argsort(np.concatenate([in_vocab, out_of_vocab])))

    def _start_afresh(self) -> None:
        """Clear the arc cache.

        An arc is the trie node for its state's bytes followed by its symbol. An arc with no output is its own target.
        """
        self._arcs = Trie()
        self._targets, self._output_ends, self._outputs = (
            DynamicArray(np.int32) for _ in range(3)
        )
        self._add_silent_arcs()

    def _add_silent_arcs(self) -> None:
        silent_arcs = np.arange(self._targets.size, len(self._arcs))
        self._targets.extend(silent_arcs)
        self._output_ends.extend(np.full(len(silent_arcs), self._outputs.size))

    def _read(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run from the start state. Return the emitted ids, each piece's end offset in them, and the pending bytes."""
        ids = [np.empty(0, np.int32)]
        piece_ends = [np.empty(0, np.int64)]
        pending = symbols[:0]
        n_ids = 0
        block_size = max(self._max_bytes // _BUDGET_BYTES_PER_SYMBOL, 1)
        for start in range(0, len(symbols), block_size):
            block = np.concatenate([pending, symbols[start : start + block_size]])
            path = self._arcs_taken(block)
            output_starts = self._output_ends.values[path - 1]
            n_emitted = self._output_ends.values[path] - output_starts
            ids.append(self._outputs.values[concat_ranges(output_starts, n_emitted)])
            piece_ends.append(n_ids + np.cumsum(n_emitted)[block == _END])
            pending = self._arcs.spell(self._targets.values[path[-1:]])[0]
            n_ids = n_ids + len(ids[-1])
            if self.nbytes > self._max_bytes:
                self._start_afresh()
        return np.concatenate(ids), np.concatenate(piece_ends), pending

    def _arcs_taken(self, symbols: np.ndarray) -> np.ndarray:
        """Return the arc taken at each symbol. Pieces run in vectorized lanes, with long pieces split across several.

        A lane that starts mid-piece speculates on its start state using a short warm-up. If the previous lane ends
        in a different state, the lane is reprocessed.
        """
        path = np.empty(len(symbols), np.int64)
        piece_starts = np.append(0, np.flatnonzero(symbols[:-1] == _END) + 1)
        n_lanes = -(-np.diff(piece_starts, append=len(symbols)) // _LANE)
        lane_idx = concat_ranges(np.zeros_like(n_lanes), n_lanes)
        starts = np.repeat(piece_starts, n_lanes) + _LANE * lane_idx
        inner_lanes = np.flatnonzero(lane_idx)
        ends = np.append(starts[1:], len(symbols))
        states = np.zeros(len(starts), np.int64)

        def advance(
            positions: np.ndarray, stops: np.ndarray, states: np.ndarray
        ) -> None:
            while len(positions):
                path[positions] = arcs = self._take(states, symbols[positions])
                active = positions + 1 < stops
                positions = positions[active] + 1
                stops = stops[active]
                states = self._targets.values[arcs[active]]

        advance(starts[inner_lanes] - _RUN_UP, starts[inner_lanes], states[inner_lanes])
        states[inner_lanes] = self._targets.values[path[starts[inner_lanes] - 1]]
        advance(starts, ends, states)
        reprocessed = {}
        for start, end, predicted_state in zip(
            *(array[inner_lanes].tolist() for array in (starts, ends, states))
        ):
            if (state := int(self._targets.values[path[start - 1]])) != predicted_state:
                cached_start = reprocessed.setdefault(
                    (state, symbols[start:end].tobytes()), start
                )
                if cached_start == start:
                    advance(*np.array([[start], [end], [state]]))
                path[start:end] = path[cached_start : cached_start + end - start]
        return path

    def _take(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        n_cached = len(self._arcs)
        arcs = self._arcs.step(states.astype(np.int64), symbols, grow=True)
        if len(new_arcs := np.arange(n_cached, len(self._arcs))):
            for start in range(0, len(new_arcs), _ARCS_AT_ONCE):
                self._determinise(new_arcs[start : start + _ARCS_AT_ONCE])
            self._add_silent_arcs()
        return arcs

    def _determinise(self, arcs: np.ndarray) -> None:
        """Append the output (the tokens on which all active hypotheses agree) and target state of the next arcs."""
        symbols, lengths = self._arcs.spell(arcs)
        offsets = lengths_to_offsets(lengths)
        arc_idx = np.repeat(np.arange(len(arcs)), lengths)
        partial_token_nodes = self._merges.prefixes.walk(
            symbols, np.arange(len(symbols)), offsets[arc_idx + 1]
        )
        hypotheses = np.flatnonzero(partial_token_nodes != NOT_FOUND)
        n_hypotheses = np.diff(run_starts(arc_idx[hypotheses]), append=len(hypotheses))
        prefix_lengths = hypotheses - offsets[arc_idx[hypotheses]]
        prefix_positions = concat_ranges(hypotheses - prefix_lengths, prefix_lengths)
        prefix_ids = self._merges.apply(symbols[prefix_positions], prefix_lengths)

        votes = np.bincount(
            prefix_positions[prefix_ids != NOT_FOUND], minlength=len(symbols)
        )
        id_ending_at = np.empty(len(symbols), int)
        id_ending_at[prefix_positions] = prefix_ids
        agreed_ends = np.flatnonzero(votes == n_hypotheses[arc_idx])
        pending_starts = offsets[:-1].copy()
        np.maximum.at(pending_starts, arc_idx[agreed_ends], agreed_ends + 1)
        self._output_ends.extend(
            self._outputs.size + np.searchsorted(agreed_ends, offsets[1:])
        )
        self._outputs.extend(id_ending_at[agreed_ends])
        pending_ends = offsets[1:] - (symbols[offsets[1:] - 1] == _END)
        self._targets.extend(
            self._arcs.walk(symbols, pending_starts, pending_ends, grow=True)
        )


# Well-formed UTF-8 (Unicode Standard, table 3-7): lead bytes, and the range of each byte that must follow.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_EXPECTED_AFTER_LEAD = {
    lead: expected for leads, expected in _UTF8_SEQUENCES for lead in leads
}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers a character split across a token boundary.

    The state is the list of byte ranges still expected. Ill-formed bytes are replaced with U+FFFD.
    """

    def __init__(self):
        self._held = b""

    def feed(self, data: bytes) -> str:
        """Consume ``data`` and return all newly completed characters."""
        data = self._held + data
        expected, n_pending = (), 0
        # An incomplete character has at most three bytes and a lead byte resets the state, so only scan the tail.
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected, n_pending = expected[1:], n_pending + 1
            else:
                expected = _EXPECTED_AFTER_LEAD.get(byte, ())
                n_pending = 1
        n_complete = len(data) - n_pending if expected else len(data)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD if the stream ended mid-character."""
        pending, self._held = self._held, b""
        return "\ufffd" if pending else ""

"""Byte-level BPE encoding and decoding of whole texts, with a given vocabulary and without a shuffle.

Rows are processed independently, so duplicate rows produce duplicate results. Texts are never truncated: a task
holds one slice of texts, or a single oversized text, in memory along with lookup tables of bounded size.
"""

import base64
import sys
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregauge.llm.batches import (
    with_kernel_columns,
    concat_lists,
    from_byte_buffer,
    to_byte_buffer,
    to_python_strings,
    sanitize_text,
)
from caregauge.llm.transducer import MergeTable, MergeTransducer, Utf8StreamDecoder

# Pre-tokenization pattern. Merges stay within a piece: a contraction, letters, numbers, symbols or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SIGN, _LETTER, _NUMBER, _SPACE = range(4)

# Letters and numbers assigned after Unicode 16.0. They are classified as symbols to match tiktoken.
_NEW_UNICODE_CHARS_PATTERN = regex.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f]"
)

_DECODE_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token bytes to rank. The rank is both the token id and its merge priority."""

    ranks: Mapping[bytes, int]

    def __post_init__(self):
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a rank file (a base64 token and its rank on each line) from any path that Spark can read."""
        lines = [
            line.split()
            for line in spark.read.text(path, wholetext=True).first()[0].splitlines()
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``, the token ids of ``text``. There are no special tokens; null or empty text yields no tokens."""
    encoder = _Encoder(vocabulary)
    return with_kernel_columns(
        docs,
        sanitize_text(),
        lambda batches: ([ids] for _, ids in encoder(batches)),
        "ids array<int>",
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``.

    A null array decodes to an empty string. Null or unknown ids and invalid UTF-8 bytes become U+FFFD.
    """
    decoder = _Decoder(vocabulary)
    ids = F.coalesce("ids", F.array()).cast("array<int>")
    return with_kernel_columns(
        df,
        ids,
        lambda batches: ([decoder(batch)] for batch in batches),
        "decoded string",
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single pass."""
    encoder = _Encoder(vocabulary)
    decoder = _Decoder(vocabulary)

    def kernel(batches: Iterator[pa.Array]) -> Iterator[list]:
        return ([ids, decoder(ids)] for _, ids in encoder(batches))

    return with_kernel_columns(
        docs, sanitize_text(), kernel, "ids array<int>, decoded string"
    )


def encode_verified(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids`` and ``round_trips``, which is true if they decode back to the text. Decoded text is not returned."""
    encoder = _Encoder(vocabulary)
    decoder = _Decoder(vocabulary)

    def kernel(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            [ids, list(map(str.__eq__, decoder(ids), to_python_strings(texts)))]
            for texts, ids in encoder(batches)
        )

    return with_kernel_columns(
        docs, sanitize_text(), kernel, "ids array<int>, round_trips boolean"
    )


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Incrementally decode chunks of token bytes. A character is emitted only after its last byte arrives."""
    decoder = Utf8StreamDecoder()
    yield from map(decoder.feed, chunks)
    yield decoder.finish()


class _Encoder:
    """Yields ``(texts, ids)`` for each slice in a task. Pieces are deduplicated per slice before the transducer runs."""

    def __init__(self, vocabulary: Vocabulary):
        self._merges = MergeTable(vocabulary.ranks)
        self._kinds = np.full(sys.maxunicode + 1, _SIGN, np.uint8)
        all_chars = "".join(map(chr, range(len(self._kinds))))
        for char_class, pattern in (
            (_LETTER, r"\p{L}+"),
            (_NUMBER, r"\p{N}+"),
            (_SPACE, r"\s+"),
            (_SIGN, _NEW_UNICODE_CHARS_PATTERN),
        ):
            for match in regex.finditer(pattern, all_chars):
                self._kinds[match.start() : match.end()] = char_class

    def __call__(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        transducer = MergeTransducer(self._merges)
        for texts in batches:
            data, text_offsets = to_byte_buffer(texts)
            piece_offsets = self._piece_offsets(data, text_offsets)
            pieces = from_byte_buffer(data, piece_offsets).dictionary_encode()
            piece_ids = transducer.encode_all(pieces.dictionary).take(pieces.indices)
            yield texts, concat_lists(
                piece_ids, np.searchsorted(piece_offsets, text_offsets)
            )

    def _piece_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the starting byte offset of each :data:`SPLIT_PATTERN` match, followed by the data length."""
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        is_text_start = np.zeros(len(data) + 1, bool)
        is_text_start[text_offsets] = True
        is_text_start = is_text_start[is_char_start]
        code_points = np.frombuffer(
            (str(data, "utf-8") + "\0").encode("utf-32-le"), np.uint32
        )
        char_classes = self._kinds[code_points]
        is_piece_start = is_text_start | (char_classes != np.roll(char_classes, 1))

        # The last character of a whitespace run is its own piece or, if it is a plain space, prefixes the next piece.
        last_space = np.flatnonzero(
            (char_classes[:-1] == _SPACE)
            & (char_classes[1:] != _SPACE)
            & ~is_text_start[1:]
        )
        is_piece_start[last_space], is_piece_start[last_space + 1] = True, code_points[
            last_space
        ] != ord(" ")
        apostrophes = np.flatnonzero(is_piece_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            positions = apostrophes
            for offset, letter in enumerate(suffix, 1):
                positions = positions[
                    (code_points[positions + offset] == ord(letter))
                    & ~is_text_start[positions + offset]
                ]
            (
                is_piece_start[positions + 1],
                is_piece_start[positions + 1 + len(suffix)],
            ) = (False, True)
        return np.flatnonzero(is_char_start)[is_piece_start]


class _Decoder:
    """Decodes a slice of token id lists by looking up each token's bytes and streaming them through a UTF-8 decoder."""

    def __init__(self, vocabulary: Vocabulary):
        tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
        self._unknown = max(tokens_by_rank) + 1
        self._tokens = pa.array(
            [
                tokens_by_rank.get(rank, "\ufffd".encode())
                for rank in range(self._unknown + 1)
            ]
        )

    def __call__(self, ids: pa.ListArray) -> list[str]:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = ids.offsets.to_numpy()
        tokens = self._tokens.take(np.minimum(flat_ids.view(np.uint32), self._unknown))
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets - offsets[0], tokens), b""
        )
        return [
            "".join(decode_stream(_in_blocks(data)))
            for data in to_python_strings(text_bytes)
        ]


def _in_blocks(data: bytes) -> Iterator[bytes]:
    return (
        data[start : start + _DECODE_CHUNK_BYTES]
        for start in range(0, len(data), _DECODE_CHUNK_BYTES)
    )

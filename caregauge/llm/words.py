"""Word splitting and rolling n-gram hashes. Except for normalized words, only ASCII whitespace ends a word."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from caregauge.llm.batches import to_python_strings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def split_normalized_words(text: Column) -> Column:
    """Split on non-alphanumeric ASCII characters and lowercase A-Z. Null yields an empty array."""
    delimiters = "".join(
        character for character in map(chr, range(128)) if not character.isalnum()
    )
    normalized = F.translate(
        text,
        string.ascii_uppercase + delimiters,
        string.ascii_lowercase + " " * len(delimiters),
    )
    return F.array_remove(F.split(F.coalesce(normalized, F.lit("")), " "), "")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, with each word's hash, length in code points and text index."""

    hashes: np.ndarray
    lengths: np.ndarray
    text_no: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        vocabulary = dict_encoded.dictionary
        codes = dict_encoded.indices.to_numpy()
        hashes = np.fromiter(
            map(
                xxh3_64_intdigest, to_python_strings(vocabulary.cast(pa.large_binary()))
            ),
            np.uint64,
        )
        lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
        non_empty = lengths > 0
        return cls(
            hashes[codes[non_empty]],
            lengths[non_empty],
            pc.list_parent_indices(word_lists).to_numpy()[non_empty],
            len(texts),
        )

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-word integer ``values`` by text. Without ``values``, return each text's word count."""
        return np.bincount(self.text_no, values, self.n_texts).astype(np.int64)

    def words_left(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.cumsum(self.per_text())[self.text_no] - np.arange(len(self.hashes))

    def rolling_hashes(self, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``n`` and the hash of the n-gram starting at each word, for ``n`` from 1 to ``max_n``.

        A hash is invalid where fewer than ``n`` words remain in the text.
        """
        hashes = np.zeros_like(self.hashes)
        for n in range(1, max_n + 1):
            incoming = self.hashes[n - 1 :]
            hashes = hashes * _ROLLING_HASH_BASE
            hashes[: len(incoming)] += incoming
            yield n, hashes


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a bijective mix of 64-bit integers."""
    mixed = values.astype(np.uint64) + _ROLLING_HASH_BASE
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)

"""A common interface to pretrained tokenizers: the bytes of each token, and an encoder for space-prefixed text."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from caregauge.llm.bpe import SPLIT_PATTERN

Encoder = Callable[[list[str]], list[list[int]]]


class Tokenizer(Protocol):
    """A tokenizer for use in Spark tasks. It is serialized with the job, so executors do not need its file."""

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id."""

    def encoder(self) -> Encoder:
        """Return a single-threaded encoder for space-prefixed texts. Special tokens are treated as plain text."""


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    definition: bytes

    def token_bytes(self) -> list[bytes]:
        # The vocabulary stores printable Latin-1 bytes as themselves and maps the rest, in order, to U+0100 onwards.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), 0x100)
        )
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        return [
            token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]

    def encoder(self) -> Encoder:
        if n_ranks := self._count_ranks():
            ranks = {
                token: rank for rank, token in enumerate(self.token_bytes()[:n_ranks])
            }
            encoding = tiktoken.Encoding(
                "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            return lambda texts: list(map(encoding.encode_ordinary, texts))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.encode_special_tokens = True
        return lambda texts: [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def _count_ranks(self) -> int:
        """Return the number of ordinary tokens if pre-tokenization is standard and ids follow merge order, else 0."""
        definition = json.loads(self.definition)
        model = definition["model"]
        pre_tokenizer = definition["pre_tokenizer"] or {}
        has_standard_split = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        is_plain_bpe = not definition["normalizer"] and all(
            token["special"] for token in definition["added_tokens"]
        )
        merged_ids = [
            model["vocab"].get("".join(merge).replace(" ", ""))
            for merge in model["merges"]
        ]
        return (
            256 + len(merged_ids)
            if has_standard_split
            and is_plain_bpe
            and merged_ids == list(range(256, 256 + len(merged_ids)))
            else 0
        )


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece model that adds the leading space itself."""

    model: bytes

    def token_bytes(self) -> list[bytes]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return [
            (
                bytes.fromhex(piece[3:5])
                if re.fullmatch("<0x[0-9A-F]{2}>", piece)
                else piece.replace("▁", " ").encode()
            )
            for piece in map(processor.id_to_piece, range(len(processor)))
        ]

    def encoder(self) -> Encoder:
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        return lambda texts: processor.encode(
            [text[1:] for text in texts], num_threads=1
        )


def read_tokenizer(spark: SparkSession, path: str) -> Tokenizer:
    """Load a tokenizer from any Spark-readable path: byte-level BPE for ``.json`` files, otherwise SentencePiece."""
    content = bytes(spark.read.format("binaryFile").load(path).first().content)
    return (
        ByteLevelTokenizer(content)
        if path.endswith(".json")
        else PieceTokenizer(content)
    )

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from caregauge.llm import bpe
from caregauge.llm.queries import read_vocabulary
from caregauge.llm.transducer import MergeTable, MergeTransducer
from caregauge.sources.tables import create_inline_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)

SINGLE_BYTE_RANKS = {bytes([value]): value for value in range(256)}


def build_tiktoken_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary(spark):
    return read_vocabulary(spark)


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(3)
    fragments = [
        *"ab e'\n\t.-9é语😀ก\xa0\x1c\x85\u3000\u0301",
        "  ",
        " ",
        "'ll",
        "'S",
        " the",
        "при",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 999,
        "-" * 999,
        prose(rng, 3_000),
        " ".join(map(chr, range(0x800))),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2_000)
    ]
    tiktoken_encode = build_tiktoken_encoder(vocabulary.ranks)
    rows_by_id = collect_by_id(
        bpe.round_trip(
            with_conflicting_columns(documents(spark, texts), "ids decoded"), vocabulary
        )
    )
    for doc_id, text in enumerate(texts):
        assert (rows_by_id[doc_id].ids, rows_by_id[doc_id].decoded) == (
            tiktoken_encode(text or ""),
            text or "",
        )


def test_pretokenization_matches_tiktoken_for_every_code_point(spark):
    """The ranks merge a leading letter, digit or hyphen with the next byte unless pre-tokenization splits them."""
    merges = [bytes([first, second]) for first in b"a1-" for second in range(256)]
    ranks = SINGLE_BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(merges)}
    characters = [
        chr(code_point)
        for code_point in (
            *range(0xD800),
            *range(0xE000, 0x40000),
            *range(0xE0000, 0xE1000),
        )
    ]
    texts = [
        "".join(f"a{char}\n1{char}\n-{char}\n" for char in characters[offset::64])
        for offset in range(64)
    ]
    encoded = (
        bpe.encode(documents(spark, texts), bpe.Vocabulary(ranks))
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    expected = map(build_tiktoken_encoder(ranks), texts)
    assert all(
        np.array_equal(ids.values, expected_ids)
        for ids, expected_ids in zip(encoded["ids"], expected, strict=True)
    )


@settings(deadline=None, max_examples=40, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.text("abc", max_size=40),
    st.integers(1, 6),
    st.sampled_from([2_000, 1 << 20]),
)
def test_merges_match_tiktoken_for_any_ranks_and_memory_limit(
    tokens, fragment, n_repeats, max_bytes
):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    text = fragment * n_repeats
    pieces = pa.array([text.encode()] * 2, pa.large_binary())
    actual = MergeTransducer(MergeTable(ranks), max_bytes).encode_all(pieces)
    assert actual.to_pylist() == [build_tiktoken_encoder(ranks)(text)] * 2


def test_streaming_encode_matches_tiktoken_with_bounded_lookahead(vocabulary):
    transducer = MergeTransducer(MergeTable(vocabulary.ranks))
    max_token_length = max(map(len, vocabulary.ranks))
    tiktoken_encode = build_tiktoken_encoder(vocabulary.ranks)
    for chunk in ("aaa", "---", "   ", "international", "语言"):
        state, ids = b"", []
        for _ in range(150):
            emitted, state = transducer.feed(state, chunk.encode())
            ids += emitted
            assert len(state) <= 3 * max_token_length
        assert ids + transducer.finish(state) == tiktoken_encode(chunk * 150)


def test_transducer_stays_within_memory_limit_on_long_input(vocabulary):
    piece = "".join(random.Random(1).choices("abcdefghijklmnop", k=60_000))
    merges = MergeTable(vocabulary.ranks)
    pieces = pa.array([piece.encode()], pa.large_binary())
    default_transducer = MergeTransducer(merges)
    capped_transducer = MergeTransducer(merges, max_bytes=1 << 20)
    assert capped_transducer.encode_all(pieces).to_pylist() == [
        build_tiktoken_encoder(vocabulary.ranks)(piece)
    ]
    assert (
        default_transducer.encode_all(pieces) == capped_transducer.encode_all(pieces)
        and capped_transducer.nbytes <= 1 << 20 < default_transducer.nbytes
    )


@settings(database=None)
@given(
    st.lists(
        st.sampled_from(
            [0x41, 0x80, 0x90, 0xA0, 0xBF, 0xC2, 0xE0, 0xED, 0xF0, 0xF4, 0xFF]
        )
    ),
    st.integers(1, 5),
)
def test_decode_stream_matches_one_shot_decode(byte_values, chunk_size):
    data = bytes(byte_values)
    chunks = [
        data[start:end]
        for start, end in pairwise(range(0, len(data) + chunk_size, chunk_size))
    ]
    assert "".join(bpe.decode_stream(chunks)) == data.decode(errors="replace")


def test_decode_stream_emits_character_on_its_final_byte():
    assert list(bpe.decode_stream([b"a\xf0\x9f", b"\x98", b"\x80", b"\xc3"])) == [
        "a",
        "",
        "😀",
        "",
        "\ufffd",
    ]


def test_decode_handles_null_empty_and_out_of_range_ids(spark, vocabulary):
    a_id = vocabulary.ranks[b"a"]
    df = create_inline_table(
        spark,
        [(0, None), (1, []), (2, [a_id, None, -4, 10**9, a_id])],
        "doc_id bigint, ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == [
        "",
        "",
        "a\ufffd\ufffd\ufffda",
    ]


def test_handles_duplicate_rows_nulls_and_empty_input(spark, vocabulary):
    decoded_df = bpe.decode(
        bpe.encode(documents(spark, ["ça va"] * 3, [1, 1, None]), vocabulary),
        vocabulary,
    )
    assert [row.decoded for row in decoded_df.collect()] == ["ça va"] * 3
    assert bpe.encode_verified(documents(spark, [None]), vocabulary).first()[2:] == (
        [],
        True,
    )
    assert bpe.round_trip(documents(spark, []), vocabulary).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})

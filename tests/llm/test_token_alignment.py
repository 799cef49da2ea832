import base64
import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from caregauge.llm.perfect_hash import PerfectHash
from caregauge.llm.queries import read_aligned_tokenizers, read_table, token_alignments
from caregauge.llm.token_alignment import align_tokens, count_links, tokenize_with_both
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import get_data_dir, collect_sorted_tuples


@pytest.fixture(scope="module")
def pair(spark):
    return read_aligned_tokenizers(spark)


@pytest.fixture(scope="module")
def groups_of():
    """Return a reference aligner that encodes a whole text with each library and returns its (A ids, B ids) groups."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    a_tokenizer = tokenizers.Tokenizer.from_file(
        str(tokenizer_dir / "byte_bpe_50k.json")
    )
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )
    a_bytes = list(
        map(
            base64.b64decode,
            (tokenizer_dir / "byte_bpe_50k.tiktoken").read_text().split()[::2],
        )
    )
    pieces = enumerate(b_tokenizer.id_to_piece(list(range(len(b_tokenizer)))))
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in pieces
    ]

    def align_text(text: str | None) -> list[tuple[list[int], list[int]]]:
        a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        b_ids = b_tokenizer.encode(text or "")
        tokens = [a_bytes[token_id] for token_id in a_ids], [
            b_bytes[token_id] for token_id in b_ids
        ]
        if not text or any(b"".join(side) != f" {text}".encode() for side in tokens):
            return []
        a_index_by_offset, b_index_by_offset = (
            {end: i for i, end in enumerate(accumulate(map(len, side), initial=0))}
            for side in tokens
        )
        spans = pairwise(sorted(a_index_by_offset.keys() & b_index_by_offset.keys()))
        return [
            (
                a_ids[a_index_by_offset[start] : a_index_by_offset[end]],
                b_ids[b_index_by_offset[start] : b_index_by_offset[end]],
            )
            for start, end in spans
        ]

    return align_text


def brute_force_alignment(groups_by_doc: dict[int, list]) -> list[tuple]:
    counts = Counter(
        (a[-1], b[-1]) for groups in groups_by_doc.values() for a, b in groups
    )
    max_counts = Counter()
    rows = []
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups in sorted(groups_by_doc.items()):
        links = [(counts[a[-1], b[-1]], max_counts[b[-1]]) for a, b in groups]
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        link_stats = sum(count == max_count for count, max_count in links), sum(
            count for count, _ in links
        )
        serialized_groups = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        rows.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(links),
                *link_stats,
                serialized_groups,
            )
        )
    return rows


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(0, 3_000))
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(random_keys, n_consecutive):
    keys = np.array([*random_keys, *range(n_consecutive)], np.int64)
    perfect_hash = PerfectHash.of(keys)
    unknown_keys = np.setdiff1d(np.arange(-500, 4_000), keys)
    assert sorted(perfect_hash.slots(np.unique(keys))) == list(range(len(set(keys))))
    assert (perfect_hash.keys[perfect_hash.slots(keys)] == keys).all() and (
        perfect_hash.slots(unknown_keys) == -1
    ).all()


def test_alignment_matches_reference_with_multilevel_aggregation_and_small_cache(
    spark, monkeypatch, configure, pair, groups_of
):
    monkeypatch.setattr("caregauge.llm.token_alignment._VECTORS_PER_SUM", 2)
    monkeypatch.setattr("caregauge.llm.token_alignment._CACHE_BYTES", 20_000)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(41)
    fragments = [
        *"ab e'\n\t.-9é语😀ก\xa0\x1c\x85\u3000\u0301ｆ",
        "  ",
        " ",
        "'ll",
        " the",
        " при",
        "<|endoftext|>",
        "<s>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        " " * 99,
        "low ▁ line",
        "<0x41> <unk>",
        prose(rng, 2_000),
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2_000)
    ]
    texts += [
        f"word{i} {'un▁spelled' if i % 3 else 'spelled'}{i} last{i}" for i in range(60)
    ]
    tokenized = tokenize_with_both(
        with_conflicting_columns(documents(spark, texts), "a b groups count"), *pair
    )
    expected = brute_force_alignment(dict(enumerate(map(groups_of, texts))))
    assert (
        collect_sorted_tuples(align_tokens(tokenized, count_links(tokenized)))
        == expected
    )
    assert expected[texts.index("low ▁ line")][1:] == (0, 0, 0, 0, 0, 0, "")


def test_counts_duplicate_rows_and_handles_unseen_token_pairs(spark, pair, groups_of):
    counts = count_links(
        tokenize_with_both(documents(spark, ["the"] * 3, [1, 1, None]), *pair)
    )
    (((a_id,), (b_id,)),) = groups_of("the")
    assert collect_sorted_tuples(counts.table(spark)) == [(a_id, b_id, 3, True)]
    aligned_df = align_tokens(
        tokenize_with_both(documents(spark, ["the cat"] * 2, [None, None]), *pair),
        counts,
    )
    assert (
        collect_sorted_tuples(aligned_df, "n_links", "n_best", "count_sum")
        == [(2, 1, 3)] * 2
    )


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_corpus_without_tokens(spark, pair, texts):
    tokenized = tokenize_with_both(documents(spark, texts), *pair)
    assert collect_sorted_tuples(align_tokens(tokenized, count_links(tokenized))) == [
        (0, 0, 0, 0, 0, 0, 0, "")
    ] * len(texts)


def test_query_matches_reference_on_sample_documents(spark, groups_of):
    docs = read_table(spark, get_data_dir("sf0.001"), "documents").collect()
    expected = brute_force_alignment({doc.doc_id: groups_of(doc.text) for doc in docs})
    expected_hashed = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in expected
    ]
    assert (
        collect_sorted_tuples(token_alignments(spark, get_data_dir("sf0.001")))
        == expected_hashed
    )

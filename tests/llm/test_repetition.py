import random
import re
from collections import Counter

import pytest

from caregauge.llm.repetition import screen_repetition
from caregauge.llm.words import WORD_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)


def find_repeated_ngram_positions(words: list[str], n: int) -> set[int]:
    ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def test_repetition_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "bé ", "A ", "#|", "\n", "\r\n", "a bé a\n", "😀\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(fragments, k=rng.choice([2, 9, 80, 400])))
            for _ in range(150)
        ),
    ]
    texts.append(prose(rng, 25_000))
    for doc_id, row in collect_by_id(
        screen_repetition(documents(spark, texts)).drop("text")
    ).items():
        text = texts[doc_id] or ""
        words, lines = re.findall(WORD_PATTERN, text), [
            line for line in text.split("\n") if re.search(WORD_PATTERN, line)
        ]
        word_chars = sum(map(len, words))
        assert (row.n_words, row.word_chars, row.n_symbols) == (
            len(words),
            word_chars,
            text.count("#") + text.count("|"),
        )
        assert (row.n_dup_lines, row.n_repeat_words) == (
            len(lines) - len(set(lines)),
            len(find_repeated_ngram_positions(words, 3)),
        )
        for n in (5, 10):
            assert row[f"coverage_{n}"] * word_chars == pytest.approx(
                sum(len(words[i]) for i in find_repeated_ngram_positions(words, n))
            )


def test_sets_base_failed_and_kept_flags(spark):
    rng = random.Random(2)
    repeated_passage = prose(rng, 2)
    spam_line = "buy" * 40 + " now\n"
    texts = [
        prose(rng, 20),
        prose(rng, 6),
        "ha " * 80,
        f"{repeated_passage} {prose(rng, 12)} {repeated_passage}",
        None,
    ]
    texts.append(f"{spam_line}{prose(rng, 4)}\n{spam_line}{prose(rng, 4)}\n{spam_line}")
    rows = collect_by_id(
        screen_repetition(
            with_conflicting_columns(documents(spark, texts), "n_words kept coverage_5")
        )
    )
    assert [rows[doc_id].base_failed for doc_id in range(6)] == [
        False,
        True,
        True,
        False,
        True,
        False,
    ]
    assert [rows[doc_id].kept for doc_id in range(6)] == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    screened_df = screen_repetition(documents(spark, ["a b c"] * 3, [1, 1, None]))
    assert [(row.n_words, row.n_repeat_words) for row in screened_df.collect()] == [
        (3, 0)
    ] * 3
    assert screen_repetition(documents(spark, [])).collect() == []


def test_replaces_invalid_utf8(spark):
    invalid_df = spark.sql("SELECT CAST(X'61FF2062' AS STRING) AS text")
    assert screen_repetition(invalid_df).select("n_words", "word_chars").first() == (
        2,
        3,
    )

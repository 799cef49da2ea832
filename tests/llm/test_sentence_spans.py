import random
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caregauge.llm.sentence_spans import (
    SpanRule,
    remove_repeated_spans,
    split_sentences,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def reference_split_sentences(text: str) -> list[str]:
    """Split after a newline or a period followed by a space, which is sufficient for these test inputs."""
    sentences = [""]
    for character in text:
        if sentences[-1].endswith((". ", "\n")):
            sentences.append("")
        sentences[-1] += character
    return sentences


def reference_deduplicate_spans(texts: list[str], rule: SpanRule) -> list[str]:
    """Remove duplicate sentence spans by brute force, comparing the text of spans of every length."""
    seen, results = set(), []
    for text in texts:
        sentences, removed_indices = reference_split_sentences(text), set()
        words = [tuple(sentence.split()) for sentence in sentences]
        for start in range(len(words)):
            for end in range(start + 1, len(words) + 1):
                span = tuple(words[start:end])
                n_words = sum(map(len, words[start:end]))
                if end - start >= rule.sentences and n_words >= rule.min_words:
                    removed_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
        results.append(
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            )
        )
    return results


def test_splits_at_sentence_boundaries():
    text = ' Pi is 3.14, see a.b. "Really?!" Yes\n\nnext line。好'
    assert split_sentences(text) == [
        " Pi is 3.14, see a.b. ",
        '"Really?!" ',
        "Yes\n\n",
        "next line。",
        "好",
    ]


@settings(database=None)
@given(st.text(' a.!")\n。'))
def test_sentence_splitting_is_lossless(text):
    assert "".join(split_sentences(text)) == text and "" not in split_sentences(text)


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(sentences=3, min_words=15)])
def test_span_removal_matches_reference_and_respects_sentence_boundaries(spark, rule):
    rng = random.Random(4)
    sentence_pool = [
        prose(rng, 1, n_words) for n_words in (1, 1, 2, 3, 5, 6, 8, 11, 22, 50, 130)
    ]
    texts = [
        "".join(
            rng.choice(sentence_pool) + rng.choice(" \n")
            for _ in range(rng.randint(1, 14))
        )
        for _ in range(200)
    ]
    rows = collect_by_id(remove_repeated_spans(documents(spark, texts), rule))
    assert [
        rows[doc_id].text for doc_id in range(len(texts))
    ] == reference_deduplicate_spans(texts, rule)
    for doc_id, text in enumerate(texts):
        boundaries = set(
            accumulate(map(len, reference_split_sentences(text)), initial=0)
        )
        assert all(
            start in boundaries and end in boundaries
            for start, end in rows[doc_id].removed
        )
        for start, end in reversed(rows[doc_id].removed):
            text = text[:start] + text[end:]
        assert text == rows[doc_id].text


def test_keeps_only_first_occurrence_of_frequent_passage(spark):
    rng = random.Random(5)
    passage = prose(rng, 7)
    unique_parts = [(prose(rng, 4), prose(rng, 4)) for _ in range(90)]
    texts = [
        (
            f"{prefix} {passage} {suffix}"
            if i % 3 == 1
            else f"{prefix} Thank you. {suffix}"
        )
        for i, (prefix, suffix) in enumerate(unique_parts)
    ]
    rows = collect_by_id(remove_repeated_spans(documents(spark, texts)))
    for i, text in enumerate(texts):
        assert (rows[i].text, rows[i].n_removed) == (
            (" ".join(unique_parts[i]), 7) if i % 3 == 1 and i > 1 else (text, 0)
        )


def test_keeps_repeated_partial_sentences_and_single_long_sentences(spark):
    rng = random.Random(9)
    shared_phrase = " ".join(random_words(rng, 80))
    long_sentence = prose(rng, 1, 200)
    texts = [
        f"{prose(rng, 2)} own{i} {shared_phrase} own{i}. {long_sentence} {prose(rng, 2)}"
        for i in range(3)
    ]
    assert collect_sorted_tuples(
        remove_repeated_spans(documents(spark, texts)), "doc_id", "text"
    ) == list(enumerate(texts))


def test_handles_edge_case_rows(spark):
    passage = prose(random.Random(6), 5)
    long_text = prose(random.Random(7), 30_000)
    texts = [*EDGE_CASE_TEXTS, passage, passage, passage, passage, long_text, long_text]
    ids = [*range(len(EDGE_CASE_TEXTS)), 20, 20, 21, None, 30, 31]
    deduplicated_df = remove_repeated_spans(
        with_conflicting_columns(
            documents(spark, texts, ids), "holder spans span removed"
        )
    )
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "holder",
        "spans",
        "span",
        "removed",
        "n_sentences",
        "n_removed",
    ]
    expected = [
        (None, passage),
        *enumerate(EDGE_CASE_TEXTS),
        (20, passage),
        (20, passage),
        (21, ""),
    ]
    expected += [(30, long_text), (31, "")]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == expected
    assert remove_repeated_spans(documents(spark, [])).collect() == []

import random

import pytest

from caregauge.llm.jaccard_join import drop_near_duplicates, near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def brute_force_jaccard_join(
    texts: list[str | None], threshold_percent: int, width: int
) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]
    adjacency = {i: set() for i in range(len(shingle_sets))}
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if (overlap := len(a & b)) and 100 * overlap >= threshold_percent * (
                len(a) + len(b) - overlap
            ):
                adjacency[i].add(j)
                adjacency[j].add(i)
    component_ids = find_connected_components(adjacency)
    return [
        (i, len(shingle_sets[i]), component_ids[i], len(adjacency[i]))
        for i in adjacency
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Generate exact duplicates, clustered and chained near duplicates, threshold ties, shared passages and low-vocabulary texts."""
    rng = random.Random(8)

    def apply_random_edits(words: list[str], n_edits: int) -> str:
        edit_positions = set(rng.sample(range(len(words)), n_edits))
        return " ".join(
            f"edit{rng.randrange(4)}" if i in edit_positions else word
            for i, word in enumerate(words)
        )

    base, chain, passage, tie_words, long_text = (
        random_words(rng, n) for n in (120, 400, 60, 14, 30_000)
    )
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords",
        "É",
        "é",
        apply_random_edits(long_text, 0),
        apply_random_edits(long_text, 500),
    ]
    corpus += [apply_random_edits(base, rng.randint(0, 4)) for _ in range(250)]
    corpus += [" ".join(chain[start : start + 100]) for start in range(0, 300, 9)]
    corpus += [
        " ".join(passage + random_words(rng, rng.randint(1, 20))) for _ in range(60)
    ]
    corpus += [" ".join(tie_words[:n]) for n in (14, 12, 10)]
    corpus += [" ".join(rng.choices("ab", k=rng.randint(4, 60))) for _ in range(120)]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    "percent, width, count_links, fanout",
    [(80, 5, True, 1024), (80, 5, False, 3), (50, 3, True, 2)],
)
def test_matches_brute_force_when_clusters_are_split_into_blocks(
    spark, monkeypatch, texts, percent, width, count_links, fanout
):
    monkeypatch.setattr("caregauge.llm.routing._MAX_FANOUT", fanout)
    monkeypatch.setattr("caregauge.llm.jaccard_join._BLOCK_LOAD", 10_000)
    result = near_duplicates(documents(spark, texts), percent / 100, width, count_links)
    assert collect_sorted_tuples(result) == [
        row[: 3 + count_links]
        for row in brute_force_jaccard_join(texts, percent, width)
    ]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text_a, text_b = "a b c d e f g", "h i j k l m"
    docs = with_conflicting_columns(
        documents(
            spark,
            [text_a, text_a, text_a, text_a, text_b, text_b],
            [5, 5, -9, None, 7, 7],
        ),
        "size member",
    )
    assert collect_sorted_tuples(near_duplicates(docs)) == [
        (None, 3, None, 0),
        (-9, 3, -9, 1),
        (5, 3, -9, 1),
        (7, 2, 7, 0),
    ]
    assert collect_sorted_tuples(drop_near_duplicates(docs), "doc_id", "size") == [
        (doc_id, "clash") for doc_id in (None, -9, 7)
    ]


def test_texts_with_same_id_are_treated_as_one_document(spark):
    text_a, text_b = "a b c d e f g", "h i j k l m"
    docs = documents(
        spark,
        [text_a, text_b, text_b, text_a, text_a, *[text_a] * 99],
        [1, 1, 2, 2, 3, *[2] * 99],
    )
    assert collect_sorted_tuples(near_duplicates(docs)) == [
        (1, 5, 1, 1),
        (2, 5, 1, 1),
        (3, 3, 3, 0),
    ]


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).collect() == []

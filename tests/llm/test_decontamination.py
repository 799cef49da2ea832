import math
import random
import re

import pytest

from caregauge.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
    find_leaked_items,
)
from caregauge.sources.tables import create_inline_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import collect_sorted_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(
    text: str | None, items: list[str | None], overlap: OverlapConfig
) -> tuple:
    """Compute the expected result by comparing every window of every benchmark item at every position in the text."""
    words = words_of(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        window_size, shingle_size = min(len(item_words), overlap.window), min(
            len(item_words), overlap.width
        )
        offsets = range(window_size - shingle_size + 1)
        for window in (
            item_words[i : i + window_size]
            for i in range(len(item_words) - window_size + 1)
            if item_words
        ):
            for start in range(len(words) - window_size + 1):
                n_shared = sum(
                    words[start + i : start + i + shingle_size]
                    == window[i : i + shingle_size]
                    for i in offsets
                )
                if n_shared >= math.ceil(overlap.containment * len(offsets)):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    spans = zip(
        sorted(i for i in matched_positions if i - 1 not in matched_positions),
        sorted(i + 1 for i in matched_positions if i + 1 not in matched_positions),
    )
    return (
        len(words),
        len(matched_positions),
        list(spans),
        sorted(matched_item_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize(
    "overlap, sieve_bits",
    [(OverlapConfig(), 20), (OverlapConfig(window=8, width=2, containment=0.7), 1)],
)
def test_matches_brute_force_regardless_of_prefilter_saturation(
    spark, monkeypatch, overlap, sieve_bits
):
    monkeypatch.setattr("caregauge.llm.decontamination._SIEVE_CELL_BITS", sieve_bits)
    rng = random.Random(31)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice("abcAéÉ1") + rng.choice([" ", "_", ", ", "\n\0"])
            for _ in range(n_words)
        )

    items = [random_text(n) for n in (2, 3, 4, 9, 10, 11, 25, 25, 40)] + [
        None,
        "",
        "?!",
        "One",
        "a " * 14,
    ]
    texts = [random_text(rng.randint(0, 40)) for _ in range(30)] + [
        *EDGE_CASE_TEXTS,
        *items,
        "a " * 50,
    ]
    texts += [
        random_text(rng.randint(0, 9)) + item[rng.randint(0, 9) :][:70] + random_text(3)
        for item in items[3:9] * 6
    ]
    result_df = find_contamination(
        documents(spark, texts),
        create_inline_table(spark, list(enumerate(items)), ITEM_SCHEMA),
        overlap,
    )
    assert collect_sorted_tuples(result_df) == [
        (doc_id, *brute_force_overlap(text, items, overlap))
        for doc_id, text in enumerate(texts)
    ]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rng = random.Random(32)
    question = prose(rng, 2)
    null_id_question = prose(rng, 2)
    filler = prose(rng, 20_000)
    items = [(7, question), (7, question), (10, question), (None, null_id_question)]
    benchmark_df = with_conflicting_columns(
        create_inline_table(spark, items, ITEM_SCHEMA), "window words doc_id"
    )
    texts = [
        question,
        question,
        "clean",
        question,
        null_id_question,
        f"{filler} {question.upper()}",
        filler,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [1, 1, 1, None, 2, 3, 4]),
        "words at shingle cell item_id",
    )
    assert collect_sorted_tuples(
        find_contamination(docs_df, benchmark_df),
        "doc_id",
        "n_hit",
        "spans",
        "item_ids",
    ) == [
        (None, 16, [(0, 16)], [7, 10]),
        (1, 0, [], []),
        *[(1, 16, [(0, 16)], [7, 10])] * 2,
        (2, 16, [(0, 16)], []),
        (3, 16, [(160_000, 160_016)], [7, 10]),
        (4, 0, [], []),
    ]
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df), "doc_id", "words"
    ) == [(4, "clash")]


def test_repeated_shared_template_avoids_join_explosion(spark):
    """Joining every occurrence of a window to every item would produce 10^9 rows."""
    template = " ".join(f"word{i}" for i in range(59))
    benchmark_df = create_inline_table(
        spark,
        [(item_id, f"{template} question{item_id}") for item_id in range(5_000)],
        ITEM_SCHEMA,
    )
    result_df = find_contamination(
        documents(spark, [f"{template} gap " * 4_000, "word0 question7"]), benchmark_df
    )
    assert collect_sorted_tuples(result_df, "doc_id", "n_hit", "item_ids") == [
        (0, 59 * 4_000, list(range(5_000))),
        (1, 0, []),
    ]


def test_find_leaked_items_counts_windows_and_documents(spark):
    items = [
        (1, "a b c d e"),
        (2, "A b c, x"),
        (2, "p q"),
        (3, "y z y"),
        (4, "?"),
        (5, None),
        (None, "d e"),
    ]
    docs_df = documents(
        spark,
        ["a b c a b c d", "a b c a b c d", "a b c", "p q d e", None],
        [1, 1, None, 2, 3],
    )
    leaked_df = find_leaked_items(
        docs_df,
        with_conflicting_columns(
            create_inline_table(spark, items, ITEM_SCHEMA), "n_docs holders"
        ),
        OverlapConfig(3, 2),
    )
    assert collect_sorted_tuples(leaked_df) == [
        (None, 1, 1, 1),
        (1, 3, 2, 2),
        (2, 3, 2, 3),
        (3, 1, 0, 0),
        (4, 0, 0, 0),
        (5, 0, 0, 0),
    ]


def test_handles_empty_inputs_and_avoids_python_udfs_and_cartesian_joins(spark):
    result_df = find_contamination(
        documents(spark, ["a b"]), create_inline_table(spark, [], ITEM_SCHEMA)
    )
    assert collect_sorted_tuples(result_df) == [(0, 2, 0, [], [], False)]
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert (
        find_contamination(
            documents(spark, []), create_inline_table(spark, [(1, "a b")], ITEM_SCHEMA)
        ).collect()
        == []
    )

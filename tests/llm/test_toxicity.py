"""Toxicity scoring tests. The insults and their obfuscated variants are synthetic test data."""

import math
import random

import pytest

from caregauge.llm.folding import fold
from caregauge.llm.toxicity import Lexicon, fit_lexicon, score_toxicity
from caregauge.sources.tables import create_inline_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    random_words,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    "disguised",
    ["IDIOT, LOSER!", "1d!0t 1o$3r", "іdіоt lоѕеr", "ｉｄｉｏｔ$$$ lo\u200bser"],
)
def test_fold_normalizes_obfuscated_spellings(disguised):
    assert fold(disguised) == fold("idiot loser")


def test_fold_preserves_numbers_and_accents():
    assert fold("455 años") == " 455 años "


def test_fold_is_case_insensitive():
    assert fold("ΗΛΙΘΙΟΣ") == fold("ηλιθιος") == fold("Ηλίθιος") == fold("ΗΛΙΘΙOΣ")
    assert fold("ΜΟRΟΝ, I ΗAΤΕ ΥOU") == fold("moron i hate you")
    for letter in filter(
        str.islower,
        map(chr, [*range(0x100), *range(0x386, 0x3CF), *range(0x400, 0x530)]),
    ):
        assert fold(letter * 2) == fold(letter.upper() * 2), letter


def test_unsegmented_scripts_use_substring_matching_and_character_length(spark):
    lexicon = Lexicon({"笨蛋": 2.0, "โง่": 2.0}, ["小笨蛋"])
    texts = ["你真是个笨蛋啊", "คุณโง่มาก", "我的小笨蛋", "好" * 5_000 + "笨蛋"]
    expected = [(True, ["笨蛋"]), (True, ["โง่"]), (False, []), (False, ["笨蛋"])]
    assert [
        (row.toxic, row.terms)
        for row in score_toxicity(documents(spark, texts), lexicon).collect()
    ] == expected


def brute_force_score(text: str, lexicon: Lexicon) -> float:
    """Compute the toxicity score by checking every term and exception at every word position."""
    words = fold(text).split()

    def find_spans(term: str) -> list[range]:
        *leading, last = term_words = fold(term).split()
        matches_word = str.startswith if term.endswith("*") else str.__eq__
        spans = (
            range(i, i + len(term_words)) for i in range(len(words) - len(leading))
        )
        return [
            span
            for span in spans
            if words[span[0] : span[-1]] == leading
            and matches_word(words[span[-1]], last)
        ]

    exception_spans = [
        set(span) for phrase in lexicon.exceptions for span in find_spans(phrase)
    ]
    matches = [
        (weight, set(span))
        for term, weight in lexicon.weights.items()
        for span in find_spans(term)
    ]
    total = sum(
        weight
        for weight, span in matches
        if not any(span <= exception for exception in exception_spans)
    )
    return 1 - math.exp(-lexicon.base_rate - total / math.sqrt(1 + len(words) / 100))


def test_scores_match_reference(spark):
    rng = random.Random(16)
    weights = {
        "ab": 0.1,
        "ab ab": 0.02,
        "ba*": 0.05,
        "ab so": 0.3,
        "so ba*": 0.07,
        "笨蛋": 0.2,
        "蛋 ab": 0.04,
    }
    lexicon = Lexicon(weights, ["so ab", "ab so so", "bab ab", "笨蛋蛋"])
    fragments = [
        "ab",
        "4B",
        "аb",
        "ba",
        "bab",
        "so",
        "$0",
        " ",
        " ",
        " ",
        ", ",
        "\n",
        "笨",
        "蛋",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(400)]
    scores = [
        row.score for row in score_toxicity(documents(spark, texts), lexicon).collect()
    ]
    assert scores == pytest.approx([brute_force_score(text, lexicon) for text in texts])


def test_toxicity_threshold_is_inclusive(spark):
    docs_df = documents(spark, ["idiot"])
    score = score_toxicity(docs_df).first().score
    assert [
        score_toxicity(docs_df, threshold=threshold).first().toxic
        for threshold in (score, math.nextafter(score, 1))
    ] == [1, 0]


def test_learns_all_supported_terms_including_unsegmented_scripts(spark):
    rng = random.Random(17)
    insults = sorted(
        {"".join(rng.choices("bcdfghjkmnpqrstvwxyz", k=3)) for _ in range(12_000)}
    )

    def build_unsegmented_text(term: str) -> str:
        return "".join(
            [*rng.choices("你我他真是个好人天气笨的蛋", k=6), "很", term, "啊"]
        ).replace("笨蛋", term)

    toxic = [f"{prefix} {insult}" for insult in insults for prefix in ("oi", "you")]
    toxic += [build_unsegmented_text("笨蛋") for _ in range(30)]
    clean = [f"oi you {i}" for i in range(6_000)] + [
        build_unsegmented_text(rng.choice(["笨", "蛋", "蛋笨"])) for _ in range(200)
    ]
    labels_df = create_inline_table(
        spark,
        [(i, int(i < len(toxic))) for i in range(len(toxic + clean))],
        LABEL_SCHEMA,
    )
    lexicon = fit_lexicon(
        documents(spark, toxic + clean), labels_df, Lexicon({}, ()), max_rows=30_000
    )
    assert len(insults) > 6_000 and set(insults) <= lexicon.weights.keys()
    unseen_df = documents(spark, ["她很笨蛋啊", "她很好啊"])
    assert [row.toxic for row in score_toxicity(unseen_df, lexicon).collect()] == [
        True,
        False,
    ]


def test_fit_ignores_documents_with_conflicting_labels(spark):
    texts = ["zorb one", "zorb two", "quux one", "quux two", "one two"]
    labels_df = create_inline_table(
        spark, [(0, 1), (1, 1), (2, 1), (3, 1), (2, 0), (3, 0), (4, 0)], LABEL_SCHEMA
    )
    assert list(
        fit_lexicon(documents(spark, texts), labels_df, Lexicon({}, ())).weights
    ) == ["zorb"]


def test_applies_word_boundaries_exceptions_and_length_normalization(spark):
    filler = prose(random.Random(11), 20_000)
    cases = {
        "You 1d10t, shut\nup!": (True, ["idiot", "shut up"]),
        "An idiotype of the oxymoron.": (False, []),
        "Skim the pond scum into an idiot-proof trash can.": (False, []),
        "Pond scum is green, and you are scum.": (True, ["scum"]),
        f"{filler} idiot": (False, ["idiot"]),
        filler + " idiot" * 200: (True, ["idiot"]),
    }
    assert [
        (row.toxic, row.terms)
        for row in score_toxicity(documents(spark, cases)).collect()
    ] == [*cases.values()]


def test_edge_case_rows_get_base_score(spark):
    docs_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS, [None, *[1] * (len(EDGE_CASE_TEXTS) - 1)]),
        "score terms toxic",
    )
    for lexicon in (Lexicon(), Lexicon({}, ())):
        assert [
            round(row.score, 2) for row in score_toxicity(docs_df, lexicon).collect()
        ] == [0.01] * len(EDGE_CASE_TEXTS)
    assert score_toxicity(docs_df.limit(0)).collect() == []


def test_learns_stems_and_downweights_benign_seed_terms(spark):
    rng = random.Random(12)
    vocabulary = random_words(rng, 300)

    def build_text(*terms: str) -> str:
        return " ".join(rng.choices(vocabulary, k=40) + list(terms))

    toxic = [
        build_text(*(f"zorb{suffix}" for suffix in rng.sample("aeiou", 2)))
        for _ in range(40)
    ]
    toxic_with_benign_term = [
        build_text("zorba", "zorbe", "zorbo", "teapot") for _ in range(3)
    ]
    clean = [build_text("trash", "trash") for _ in range(160)]
    labels = [(i, int(i < 43)) for i in range(203)] + [
        (0, 1),
        (50, None),
        (None, 1),
        (999, 1),
    ]
    lexicon = fit_lexicon(
        documents(spark, toxic + toxic_with_benign_term + clean),
        create_inline_table(spark, labels, LABEL_SCHEMA),
    )
    unseen = [
        build_text("zorbyx", "z0rbun"),
        build_text("teapot", "teapot"),
        build_text("trash", "trash"),
        build_text("idiot", "moron"),
    ]
    rows = collect_by_id(score_toxicity(documents(spark, unseen), lexicon))
    assert [rows[i].toxic for i in range(4)] == [True, False, False, True]


def test_learns_stem_despite_single_occurrences_in_long_clean_texts(spark):
    rng = random.Random(13)
    vocabulary = random_words(rng, 300)

    def build_text(n_words: int, suffixes: list[str]) -> str:
        return " ".join(
            rng.choices(vocabulary, k=n_words)
            + [f"zorb{suffix}" for suffix in suffixes]
        )

    toxic = [build_text(60, random_words(rng, 3)) for _ in range(20)]
    clean = [build_text(1_500, random_words(rng, 1)) for _ in range(30)] + [
        build_text(60, []) for _ in range(100)
    ]
    labels = [(i, int(i < 20)) for i in range(150)]
    lexicon = fit_lexicon(
        documents(spark, toxic + clean),
        create_inline_table(spark, labels, LABEL_SCHEMA),
    )
    rows = collect_by_id(
        score_toxicity(
            documents(
                spark, [build_text(60, ["a", "e", "o"]), build_text(1_500, ["a"])]
            ),
            lexicon,
        )
    )
    assert (rows[0].toxic, rows[0].terms, rows[1].toxic) == (True, ["zorb*"], False)


def test_learns_match_count_threshold_from_labels(spark):
    rng = random.Random(15)
    vocabulary = random_words(rng, 300)

    def build_text(n_insults: int) -> str:
        return " ".join(rng.choices(vocabulary, k=50) + ["idiot"] * n_insults)

    labels_df = create_inline_table(
        spark, [(i, int(i < 30)) for i in range(120)], LABEL_SCHEMA
    )
    lexicon = fit_lexicon(
        documents(spark, [build_text(2 if i < 30 else 1) for i in range(120)]),
        labels_df,
    )
    assert [
        row.toxic
        for row in score_toxicity(
            documents(spark, [build_text(1), build_text(2)]), lexicon
        ).collect()
    ] == [0, 1]


def test_fit_returns_seed_lexicon_for_single_class_labels(spark):
    assert (
        fit_lexicon(
            documents(spark, ["hello"]),
            create_inline_table(spark, [(0, 1)], LABEL_SCHEMA),
        )
        == Lexicon()
    )
